SELECT group_id, topic, partition_id, replay_offset, next_offset FROM positions
