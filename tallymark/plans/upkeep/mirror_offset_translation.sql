SELECT group_id, topic, partition_id, replay_offset AS source_offset,
       sum((record_offset < replay_offset)::INTEGER)::BIGINT AS mirror_offset
FROM positions LEFT JOIN topic_records USING (topic, partition_id)
GROUP BY ALL
