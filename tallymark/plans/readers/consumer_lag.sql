SELECT p.*, log_end - position_offset AS offset_lag, count(record_offset) AS n_unread,
       min(arrived_at) AS oldest_unread
FROM (
    SELECT group_id, topic, partition_id, coalesce(next_offset, replay_offset) AS position_offset,
           log_end
    FROM positions LEFT JOIN bounds USING (topic, partition_id)
) p
LEFT JOIN topic_records r
    ON r.topic = p.topic AND r.partition_id = p.partition_id AND record_offset >= position_offset
GROUP BY ALL
