SELECT group_id, topic, partition_id, max(from_offset) AS old_offset,
       least(max(from_offset), target) AS new_offset,
       count(*) FILTER (from_offset > target) AS n_deleted
FROM ledger
LEFT JOIN (
    SELECT topic, partition_id,
           coalesce(min(record_offset) FILTER (arrived_at >= TIMESTAMPTZ '2025-03-14 23:45:00+00'),
                    max(record_offset) + 1) AS target
    FROM topic_records GROUP BY ALL
) USING (topic, partition_id)
WHERE group_id IS NOT NULL
GROUP BY group_id, topic, partition_id, target
