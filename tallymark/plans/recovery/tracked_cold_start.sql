SELECT topic, partition_id, from_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (record_offset >= from_offset) AS n_records,
       count(DISTINCT batch_5) FILTER (record_offset >= from_offset) AS n_busy_batches
FROM batched
JOIN (
    SELECT topic, partition_id,
           coalesce(max(record_offset)
                        FILTER (arrived_at < TIMESTAMPTZ '2025-03-14 23:30:00+00') + 1,
                    min(record_offset)) AS from_offset
    FROM topic_records
    WHERE topic IN ('signals', 'page_views', 'scratch_tmp', 'telemetry')
    GROUP BY ALL
) USING (topic, partition_id)
GROUP BY topic, partition_id, from_offset
