WITH marks AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
               + INTERVAL 1 MINUTE AS mark_at
    FROM records
), standing AS (
    SELECT group_id, topic, partition_id, mark_at,
           arg_max(committed_offset, committed_at) AS at_offset
    FROM commits JOIN marks ON committed_at < mark_at GROUP BY ALL
), ends AS (
    SELECT topic, partition_id, mark_at, max(record_offset) + 1 AS log_end
    FROM topic_records JOIN marks ON arrived_at < mark_at GROUP BY ALL
)
SELECT group_id, topic, mark_at, count(*) AS n_partitions,
       sum(greatest(log_end - at_offset, 0))::BIGINT AS total_lag,
       max(greatest(log_end - at_offset, 0)) AS max_lag
FROM standing LEFT JOIN ends USING (topic, partition_id, mark_at)
GROUP BY ALL
