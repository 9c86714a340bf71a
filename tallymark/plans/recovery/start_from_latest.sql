SELECT topic, partition_id,
       count(*) FILTER (phase = 'before') AS n_skipped,
       count(*) FILTER (phase IN ('first', 'second')) AS n_read,
       count(*) FILTER (phase = 'down') AS n_missed,
       min(record_offset) FILTER (phase = 'second') AS restart_offset
FROM (
    SELECT *, CASE WHEN arrived_at < TIMESTAMPTZ '2025-03-14 23:20:00+00' THEN 'before'
                   WHEN arrived_at < TIMESTAMPTZ '2025-03-14 23:50:00+00' THEN 'first'
                   WHEN arrived_at < TIMESTAMPTZ '2025-03-15 00:10:00+00' THEN 'down'
                   ELSE 'second' END AS phase
    FROM topic_records
)
GROUP BY ALL
