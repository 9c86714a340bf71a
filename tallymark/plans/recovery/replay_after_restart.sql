WITH marked AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2025-03-15 00:00:00+00' AS early FROM batched
), resumes AS (
    SELECT topic, partition_id,
           coalesce(max(record_offset) FILTER (batch_5 < last_batch) + 1, min(record_offset))
               AS resume_offset
    FROM (SELECT *, max(batch_5) OVER () AS last_batch FROM marked WHERE early)
    GROUP BY ALL
)
SELECT topic, partition_id, resume_offset, count(*) FILTER (early) AS n_first,
       count(*) FILTER (record_offset >= resume_offset) AS n_second,
       count(*) FILTER (early AND record_offset >= resume_offset) AS n_replayed
FROM marked JOIN resumes USING (topic, partition_id)
GROUP BY topic, partition_id, resume_offset
