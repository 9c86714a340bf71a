WITH marked AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2025-03-14 23:40:00+00' AS in_first,
           arrived_at < TIMESTAMPTZ '2025-03-15 00:20:00+00' AS in_second
    FROM records
), reached AS (
    SELECT topic, partition_id, max(record_offset) FILTER (in_first) AS after_first,
           max(record_offset) FILTER (in_second) AS after_second
    FROM marked GROUP BY ALL HAVING bool_or(in_first)
)
SELECT CASE WHEN in_first THEN 1
            WHEN in_second AND record_offset > after_first THEN 2
            WHEN record_offset > after_second THEN 3 END AS run_no,
       value_text, count(*) AS n
FROM marked JOIN reached USING (topic, partition_id)
WHERE run_no IS NOT NULL
GROUP BY ALL
