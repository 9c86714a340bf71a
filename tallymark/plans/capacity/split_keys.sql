SELECT topic, key_text, count(DISTINCT partition_id) AS n_partitions, count(*) AS n_records,
       count(*) FILTER (partition_id <> previous) AS n_switches
FROM (
    SELECT *, lag(partition_id) OVER (PARTITION BY topic, key_text
                                      ORDER BY arrived_at, partition_id, record_offset) AS previous
    FROM records WHERE key_text IS NOT NULL
)
GROUP BY ALL HAVING n_partitions > 1
