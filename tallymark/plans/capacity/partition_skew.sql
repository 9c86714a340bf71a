SELECT topic, partition_id, n_records, n_bytes,
       n_records / avg(n_records) OVER (PARTITION BY topic) AS load_ratio,
       key_text AS top_key, coalesce(n, 0) AS top_key_records
FROM (
    SELECT topic, partition_id, count(*) AS n_records, sum(payload_size)::BIGINT AS n_bytes
    FROM records GROUP BY ALL
)
LEFT JOIN (
    SELECT topic, partition_id, key_text, count(*) AS n
    FROM records WHERE key_text IS NOT NULL
    GROUP BY topic, partition_id, key_text
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, key_text) = 1
) USING (topic, partition_id)
