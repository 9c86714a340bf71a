SELECT topic, key_text, value_text, coalesce(record_ts, arrived_at) AS updated_at
FROM records WHERE key_text IS NOT NULL
QUALIFY value_text IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY topic, key_text
    ORDER BY updated_at DESC, arrived_at DESC, partition_id DESC, record_offset DESC)
