SELECT topic, partition_id, record_offset,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex,
       count(*) OVER same_key - 1 AS n_replaced
FROM topic_records JOIN topic_settings USING (topic)
WHERE cleanup_policy = 'compact' AND record_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_id, record_key)
QUALIFY record_offset = max(record_offset) OVER same_key AND record_value IS NOT NULL
