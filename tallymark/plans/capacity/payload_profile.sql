SELECT topic, count(*) AS n_records, count(*) - count(record_key) AS n_null_keys,
       count(*) - count(record_value) AS n_null_values,
       count(*) FILTER (value_text = '') AS n_empty_values,
       count(*) FILTER (encode(value_text) <> record_value) AS n_malformed_values,
       count(DISTINCT record_value) AS n_distinct_values,
       sum(value_size)::BIGINT AS value_bytes, max(value_size) AS max_value_bytes
FROM records GROUP BY ALL
