SELECT topic, make_timestamp(arrived_us)::DATE AS arrival_date,
       hour(make_timestamp(arrived_us))::INTEGER AS arrival_hour, count(*) AS n_records,
       count(DISTINCT partition_id) AS n_partitions,
       count(*) - count(record_value) AS n_null_values, sum(payload_size)::BIGINT AS n_bytes
FROM records GROUP BY ALL
