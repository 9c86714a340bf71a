SELECT topic, partition_id, count(*) AS n_records, count(*) - count(record_ts) AS n_untimed,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(record_ts) > 60000000) AS n_late,
       count(*) FILTER (record_ts > arrived_at) AS n_ahead,
       count(*) FILTER (record_ts < newest) AS n_out_of_order,
       coalesce(max(epoch_us(newest) - epoch_us(record_ts)) // 1000, 0) AS max_disorder_ms
FROM (
    SELECT *,
           max(record_ts) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS newest
    FROM topic_records
)
GROUP BY ALL
