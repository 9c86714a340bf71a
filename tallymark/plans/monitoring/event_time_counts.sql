SELECT to_timestamp(floor(epoch(record_ts) / 60) * 60) AS window_start, topic, value_text,
       count(*) AS n
FROM records WHERE abs(epoch_us(record_ts) - arrived_us) <= 60000000
GROUP BY ALL
