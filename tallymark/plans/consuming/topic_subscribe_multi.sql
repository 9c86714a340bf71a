SELECT group_id, topic, count(DISTINCT partition_id) AS n_partitions,
       count(record_offset) AS n_records
FROM subscriptions LEFT JOIN topic_records USING (topic)
GROUP BY ALL
