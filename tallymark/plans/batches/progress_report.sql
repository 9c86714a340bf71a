SELECT batch_id, topic, partition_id,
       (sum(n_records) OVER (PARTITION BY batch_id))::BIGINT AS batch_total,
       concat_ws(' ', topic, partition_id, from_offset, end_offset) AS line
FROM batch_ranges
