SELECT batch_5 AS batch_id, value_text, count(*) AS n,
       count(*) FILTER (record_offset >= start_offset) AS n_recounted
FROM batched
LEFT JOIN (
    SELECT topic, partition_id, arg_max(start_offset, request_id) AS start_offset
    FROM seek_requests WHERE start_offset IS NOT NULL GROUP BY ALL
) USING (topic, partition_id)
GROUP BY ALL
