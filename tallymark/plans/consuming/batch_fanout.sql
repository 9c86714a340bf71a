SELECT batch_id, n_ranges, n_offsets, count(n) AS n_values, coalesce(sum(n), 0)::BIGINT AS n_counted
FROM (
    SELECT batch_id, count(*) AS n_ranges, sum(end_offset - from_offset)::BIGINT AS n_offsets
    FROM batch_ranges GROUP BY ALL
)
LEFT JOIN (SELECT batch_5 AS batch_id, value_text, count(*) AS n FROM batched GROUP BY ALL)
    USING (batch_id)
GROUP BY ALL
