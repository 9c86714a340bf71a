SELECT to_timestamp((batch_15 - back) * 15) AS window_start, value_text, count(*) AS n
FROM (SELECT batch_15, value_text, unnest([0, 1, 2, 3]) AS back FROM batched)
GROUP BY ALL
