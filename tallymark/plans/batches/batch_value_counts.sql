SELECT 5 AS batch_seconds, batch_5 AS batch_id, value_text, count(*) AS n FROM batched GROUP BY 2, 3
UNION ALL
SELECT 15, batch_15, value_text, count(*) FROM batched GROUP BY 2, 3
