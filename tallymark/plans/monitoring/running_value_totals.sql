SELECT topic, value_text, count(*) AS n, min(batch_5) AS first_batch, max(batch_5) AS last_batch
FROM batched GROUP BY ALL
