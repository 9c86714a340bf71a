SELECT batch_5 AS batch_id, value_text, count(*) AS n FROM batched GROUP BY ALL
