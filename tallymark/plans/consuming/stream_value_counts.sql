SELECT batch_15 AS batch_id, value_text, count(*) AS n
FROM batched WHERE topic = 'signals' GROUP BY ALL
