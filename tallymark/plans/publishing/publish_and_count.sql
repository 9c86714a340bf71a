SELECT floor(epoch(created_at) / 5)::BIGINT AS batch_id, message_value AS value_text, count(*) AS n
FROM messages WHERE topic = 'signals' AND created_at IS NOT NULL
GROUP BY ALL
