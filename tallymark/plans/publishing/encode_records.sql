SELECT message_id, topic,
       hex(encode(message_key)) AS key_hex, hex(encode(message_value)) AS value_hex,
       coalesce(strlen(message_key), 0) + coalesce(strlen(message_value), 0) AS n_bytes,
       CASE WHEN NOT legal THEN 'bad_topic'
            WHEN n_bytes > max_message_bytes THEN 'too_large'
            ELSE 'ok' END AS status
FROM messages LEFT JOIN topic_settings USING (topic)
