WITH dealt AS (
    SELECT topic, message_id, message_value, coalesce(known, [0, 1]) AS partitions,
           row_number() OVER (PARTITION BY topic ORDER BY message_id) - 1 AS turn,
           partitions[turn % len(partitions) + 1] AS partition_id
    FROM messages
    LEFT JOIN (SELECT topic, list(partition_id ORDER BY partition_id) AS known
               FROM bounds GROUP BY ALL) USING (topic)
    WHERE legal
)
SELECT topic, partition_id,
       coalesce(log_end, 0) - 1
           + row_number() OVER (PARTITION BY topic, partition_id ORDER BY message_id)
           AS record_offset,
       message_value AS value_text
FROM dealt LEFT JOIN bounds USING (topic, partition_id)
