WITH dealt AS (
    SELECT topic, message_value,
           row_number() OVER (PARTITION BY topic ORDER BY message_id) AS place,
           greatest(place - 2, 0) % 16 AS partition_id
    FROM messages WHERE legal
)
SELECT topic, partition_id,
       count(*) FILTER (place = 1) AS stop_offset,
       count(place) AS end_offset,
       count(place) AS n_records,
       count(DISTINCT [message_value]) FILTER (place IS NOT NULL) AS n_values
FROM (SELECT topic, unnest(range(16)) AS partition_id FROM (SELECT DISTINCT topic FROM dealt))
LEFT JOIN dealt USING (topic, partition_id)
GROUP BY ALL
