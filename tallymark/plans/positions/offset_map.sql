SELECT group_id,
       '{' || string_agg(name || ':{' || offsets || '}', ',' ORDER BY topic) || '}' AS offsets_json,
       '{' || string_agg(name || ':[' || numbers || ']', ',' ORDER BY topic) || '}' AS assign_json,
       sum(n)::BIGINT AS n_partitions
FROM (
    SELECT group_id, topic, to_json(topic)::VARCHAR AS name, count(*) AS n,
           string_agg('"' || partition_id || '":' || replay_offset, ',' ORDER BY partition_id)
               AS offsets,
           string_agg(partition_id, ',' ORDER BY partition_id) AS numbers
    FROM positions GROUP BY group_id, topic
)
GROUP BY group_id
