WITH RECURSIVE spans AS (
    SELECT group_id, topic, partition_id, min(from_offset) AS start_offset, max(end_offset) AS high
    FROM ranges GROUP BY ALL
), chains AS (
    SELECT group_id, topic, partition_id, start_offset AS reach_offset, 0::BIGINT AS n_links
    FROM spans
    UNION
    SELECT c.group_id, c.topic, c.partition_id, g.end_offset, n_links + 1
    FROM chains c
    JOIN ranges g ON g.group_id = c.group_id AND g.topic = c.topic
        AND g.partition_id = c.partition_id AND g.from_offset = c.reach_offset
)
SELECT group_id, topic, partition_id, start_offset, reach_offset, n_links,
       reach_offset = high AS complete
FROM chains JOIN spans USING (group_id, topic, partition_id)
QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_id
                           ORDER BY reach_offset DESC, n_links) = 1
