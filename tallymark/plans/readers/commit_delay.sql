WITH readers AS (
    SELECT DISTINCT group_id, topic, partition_id FROM group_commits
), delays AS (
    SELECT p.group_id, p.topic, record_offset,
           floor((epoch_us(min(committed_at)) - epoch_us(arrived_at)) / 1000)::BIGINT AS delay
    FROM readers p
    LEFT JOIN topic_records USING (topic, partition_id)
    LEFT JOIN commits c ON c.group_id = p.group_id AND c.topic = p.topic
        AND c.partition_id = p.partition_id AND committed_offset > record_offset
    GROUP BY p.group_id, p.topic, p.partition_id, record_offset, arrived_at
)
SELECT group_id, topic, count(delay) AS n_done, count(record_offset) - count(delay) AS n_pending,
       list_sort(list(delay))[(n_done * 50 + 99) // 100] AS p50_ms,
       list_sort(list(delay))[(n_done * 99 + 99) // 100] AS p99_ms,
       max(delay) AS max_ms
FROM delays GROUP BY group_id, topic
