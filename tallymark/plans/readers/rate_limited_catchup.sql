SELECT group_id, topic, partition_id, batch_no,
       coalesce(lag(max(record_offset) + 1)
                    OVER (PARTITION BY group_id, topic, partition_id ORDER BY batch_no),
                replay_offset) AS from_offset,
       max(record_offset) + 1 AS end_offset, count(*) AS n_records
FROM (
    SELECT *, (row_number() OVER (PARTITION BY group_id, topic, partition_id ORDER BY record_offset)
               - 1) // 100 AS batch_no
    FROM positions JOIN topic_records USING (topic, partition_id)
    WHERE record_offset >= replay_offset
)
GROUP BY group_id, topic, partition_id, batch_no, replay_offset
