WITH gaps AS (
    SELECT group_id, topic, partition_id,
           max(end_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY from_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_from,
           from_offset AS gap_end
    FROM ranges QUALIFY gap_from < gap_end
)
SELECT g.*, count(record_offset) AS n_records
FROM gaps g
LEFT JOIN topic_records r ON r.topic = g.topic AND r.partition_id = g.partition_id
    AND record_offset >= gap_from AND record_offset < gap_end
GROUP BY ALL
