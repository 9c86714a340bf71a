WITH rewinds AS (
    SELECT group_id, topic, partition_id, committed_at,
           lag(committed_offset) OVER (PARTITION BY group_id, topic, partition_id
                                       ORDER BY committed_at, committed_offset) AS previous_offset,
           committed_offset
    FROM (SELECT DISTINCT * FROM group_commits)
    QUALIFY committed_offset < previous_offset
)
SELECT w.*, count(record_offset) AS n_reread
FROM rewinds w
LEFT JOIN topic_records r ON r.topic = w.topic AND r.partition_id = w.partition_id
    AND record_offset >= committed_offset AND record_offset < previous_offset
GROUP BY ALL
