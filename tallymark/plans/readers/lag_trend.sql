SELECT group_id, topic, partition_id, count(*) AS n_commits,
       arg_max(behind, committed_at) AS last_lag,
       CASE WHEN min(behind) = max(behind) THEN 0
            ELSE regr_slope(behind, epoch_us(committed_at)) * 1e6 END AS slope,
       CASE WHEN last_lag = 0 THEN 0 WHEN slope < 0 THEN last_lag / -slope END AS catchup_seconds
FROM (
    SELECT c.*, greatest(max(record_offset) + 1 - committed_offset, 0) AS behind
    FROM commits c
    LEFT JOIN topic_records r
        ON r.topic = c.topic AND r.partition_id = c.partition_id AND arrived_at <= committed_at
    GROUP BY group_id, c.topic, c.partition_id, committed_at, committed_offset
)
GROUP BY group_id, topic, partition_id
HAVING n_commits >= 3
