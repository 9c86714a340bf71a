WITH jobs AS (SELECT * FROM job_settings WHERE auto_commit IS NOT TRUE)
SELECT group_id, topic, partition_id, 'assign' AS start_mode, replay_offset AS start_offset
FROM jobs JOIN positions USING (group_id)
UNION ALL
SELECT group_id, topic, partition_id,
       CASE WHEN offset_reset = 'earliest' THEN 'earliest' ELSE 'latest' END,
       CASE WHEN offset_reset = 'earliest' THEN log_start ELSE log_end END
FROM jobs JOIN subscriptions USING (group_id) JOIN bounds USING (topic)
WHERE group_id NOT IN (SELECT group_id FROM positions)
