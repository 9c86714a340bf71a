SELECT topic, partition_id, record_offset,
       CASE WHEN arrived_at < TIMESTAMPTZ '2025-03-15 00:30:00+00' THEN 1 ELSE 3 END AS run_no, line
FROM records JOIN last_commits USING (topic, partition_id)
WHERE group_id = 'console-tail' AND record_offset >= commit_offset
