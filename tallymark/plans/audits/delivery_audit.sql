SELECT group_id, topic, partition_id,
       count(*) FILTER (record_offset < low) AS n_before,
       count(*) FILTER (depth = 0 AND record_offset >= low AND record_offset < high) AS n_skipped,
       count(*) FILTER (depth = 1) AS n_once,
       count(*) FILTER (depth > 1) AS n_repeated,
       count(*) FILTER (record_offset >= high) AS n_pending
FROM (SELECT DISTINCT group_id, topic, partition_id FROM ranges)
LEFT JOIN covered_records USING (group_id, topic, partition_id)
GROUP BY ALL
