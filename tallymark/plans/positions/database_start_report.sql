SELECT group_id,
       CASE WHEN count(topic) > 0 THEN 'assign'
            WHEN offset_reset = 'earliest' THEN 'earliest' ELSE 'latest' END AS start_mode,
       count(topic) AS n_partitions,
       coalesce(string_agg('(' || topic || ',' || prtition || ',' || start_offset || ')', ', '
                           ORDER BY topic, prtition), '') AS positions
FROM job_settings
LEFT JOIN (
    SELECT group_id, topic, prtition, max(from_offset) AS start_offset
    FROM offset_ledger GROUP BY ALL
) USING (group_id)
WHERE auto_commit IS NOT TRUE
GROUP BY group_id, offset_reset
