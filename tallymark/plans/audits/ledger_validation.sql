SELECT group_id,
       CASE WHEN group_id IS NULL THEN 'no_group'
            WHEN end_offset IS NULL THEN 'no_end'
            WHEN least(from_offset, end_offset) < 0 THEN 'negative'
            WHEN from_offset > end_offset THEN 'reversed'
            WHEN log_end IS NULL THEN 'unknown_partition'
            WHEN end_offset > log_end THEN 'beyond_log'
            WHEN from_offset < log_start THEN 'expired'
            ELSE 'ok' END AS status,
       count(*) AS n_rows,
       count(DISTINCT (topic, partition_id, from_offset, end_offset)) AS n_distinct_rows
FROM ledger LEFT JOIN bounds USING (topic, partition_id)
GROUP BY ALL
