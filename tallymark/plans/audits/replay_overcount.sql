SELECT group_id, value_text, count(*) AS n_records, sum(depth)::BIGINT AS n_counted
FROM covered_records WHERE depth > 0
GROUP BY ALL HAVING n_counted > n_records
