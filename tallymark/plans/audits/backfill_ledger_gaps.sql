SELECT group_id, topic, value_text, count(*) AS n
FROM covered_records WHERE depth = 0 AND record_offset >= low AND record_offset < high
GROUP BY ALL
