SELECT batch_5 AS batch_id, value_text, count(*) AS n
FROM batched JOIN positions USING (topic, partition_id)
WHERE group_id = 'counter-main' AND record_offset >= replay_offset
GROUP BY ALL
