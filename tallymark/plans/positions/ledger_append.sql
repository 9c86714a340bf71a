SELECT * FROM ledger
UNION ALL
SELECT group_id, topic, partition_id, replay_offset, log_end
FROM positions JOIN bounds USING (topic, partition_id)
WHERE replay_offset <= log_end
