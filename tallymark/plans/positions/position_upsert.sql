SELECT group_id, topic, partition_id, max(from_offset) AS replay_offset,
       max(end_offset) AS next_offset, count(*) AS n_rows
FROM ledger WHERE group_id IS NOT NULL GROUP BY ALL
