SELECT group_id, topic, partition_id, from_offset, end_offset
FROM ledger WHERE group_id = 'counter-main'
