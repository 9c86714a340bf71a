SELECT topic, partition_id, from_offset FROM ledger WHERE group_id = 'archive-all'
