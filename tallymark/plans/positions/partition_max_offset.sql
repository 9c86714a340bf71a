SELECT topic, partition_id, max(from_offset) AS max_from_offset FROM ledger GROUP BY ALL
