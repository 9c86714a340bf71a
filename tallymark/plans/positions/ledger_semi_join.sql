WITH maxima AS (SELECT topic, partition_id, max(from_offset) AS maximum FROM ledger GROUP BY ALL)
SELECT ledger.* FROM ledger SEMI JOIN maxima ON from_offset = maximum WHERE group_id IS NOT NULL
