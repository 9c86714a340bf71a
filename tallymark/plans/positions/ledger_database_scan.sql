SELECT group_id, topic, count(*) AS n_rows, count(DISTINCT partition_id) AS n_partitions,
       count(*) - count(end_offset) AS n_without_end,
       max(from_offset) AS max_from_offset, max(end_offset) AS max_end_offset
FROM ledger GROUP BY ALL
