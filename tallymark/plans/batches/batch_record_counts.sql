SELECT batch_id, sum(n_records)::BIGINT AS n_records FROM batch_ranges GROUP BY ALL
