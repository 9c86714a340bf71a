SELECT topic, partition_id,
       lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) + 1
           AS gap_from,
       record_offset AS gap_end, gap_end - gap_from AS n_missing, arrived_at AS resumed_at
FROM topic_records QUALIFY n_missing > 0
