WITH cuts AS (
    SELECT topic, partition_id,
           coalesce(min(record_offset) FILTER ((cleanup_policy = 'delete' AND retention_ms >= 0
               AND epoch_us(TIMESTAMPTZ '2025-03-15 01:00:00+00') - epoch_us(arrived_at)
                   > retention_ms::HUGEINT * 1000) IS NOT TRUE),
               max(record_offset) + 1) AS new_first_offset
    FROM topic_records LEFT JOIN topic_settings USING (topic)
    GROUP BY ALL
), marked AS (
    SELECT *, record_offset < new_first_offset AS deleted
    FROM topic_records JOIN cuts USING (topic, partition_id)
)
SELECT m.topic, m.partition_id, new_first_offset,
       count(DISTINCT record_offset) FILTER (deleted) AS n_deleted,
       count(DISTINCT record_offset) FILTER (NOT deleted) AS n_kept,
       count(DISTINCT group_id) FILTER (deleted AND replay_offset <= record_offset) AS n_groups_hit
FROM marked m LEFT JOIN positions USING (topic, partition_id)
GROUP BY ALL
