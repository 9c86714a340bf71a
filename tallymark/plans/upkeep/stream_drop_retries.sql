SELECT topic, partition_id, record_offset, value_text
FROM records r
WHERE ts_type <> 0 OR NOT EXISTS (
    FROM topic_records t
    WHERE t.ts_type = 0 AND t.record_ts = r.record_ts
        AND t.topic = r.topic AND t.partition_id = r.partition_id
        AND t.record_key IS NOT DISTINCT FROM r.record_key
        AND t.record_value IS NOT DISTINCT FROM r.record_value
        AND t.record_offset < r.record_offset
        AND abs(epoch_us(t.arrived_at) - r.arrived_us) <= 600000000
)
