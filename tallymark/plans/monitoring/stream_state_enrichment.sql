SELECT r.partition_id, r.record_offset, r.key_text, r.value_text,
       CASE WHEN s.arrived_at IS NULL THEN 'unknown'
            WHEN s.record_value IS NULL THEN 'deleted' ELSE 'matched' END AS status,
       s.value_text AS state_text, s.arrived_at AS state_at
FROM (SELECT * FROM records WHERE topic = 'telemetry') r
ASOF LEFT JOIN (
    SELECT * FROM records WHERE topic = 'device_state'
    QUALIFY row_number() OVER (
        PARTITION BY record_key, arrived_at ORDER BY partition_id DESC, record_offset DESC) = 1
) s ON r.record_key = s.record_key AND r.arrived_at >= s.arrived_at
