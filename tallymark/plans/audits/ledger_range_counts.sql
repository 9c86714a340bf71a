SELECT g.*, count(record_offset) AS n_records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       end_offset - from_offset - count(record_offset) AS n_absent
FROM (SELECT DISTINCT * FROM ledger WHERE group_id IS NOT NULL AND from_offset <= end_offset) g
LEFT JOIN topic_records r ON r.topic = g.topic AND r.partition_id = g.partition_id
    AND record_offset >= from_offset AND record_offset < end_offset
GROUP BY group_id, g.topic, g.partition_id, from_offset, end_offset
