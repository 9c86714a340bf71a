SELECT q.partition_id, q.record_offset, count(a.record_offset) AS n_replies,
       floor(min(a.arrived_us - q.arrived_us) / 1000)::BIGINT AS reply_ms
FROM (FROM records WHERE topic = 'job_requests') q
LEFT JOIN (FROM records WHERE topic = 'job_replies') a ON a.record_key = q.record_key
    AND a.arrived_us BETWEEN q.arrived_us - 5000000 AND q.arrived_us + 30000000
GROUP BY ALL
