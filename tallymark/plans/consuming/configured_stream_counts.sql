SELECT group_id, batch_id, sum(n)::BIGINT AS n_records, count(*) AS n_values, max(n) AS top_count
FROM (
    SELECT group_id, floor(arrived_s / coalesce(batch_seconds, 5))::BIGINT AS batch_id, value_text,
           count(*) AS n
    FROM job_settings JOIN subscriptions USING (group_id) JOIN records USING (topic)
    WHERE coalesce(batch_seconds, 5) >= 1
    GROUP BY ALL
)
GROUP BY ALL
