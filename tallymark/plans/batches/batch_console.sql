WITH counts AS (
    SELECT batch_15 AS batch_id, value_text, count(*) AS n
    FROM batched WHERE topic = 'signals' GROUP BY ALL
), listed AS (
    SELECT batch_id, list('(' || coalesce(value_text, 'null') || ',' || n || ')'
                          ORDER BY n DESC, value_text NULLS LAST) AS lines
    FROM counts GROUP BY ALL
)
SELECT batch_id,
       concat_ws(chr(10), repeat('-', 43), 'Time: ' || (batch_id + 1) * 15000 || ' ms',
                 repeat('-', 43), array_to_string(lines[:10], chr(10)),
                 CASE WHEN len(lines) > 10 THEN '...' END) AS report
FROM (SELECT unnest(generate_series(min(batch_id), max(batch_id))) AS batch_id FROM counts)
LEFT JOIN listed USING (batch_id)
