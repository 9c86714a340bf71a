WITH counts AS (
    SELECT topic, batch_15 AS batch_id, count(record_offset) AS n_records,
           to_timestamp(batch_15 * 15) < TIMESTAMPTZ '2025-03-15 00:00:00+00' AS history
    FROM (
        SELECT topic,
               unnest((SELECT generate_series(min(batch_15), max(batch_15)) FROM batched))
                   AS batch_15
        FROM (SELECT DISTINCT topic FROM bounds)
    )
    LEFT JOIN batched USING (topic, batch_15)
    GROUP BY topic, batch_15
), norms AS (
    SELECT topic, median(n_records::DOUBLE) AS usual, greatest(mad(n_records::DOUBLE), 1) AS spread
    FROM counts WHERE history GROUP BY ALL
)
SELECT topic, batch_id, n_records, usual, spread, (n_records - usual) / spread AS score,
       abs(score) > 4 AS anomalous
FROM counts JOIN norms USING (topic) WHERE NOT history
