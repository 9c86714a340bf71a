SELECT *, coalesce(sum(n) OVER (
           PARTITION BY topic, value_text ORDER BY epoch(minute_start)
           RANGE BETWEEN 300 PRECEDING AND 60 PRECEDING), 0)::BIGINT AS n_before
FROM (SELECT topic, minute_start, value_text, count(*) AS n FROM records GROUP BY ALL)
QUALIFY n >= 5 AND 5 * n >= 3 * n_before
    AND minute_start >= min(minute_start) OVER () + INTERVAL 5 MINUTE
