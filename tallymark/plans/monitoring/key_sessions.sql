WITH paused AS (
    SELECT *, arrived_us - lag(arrived_us) OVER (PARTITION BY topic, key_text ORDER BY arrived_us)
                  AS pause
    FROM records WHERE key_text IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000)
                  OVER (PARTITION BY topic, key_text ORDER BY arrived_us) AS session_no
    FROM paused
)
SELECT topic, key_text, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
       count(*) AS n_records
FROM numbered GROUP BY topic, key_text, session_no
