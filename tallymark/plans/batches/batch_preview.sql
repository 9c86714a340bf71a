SELECT batch_id,
       (row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, value_text NULLS LAST))::INTEGER
           AS rank_no,
       value_text, n, count(*) OVER (PARTITION BY batch_id) > 10 AS has_more
FROM (SELECT batch_15 AS batch_id, value_text, count(*) AS n FROM batched GROUP BY ALL)
QUALIFY rank_no <= 10
