SELECT topic, partition_id, arrived_at AS silent_from,
       coalesce(lead(arrived_at) OVER turn, max(arrived_at) OVER ()) AS silent_until,
       max(top) OVER turn AS last_offset, lead(arrived_at) OVER turn IS NULL AS ongoing
FROM (SELECT topic, partition_id, arrived_at, max(record_offset) AS top
      FROM topic_records GROUP BY ALL)
WINDOW turn AS (PARTITION BY topic, partition_id ORDER BY arrived_at)
QUALIFY epoch_us(silent_until) - epoch_us(silent_from) >= 300000000
