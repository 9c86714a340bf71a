WITH sound AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition_id
                                 ORDER BY from_offset DESC, end_offset DESC) = 1 AS is_newest
    FROM (SELECT DISTINCT * FROM ledger)
    WHERE group_id IS NOT NULL AND from_offset BETWEEN 0 AND end_offset
), older AS (
    SELECT *, max(end_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY from_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM sound WHERE NOT is_newest AND from_offset < end_offset
), numbered AS (
    SELECT *, count(*) FILTER (reach < from_offset)
                  OVER (PARTITION BY group_id, topic, partition_id ORDER BY from_offset) AS stretch
    FROM older
)
SELECT group_id, topic, partition_id, is_newest, from_offset, end_offset FROM sound WHERE is_newest
UNION ALL
SELECT group_id, topic, partition_id, false, min(from_offset), max(end_offset)
FROM numbered GROUP BY group_id, topic, partition_id, stretch
