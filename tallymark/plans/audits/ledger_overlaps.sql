WITH depths AS (
    SELECT group_id, topic, partition_id, place, sum(step) AS change,
           sum(sum(step)) OVER (PARTITION BY group_id, topic, partition_id ORDER BY place) AS depth
    FROM (SELECT *, unnest([from_offset, end_offset]) AS place, unnest([1, -1]) AS step FROM ranges)
    GROUP BY group_id, topic, partition_id, place
), numbered AS (
    SELECT *, count(*) FILTER (depth - change < 2)
                  OVER (PARTITION BY group_id, topic, partition_id ORDER BY place) AS stretch
    FROM depths WHERE depth >= 2 OR depth - change >= 2
)
SELECT group_id, topic, partition_id, min(place) AS overlap_from, max(place) AS overlap_end,
       max(depth)::BIGINT AS max_depth
FROM numbered GROUP BY group_id, topic, partition_id, stretch
