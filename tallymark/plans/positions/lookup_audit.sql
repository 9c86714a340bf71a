WITH maxima AS (
    SELECT topic, partition_id, max(from_offset) AS maximum FROM ledger GROUP BY ALL
), kept AS (
    SELECT group_id, topic, partition_id, list(DISTINCT from_offset) AS candidates
    FROM ledger SEMI JOIN maxima ON from_offset = maximum
    WHERE group_id IS NOT NULL
    GROUP BY ALL
)
SELECT group_id, topic, partition_id, replay_offset AS correct_offset,
       coalesce(len(candidates), 0) AS n_candidates,
       CASE WHEN group_id NOT IN (SELECT group_id FROM kept) THEN 'group_hidden'
            WHEN n_candidates = 0 THEN 'partition_lost'
            WHEN NOT list_contains(candidates, replay_offset) THEN 'stale'
            WHEN n_candidates > 1 THEN 'ambiguous'
            ELSE 'right' END AS verdict
FROM positions LEFT JOIN kept USING (group_id, topic, partition_id)
