SELECT group_id, topic, partition_id, replay_offset AS ledger_offset, commit_offset,
       greatest(replay_offset, commit_offset) AS merged_offset,
       CASE WHEN replay_offset IS NULL THEN 'inserted'
            WHEN commit_offset > replay_offset THEN 'advanced'
            ELSE 'kept' END AS outcome
FROM positions FULL JOIN last_commits USING (group_id, topic, partition_id)
