WITH numbered AS (
    SELECT *, committed_at = max(committed_at) OVER reader AS is_last,
           row_number() OVER (reader ORDER BY committed_at)
               - row_number() OVER (PARTITION BY group_id, topic, partition_id, committed_offset
                                    ORDER BY committed_at) AS spell
    FROM commits
    WINDOW reader AS (PARTITION BY group_id, topic, partition_id)
), spells AS (
    SELECT group_id, topic, partition_id, min(committed_at) AS stalled_from,
           max(committed_at) AS stalled_until, committed_offset, count(*) AS n_commits,
           bool_or(is_last) AS ongoing
    FROM numbered GROUP BY group_id, topic, partition_id, committed_offset, spell
)
SELECT * FROM spells s
WHERE epoch_us(stalled_until) - epoch_us(stalled_from) >= 600000000
    AND EXISTS (FROM topic_records r
                WHERE r.topic = s.topic AND r.partition_id = s.partition_id
                    AND record_offset >= committed_offset AND arrived_at <= stalled_from)
