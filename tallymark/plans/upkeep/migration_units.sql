WITH RECURSIVE links AS (
    SELECT group_id, topic FROM positions UNION SELECT group_id, topic FROM group_commits
), reachable AS (
    SELECT topic, topic AS other FROM links
    UNION
    SELECT r.topic, b.topic
    FROM reachable r JOIN links a ON a.topic = r.other JOIN links b USING (group_id)
), units AS (
    SELECT topic, min(other) AS unit_topic FROM reachable GROUP BY ALL
), members AS (
    SELECT 'topic' AS kind, topic AS member, unit_topic FROM units
    UNION
    SELECT 'group', group_id, unit_topic FROM links JOIN units USING (topic)
)
SELECT *, count(*) FILTER (kind = 'topic') OVER (PARTITION BY unit_topic) AS n_topics,
       count(*) FILTER (kind = 'group') OVER (PARTITION BY unit_topic) AS n_groups
FROM members
