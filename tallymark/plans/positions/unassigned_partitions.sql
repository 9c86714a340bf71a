SELECT group_id, topic, partition_id, count(*) AS n_records, min(arrived_at) AS first_arrival,
       NOT EXISTS (FROM positions p WHERE p.group_id = s.group_id AND p.topic = s.topic)
           AS whole_topic
FROM subscriptions s
JOIN topic_records USING (topic)
ANTI JOIN positions USING (group_id, topic, partition_id)
WHERE group_id IN (SELECT group_id FROM positions)
GROUP BY group_id, topic, partition_id
