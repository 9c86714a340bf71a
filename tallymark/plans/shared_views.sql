-- Views that the SQL statements of all jobs may use.
WITH
-- Bytes as text. A malformed payload is cut into characters, cut-off characters and stray bytes
-- by the table of well-formed sequences in the Unicode standard; each bad piece becomes U+FFFD.
texts AS (
    SELECT bytes, coalesce(try(decode(bytes)), array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(
            hex(bytes),
            '(?:C[2-9A-F]|D.)(?:[89AB].)?'
            || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
            || '|..')
    ], '')) AS text
    FROM (SELECT record_key AS bytes FROM topic_records
          UNION SELECT record_value FROM topic_records)
    WHERE bytes IS NOT NULL
),
records AS (
    SELECT r.*, k.text AS key_text, v.text AS value_text,
           epoch_us(arrived_at) AS arrived_us,
           floor(epoch(arrived_at))::BIGINT AS arrived_s,
           to_timestamp(floor(epoch(arrived_at) / 60) * 60) AS minute_start,
           coalesce(octet_length(record_value), 0) AS value_size,
           coalesce(octet_length(record_key), 0) + value_size AS payload_size,
           'offset = ' || record_offset || ', key = ' || coalesce(k.text, 'null')
               || ', value = ' || coalesce(v.text, 'null') AS line
    FROM topic_records r
    LEFT JOIN texts k ON k.bytes = r.record_key
    LEFT JOIN texts v ON v.bytes = r.record_value
),
batched AS (
    SELECT *, floor(arrived_s / 5)::BIGINT AS batch_5, floor(arrived_s / 15)::BIGINT AS batch_15
    FROM records
),
bounds AS (
    SELECT topic, partition_id, min(record_offset) AS log_start, max(record_offset) + 1 AS log_end
    FROM topic_records GROUP BY ALL
),
-- Every partition in every 5-second batch.
batch_ranges AS (
    SELECT batch_id, topic, partition_id,
           coalesce(max(batch_end) OVER (turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    log_start) AS from_offset,
           coalesce(max(batch_end) OVER turn, log_start) AS end_offset,
           coalesce(n, 0) AS n_records
    FROM (
        SELECT *, unnest((SELECT generate_series(min(batch_5), max(batch_5)) FROM batched))
                      AS batch_id
        FROM bounds
    )
    LEFT JOIN (
        SELECT batch_5 AS batch_id, topic, partition_id, count(*) AS n,
               max(record_offset) + 1 AS batch_end
        FROM batched GROUP BY ALL
    ) USING (batch_id, topic, partition_id)
    WINDOW turn AS (PARTITION BY topic, partition_id ORDER BY batch_id)
),
ledger AS (
    SELECT group_id, topic, prtition AS partition_id, from_offset, end_offset FROM offset_ledger
),
positions AS (
    SELECT group_id, topic, partition_id,
           max(from_offset) AS replay_offset, max(end_offset) AS next_offset
    FROM ledger WHERE group_id IS NOT NULL GROUP BY ALL
),
ranges AS (
    SELECT DISTINCT * FROM ledger WHERE group_id IS NOT NULL AND from_offset < end_offset
),
-- Every record beside every group that has a range in its partition, and how many cover it.
covered_records AS (
    SELECT s.group_id, r.topic, r.partition_id, r.record_offset, r.value_text, s.low, s.high,
           count(g.from_offset) AS depth
    FROM (
        SELECT group_id, topic, partition_id, min(from_offset) AS low, max(end_offset) AS high
        FROM ranges GROUP BY ALL
    ) s
    JOIN records r USING (topic, partition_id)
    LEFT JOIN ranges g
        ON g.group_id = s.group_id AND g.topic = r.topic AND g.partition_id = r.partition_id
        AND r.record_offset >= g.from_offset AND r.record_offset < g.end_offset
    GROUP BY ALL
),
-- One commit per reader and instant.
commits AS (
    SELECT group_id, topic, partition_id, committed_at, max(committed_offset) AS committed_offset
    FROM group_commits GROUP BY ALL
),
last_commits AS (
    SELECT group_id, topic, partition_id, arg_max(committed_offset, committed_at) AS commit_offset
    FROM commits GROUP BY ALL
),
subscriptions AS (
    SELECT DISTINCT group_id, trim(name, ' ') AS topic
    FROM (SELECT group_id, unnest(string_split(topic_list, ',')) AS name FROM job_settings)
    WHERE trim(name, ' ') <> ''
),
messages AS (
    SELECT DISTINCT *, coalesce(regexp_full_match(topic, '[A-Za-z0-9._-]{1,249}'), false) AS legal
    FROM outbox_messages
)
