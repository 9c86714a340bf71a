"""Input table schemas and shared key columns.

Every end offset in the library is exclusive.
"""

PARTITION = ["topic", "partition_id"]
RECORD_ID_COLUMNS = [*PARTITION, "record_offset"]
GROUP_PARTITION_COLUMNS = ["group_id", *PARTITION]
LEDGER_COLUMNS = [*GROUP_PARTITION_COLUMNS, "from_offset", "end_offset"]
RECORD_COLUMNS = [
    *RECORD_ID_COLUMNS,
    "record_key",
    "record_value",
    "record_ts",
    "ts_type",
    "arrived_at",
]

# ts_type values: no timestamp (-1), producer CreateTime (0) or broker LogAppendTime (1).
NO_TIMESTAMP_TYPE = -1
CREATE_TIME_TYPE = 0

RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, record_key binary, "
    "record_value binary, record_ts timestamp, ts_type int, arrived_at timestamp"
)
START_SCHEMA = "topic string, partition_id bigint, start_offset bigint"
COMMIT_SCHEMA = (
    "group_id string, topic string, partition_id bigint, committed_offset bigint, "
    "committed_at timestamp"
)
SEEK_REQUEST_SCHEMA = (
    "request_id bigint, topic string, partition_id bigint, start_offset bigint, "
    "until_offset bigint, start_time timestamp"
)
MESSAGE_SCHEMA = (
    "message_id bigint, topic string, message_key string, message_value string, "
    "created_at timestamp"
)
JOB_SETTINGS_SCHEMA = (
    "group_id string, topic_list string, batch_seconds int, offset_reset string, "
    "auto_commit boolean"
)
TOPIC_SETTINGS_SCHEMA = (
    "topic string, cleanup_policy string, retention_ms bigint, max_message_bytes int"
)
