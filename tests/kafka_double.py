"""A fake Kafka data source backed by JSON files, with the Spark connector's options and columns.

It verifies how the library calls the connector, not how a real broker behaves.
"""

from __future__ import annotations

import json
import sys
import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource

SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)
RECORD_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


class _Reader:
    """Reads ``topics.json``, which maps topics to partitions to their lists of values."""

    def __init__(self, options) -> None:
        topic_data = json.loads(
            Path(options["kafka.bootstrap.servers"], "topics.json").read_text()
        )
        if "assign" in options:
            assignment = json.loads(options["assign"])
        else:
            assignment = {
                topic: topic_data[topic] for topic in options["subscribe"].split(",")
            }
        self.values = {
            t: {str(p): topic_data[t][str(p)] for p in ps}
            for t, ps in assignment.items()
        }
        self.start = options.get("startingOffsets", "earliest")
        self.may_advance = options.get("maxOffsetsPerTrigger") != "0"

    def _offsets(self, offset_fn) -> dict:
        return {
            t: {p: offset_fn(v) for p, v in ps.items()} for t, ps in self.values.items()
        }

    def latestOffset(self) -> dict:
        return self._offsets(len) if self.may_advance else self.initialOffset()

    def initialOffset(self) -> dict:
        named_offsets = {
            "earliest": self._offsets(lambda _: 0),
            "latest": self._offsets(len),
        }
        return named_offsets.get(self.start) or json.loads(self.start)

    def partitions(self, start=None, end=None):
        offset_range = start or self.initialOffset(), end or self.latestOffset()
        return [datasource.InputPartition(offset_range)]

    def read(self, partition):
        start, end = partition.value
        for topic, partitions in self.values.items():
            for partition_id, values in partitions.items():
                for offset in range(
                    start[topic][partition_id], end[topic][partition_id]
                ):
                    yield None, values[offset].encode(), topic, int(
                        partition_id
                    ), offset, RECORD_TIMESTAMP, 0


class _BatchReader(_Reader, datasource.DataSourceReader):
    pass


class _StreamReader(_Reader, datasource.DataSourceStreamReader):
    pass


class _Writer(datasource.DataSourceWriter):
    def __init__(self, options) -> None:
        self.folder = options["kafka.bootstrap.servers"]

    def write(self, iterator):
        rows = [row.asDict(recursive=True) for row in iterator]
        serialized = json.dumps(rows, default=lambda payload: payload.decode())
        Path(self.folder, f"sent-{uuid.uuid4().hex}.json").write_text(serialized)
        return datasource.WriterCommitMessage()


class KafkaDouble(datasource.DataSource):
    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
