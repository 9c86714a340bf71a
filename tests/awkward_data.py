"""A small edge-case dataset that satisfies the tables' guarantees and no other assumptions.

Records arrive out of offset order, offsets have gaps of billions, timestamps fall on or next to
batch boundaries, and names need escaping. All data, including the corrupt bytes, is synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.tables import at, write_dataset

TOPICS = [
    "signals",
    "Signals",
    "page_views",
    "job_requests",
    "job_replies",
    "",
    'a/b="é"',
    "007",
]
PARTITIONS = [(topic, partition) for topic in TOPICS for partition in (0, 2, 10)]
GROUPS = [
    "counter-main",
    "Counter-Main",
    "counter-main ",
    "archive-all",
    "console-tail",
    "",
]
PAYLOADS = [
    *(None, b"", b"a", b"A", b"a ", b"a b", b"null", b"two\nlines", b"\x00"),
    *(
        text.encode()
        for text in ("\u00e9", "e\u0301", "\ufffd", "\uffff", "\U0001f600")
    ),
    *(b"\xff", b"\xfe", b"\xff\xfe", b"a\xe6\x97", b"\xed\xa0\x80"),
]
JSON_PAYLOADS = [
    *(
        b'{"mode":" a ","charge":-5,"build":9223372036854775807}',
        b" {}\n",
        b'{"mode":null}',
    ),
    *(
        b'{"charge":"x","charge":-0}',
        b'{"Mode":1,"other":{"a":1,"a":2}}',
        b'{"m\\u006fde":"\\n"}',
    ),
    *(
        b'{"mode":1}',
        b'{"charge":"1"}',
        b'{"charge":1.0}',
        b'{"charge":1e2}',
        b'{"build":true}',
    ),
    *(
        b'{"build":9223372036854775808}',
        b'{"mode":["a"]}',
        b'{"mode":"\xff"}',
        b'{"mode":"\t"}',
    ),
    *(
        b"{} {}",
        b"{}]",
        b"[{}]",
        b"{'mode':'a'}",
        b'{"charge":01}',
        b'{"x":NaN}',
        b'{"a":1,}',
    ),
]


def _random_second(rng: random.Random) -> float:
    """Return a time within two hours, in seconds, often on or a microsecond off a boundary."""
    if rng.random() < 0.4:
        return rng.uniform(0, 7200)
    boundary = rng.choice([600, 1200, 1800, 2400, 2700, 3000, 3600, 4200, 4800, 5400])
    return (
        boundary
        + rng.choice([-60, -5, 0, 0, 5, 30, 60, 300])
        + rng.choice([-1e-6, 0, 0, 1e-6])
    )


def _records(rng: random.Random) -> list[tuple]:
    rows = []
    for topic, partition in PARTITIONS:
        seconds = [_random_second(rng) for _ in range(rng.choice([1, 40, 80, 160]))]
        if rng.random() < 0.5:
            seconds.sort()
        offset = rng.choice([0, 5, 2040, 2**33 - 9])
        for second in seconds:
            delay = rng.choice([0, 0.0005, 60, 60.000001, -60, -61, 1e9])
            created_at = rng.choice(
                [None, at(0), at(0), at(second - delay), at(second - delay)]
            )
            ts_type = rng.choice([0, 0, 0, 1, -1])
            key, value = rng.choices(rng.choice([PAYLOADS[:2], PAYLOADS]), k=2)
            rows.append(
                (topic, partition, offset, key, value, created_at, ts_type, at(second))
            )
            offset += rng.choices([1, 2, 70, 5000, 2**36], [80, 10, 5, 4, 1])[0]
    return rows


def _generate_device_records(rng: random.Random) -> list[tuple]:
    """Generate telemetry and device state records with shared keys and many tied arrival times."""
    payloads_by_topic = {
        "telemetry": PAYLOADS,
        "device_state": JSON_PAYLOADS + PAYLOADS[:3] * 3,
    }
    return [
        (
            topic,
            n % 2,
            n,
            rng.choice(PAYLOADS[:4]),
            rng.choice(payloads),
            None,
            -1,
            at(_random_second(rng)),
        )
        for topic, payloads in payloads_by_topic.items()
        for n in range(200)
    ]


def _ledger(rng: random.Random, offsets_by_partition: dict) -> list[tuple]:
    rows = []
    for group in [*GROUPS, None]:
        for partition in rng.sample(list(offsets_by_partition), 9):
            offsets = offsets_by_partition[partition]
            start_idx = rng.randrange(len(offsets) // 3 + 1)
            for _ in range(rng.randint(1, 14)):
                end_idx = min(start_idx + rng.choice([0, 1, 2, 3, 8]), len(offsets) - 1)
                rows += [
                    (group, *partition, offsets[start_idx], offsets[end_idx])
                ] * rng.choice([1, 1, 2])
                start_idx = max(
                    0,
                    min(
                        end_idx + rng.choice([0, 0, 0, 0, -2, -1, 3]), len(offsets) - 1
                    ),
                )
            start = rng.choice(offsets)
            manual_ranges = [
                (start, None),
                (start, start - 3),
                (-1, start),
                (start, 2**62),
                (-1, -1),
            ]
            rows += [
                (group, *partition, *bounds)
                for bounds in manual_ranges
                if rng.random() < 0.08
            ]
    return [
        *rows,
        ("alone", "island", 0, 7, None),
        ("signals", "other island", 0, 1, 2),
    ]


def _generate_commits(rng: random.Random, offsets_by_partition: dict) -> list[tuple]:
    rows = []
    for group in GROUPS[3:]:
        for partition in rng.sample(list(offsets_by_partition), 10):
            offset = offsets_by_partition[partition][0]
            for second in sorted(
                _random_second(rng) * 1.5 - 900 for _ in range(rng.choice([1, 2, 25]))
            ):
                for _ in range(rng.choice([1, 1, 2])):
                    offset = rng.choice(
                        [offset, offset, rng.choice(offsets_by_partition[partition])]
                    )
                    rows.append((group, *partition, offset, at(second)))
    return rows


def _generate_seek_requests(
    rng: random.Random, offsets_by_partition: dict
) -> list[tuple]:
    rows = []
    for request_id in range(300):
        partition = rng.choice([*offsets_by_partition, (None, 0), ("signals", None)])
        offsets = offsets_by_partition.get(partition, [3])
        edge_offsets = [None, None, -1, offsets[0] - 1, offsets[-1], offsets[-1] + 1]
        start, until = (
            rng.choice(rng.choice([offsets, edge_offsets])) for _ in range(2)
        )
        rows.append(
            (
                request_id,
                *partition,
                start,
                until,
                rng.choice([None, at(0), at(_random_second(rng))]),
            )
        )
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    topics = ["signals"] * 6 + [
        "Signals",
        "brand.new",
        None,
        "",
        "signals\n",
        "x" * 249,
        "x" * 250,
    ]
    texts = [None, "", "a", "A", "null", "é\U0001f600", "two\nlines", "long " * 500]
    rows = []
    for message_id in rng.sample(
        [*range(-20, 300), *range(2**40, 2**40 + 9000, 90)], 300
    ):
        created_at = rng.choice(
            [None, at(_random_second(rng)), at(_random_second(rng))]
        )
        message = (
            message_id,
            rng.choice(topics),
            rng.choice(texts),
            rng.choice(texts),
            created_at,
        )
        rows += [message] * rng.choice([1, 1, 1, 3])
    return rows


def write_edge_case_dataset(path: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    records = _records(rng)
    offsets_by_partition = {("gone", 0): [0, 4, 9, 20]}
    for partition in PARTITIONS:
        offsets = [row[2] for row in records if row[:2] == partition]
        offsets_by_partition[partition] = sorted(
            {*offsets, *(offset + 1 for offset in offsets)}
        )
    tables = {
        "topic_records": records,
        "offset_ledger": _ledger(rng, offsets_by_partition),
        "group_commits": _generate_commits(rng, offsets_by_partition),
        "seek_requests": _generate_seek_requests(rng, offsets_by_partition),
        "outbox_messages": _generate_messages(rng),
        "job_settings": [
            ("counter-main", " signals ,page_views,,signals,\t007", 5, "latest", False),
            ("archive-all", "007,gone,job_replies", None, "earliest", None),
            ("console-tail", "Signals", 7, None, True),
            ("", 'a/b="é"', 3600, None, False),
            ("new/early", "signals,missing", 15, "earliest", None),
            ("new-late", "Signals", -1, "EARLIEST", False),
            ("no-topics", None, 5, None, False),
            ("blank", " , ", 0, None, None),
        ],
        "topic_settings": [
            ("signals", "delete", 3_600_000, 4),
            ("Signals", "delete", 0, None),
            ("page_views", "compact", 1, 0),
            ("job_requests", "delete", 2**63 - 1, None),
            ("job_replies", "delete", -1, None),
            ("", "compact", None, 10),
            ("007", "Compact", 5, 10),
        ],
    }
    tables["topic_records"] += _generate_device_records(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_dataset(path, **tables)
