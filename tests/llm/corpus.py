"""Small document tables for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The operators' intermediate and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "count",
    "bucket",
    "shard",
    "slot",
    "score",
    "fingerprint",
    "line",
    "copies",
    "ids",
    "spans",
    "failed_rule",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "one",
    "1234 !!!",
    "ÉCOLE İstanbul ß 漢字 😀\u00a0joined\x0bvertical\x1cfile\x85next",
    "again and again and " * 5_000,
    "x" * 100_000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words. Texts from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from tuples of id, text and optionally language and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    with_lengths = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return spark.createDataFrame(with_lengths, SCHEMA).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a duplicate row, duplicate/null/extreme ids and a null row."""
    rows = [(n, text, "en", f"s{n % 2}") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[4],
        (4, generate_text(1, 70), None, None),
        (None, generate_text(2, 70), "en", ""),
        (2**63 - 1, generate_text(3, 70), "de", "s0"),
        (-(2**63), generate_text(3, 70), "de", "s1"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def values(spark: SparkSession, texts: Sequence[str | None], column_fn) -> list:
    """Apply a column function to each text and return the results in input order."""
    rows = (
        table(spark, enumerate(texts))
        .select("doc_id", column_fn(col("text")))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
