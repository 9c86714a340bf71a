from __future__ import annotations

import base64
import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, unhex

from tallymark.llm import bpe, jobs
from tests.llm.corpus import generate_text, values


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / jobs.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **settings).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


def test_token_digests_match_tiktoken(spark, corpus, expected_ids):
    def compute_digests(doc_id, text):
        ids = expected_ids(text)
        joined_ids = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in (joined_ids, text)),
        )

    actual = Counter(map(tuple, jobs.token_digests(spark, corpus.path).collect()))
    assert actual == Counter(
        compute_digests(row["doc_id"], row["text"] or "") for row in corpus.rows
    )


def test_encode_matches_tiktoken_on_edge_cases(
    spark, tokenizer, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "TEXT_SLICE_BYTES", 8_000)
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_CHUNKS", 50)
    monkeypatch.setattr(bpe, "ROWS_PER_QUERY", 20_000)
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\x00\x1c\x85\xa0\u2003aaes'1.é漢😀",
        "'ll",
        "<|endoftext|>",
        "the",
        "\u0301",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(600)]
    texts += [char * n for char in "a =" for n in (2, 3, 7, 127, 128, 129, 3001)]
    texts += [generate_text(n, n).replace(" ", "") for n in (20, 25, 2000)]
    assert values(spark, texts, tokenizer.encode) == [
        expected_ids(text) for text in texts
    ]


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    encoded = values(spark, ["aaa", "abc", "aabc"], bpe.BytePairTokenizer(ranks).encode)
    assert encoded == [[257, 97], [97, 256], [257, 256]]


def test_decode_returns_bytes_or_null_for_invalid_ids(spark, tokenizer, expected_ids):
    emoji_ids = expected_ids("😀")
    id_lists = [emoji_ids, emoji_ids[:1], [], None, [99_999], [emoji_ids[0], None]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<long>"
    ).coalesce(1)
    decoded = [row[0] for row in ids_df.select(tokenizer.decode(col("ids"))).collect()]
    assert decoded == ["😀".encode(), "😀".encode()[:3], b"", None, None, None]


def test_encodes_malformed_bytes_as_replacement_character(spark, tokenizer):
    # Synthetic text with deliberately invalid UTF-8.
    malformed = unhex(lit("61ff62")).cast("string")
    result = spark.range(1).select(tokenizer.round_trip(malformed)).first()[0]
    assert result.decoded == "a\ufffdb".encode()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairTokenizer({b"a": 0})
