"""Byte-level BPE encoding and decoding using DuckDB queries inside each Spark task.

Each task splits its texts into words and explodes every distinct word into one row per byte, with
its token and position. A recursive query joins these rows to the merge table and merges each word's
leftmost lowest-rank pair until no mergeable pairs remain. Decoding uses an ordered aggregation to
convert ids back to bytes. DuckDB runs in-process and in memory, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tallymark.llm.batches import map_in_batches, sanitize_utf8

# The standard pre-tokenisation pattern used with byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TEXT_SLICE_BYTES = 2 << 20
MAX_REMEMBERED_CHUNKS = 400_000
MAX_QUERIED_WORD_BYTES = 128
ROWS_PER_QUERY = 4_000_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each row also stores the next token, which avoids a window function. `cut` is the position of the
# pair's left token: that row is dropped, and the right token's row gets the merged token.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, place, token, following, settled) AS (
    SELECT word, place, token, following, false FROM byte_rows
    UNION ALL
    SELECT word,
           CASE WHEN place > cut THEN place - 1 ELSE place END,
           CASE WHEN place = cut + 1 THEN merged ELSE token END,
           CASE WHEN place = cut - 1 THEN merged ELSE following END,
           cut IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 2147483647)::INTEGER AS cut
        FROM (
            SELECT word, min((merged::BIGINT << 32) | place) AS best
            FROM state JOIN merges USING (token, following)
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM cut
)
SELECT word, token FROM state WHERE settled ORDER BY word, place
"""

DECODE_TOKENS_SQL = """
SELECT owner, count(*) AS known, unhex(string_agg(digits, '' ORDER BY place)) AS content
FROM id_rows JOIN tokens USING (token)
GROUP BY owner
"""


class BytePairTokenizer:
    """BPE tokenizer with a fixed vocabulary in which a token's rank is also its id.

    Special tokens are not supported and are encoded as ordinary text. Null text is encoded as an
    empty string, and malformed UTF-8 as U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._make_codec = partial(_Codec, dict(ranks), _build_merge_table(ranks))

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        """Load a rank file on the driver. Each line contains a Base64 token and its rank."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: Column) -> Column:
        """Encode the full text as an array of token ids."""
        make_codec = self._make_codec
        return_type = "array<int>"
        return map_in_batches(
            sanitize_utf8(text),
            lambda: make_codec().encode,
            return_type,
            TEXT_SLICE_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, or null if the array is null or has a null or unknown id."""
        make_codec = self._make_codec
        return map_in_batches(
            ids.cast("array<int>"), lambda: make_codec().decode, "binary"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        make_codec = self._make_codec
        return_type = "struct<ids: array<int>, decoded: binary>"
        return map_in_batches(
            sanitize_utf8(text),
            lambda: make_codec().round_trip,
            return_type,
            TEXT_SLICE_BYTES,
        )


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    splits = (
        (token[:n], token[n:], token) for token in ranks for n in range(1, len(token))
    )
    rows = [
        (ranks[a], ranks[b], ranks[ab])
        for a, b, ab in splits
        if a in ranks and b in ranks
    ]
    columns = np.array(rows, np.int32).reshape(-1, 3).T
    return pa.table(dict(zip(("token", "following", "merged"), columns)))


class _Codec:
    """Per-task codec holding a DuckDB connection and a cache of encoded text chunks."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table) -> None:
        self.ranks = ranks
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.chunks = pa.array([], pa.string())
        self.chunk_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        hex_tokens = [token.hex() for token in ranks]
        vocab_table = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "digits": hex_tokens}
        )
        self.database.from_arrow(vocab_table).create("tokens")
        self.database.from_arrow(merges).create("merges")

    def encode(self, texts: pa.Array) -> pa.Array:
        return _encode_distinct(_split_into_chunks(texts), self._remembered)

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = ids.flatten()
        parent_indices = pc.list_parent_indices(ids).cast(pa.int32())
        positions = np.arange(len(tokens), dtype=np.int32)
        id_rows = {"owner": parent_indices, "place": positions, "token": tokens}
        decoded = self._query(DECODE_TOKENS_SQL, id_rows=id_rows)
        decoded = decoded.take(
            pc.index_in(np.arange(len(ids), dtype=np.int32), decoded["owner"])
        )
        all_ids_known = pc.equal(
            decoded["known"].fill_null(0), pc.list_value_length(ids)
        )
        return pc.if_else(
            all_ids_known, decoded["content"].fill_null(b""), None
        ).combine_chunks()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _query(self, statement: str, **tables: dict) -> pa.Table:
        for name, columns in tables.items():
            self.database.register(name, pa.table(columns))
        return self.database.sql(statement).to_arrow_table()

    def _remembered(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks via a cache of the first ones seen, which tend to be the most common."""
        uncached = chunks.filter(pc.invert(pc.is_in(chunks, self.chunks)))
        words = pa.array(map(self.split, uncached.to_pylist()), pa.list_(pa.string()))
        all_chunks = pa.concat_arrays([self.chunks, uncached])
        ids = pa.concat_arrays(
            [self.chunk_ids, _encode_distinct(words, self._encode_words)]
        )
        self.chunks, self.chunk_ids = (
            all_chunks[:MAX_REMEMBERED_CHUNKS],
            ids[:MAX_REMEMBERED_CHUNKS],
        )
        return ids.take(pc.index_in(chunks, all_chunks))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words by vocabulary lookup if possible, a heap if very long, or SQL otherwise."""
        word_bytes = words.cast(pa.binary()).to_pylist()
        is_direct = (
            w in self.ranks or len(w) > MAX_QUERIED_WORD_BYTES for w in word_bytes
        )
        direct_mask = np.fromiter(is_direct, bool, len(word_bytes))
        order = np.argsort(~direct_mask, kind="stable")
        direct_indices, sql_indices = np.split(order, [direct_mask.sum()])
        parts = [
            pa.array(
                [_merge_with_heap(word_bytes[i], self.ranks) for i in direct_indices],
                _TOKEN_IDS_TYPE,
            )
        ]
        # Batch the words because every recursion step stays in memory: up to n^2 / 2 rows per word.
        batch_ids = (
            np.cumsum([len(word_bytes[i]) ** 2 // 2 for i in sql_indices])
            // ROWS_PER_QUERY
        )
        for batch_indices in np.split(
            sql_indices, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            parts.append(self._contract([word_bytes[i] for i in batch_indices]))
        return pa.concat_arrays(parts).take(np.argsort(order))

    def _contract(self, words: list[bytes]) -> pa.Array:
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        ends = np.cumsum(lengths, dtype=np.int32)
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[ends - 1] = -1
        byte_rows = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "place": np.arange(len(tokens), dtype=np.int32)
            - np.repeat(ends - lengths, lengths),
            "token": tokens,
            "following": next_tokens,
        }
        merged = self._query(MERGE_PAIRS_SQL, byte_rows=byte_rows)
        offsets = np.searchsorted(merged["word"].to_numpy(), np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, merged["token"].combine_chunks())


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that is adjacent to a printable ASCII character.

    Matches of the split pattern never cross these boundaries or depend on text beyond them, so the
    pattern only needs to run on the distinct chunks.
    """
    text_bytes = texts.cast(pa.binary()).to_pylist()
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    is_printable = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_printable[:-2] | is_printable[2:])
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_offsets, text_offsets), chunks
    )


def _encode_distinct(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the token ids for each row."""
    dict_array = parts.values.dictionary_encode()
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as the SQL query in O(n log n) instead of O(n^2), for long words."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = dict(zip(range(len(word)), range(1, len(word) + 1)))
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
