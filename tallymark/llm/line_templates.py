"""Line deduplication with a fixed-depth template tree, as in log parsing (He et al., 2017).

Each line is routed to a leaf by its token count and leading tokens; tokens containing digits are
masked as variables up front. Within a leaf, fields shared by many lines are constants and the rest
also become variables. Templates with variables in different positions are merged if their lines
match on enough fields. Lines whose template recurs across documents are dropped.

A log parser builds its templates incrementally. Here each leaf counts value frequencies per field
instead, which is a plain aggregation: the result is independent of line order, and no leaf has to
fit in a single task. Texts are shuffled twice: once to fetch the lines whose fields are needed, and
once to be rewritten. All other steps shuffle only hashes and counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    min_by,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh32_intdigest, xxh64_intdigest

from tallymark.llm.batches import map_in_batches
from tallymark.llm.components import find_connected_components
from tallymark.llm.expressions import column_named, let, null_to_empty, positions
from tallymark.llm.leaf_cells import with_frequent_cells
from tallymark.llm.selection import row_key
from tallymark.llm.skew import skew_aware_lookup
from tallymark.storage import materialize

WILDCARD_TOKEN = b"<*>"

_DIGIT = re.compile(rb"[0-9]")
_PARSED_LINES_TYPE = "array<struct<line: int, leaf: long, variant: long, n_words: int>>"
_PARSED_LINES_ARROW_TYPE = pa.list_(
    pa.struct(
        dict(line=pa.int32(), leaf=pa.int64(), variant=pa.int64(), n_words=pa.int32())
    )
)

# Maps bytes to characters one-to-one, so splitting a text preserves malformed bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class TemplateTree:
    """Finds and drops lines whose template occurs in two or more distinct texts.

    A template found in at least ``min_documents`` texts is boilerplate and is removed from all of
    them. A rarer one may be real content, so it is kept in the document with the smallest id (nulls
    last). It is kept in all documents if it has fewer than ``min_words`` non-numeric words, since
    such short lines match by chance.

    The first ``depth`` tokens determine the leaf. Every token is a field, regardless of line
    length. A template's constants must cover at least a ``similarity`` fraction of the line's
    fields, and at least ``min_constants`` of them (or all, for shorter lines).

    Identical texts count as one document, so exact duplicates do not cause each other's lines to be
    dropped. Lines repeated only within a document are kept, and blank lines are always kept.

    Near duplicates count separately, so a large cluster of them would lose its content entirely.
    With ``keep_originals``, a document keeps the lines whose template appears under no smaller id,
    provided they make up more than half of its text.
    """

    min_documents: int = 10
    depth: int = 2
    similarity: float = 0.7
    min_constants: int = 4
    min_words: int = 3
    keep_originals: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 2 or not 0 < self.similarity <= 1:
            raise ValueError("a template needs two documents and a similarity up to 1")

    def recurring_lines(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per line to drop: id, 0-based ``line``, ``template``, ``n_documents``."""
        lines_to_drop = self._recurring(docs, id_col, text_col).where("is_dropped")
        return lines_to_drop.select(
            col("key.id").alias(id_col), "line", "template", "n_documents"
        )

    def drop_lines(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        count_col: str | None = None,
    ) -> DataFrame:
        """Remove recurring lines from each document, writing their count to ``count_col`` if given.

        A null text stays null, and a text with all its lines removed becomes an empty string.
        """
        recurring = self._recurring(docs, id_col, text_col)
        drops_by_doc = recurring.groupBy("key").agg(
            collect_set(when(col("is_dropped"), col("line"))).alias("dropped"),
            collect_set(when(col("is_first"), col("line"))).alias("own"),
        )
        row_struct = struct(*map(column_named, docs.columns))
        keyed = docs.select(
            row_key(id_col, text_col).alias("key"), row_struct.alias("row")
        )
        joined = keyed.join(drops_by_doc.hint("merge"), "key", "left")
        text = col("row")[text_col]
        dropped = col("dropped")
        if self.keep_originals:
            joined = joined.withColumn(
                "dropped", _exempt_original_lines(text, dropped, col("own"))
            )
        cleaned = when(dropped.isNull(), text).otherwise(_remove_lines(text, dropped))
        row = col("row").withField(text_col, cleaned)
        if count_col:
            row = row.withField(
                count_col, coalesce(array_size(dropped), lit(0)).cast("long")
            )
        return joined.select(inline(array(row)))

    def _recurring(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        text = null_to_empty(col(text_col)).cast("binary")
        texts = docs.select(row_key(id_col, text_col).alias("key"), text.alias("text"))
        parsed = texts.select(
            "key", _parse_lines(col("text"), self.depth).alias("lines")
        )
        lines = materialize(parsed.select("key", inline_outer("lines"))).rows.dropna(
            subset="line"
        )

        # Most lines are alone in their leaf or share it only with identical lines, so their fields
        # do not need to be compared.
        candidates = materialize(
            skew_aware_lookup(lines, _find_shared_leaves(lines), ["leaf"], "n_lines")
        ).rows
        mixed = candidates.where("is_mixed")
        templates = self._templates(_build_line_variants(mixed, texts))
        generalised = skew_aware_lookup(mixed, templates, ["variant"], "n_lines")
        literal = candidates.where("NOT is_mixed").withColumn(
            "template", col("variant")
        )
        templated = materialize(
            generalised.unionByName(literal).drop("leaf", "variant", "is_mixed")
        ).rows
        recurring = _find_shared_values(
            templated,
            "template",
            F.min("key.id").alias("first_id"),
            F.min("key.content").alias("first_content"),
            F.max("n_words").alias("most_words"),
        )
        is_boilerplate = col("n_documents") >= self.min_documents
        droppable = recurring.where(
            is_boilerplate | (col("most_words") >= self.min_words)
        )
        is_first = when(
            col("first_id").isNull(), col("key.content") == col("first_content")
        ).otherwise(col("key.id").eqNullSafe(col("first_id")))
        matched = skew_aware_lookup(templated, droppable, ["template"], "n_lines")
        return matched.withColumns(
            {"is_first": is_first, "is_dropped": is_boilerplate | ~is_first}
        )

    def _templates(self, variants: DataFrame) -> DataFrame:
        """Assign a ``template`` to each distinct line that has enough frequent fields.

        Two templates are merged if a line from one matches a peer from the other on enough fields.
        """
        initial_templates = materialize(self._drafts(variants)).rows
        pairs = initial_templates.select(
            "template", "fields", explode("peers").alias("variant")
        )
        peer_lookup = initial_templates.select(
            "variant", struct("template", "fields").alias("peer")
        )
        peers = materialize(
            pairs.groupBy("variant").count().join(peer_lookup.hint("merge"), "variant")
        ).rows
        field_matches = zip_with("fields", "peer.fields", lambda a, b: a == b)
        similar_pairs = skew_aware_lookup(pairs, peers, ["variant"], "count").where(
            size(array_remove(field_matches, False)) >= self._needed(size("fields"))
        )
        roots = find_connected_components(
            similar_pairs.select("template", "peer.template")
        ).hint("merge")
        merged = initial_templates.join(roots, col("template") == col("node"), "left")
        template = coalesce("root", "template").alias("template")
        return materialize(merged.select("variant", "n_lines", template)).rows

    def _drafts(self, variants: DataFrame) -> DataFrame:
        """Compute each distinct line's initial ``template`` and the ``peers`` to compare it with.

        If a template requires k constants, the line's k-th most frequent field sets the reference
        support, and fields with more than half that support are its constants. A similar line must
        share a field ranked k-th or later, so the first line containing each such field is a peer.
        """
        n_fields = size("fields")
        n_required = self._needed(n_fields)
        reference_support = get("cells", n_required - 1)["support"]
        constants = F.filter("cells", lambda c: 2 * c["support"] > reference_support)
        peers = array_distinct(F.slice("cells.peer", n_required, n_fields))
        ranked = with_frequent_cells(variants)
        return ranked.where(reference_support.isNotNull()).select(
            "variant",
            "n_lines",
            "fields",
            xxhash64("leaf", constants).alias("template"),
            array_remove(peers, col("variant")).alias("peers"),
        )

    def _needed(self, n_fields: Column) -> Column:
        min_matches = ceil(n_fields * self.similarity)
        return greatest(min_matches, least(n_fields, lit(self.min_constants))).cast(
            "int"
        )


def _find_shared_leaves(lines: DataFrame) -> DataFrame:
    """Return leaves shared by multiple distinct texts; ``is_mixed`` flags those whose lines differ."""
    leaves = lines.groupBy("leaf").agg(
        count("*").alias("n_lines"),
        (F.min("variant") != F.max("variant")).alias("is_mixed"),
        (F.min("key.content") != F.max("key.content")).alias("is_shared"),
    )
    shared_leaves = materialize(leaves.where("is_shared").drop("is_shared")).rows
    return shared_leaves.withColumn("leaf_lines", col("n_lines"))


def _build_line_variants(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct line with its counts and ``fields``, read from one text containing it."""
    content = col("key.content")
    # Identical texts have the line at the same position, so ties can be broken arbitrarily.
    key = struct(min_by("key.id", content).alias("id"), F.min(content).alias("content"))
    source_aggs = key.alias("holder"), min_by("line", content).alias("line")
    variant_counts = _count_occurrences(
        lines, ["leaf", "leaf_lines", "variant"], *source_aggs
    )
    variant_list = collect_list(struct(*variant_counts.drop("holder").columns))
    variants_by_doc = variant_counts.groupBy(col("holder").alias("key")).agg(
        variant_list.alias("wanted")
    )

    def fetch_lines(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda variant: variant.withField("line", all_lines[variant["line"]]),
        )

    # The aggregated key's fields are nullable. Cast up front, because an implicit cast in the join
    # would shuffle the texts again.
    keyed = texts.withColumn(
        "key", col("key").cast(variants_by_doc.schema["key"].dataType)
    )
    source_docs = keyed.dropDuplicates(["key"]).join(
        variants_by_doc.hint("merge"), "key"
    )
    variants = source_docs.select(
        inline(let(split(decode("text", _SINGLE_BYTE_CHARSET), "\n"), fetch_lines))
    )
    fields = _hash_line_tokens(encode("line", _SINGLE_BYTE_CHARSET))
    return materialize(variants.withColumn("fields", fields).drop("line")).rows


def _find_shared_values(lines: DataFrame, column: str, *aggs: Column) -> DataFrame:
    return materialize(
        _count_occurrences(lines, [column], *aggs).where(col("n_documents") > 1)
    ).rows


def _count_occurrences(
    lines: DataFrame, group_cols: list[str], *aggs: Column
) -> DataFrame:
    """Count the distinct texts and the total lines in each group."""
    n_documents = count_distinct("key.content").alias("n_documents")
    return lines.groupBy(group_cols).agg(
        n_documents, count("*").alias("n_lines"), *aggs
    )


def _parse_lines(text: Column, depth: int) -> Column:
    """Return the line number, leaf hash, variant hash and word count of each non-blank line."""

    def parse_line(line_number: int, tokens: list[bytes]) -> tuple:
        n_words = len(tokens) - tokens.count(WILDCARD_TOKEN)
        return (
            line_number,
            _hash_tokens(tokens[:depth], len(tokens)),
            _hash_tokens(tokens),
            n_words,
        )

    def parse_text(content: bytes) -> list[tuple]:
        lines = enumerate(map(_tokenize_line, content.split(b"\n")))
        return [
            parse_line(line_number, tokens) for line_number, tokens in lines if tokens
        ]

    return _map_rows(text, parse_text, _PARSED_LINES_TYPE, _PARSED_LINES_ARROW_TYPE)


def _hash_line_tokens(line: Column) -> Column:
    """Return an array with the hash of each token in a line."""

    def hash_each_token(content: bytes) -> list[int]:
        return [xxh32_intdigest(token) - 2**31 for token in _tokenize_line(content)]

    return _map_rows(line, hash_each_token, "array<int>", pa.list_(pa.int32()))


def _map_rows(
    content: Column,
    row_func: Callable[[bytes], list],
    result_type: str,
    arrow_type: pa.DataType,
) -> Column:
    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(row_func, batch.to_pylist())), arrow_type)

    return map_in_batches(content, lambda: process_batch, result_type)


def _hash_tokens(tokens: list[bytes], seed: int = 0) -> int:
    return xxh64_intdigest(b" ".join(tokens), seed) - 2**63


def _tokenize_line(line: bytes) -> list[bytes]:
    """Split a line into tokens, replacing those that contain a digit with a wildcard."""
    tokens = line.split()
    # translate() and isalpha() are both much faster than a regex search that finds no match.
    if len(line.translate(None, b"0123456789")) == len(line):
        return tokens
    masked = [
        word if word.isalpha() or not _DIGIT.search(word) else WILDCARD_TOKEN
        for word in tokens
    ]
    # A mostly numeric line is data; if masked, it would match any other with the same token count.
    return masked if 2 * masked.count(WILDCARD_TOKEN) <= len(tokens) else tokens


def _exempt_original_lines(
    text: Column, dropped: Column, original_lines: Column
) -> Column:
    """Exclude ``original_lines`` from the lines to drop if they make up most of the text."""
    remaining_text = _remove_lines(text, original_lines)
    is_original = (array_size(original_lines) > 0) & (
        length(remaining_text) < length(text) / 2
    )
    return when(is_original, array_except(dropped, original_lines)).otherwise(dropped)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = array_except(positions(size(lines)), line_numbers)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining)
