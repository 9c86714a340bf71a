"""Predefined corpus jobs. Each applies one operator to a full table and returns per-row results.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and ``pages.parquet`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from tallymark.llm import language, mixing, pii, quality, sharding, simhash, url_filter
from tallymark.llm.bpe import BytePairTokenizer
from tallymark.llm.expressions import null_to_empty, with_struct_fields
from tallymark.llm.line_templates import TemplateTree
from tallymark.llm.segmentation import build_unigram_model
from tallymark.llm.url_filter import ALLOW, BLOCK, UrlRule

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
RECORD_HEADER_BYTES = 8
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairTokenizer.from_file(os.path.join(tokenizer_dir, RANK_FILE))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the ids and bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenized = with_struct_fields(
        docs, load_tokenizer(tokenizer_dir).round_trip(col("text"))
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the two thirds of documents not ``held_out``, then predict the language of all."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = language.fit(docs.where(~col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents, preserving original documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return TemplateTree(keep_originals=True).drop_lines(
        docs, count_col="n_dropped_lines"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 and report the word count taken per document."""
    docs = read_table(spark, data_dir, "documents")
    usage = mixing.plan_mixture(
        docs, mixing.cyclic_weights(SOURCE_WEIGHT_CYCLE)
    ).usage()
    return usage.select(
        col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, and report its shard for ``num_shards + 1`` shards."""
    content = null_to_empty(col("text")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(
        records, num_shards, tie_cols=["size", "text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), num_shards + 1)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules.

    The report includes length and repetition metrics for all documents, so those two rules are
    evaluated directly from the metrics, as ``base_failed``. The other rules run as a cascade.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = quality.apply_quality_rules(docs, quality.STYLE_RULES)
    with_metrics = with_struct_fields(evaluated, quality.measures(col("text")))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = quality.is_too_short(n_words) | quality.is_repetitive(
        n_repeated, n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & col("failed_rule").isNull(),
    }
    return with_metrics.withColumns(flags).drop("text", "failed_rule")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each text.

    Returns counts by kind and a digest of the pattern-matched spans, plus a list of all spans,
    including those detected by the model.
    """
    docs = read_table(spark, data_dir, "documents")
    model = pii.fit(pii.bootstrap_examples(docs))
    with_spans = with_struct_fields(
        docs, struct(model.find(col("text")).alias("spans"))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return with_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by URL, using a vocabulary built from the pages' visible text."""
    pages = read_table(spark, data_dir, "pages")
    text = url_filter.extract_visible_text(col("html"))
    return url_filter.classify_urls(
        pages, rules, build_unigram_model(pages, text, url_filter.BLOCKLIST_WORDS)
    )
