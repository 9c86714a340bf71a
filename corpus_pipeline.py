"""Pipeline that converts a table of documents into token ids for training.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the ``documents`` schema. Usage::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tallymark.llm import language, mixing, simhash
from tallymark.llm.expressions import WORD_PATTERN, with_struct_fields
from tallymark.llm.jobs import SOURCE_WEIGHT_CYCLE, load_tokenizer, read_table
from tallymark.llm.line_templates import TemplateTree
from tallymark.session import build_session
from tallymark.storage import Folder, create_scratch_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    If no document has a ``lang`` label, every document that contains a letter is kept.
    """
    return language.fit(docs).accept(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, recompute ``n_chars``, and drop documents with no words left.

    The first document in a group of near duplicates keeps its content, so that the group is not
    removed entirely.
    """
    cleaned_df = (
        TemplateTree(keep_originals=True)
        .drop_lines(docs)
        .where(col("text").rlike(WORD_PATTERN))
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target weight of each source."""
    return mixing.plan_mixture(
        docs, mixing.cyclic_weights(SOURCE_WEIGHT_CYCLE)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether the ids decode to its text."""
    encoded_df = with_struct_fields(docs, load_tokenizer().round_trip(col("text")))
    original_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each output and discarding its scratch tables."""
    docs = read_table(spark, sf_dir, "documents")
    results_folder = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = (results_folder / name).save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids for training."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session()
    Folder(spark, args.output).write(run(spark, args.data_dir))


if __name__ == "__main__":
    main()
