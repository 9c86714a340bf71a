"""Applies selection decisions computed on narrow tables to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct, xxhash64

from tallymark.llm.expressions import column_named, positions


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a row key from the id and a content hash, since ids may be null or duplicated."""
    return struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def replicate_documents(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the requested number of copies of each document, preserving all columns.

    ``decisions`` has ``key`` and ``copies``. Rows with the same key are interchangeable: a key's
    total copies are distributed evenly over one row per decision. Text is shuffled only once.
    """
    copy_counts = (
        decisions.groupBy("key")
        .agg(F.sum("copies").alias("copies"), count("*").alias("twins"))
        .where(col("copies") > 0)
    )
    # Stored keys have nullable fields. Cast first: a cast in the join would make the window reshuffle.
    key = key.cast(copy_counts.schema["key"].dataType)
    keyed = docs.select(
        key.alias("key"), struct(*map(column_named, docs.columns)).alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    selected = (
        keyed.join(copy_counts.hint("merge"), "key")
        .withColumn("turn", row_number)
        .where("turn <= twins")
    )
    copies_per_row = expr("int((copies + twins - turn) DIV twins)")
    return selected.select("row", explode(positions(copies_per_row))).select("row.*")
