"""Helpers for temporary columns that avoid name collisions, and for running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from salesmill.functions.quoting import make_unique_name
from salesmill.operators.joins import equi_join

DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, dropping null ids. The hash disambiguates duplicate ids."""
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    return docs_with_id.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results`` to ``docs`` as a struct column, and return the DataFrame and that column's name.

    ``results`` must have at most one row per document, keyed as in :func:`select_keyed_texts`. The struct is null for
    unmatched documents.
    """
    result_col = make_unique_name(docs.columns, "findings")
    struct_df = results.select(struct("*").alias(result_col))
    join_condition = (col("doc_id") == col(f"{result_col}.doc_id")) & (
        xxhash64("text") == col(f"{result_col}.text_hash")
    )
    return docs.join(struct_df, join_condition, "left"), result_col


def exclusive_running_sum(
    value_col: Column | str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> Column:
    """Sum ``value_col`` over the preceding rows of the window partition, excluding the current row.

    Partitions must be bounded in size. Tied rows are accumulated one at a time.
    """
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))


def assign_group_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Assign zero-based row numbers within each group of a materialised ``df``, in deterministic pseudo-random order.

    To scale to groups of any size, rows are bucketed by a hash of ``order_by``. Each bucket is numbered independently
    and offset by the total size of the preceding buckets.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = df.withColumn("_bucket", pmod(xxhash64(*order_by), lit(n_buckets)))
    sizes = bucketed_df.groupBy(group_col, "_bucket").count()
    offsets = sizes.select(
        group_col,
        "_bucket",
        exclusive_running_sum("count", [group_col], ["_bucket"]).alias("_shift"),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(group_col, "_bucket").orderBy(*order_by))
        - 1
    )
    joined_df = equi_join(
        bucketed_df, offsets, [group_col, "_bucket"], match_nulls=False
    )
    return joined_df.withColumn(output_col, col("_shift") + index_in_bucket).drop(
        "_bucket", "_shift"
    )
