"""Row numbering and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from salesmill.operators.sizes import fits_broadcast
from salesmill.sources.scratch import materialize, materialize_summary

Order = Sequence[Column | str]


def with_position(
    small_df: DataFrame, order: Order, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number using a single-partition window.

    Only use this on tables of bounded size, such as one row per date. Otherwise use :func:`rank_rows`.
    """
    return small_df.withColumn(
        name, row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def number_blocks(
    df: DataFrame, block_column: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per ``within`` group, ordered by ``block_column`` and then by the existing row order.

    Each block's rows must be contiguous within one partition, as in a file split or a sorted range. Only one summary
    row per block is sorted. The row order is materialized first, so task retries cannot change it.
    """
    keys = [*within, block_column]
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    blocks = indexed_df.groupBy(*keys).agg(
        F.min("_row").alias("_first_row"), count("*").alias("_size")
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*within).orderBy(block_column)
    ) - col("_size")
    offsets = materialize_summary(
        blocks.select(*keys, (n_preceding + 1 - col("_first_row")).alias("_shift"))
    )
    return (
        indexed_df.join(offsets, keys)
        .withColumn(name, col("_row") + col("_shift"))
        .drop(block_column, "_row", "_shift")
    )


def rank_rows(df: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add a 1-based row number to a table of any size. ``order`` must not produce large groups of ties.

    Tables within the broadcast threshold are sorted in a single task; all others are range-partitioned.
    """
    if fits_broadcast(df):
        return with_position(df, order, name)
    return number_blocks(
        df.orderBy(*order).withColumn("_range", spark_partition_id()), "_range", name
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with their ``position``. Each task emits only its local top ``k``."""
    return with_position(df.orderBy(*order).limit(k), order)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``position``. Each task emits at most ``k`` rows per group."""
    ranked_df = df.withColumn(
        "position", row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    )
    return ranked_df.filter(col("position") <= k).withColumn(
        "position", col("position").cast("bigint")
    )


def value_counts(df: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """Count rows per value of ``column``, with ``position`` 1 for the most frequent. Ties are broken by value."""
    counts = materialize_summary(df.groupBy(column).agg(count("*").alias(name)))
    return rank_rows(counts, [desc(name), asc_nulls_last(column)])
