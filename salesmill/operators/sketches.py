"""Heavy hitters and approximate distinct counts using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from salesmill.sources.scratch import create_literal_table

# 2^14 registers give a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

BLOOM_WORDS = 1 << 22


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values of each string column that occur in at least ``min_share`` of all rows.

    The first pass builds a Misra-Gries summary with ``2 / min_share`` counters per column, which has no false
    negatives. The second pass counts only those candidates, avoiding a shuffle of the rare values. Returns
    ``column_name``, ``key_value``, ``n_rows`` and ``n_total``.
    """
    summaries = df.freqItems(list(columns), min_share / 2).first()
    candidates = create_literal_table(
        df.sparkSession,
        (
            (column, value)
            for column, values in zip(columns, summaries)
            for value in values or ()
        ),
        {"column_name": "string", "key_value": "string"},
    )
    values = df.unpivot([], list(columns), "column_name", "key_value")
    counts = (
        values.join(broadcast(candidates), candidates.columns, "left_semi")
        .groupBy(candidates.columns)
        .count()
    )
    return (
        counts.withColumnRenamed("count", "n_rows")
        .withColumn("n_total", df.selectExpr("count(*)").scalar())
        .filter(f"n_rows >= n_total * {min_share!r}BD")
    )


def distinct_sketch(column: str) -> Column:
    """Return an aggregate expression for a HyperLogLog sketch of ``column`` that can be merged across groups."""
    return hll_sketch_agg(column, DISTINCT_SKETCH_BITS)


def merged_distinct_count(sketch_column: str) -> Column:
    """Return an aggregate expression that merges a group's sketches and estimates the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` (including null) is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Each key in ``keys_df`` sets three bits in one word of a Bloom filter, and :data:`BLOOM_WORDS` bounds the
    broadcast size. The false positive rate is about 3% with 30 million keys and one third with 100 million. With
    ``how="left_anti"``, the result is exactly the rows that the filter rejects.
    """
    word_idx = pmod(xxhash64(key), lit(BLOOM_WORDS))
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {shift}) & 63)" for shift in (40, 46, 52)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    all_bits_set = bitmask.bitwiseAND(col("_bits")) == bitmask
    return df.join(
        broadcast(bloom_filter), (word_idx == col("_word")) & all_bits_set, how
    )
