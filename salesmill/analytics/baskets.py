"""Market basket analysis of product categories.

A customer's *basket* is the sorted set of categories they have bought. Its size is bounded by the number of
categories regardless of purchase volume, and customers with identical baskets are aggregated together.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, xxhash64

from salesmill.operators.joins import join_lookups
from salesmill.sources.scratch import create_literal_table, materialize

# Large baskets are split into slices of this many categories to distribute pair generation across tasks.
CATEGORIES_PER_SLICE = 256

CATEGORY_SETS_SCHEMA = {
    "categories": "array<string>",
    "set_size": "bigint",
    "n_buyers": "bigint",
    "support": "double",
}


def build_customer_baskets(df: DataFrame) -> DataFrame:
    """Return one row per ``customer_id`` with its basket as ``categories``."""
    return df.groupBy("customer_id").agg(
        expr("sort_array(collect_set(category)) AS categories")
    )


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize each distinct basket with its ``n_buyers`` and a unique ``basket`` ID."""
    basket_counts = baskets.groupBy("categories").agg(count("*").alias("n_buyers"))
    return materialize(
        basket_counts.withColumn("basket", monotonically_increasing_id())
    )


def count_buyers_by_category(distinct_baskets: DataFrame) -> DataFrame:
    """Materialize ``n_buyers`` per ``category`` from the output of :func:`deduplicate_baskets`."""
    exploded = distinct_baskets.selectExpr(
        "explode(categories) AS category", "n_buyers"
    )
    return materialize(
        exploded.groupBy("category").agg(F.sum("n_buyers").alias("n_buyers"))
    )


def count_co_purchases(distinct_baskets: DataFrame) -> DataFrame:
    """Count the buyers shared by each ``category`` and ``other_category`` pair as ``n_both``.

    Only co-occurring pairs are generated, and each task partially aggregates them before the shuffle.
    """
    slice_starts_sql = (
        f"explode(sequence(1, size(categories), {CATEGORIES_PER_SLICE})) AS start"
    )
    n_partitions = int(
        distinct_baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slices = (
        distinct_baskets.filter("size(categories) > 1")
        .selectExpr("*", slice_starts_sql)
        .repartition(n_partitions, "basket", "start")
    )
    pairs = slices.selectExpr(
        "*", f"explode(slice(categories, start, {CATEGORIES_PER_SLICE})) AS category"
    )
    pairs = pairs.selectExpr(
        "category", "explode(categories) AS other_category", "n_buyers"
    )
    non_self_pairs = pairs.filter("category <> other_category")
    return non_self_pairs.groupBy("category", "other_category").agg(
        F.sum("n_buyers").alias("n_both")
    )


def category_cross_sell(df: DataFrame) -> DataFrame:
    """Compute confidence, lift and cross-sell prospects for each ordered pair of categories with a common buyer."""
    baskets = deduplicate_baskets(build_customer_baskets(df))
    buyer_counts = count_buyers_by_category(baskets)
    lookups = {
        "category": buyer_counts,
        "other_category": buyer_counts.toDF("other_category", "n_other"),
    }
    pairs = materialize(count_co_purchases(baskets)).withColumn(
        "pair", xxhash64("category", "other_category")
    )
    enriched_pairs = join_lookups(pairs, lookups, spread_by="pair", distinct_keys=True)
    return enriched_pairs.withColumn(
        "n_all", baskets.selectExpr("sum(n_buyers)").scalar()
    ).selectExpr(
        "category",
        "other_category",
        "n_both",
        "n_both / n_buyers AS confidence",
        "n_both / n_buyers / (n_other / n_all) AS lift",
        "n_buyers - n_both AS n_prospects",
    )


def find_frequent_category_sets(
    df: DataFrame, min_support: float = 0.02, min_buyers: int = 5
) -> DataFrame:
    """Find category itemsets of any size that meet both the ``min_support`` and ``min_buyers`` thresholds."""
    baskets = materialize(build_customer_baskets(df).select("categories"))
    n_baskets = baskets.count()
    min_count = max(min_buyers, math.ceil(Fraction(str(min_support)) * n_baskets), 1)
    if min_count > n_baskets:
        return create_literal_table(df.sparkSession, [], CATEGORY_SETS_SCHEMA)
    # FP-growth converts minSupport back to a count; subtracting 0.5 keeps rounding error from shifting the threshold.
    model = FPGrowth(
        itemsCol="categories", minSupport=(min_count - 0.5) / n_baskets
    ).fit(baskets)
    return model.freqItemsets.selectExpr(
        "sort_array(items) AS categories",
        "bigint(size(items)) AS set_size",
        "freq AS n_buyers",
        f"freq / {n_baskets} AS support",
    )
