"""Category recommendations per customer, using item-to-item collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_list,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from salesmill.analytics.baskets import (
    count_buyers_by_category,
    count_co_purchases,
    deduplicate_baskets,
)
from salesmill.operators.joins import join_lookup
from salesmill.operators.ranking import rank_rows, top_k_per_group
from salesmill.sources.scratch import materialize


def _generate_candidates(distinct_baskets: DataFrame, k: int) -> DataFrame:
    """Return each candidate ``category`` per ``basket``, excluding those already in the basket.

    Co-purchased categories have a positive ``score``. At least ``k`` popular categories, where available, are also
    included with their ``popularity`` rank.
    """
    buyer_counts = count_buyers_by_category(distinct_baskets)
    n_partitions = int(
        distinct_baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    owned = distinct_baskets.select("basket", explode("categories").alias("category"))
    weighted = join_lookup(
        owned, buyer_counts, "category", spread_by="basket", distinct_keys=True
    )
    weighted = weighted.repartition(n_partitions, "basket", "category")
    pairs = materialize(count_co_purchases(distinct_baskets))
    related = join_lookup(
        weighted, pairs, "category", spread_by="basket", how="inner", key_source=owned
    )
    related = related.selectExpr(
        "basket", "other_category AS category", "n_both / n_buyers AS share"
    )

    ranking = rank_rows(
        buyer_counts, [desc("n_buyers"), "category"], "popularity"
    ).drop("n_buyers")
    basket_ranks = distinct_baskets.selectExpr(
        "basket", f"explode(sequence(1L, size(categories) + {k})) AS popularity"
    )
    popular = join_lookup(
        basket_ranks,
        ranking,
        "popularity",
        spread_by="basket",
        how="inner",
        distinct_keys=True,
    )

    signals = related.unionByName(popular, True).unionByName(
        owned.withColumn("owned", lit(True)), True
    )
    candidates = signals.groupBy("basket", "category").agg(
        F.round(F.sum("share"), 12).alias("score"),
        *(F.max(name).alias(name) for name in ("popularity", "owned")),
    )
    return candidates.filter("owned IS NULL")


def recommend(baskets: DataFrame, k: int = 3) -> DataFrame:
    """Return each row of ``baskets`` once per recommended new ``category``, with ``position`` 1 for the best.

    A candidate's score is the share of each basket category's buyers who also bought it, summed over the basket. If
    fewer than ``k`` candidates have a score, fall back to the categories with the most buyers. Scores are computed
    once per distinct basket from the observed pairs, then joined back to the customers.
    """
    distinct_baskets = deduplicate_baskets(baskets)
    order = [desc_nulls_last("score"), asc_nulls_last("popularity"), "category"]
    top_k = top_k_per_group(
        _generate_candidates(distinct_baskets, k), ["basket"], order, k
    ).groupBy("basket")
    offers = top_k.agg(
        collect_list(struct("position", "category")).alias("offers")
    ).join(distinct_baskets, "basket")
    offers = materialize(offers.select("categories", "offers"))
    joined = join_lookup(
        baskets,
        offers,
        "categories",
        spread_by="customer_id",
        how="inner",
        distinct_keys=True,
    )
    return joined.select(*baskets.columns, inline("offers"))


def backtest_recommendations(
    df: DataFrame, held_out_days: int = 60, k: int = 3
) -> DataFrame:
    """Recommend from all but the last ``held_out_days``, flagging as ``hit`` those bought in the holdout period."""
    purchases = materialize(
        df.groupBy("customer_id", "category").agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date")
        )
    )
    last_history_date = purchases.select(
        date_sub(F.max("last_date"), held_out_days)
    ).scalar()
    category = col("category")
    cutoff = col("cutoff")
    by_customer = purchases.withColumn("cutoff", last_history_date).groupBy(
        "customer_id"
    )
    baskets = by_customer.agg(
        sort_array(collect_list(when(col("first_date") <= cutoff, category))).alias(
            "categories"
        ),
        collect_list(when(col("last_date") > cutoff, category)).alias("bought_later"),
    )
    offers = recommend(materialize(baskets.filter(size("categories") > 0)), k)
    return offers.select(
        "customer_id",
        "position",
        category,
        array_contains("bought_later", category).alias("hit"),
    )
