"""Breakdowns of revenue and buyers by status, hierarchy, product and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least

from salesmill.analytics.reports import sales_cube
from salesmill.core.facts import AGGREGATE_FILTER
from salesmill.functions.status import STATUSES
from salesmill.functions.times import format_month
from salesmill.operators.ranking import top_k_per_group
from salesmill.operators.sketches import distinct_sketch, merged_distinct_count

ROLLUP_HIERARCHY = ("month", "region", "country", "category")


def order_by_revenue_desc() -> Column:
    """Return a descending sort on ``total_usd``, rounded so floating-point summation error does not break ties."""
    return F.round("total_usd", 8).desc()


def aggregate_revenue_by_status(df: DataFrame) -> DataFrame:
    """Aggregate monthly revenue per region, split by status, with the share of transactions refunded."""
    return df.groupBy(format_month("date").alias("month"), "region").agg(
        count("*").alias("n_transactions"),
        F.sum("amount_usd").alias("total_usd"),
        *(
            expr(f"sum(if(status = '{status}', amount_usd, 0)) AS {status}_usd")
            for status in STATUSES
        ),
        expr("count_if(status = 'refunded') / count(*) AS refund_rate"),
    )


def build_sales_rollup(facts: DataFrame) -> DataFrame:
    """Roll up transactions, revenue and exact distinct buyers at each level from grand total (level 0) to category.

    Spark shuffles a distinct count by both the grouping keys and the customer, so even the grand total does not
    collect all buyers in one task.
    """
    df = facts.filter(AGGREGATE_FILTER).withColumn("month", format_month("date"))
    totals = df.rollup(*ROLLUP_HIERARCHY).agg(
        expr(f"bigint({len(ROLLUP_HIERARCHY)} - bit_count(grouping_id())) AS level"),
        count("txn_id").alias("n_transactions"),
        F.sum("amount_usd").alias("total_usd"),
        expr("count(DISTINCT customer_id) AS n_buyers"),
    )
    return totals.select(
        "level", *ROLLUP_HIERARCHY, "n_transactions", "total_usd", "n_buyers"
    )


def get_top_products_by_region(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each region and category."""
    product_totals = sales_cube(df, "region", "category", "product_id")
    top_products = top_k_per_group(
        product_totals,
        ["region", "category"],
        [order_by_revenue_desc(), "product_id"],
        k,
    )
    return top_products.select(
        "region", "category", "position", "product_id", "n_transactions", "total_usd"
    )


def estimate_distinct_buyers(df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per region by day, by month and overall.

    Sketches are built once per region and day, then merged for longer periods.
    """
    daily_sketches = df.groupBy("region", "date").agg(
        count("*").alias("n"), distinct_sketch("customer_id").alias("buyers")
    )
    periods = daily_sketches.withColumn("month", format_month("date")).selectExpr(
        "region",
        "n",
        "buyers",
        "stack(3, 'day', string(date), 'month', month, 'all', 'all') AS (grain, period)",
    )
    return periods.groupBy("region", "grain", "period").agg(
        F.sum("n").alias("n_transactions"),
        least(merged_distinct_count("buyers"), F.sum("n")).alias("n_buyers"),
    )
