"""Signup cohorts, marketing source performance and revenue concentration.

Transactions are aggregated per customer before joining the customer table, so a high-volume shared account does not
skew the joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    median,
    month,
    row_number,
    to_date,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from salesmill.functions.times import format_month
from salesmill.operators.dedup import keep_first
from salesmill.operators.ranking import rank_rows, with_position
from salesmill.sources.scratch import materialize


def signup_cohorts(customers: DataFrame, n_latest: int = 5) -> DataFrame:
    """Count customer rows per signup month, number the months from the oldest and flag the last ``n_latest``."""
    months = (
        customers.filter("signup_month IS NOT NULL")
        .groupBy("signup_month")
        .agg(count("*").alias("n_customers"))
    )
    is_latest = row_number().over(Window.orderBy(desc("signup_month"))) <= n_latest
    return with_position(months, ["signup_month"]).withColumn("is_latest", is_latest)


def compute_cohort_retention(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyer count, retention rate and revenue per signup cohort and month since signup.

    A customer with several rows is assigned to the earliest cohort. Purchases before the cohort month are excluded.
    """
    customer_cohorts = (
        customers.filter("customer_id IS NOT NULL AND signup_ts IS NOT NULL")
        .groupBy("customer_id")
        .agg(trunc(to_date(F.min("signup_ts")), "month").alias("cohort"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    monthly_spend = staged.groupBy(
        "customer_id", trunc("date", "month").alias("month")
    ).agg(F.sum("amount_usd").alias("total_usd"))
    activity = (
        monthly_spend.join(customer_cohorts, "customer_id")
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_buyers"), F.sum("total_usd").alias("total_usd"))
    )
    month_offset = (
        (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    )
    return activity.join(cohort_sizes, "cohort").select(
        format_month("cohort").alias("signup_month"),
        month_offset.cast("bigint").alias("month_offset"),
        "cohort_size",
        "n_buyers",
        (col("n_buyers") / col("cohort_size")).alias("retention"),
        "total_usd",
    )


def summarize_marketing_sources(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize customers, buyers, repeat buyers, paid revenue and days to first purchase per marketing source.

    A customer with several rows is attributed to the source of the earliest signup.
    """
    signups = keep_first(
        customers.filter("customer_id IS NOT NULL"),
        "customer_id",
        [asc_nulls_last("signup_ts"), asc_nulls_last("marketing_source")],
    )
    paid = staged.filter("status = 'paid'")
    purchases = paid.groupBy("customer_id").agg(
        count("*").alias("n_purchases"),
        F.sum("amount_usd").alias("paid_usd"),
        F.min("date").alias("first_date"),
    )
    days_to_buy = datediff("first_date", to_date("signup_ts"))
    paid_usd = zeroifnull(F.sum("paid_usd"))
    by_source = signups.join(purchases, "customer_id", "left").groupBy(
        "marketing_source"
    )
    return by_source.agg(
        count("*").alias("n_customers"),
        count("n_purchases").alias("n_buyers"),
        count_if(col("n_purchases") >= 2).alias("n_repeat_buyers"),
        paid_usd.alias("paid_usd"),
        (paid_usd / count("*")).alias("usd_per_customer"),
        # The exact median keeps one counter per distinct day count, so its memory use is bounded by the date range.
        median(when(days_to_buy >= 0, days_to_buy)).alias("median_days_to_buy"),
    )


def revenue_concentration(staged: DataFrame) -> DataFrame:
    """Group buyers into percentiles by descending spend, with each percentile's revenue and cumulative share."""
    buyers = staged.groupBy("customer_id").agg(F.sum("amount_usd").alias("total_usd"))
    # Tie order does not affect the result; the hash only lets many equal totals be split across partitions.
    buyers = materialize(buyers.select("total_usd", F.hash("customer_id").alias("tie")))
    ranked = rank_rows(buyers, [desc("total_usd"), "tie"]).withColumn(
        "n", buyers.select(count("*")).scalar()
    )
    percentiles = ranked.groupBy(
        expr("(position - 1) * 100 div n + 1").alias("percentile")
    ).agg(count("*").alias("n_customers"), F.sum("total_usd").alias("total_usd"))
    total = F.sum("total_usd")
    share = try_divide(
        total.over(Window.orderBy("percentile")), total.over(Window.partitionBy())
    )
    return percentiles.withColumn("cumulative_share", share)
