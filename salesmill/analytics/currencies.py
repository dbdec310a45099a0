"""Revenue impact of USD conversion and plausibility checks for exchange rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from salesmill.core.transactions import join_rates
from salesmill.operators.joins import equi_join
from salesmill.operators.profiling import stack
from salesmill.operators.quantiles import (
    exact_quantile,
    exact_quantiles,
    frequency_table,
)
from salesmill.sources.scratch import materialize_summary

# Flag a rate that differs from the rate implied by list prices by more than this factor in either direction.
SUSPECT_RATE_FACTOR = 1.25


def compare_rate_sets(
    cleaned: DataFrame, rate_sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute revenue per currency for each named rate set. Transactions are aggregated once, before conversion."""
    totals = materialize_summary(
        cleaned.groupBy("currency").agg(
            count("*").alias("n_transactions"), F.sum("amount").alias("amount")
        )
    )
    converted = stack(
        {name: join_rates(totals, rates) for name, rates in rate_sets.items()},
        "rate_source",
    )
    return converted.select(
        "rate_source",
        "currency",
        "rate_to_usd",
        "rate_assumed",
        "n_transactions",
        col("amount").alias("total_amount"),
        (col("amount") * col("rate_to_usd")).alias("total_usd"),
    )


def compute_implied_rates(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each currency's applied rate with the ``implied_rate`` derived from USD list prices.

    Quantities and discounts are assumed to be similar across markets, so the median ratio of USD amount to list
    price should be the same in every currency. Currencies with a listed rate provide the baseline ratio. The
    ``verdict`` is ``too_high``, ``too_low`` or ``plausible``, or null if no currency in use has a listed rate.

    Args:
        transactions: transactions with their ``currency``, local ``amount`` and ``price_list``.
    """
    sales = transactions.filter("amount > 0 AND price_list > 0")
    price_ratios = frequency_table(
        sales, try_divide("amount", "price_list"), by=["currency"]
    )
    baseline = join_rates(
        price_ratios.withColumnRenamed("value", "amount"), rates
    ).filter("NOT rate_assumed")
    median_usd_ratio = exact_quantile(
        baseline.withColumn("value", col("amount") * col("rate_to_usd")), 0.5
    )

    counts = price_ratios.groupBy("currency").agg(F.sum("weight").alias("n_sales"))
    medians = materialize_summary(
        equi_join(counts, exact_quantiles(price_ratios, {"amount": 0.5}), ["currency"])
    )
    applied_rate = col("rate_to_usd")
    implied_rate = try_divide(median_usd_ratio, "amount")
    verdict = (
        when(applied_rate > implied_rate * SUSPECT_RATE_FACTOR, "too_high")
        .when(applied_rate * SUSPECT_RATE_FACTOR < implied_rate, "too_low")
        .when(implied_rate.isNotNull(), "plausible")
    )
    return join_rates(medians, rates).select(
        "currency",
        "n_sales",
        "rate_to_usd",
        "rate_assumed",
        implied_rate.alias("implied_rate"),
        verdict.alias("verdict"),
    )
