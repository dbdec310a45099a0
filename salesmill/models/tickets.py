"""Ticket size (transaction amount) statistics and outlier detection."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    when,
)

from salesmill.operators.joins import join_lookup
from salesmill.operators.quantiles import frequency_table, weighted_mean, weighted_std
from salesmill.sources.scratch import materialize, materialize_summary

IS_PRICED = "amount_usd > 0 AND price_list > 0"


def _clipping_state(inliers: DataFrame) -> DataFrame:
    """Return each category's current statistics, plus the ``centre``, ``std``, min and max of its log amounts.

    Each row of ``inliers`` holds the ``n_start``, ``n_rounds`` and ``centre`` of its category's previous state.
    """
    log_amount = col("logarithm")
    state = inliers.groupBy("category").agg(
        coalesce(F.max("n_start"), F.sum("weight")).alias("n_start"),
        F.sum("weight").alias("n_kept"),
        (F.max("n_rounds") + 1).alias("n_rounds"),
        weighted_mean(col("value")).alias("mean_usd"),
        F.min("value").alias("min_usd"),
        F.max("value").alias("max_usd"),
        weighted_mean(log_amount).alias("centre"),
        weighted_std(log_amount - col("centre")).alias("std"),
        F.min(log_amount).alias("low"),
        F.max(log_amount).alias("high"),
    )
    return materialize_summary(state)


def clipped_ticket_stats(df: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return per-category statistics of positive amounts after sigma clipping until no outliers remain.

    An amount is an outlier if its log is more than ``n_sigma`` sample standard deviations from the mean of the
    remaining logs. The inliers always form one interval, so each iteration reads the materialized distinct amounts
    of the unconverged categories and passes one row per category to the next.
    """
    amounts = frequency_table(
        df.filter("amount_usd > 0"), "amount_usd", by=["category"]
    )
    amounts = amounts.withColumn("logarithm", ln("value"))

    log_amount, centre, low, high = map(col, ("logarithm", "centre", "low", "high"))
    threshold = n_sigma * col("std")
    has_outlier = (low < high) & (greatest(centre - low, high - centre) > threshold)
    is_inlier = log_amount.between(low, high) & (
        F.abs(log_amount - centre) <= threshold
    )

    states = [
        _clipping_state(
            amounts.selectExpr(
                "*", "bigint(NULL) AS n_start", "-1L AS n_rounds", "0D AS centre"
            )
        )
    ]
    while not (unconverged := states[-1].filter(has_outlier)).isEmpty():
        candidates = join_lookup(
            amounts, unconverged, "category", spread_by="value", how="inner"
        )
        states.append(_clipping_state(candidates.filter(is_inlier)))
    return (
        reduce(DataFrame.unionByName, states)
        .filter(~has_outlier)
        .drop("centre", "std", "low", "high")
    )


def ticket_price_model(df: DataFrame) -> DataFrame:
    """Fit ln(amount_usd) = intercept + slope * ln(price_list) per category by least squares, in a single pass.

    The coefficients and ``residual_std`` are null for categories with fewer than three rows or a single list price.
    """
    points = df.filter(IS_PRICED).withColumns(
        {"x": ln("price_list"), "y": ln("amount_usd")}
    )
    n, slope = count("*"), regr_slope("y", "x")
    can_fit = (n >= 3) & (F.min("price_list") < F.max("price_list"))
    squared_residuals = greatest(
        regr_syy("y", "x") - slope * regr_sxy("y", "x"), lit(0.0)
    )
    return points.groupBy("category").agg(
        n.alias("n"),
        when(can_fit, regr_intercept("y", "x")).alias("intercept"),
        when(can_fit, slope).alias("slope"),
        when(can_fit, sqrt(squared_residuals / (n - 2))).alias("residual_std"),
    )


def implausible_tickets(df: DataFrame, n_sigma: float = 4.0) -> DataFrame:
    """Return the tickets whose :func:`ticket_price_model` residual is beyond ``n_sigma`` standard deviations."""
    columns = (
        "txn_id",
        "date",
        "product_id",
        "category",
        "currency",
        "price_list",
        "amount_usd",
    )
    tickets = materialize(df.filter(IS_PRICED).select(*columns))
    # Skip perfect fits: their residuals are only floating-point noise, so the scores would be meaningless.
    models = materialize_summary(
        ticket_price_model(tickets).filter("residual_std > 1e-6")
    )
    expected_log = col("intercept") + col("slope") * ln("price_list")
    score = (ln("amount_usd") - expected_log) / col("residual_std")
    outliers = join_lookup(
        tickets, models, "category", spread_by="txn_id", how="inner"
    ).filter(F.abs(score) > n_sigma)
    return outliers.select(
        *columns, exp(expected_log).alias("expected_usd"), score.alias("score")
    )
