"""Revenue spike detection and root cause classification. Windows here run over one row per calendar day."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    minute,
    percentile,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from salesmill.analytics.quality import stage_with_comma_correction
from salesmill.analytics.reports import get_top_by_revenue, sales_cube
from salesmill.analytics.revenue import order_by_revenue_desc
from salesmill.core.facts import AGGREGATE_FILTER, enrich
from salesmill.core.lookups import Lookups
from salesmill.core.transactions import join_rates
from salesmill.operators.calendar import fill_missing_dates
from salesmill.operators.ranking import top_k_per_group

BASELINE_DAYS = 28
PEAK_RATIO = 2.0
SLUMP_RATIO = 0.5

PEAK_DIMENSIONS = ("txn_id", "customer_id", "product_id", "country", "currency")

# An amount of at least this multiple of the list price is oversized. Products without a price use the mean price.
OVERSIZED_AMOUNT_FACTOR = 20
# A minute is a burst if its transaction count reaches both this minimum and this multiple of the day's mean per minute.
BURST_TRANSACTIONS = 20
BURST_FACTOR = 50
MINUTES_PER_DAY = 24 * 60

# Ties go to the cause listed first.
SPIKE_CAUSES = ("sales_event", "bulk_load", "data_error")


def flag_spikes(daily_df: DataFrame) -> DataFrame:
    """Flag each calendar day's ``total_usd`` against the median of the previous four weeks, keeping other columns."""
    baseline_window = Window.orderBy("date").rowsBetween(-BASELINE_DAYS, -1)
    median = when(
        count("*").over(baseline_window) == BASELINE_DAYS,
        percentile("total_usd", 0.5).over(baseline_window),
    )
    baseline = col("baseline_usd")
    ratio = col("ratio")
    flag = (
        when(ratio >= PEAK_RATIO, "peak")
        .when(ratio <= SLUMP_RATIO, "slump")
        .when(ratio.isNotNull(), "normal")
    )
    return (
        fill_missing_dates(daily_df)
        .withColumn("baseline_usd", median)
        .withColumn("ratio", when(baseline > 0, col("total_usd") / baseline))
        .withColumn("flag", flag)
    )


def get_peak_day_contributors(facts_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` transactions, customers, products, countries and currencies by revenue on the peak day."""
    filtered_df = facts_df.filter(AGGREGATE_FILTER)
    peak_date, day_usd = get_top_by_revenue(
        sales_cube(filtered_df, "date"), "date"
    ).first() or (None, None)
    contributors_df = (
        filtered_df.filter(col("date") == lit(peak_date))
        .withColumn("day_usd", lit(day_usd).cast("double"))
        .unpivot(
            ["date", "day_usd", "amount_usd"],
            list(PEAK_DIMENSIONS),
            "dimension",
            "member",
        )
        .transform(sales_cube, "dimension", "member", "date", "day_usd")
    )
    top_df = top_k_per_group(
        contributors_df,
        ["dimension"],
        [order_by_revenue_desc(), asc_nulls_last("member")],
        k,
    )
    return top_df.select(
        "dimension",
        "position",
        "date",
        "member",
        col("n_transactions").alias("n_rows"),
        "total_usd",
        try_divide("total_usd", "day_usd").alias("share"),
    )


def _aggregate_revenue_by_minute(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count transactions (``n``) per date and minute, and split their revenue into errors, bulk orders and other."""
    list_price = when(col("price_list") > 0, col("price_list"))
    df = df.withColumn(
        "price", coalesce(list_price, products_df.select(avg(list_price)).scalar())
    )
    price = col("price")
    corrected_usd = col("corrected_usd")
    rate_assumed = col("rate_assumed")
    is_oversized = price.isNotNull() & (
        corrected_usd >= OVERSIZED_AMOUNT_FACTOR * price
    )
    adjusted_usd = when(is_oversized & rate_assumed, price).otherwise(corrected_usd)
    is_bulk_order = is_oversized & ~rate_assumed
    return df.groupBy("date", hour("ts"), minute("ts")).agg(
        count("*").alias("n"),
        F.sum("amount_usd").alias("total_usd"),
        F.sum(col("amount_usd") - adjusted_usd).alias("error_usd"),
        F.sum(when(is_bulk_order, adjusted_usd).otherwise(0)).alias("orders_usd"),
        F.sum(when(~is_bulk_order, adjusted_usd).otherwise(0)).alias("other_usd"),
    )


def decompose_daily_revenue(
    raw_df: DataFrame, rates_df: DataFrame, lookups: Lookups
) -> DataFrame:
    """Split each day's revenue in the daily aggregate into three components that sum to the total.

    ``error_usd`` is spurious revenue: decimal commas parsed as thousands separators, and oversized amounts treated
    as USD because the exchange rate is missing. ``bulk_usd`` covers other oversized amounts and bursts of transactions
    within one minute. ``regular_usd`` is the remainder, and ``n_regular`` counts the transactions outside bursts.
    """
    staged_df = join_rates(
        stage_with_comma_correction(raw_df, rates_df).drop("rate_to_usd"), rates_df
    )
    per_minute_df = _aggregate_revenue_by_minute(
        enrich(staged_df, lookups, key_source=raw_df).filter(AGGREGATE_FILTER),
        lookups.products,
    )
    mean_per_minute = F.sum("n").over(Window.partitionBy("date")) / MINUTES_PER_DAY
    is_burst = (col("n") >= BURST_TRANSACTIONS) & (
        col("n") >= BURST_FACTOR * mean_per_minute
    )
    other_usd = col("other_usd")
    burst_usd = when(col("is_burst"), col("other_usd")).otherwise(0)
    grouped_by_date = per_minute_df.withColumn("is_burst", is_burst).groupBy("date")
    return grouped_by_date.agg(
        F.sum("n").alias("n_transactions"),
        F.sum(when(col("is_burst"), 0).otherwise(col("n"))).alias("n_regular"),
        F.sum("total_usd").alias("total_usd"),
        F.sum(other_usd - burst_usd).alias("regular_usd"),
        F.sum(col("orders_usd") + burst_usd).alias("bulk_usd"),
        F.sum("error_usd").alias("error_usd"),
    )


def _compute_weekday_baseline(measure: str) -> Column:
    """Return the median of ``measure`` on the same weekday over the previous four weeks."""
    weekday_window = (
        Window.partitionBy(weekday("date"))
        .orderBy("date")
        .rowsBetween(-(BASELINE_DAYS // 7), -1)
    )
    return percentile(measure, 0.5).over(weekday_window)


def _estimate_volume_effect(component: str) -> Column:
    """Estimate how much of ``component`` is due to a day's extra transactions, at the previous four weeks' rate."""
    baseline_window = Window.orderBy("date").rowsBetween(-BASELINE_DAYS, -1)
    usd_per_transaction = zeroifnull(
        try_divide(
            F.sum(component).over(baseline_window),
            F.sum("n_regular").over(baseline_window),
        )
    )
    extra_transactions = col("n_regular") - _compute_weekday_baseline("n_regular")
    # Ignore count increases within Poisson noise (3 * sqrt(baseline)), and cap the estimate at the observed excess.
    expected_usd = when(
        extra_transactions > 3 * sqrt(_compute_weekday_baseline("n_regular")),
        extra_transactions * usd_per_transaction,
    )
    return greatest(
        least(
            zeroifnull(expected_usd),
            col(component) - _compute_weekday_baseline(component),
        ),
        lit(0.0),
    )


def _with_excess_revenue(daily_df: DataFrame) -> DataFrame:
    """Add ``volume_ratio`` and split the revenue above the weekday baseline into one column per spike cause."""
    regular_excess, bulk_excess, error_excess = (
        col(component) - _compute_weekday_baseline(component)
        for component in ("regular_usd", "bulk_usd", "error_usd")
    )
    bulk_volume_effect = _estimate_volume_effect("bulk_usd")
    error_volume_effect = _estimate_volume_effect("error_usd")
    return daily_df.withColumns(
        {
            "volume_ratio": try_divide(
                "n_transactions", _compute_weekday_baseline("n_transactions")
            ),
            "sales_event_usd": regular_excess
            + bulk_volume_effect
            + error_volume_effect,
            "bulk_load_usd": bulk_excess - bulk_volume_effect,
            "data_error_usd": error_excess - error_volume_effect,
        }
    )


def classify_spikes(components_df: DataFrame) -> DataFrame:
    """Classify each peak day from :func:`decompose_daily_revenue` as ``sales_event``, ``bulk_load`` or ``data_error``.

    Each component is compared with its median on the same weekday over the previous four weeks. Errors and bulk
    orders scale with sales volume, so their expected increase is attributed to the sales event. The largest excess
    determines the ``verdict``, and ``verdict_share`` is its share of the total positive excess.
    """
    excess_by_cause = {cause: col(f"{cause}_usd") for cause in SPIKE_CAUSES}
    max_excess = greatest(*excess_by_cause.values())
    total_positive_excess = reduce(
        add, (greatest(excess, lit(0.0)) for excess in excess_by_cause.values())
    )
    peaks_df = _with_excess_revenue(flag_spikes(components_df)).filter("flag = 'peak'")
    return peaks_df.select(
        "date",
        "total_usd",
        "baseline_usd",
        "ratio",
        "n_transactions",
        "volume_ratio",
        *excess_by_cause.values(),
        coalesce(
            *(
                when(excess == max_excess, cause)
                for cause, excess in excess_by_cause.items()
            )
        ).alias("verdict"),
        try_divide(max_excess, total_positive_excess).alias("verdict_share"),
    )
