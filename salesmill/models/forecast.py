"""Forecast daily transactions per category from trend and weekly seasonality.

Daily sales per category are too sparse to show a pattern, so the model is fitted top-down: weekday factors and a
trend are estimated on total sales, then allocated to categories by their recent shares. Every step aggregates the
daily aggregate further, and windows run over one row per calendar day.

Dates are indexed as ``day``: 0 is the last training day, and the holdout period starts at 1.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from salesmill.operators.calendar import fill_missing_dates
from salesmill.sources.scratch import create_literal_table, materialize_summary

BACKTEST_SCHEMA = {
    "category": "string",
    "date": "date",
    "actual": "bigint",
    "baseline": "double",
    "forecast": "double",
}

# Half-lives of the exponential recency weights, in days before the last training day.
TREND_HALF_LIFE = 42
SHARE_HALF_LIFE = 180

# Each forecast day adds this fraction of the previous day's growth, which keeps the trend bounded.
TREND_DAMPING = 0.97

# The slope is shrunk towards zero unless the spread of the training days is well above this many days.
MIN_TREND_SPREAD = 7

# Spikes and outages are clipped to within this factor of the centred four-week rolling median.
OUTLIER_FACTOR = 1.5


def _centred_window(half_width: int) -> WindowSpec:
    return Window.orderBy("day").rowsBetween(-half_width, half_width)


def _training_only(value: Column) -> Column:
    return when(col("day") <= 0, value)


def _recency_weight(half_life: int) -> Column:
    return F.pow(2.0, col("day") / half_life)


def _poisson_tolerance(expected_count: Column) -> Column:
    """Return the tolerance for random variation in a count: three Poisson standard deviations."""
    return 3 * sqrt(expected_count)


def _with_weekday_factors(days: DataFrame) -> DataFrame:
    """Add the seasonal ``factor``: the ratio of each weekday's sales to the centred 7-day moving average."""
    week_window = _centred_window(3)
    days = days.withColumn(
        "week_mean",
        when(F.count("n").over(week_window) == 7, avg("n").over(week_window)),
    )
    week_mean = col("week_mean")
    weekday_window = Window.partitionBy(weekday("date"))
    capped_count = when(
        week_mean.isNotNull(), least("n", 2 * week_mean + _poisson_tolerance(week_mean))
    )
    observed, expected = (
        zeroifnull(F.sum(count).over(weekday_window))
        for count in (capped_count, week_mean)
    )
    # Add-one smoothing keeps the factor positive.
    return days.withColumn("factor", (observed + 1) / (expected + 1))


def _with_levels(days: DataFrame) -> DataFrame:
    """Add each training day's ``level``: its seasonally adjusted count, with outliers clipped."""
    level = col("n") / col("factor")
    rolling_median = col("usual")
    upper_bound = rolling_median * OUTLIER_FACTOR + _poisson_tolerance(
        rolling_median + 1
    )
    lower_bound = rolling_median / OUTLIER_FACTOR - _poisson_tolerance(
        rolling_median + 1
    )
    days = days.withColumn("usual", percentile(level, 0.5).over(_centred_window(14)))
    return days.withColumn(
        "level", _training_only(greatest(least(level, upper_bound), lower_bound))
    )


def _with_trend(days: DataFrame) -> DataFrame:
    """Add the ``trend``: a recency-weighted least-squares line fitted to the levels, damped from day 0 on."""
    weight = _training_only(col("factor") * _recency_weight(TREND_HALF_LIFE))
    global_window = Window.partitionBy()

    def mean(value: Column) -> Column:
        return F.sum(weight * value).over(global_window) / F.sum(weight).over(
            global_window
        )

    day, level, mean_day, mean_level = map(
        col, ("day", "level", "mean_day", "mean_level")
    )
    slope = mean((day - mean_day) * (level - mean_level)) / (
        mean((day - mean_day) ** 2) + MIN_TREND_SPREAD**2
    )
    damped_day = TREND_DAMPING * (1 - F.pow(TREND_DAMPING, day)) / (1 - TREND_DAMPING)
    days = days.withColumns({"mean_day": mean(day), "mean_level": mean(level)})
    return days.withColumn("trend", mean_level + slope * (damped_day - mean_day))


def _overall_forecast(counts: DataFrame) -> DataFrame:
    """Return the ``date`` and the forecast ``total`` across all categories for each holdout ``day``."""
    days = counts.withColumn("n", _training_only(col("n").cast("double")))
    fitted = (
        days.transform(_with_weekday_factors)
        .transform(_with_levels)
        .transform(_with_trend)
    )
    total = greatest("trend", lit(0.0)) * col("factor")
    return fitted.filter("day > 0").select("day", "date", total.alias("total"))


def _category_shares(counts: DataFrame) -> DataFrame:
    """Return each category's training-period count (``n_training``) and recency-weighted ``share`` of all sales."""
    categories = counts.groupBy("category").agg(
        zeroifnull(F.sum(_training_only(col("n")))).alias("n_training"),
        F.sum(_training_only(col("n") * _recency_weight(SHARE_HALF_LIFE))).alias(
            "recent"
        ),
    )
    share = try_divide("recent", categories.select(F.sum("recent")).scalar())
    return categories.select("category", "n_training", zeroifnull(share).alias("share"))


def backtest_daily_transactions(agg_daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` days per category from the preceding days.

    Returns the ``actual`` count, the ``forecast`` and a ``baseline``, the category's mean count per training day.
    Days without sales count as 0. The result is empty if there are no training days.
    """
    counts = materialize_summary(
        agg_daily.groupBy("category", "date").agg(F.sum("n_transactions").alias("n"))
    )
    first_day, last_day = counts.select(
        unix_date(F.min("date")), unix_date(F.max("date"))
    ).first()
    if first_day is None or last_day - first_day < horizon:
        return create_literal_table(agg_daily.sparkSession, [], BACKTEST_SCHEMA)
    n_training_days = last_day - first_day + 1 - horizon
    day = unix_date("date") - (last_day - horizon)

    overall = _overall_forecast(
        fill_missing_dates(
            counts.groupBy("date").agg(F.sum("n").alias("n"))
        ).withColumn("day", day)
    )
    counts = counts.select("category", day.alias("day"), "n")
    category_days = _category_shares(counts).withColumn(
        "day", explode(sequence(lit(1), lit(horizon)))
    )
    return (
        category_days.join(overall, "day")
        .join(counts, ["category", "day"], "left")
        .select(
            "category",
            "date",
            zeroifnull("n").alias("actual"),
            (col("n_training") / n_training_days).alias("baseline"),
            (col("share") * col("total")).alias("forecast"),
        )
    )
