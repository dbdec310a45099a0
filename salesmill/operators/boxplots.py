"""Box plots and outliers per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from salesmill.operators.joins import join_lookup
from salesmill.operators.quantiles import (
    estimated_quantiles,
    exact_quantiles,
    frequency_table,
)
from salesmill.sources.scratch import materialize, materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Distance of the Tukey fences from Q1 and Q3, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def _join_group_stats(
    df: DataFrame, stats: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    return join_lookup(
        df, stats, group_col, spread_by=value_col, how="inner", match_nulls=True
    )


def _add_whiskers(
    frequencies: DataFrame, quartiles: DataFrame, group_col: str
) -> DataFrame:
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low = value < q1 - IQR_MULTIPLIER * (q3 - q1)
    is_high = value > q3 + IQR_MULTIPLIER * (q3 - q1)
    grouped = _join_group_stats(
        frequencies, materialize_summary(quartiles), group_col, "value"
    ).groupBy(group_col)
    return grouped.agg(
        F.sum("weight").alias("n"),
        *(F.max(name).alias(name) for name in QUARTILES),
        least(F.min(when(~is_low, value)), F.max(q1)).alias("whisker_lo"),
        greatest(F.max(when(~is_high, value)), F.max(q3)).alias("whisker_hi"),
        # No value lies between a fence and its whisker, so outliers are counted in the same pass.
        F.sum(when(is_low | is_high, col("weight")).otherwise(0)).alias("n_outliers"),
    )


def boxplot(frequencies: DataFrame, group_col: str) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers and ``n_outliers`` for each group of a frequency table.

    A whisker is the most extreme value within 1.5 interquartile ranges of the box, and never lies inside the box.
    """
    return _add_whiskers(
        frequencies, exact_quantiles(frequencies, QUARTILES), group_col
    )


def estimated_boxplot(
    df: DataFrame, group_col: str, value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`boxplot` with a quantile sketch to avoid shuffling the values.

    The whiskers are exact for the estimated quartiles.
    """
    values = materialize(
        df.select(group_col, col(value_col).alias("value")).filter("value IS NOT NULL")
    )
    quartiles = estimated_quantiles(
        values, "value", QUARTILES, rank_error, by=[group_col]
    )
    return _add_whiskers(values.withColumn("weight", lit(1)), quartiles, group_col)


def filter_outside_whiskers(
    df: DataFrame, box_stats: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the rows strictly outside their group's whiskers, adding the ``side`` and the ``whisker`` exceeded."""
    low = col("whisker_lo")
    high = col("whisker_hi")
    is_low = col(value_col) < low
    is_high = col(value_col) > high
    whiskers = materialize_summary(box_stats.select(group_col, low, high))
    outliers = _join_group_stats(df, whiskers, group_col, value_col).filter(
        is_low | is_high
    )
    return outliers.select(
        *df.columns,
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, low).otherwise(high).alias("whisker"),
    )


def group_thresholds(
    df: DataFrame, group_col: str, value_col: str, probability: float
) -> DataFrame:
    """Return each group's exact quantile of ``value_col`` as ``threshold``."""
    return materialize_summary(
        exact_quantiles(
            frequency_table(df, value_col, by=[group_col]), {"threshold": probability}
        )
    )


def filter_above_threshold(
    df: DataFrame, thresholds: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Join each group's ``threshold`` and keep the rows strictly above it. Groups without a threshold are dropped."""
    return _join_group_stats(df, thresholds, group_col, value_col).filter(
        col(value_col) > col("threshold")
    )
