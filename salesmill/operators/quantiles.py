"""Exact and approximate quantiles, and summary statistics.

The distribution operators work on a *frequency table*: one row per distinct ``value``, with its row count as
``weight``. Any other columns are grouping keys, where null forms its own group. Monetary amounts repeat heavily,
so the table is much smaller than its source and has no skew on ``value``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    spark_partition_id,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from salesmill.operators.joins import equi_join
from salesmill.operators.sizes import estimated_bytes
from salesmill.sources.scratch import materialize, materialize_summary

Probabilities = Mapping[str, float]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Frequency tables larger than this on disk are ranked across multiple tasks. Both code paths give the same result.
MAX_BYTES_IN_ONE_TASK = 4 * 1024 * 1024


def frequency_table(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Build and materialize the frequency table of ``value`` for each ``by`` group, excluding null values."""
    values = df.withColumn(
        "value", col(value) if isinstance(value, str) else value
    ).filter("value IS NOT NULL")
    return materialize(values.groupBy(*by, "value").agg(count("*").alias("weight")))


def group_keys(frequencies: DataFrame) -> list[str]:
    """Return the grouping columns of a frequency table."""
    return [name for name in frequencies.columns if name not in ("value", "weight")]


def _aggregate_quantile_columns(
    df: DataFrame, by: Sequence[str], quantiles: Column, names: Sequence[str]
) -> DataFrame:
    """Aggregate ``df`` to an array of ``quantiles`` per group, then expand the array into named columns."""
    summary = df.groupBy(*by).agg(quantiles.alias("_quantiles"))
    return summary.select(
        *by, *(col("_quantiles")[i].alias(name) for i, name in enumerate(names))
    )


def exact_quantiles(frequencies: DataFrame, probabilities: Probabilities) -> DataFrame:
    """Compute exact quantiles, returning one row per group and one column per named probability.

    Quantile ``p`` is linearly interpolated at the zero-based position ``p * (n - 1)`` of the sorted values, starting
    from the nearer of the two neighbouring values to match NumPy. An empty, ungrouped table returns nulls.
    """
    by = group_keys(frequencies)
    positions = {
        name: f"({probability!r}D * (_n - 1))"
        for name, probability in probabilities.items()
    }
    if estimated_bytes(frequencies) > MAX_BYTES_IN_ONE_TASK:
        ranked_df = _rank_by_range(frequencies, by, list(map(expr, positions.values())))
    else:
        full_window = _cumulative_window(by).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            "_n_up_to": F.sum("weight").over(_cumulative_window(by)),
            "_n": F.sum("weight").over(full_window),
        }
        ranked_df = frequencies.coalesce(1).withColumns(sums)

    def interpolate(position: str) -> Column:
        lower, upper = (
            f"min(value) FILTER (WHERE _n_up_to > {round_fn}{position})"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"(max{position} % 1)"
        delta = f"({upper} - {lower})"
        return expr(
            f"if({fraction} < 0.5, {lower} + {delta} * {fraction}, {upper} - {delta} * (1 - {fraction}))"
        )

    return ranked_df.groupBy(*by).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _cumulative_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _range_spans(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the position bounds ``[_start, _stop)`` and the group total ``_n`` for each group and ``_range``."""
    sizes = materialize_summary(
        partitioned_df.groupBy(*by, "_range").agg(F.sum("weight").alias("_size"))
    )
    group_window = Window.partitionBy(*by)
    stop = F.sum("_size").over(group_window.orderBy("_range"))
    return sizes.withColumns(
        {
            "_start": stop - col("_size"),
            "_stop": stop,
            "_n": F.sum("_size").over(group_window),
        }
    )


def _rank_by_range(
    frequencies: DataFrame, by: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    """Range-partition the values and rank only within the partitions that contain one of ``positions``."""
    partitioned_df = materialize(
        frequencies.repartitionByRange(*by, "value").withColumn(
            "_range", spark_partition_id()
        )
    )
    in_range = [
        (ceil(pos) >= col("_start")) & (floor(pos) < col("_stop")) for pos in positions
    ]
    candidates = equi_join(
        partitioned_df,
        _range_spans(partitioned_df, by).filter(reduce(or_, in_range)),
        [*by, "_range"],
    )
    return candidates.withColumn(
        "_n_up_to",
        col("_start") + F.sum("weight").over(_cumulative_window([*by, "_range"])),
    )


def exact_quantile(frequencies: DataFrame, probability: float) -> Column:
    """Return one exact quantile across all groups as a literal column, which is null if the table is empty."""
    quantile = (
        exact_quantiles(
            frequencies.select("value", "weight"), {"quantile": probability}
        )
        .first()
        .quantile
    )
    return lit(quantile).cast("double")


def quantile_sketch(
    value: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate expression for an array of approximate quantiles.

    Each element is an observed value whose rank is within ``rank_error`` of the requested probability.
    """
    # Reserve half of the error budget for merging sketches across tasks.
    return percentile_approx(value, list(probabilities), accuracy=round(2 / rank_error))


def estimated_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Probabilities,
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in one pass over unaggregated rows, using a mergeable sketch per group."""
    sketch = quantile_sketch(value, list(probabilities.values()), rank_error)
    return _aggregate_quantile_columns(df, by, sketch, list(probabilities))


def weighted_mean(x: Column) -> Column:
    """Return an aggregate expression for the weighted mean of ``x`` over a frequency table."""
    return F.sum(x * col("weight")) / F.sum("weight")


def weighted_std(offset: Column) -> Column:
    """Return an aggregate expression for the sample standard deviation over a frequency table.

    Pass each value's ``offset`` from any number near the mean to avoid catastrophic cancellation with large values.
    The result is null for fewer than two values.
    """
    n = F.sum("weight")
    weighted_offset = col("weight") * offset
    sum_of_squares = F.sum(weighted_offset * offset) - F.sum(weighted_offset) ** 2 / n
    return when(n > 1, sqrt(greatest(sum_of_squares, lit(0.0)) / (n - 1)))


def moments(frequencies: DataFrame) -> DataFrame:
    """Return a single row with the overall ``n``, ``mean``, sample ``std``, ``min`` and ``max``."""
    value = col("value")
    mean = weighted_mean(value)
    return frequencies.withColumn(
        "_offset", value - frequencies.select(mean).scalar()
    ).select(
        zeroifnull(F.sum("weight")).alias("n"),
        mean.alias("mean"),
        weighted_std(col("_offset")).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def describe(
    frequencies: DataFrame, probabilities: Probabilities = QUARTILES
) -> DataFrame:
    """Return a single row with the overall ``n``, ``mean``, sample ``std``, ``min``, exact quantiles and ``max``."""
    quantiles = (
        exact_quantiles(frequencies.select("value", "weight"), probabilities)
        .select(struct("*"))
        .scalar()
    )
    summary = moments(frequencies).withColumn("_quantiles", quantiles)
    return summary.select("n", "mean", "std", "min", "_quantiles.*", "max")


def count_above_quantile(frequencies: DataFrame, probability: float) -> DataFrame:
    """Return a single row with the total count ``n``, quantile ``threshold`` and ``n_outliers`` strictly above it."""
    threshold = exact_quantile(frequencies, probability)
    weight = col("weight")
    return frequencies.select(
        zeroifnull(F.sum(weight)).alias("n"),
        threshold.alias("threshold"),
        zeroifnull(F.sum(when(col("value") > threshold, weight))).alias("n_outliers"),
    )


def values_below_quantile(frequencies: DataFrame, probability: float) -> DataFrame:
    """Filter a frequency table to the values strictly below its overall exact quantile."""
    return frequencies.filter(col("value") < exact_quantile(frequencies, probability))


def rows_below_quantile(df: DataFrame, value: str, probability: float) -> DataFrame:
    """Return the rows whose ``value`` is strictly below its exact quantile, which is added as ``threshold``."""
    df = materialize(df)
    threshold = exact_quantile(frequency_table(df, value), probability)
    return df.filter(col(value) < threshold).withColumn("threshold", threshold)
