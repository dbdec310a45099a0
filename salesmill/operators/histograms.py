"""Histograms and density curves of a frequency table (see :mod:`salesmill.operators.quantiles`)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log10,
    rint,
    sequence,
    try_divide,
)

from salesmill.operators.quantiles import moments
from salesmill.sources.scratch import create_literal_table

HISTOGRAM_SCHEMA = {"bin": "bigint", "lo": "double", "hi": "double", "n": "bigint"}
CURVE_SCHEMA = {"point": "bigint", "x": "double", "y": "double"}

# Distance in bandwidths beyond which the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
CELLS_PER_BANDWIDTH = 32

# Within the cutoff, the Taylor series argument is at most 39 / 64, so 17 terms give a relative error below 1e-17.
# An odd number of terms keeps the truncated series non-negative.
EXACT_TERMS = 17
ESTIMATE_TERMS = 3


def _sum_per_slot(
    df: DataFrame, slot: Column, amount: Column, n_slots: int
) -> DataFrame:
    """Sum ``amount`` as ``total`` for each ``slot`` from 0 to ``n_slots - 1``, filling empty slots with 0."""
    zeros = df.sparkSession.range(n_slots, numPartitions=1).select("id", lit(0))
    amounts = df.select(slot.alias("slot"), amount.alias("amount")).union(zeros)
    return amounts.groupBy("slot").agg(F.sum("amount").alias("total"))


def histogram(frequencies: DataFrame, bins: int) -> DataFrame:
    """Compute a histogram with ``bins`` equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes the maximum. If there is only one distinct value, the range is padded by 0.5 on each side.
    """
    low, high = frequencies.select(F.min("value"), F.max("value")).first()
    if low is None:
        return create_literal_table(frequencies.sparkSession, [], HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    span = high - low

    normalized = try_divide(col("value") - low, lit(span))
    counts = _sum_per_slot(
        frequencies, least(floor(normalized * bins), lit(bins - 1)), col("weight"), bins
    )
    slot = col("slot")
    return counts.select(
        slot, low + span * slot / bins, low + span * (slot + 1) / bins, "total"
    ).toDF(*HISTOGRAM_SCHEMA)


def log_histogram(frequencies: DataFrame, bins: int) -> DataFrame:
    """Compute a histogram of the positive values with log10-spaced bins. Bin edges are in the original units."""
    log_frequencies = frequencies.filter("value > 0").withColumn(
        "value", log10("value")
    )
    return histogram(log_frequencies, bins).withColumns(
        {edge: F.pow(10.0, edge) for edge in ("lo", "hi")}
    )


def _cell_sums(frequencies: DataFrame, position: Column, n_terms: int) -> DataFrame:
    """Bin values into narrow cells by ``position`` (in bandwidths) and return each cell's ``centre`` and ``sums``.

    For a value at offset ``d`` and an evaluation point at offset ``u`` from the cell centre, exp(-(u - d)^2 / 2)
    equals exp(-u^2 / 2) times the sum over k of u^k / k! * d^k * exp(-d^2 / 2). Each cell aggregates the factors
    d^k * exp(-d^2 / 2), which do not depend on ``u``.
    """
    centre = rint(position * CELLS_PER_BANDWIDTH) / CELLS_PER_BANDWIDTH
    offsets = frequencies.select(
        "weight", centre.alias("centre"), (position - centre).alias("d")
    )
    d = col("d")
    factors = [col("weight") * exp(-d * d / 2)]
    while len(factors) < n_terms:
        factors.append(factors[-1] * d)
    return offsets.groupBy("centre").agg(array(*map(F.sum, factors)).alias("sums"))


def _kernel_mass(u: Column, n_terms: int) -> Column:
    """Evaluate the kernel sum of a :func:`_cell_sums` cell at ``u`` bandwidths from its centre, using Horner's rule."""
    sums = col("sums")
    series = sums[n_terms - 1]
    for k in range(n_terms - 1, 0, -1):
        series = sums[k - 1] + u / k * series
    return exp(-u * u / 2) * series


def density_curve(
    frequencies: DataFrame, bins: int, n_points: int = 200, exact: bool = True
) -> DataFrame:
    """Compute a Gaussian kernel density estimate, scaled to the counts of a histogram with ``bins`` bins.

    The bandwidth follows Scott's rule. The curve is evaluated at ``n_points`` evenly spaced points from the minimum
    to the maximum, and is empty if there are fewer than two distinct values.

    Uses a fast Gauss transform (Yang, Duraiswami, Gumerov and Davis, 2003): values are aggregated into cells in one
    pass, and kernels are then evaluated per cell rather than per value. With ``exact``, the result is accurate to
    double precision; otherwise each cell keeps three series terms, and the error stays well below 1% of the peak.
    """
    n, _, std, low, high = moments(frequencies).first()
    if n < 2 or low == high:
        return create_literal_table(frequencies.sparkSession, [], CURVE_SCHEMA)
    bandwidth = std * n**-0.2
    span = high - low
    last_point = n_points - 1
    n_terms = EXACT_TERMS if exact else ESTIMATE_TERMS

    centre = col("centre")
    spacing = span / last_point / bandwidth
    points_within_cutoff = sequence(
        greatest(floor((centre - KERNEL_CUTOFF) / spacing), lit(0)),
        least(ceil((centre + KERNEL_CUTOFF) / spacing), lit(last_point)),
    )
    kernels = (
        _cell_sums(frequencies, (col("value") - low) / bandwidth, n_terms)
        .withColumn("point", explode(points_within_cutoff))
        .withColumn("u", col("point") * spacing - centre)
    )
    kernel_sums = _sum_per_slot(
        kernels, col("point"), _kernel_mass(col("u"), n_terms), n_points
    )
    scale = span / bins / (bandwidth * math.sqrt(2 * math.pi))
    return kernel_sums.select(
        "slot", low + span * col("slot") / last_point, col("total") * scale
    ).toDF(*CURVE_SCHEMA)
