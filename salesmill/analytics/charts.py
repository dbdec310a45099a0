"""Profile summaries and chart data for the distribution of transaction amounts.

Chart functions take a frequency table of ``amount_usd`` (see :mod:`salesmill.operators.quantiles`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, lit, posexplode, struct

from salesmill.operators.boxplots import filter_outside_whiskers
from salesmill.operators.histograms import density_curve, histogram, log_histogram
from salesmill.operators.quantiles import (
    QUARTILES,
    quantile_sketch,
    values_below_quantile,
)

AMOUNT_QUANTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}
PROFILE_PERMILLES = (10, 250, 500, 750, 950, 990, 999)
OUTLIER_QUANTILE = 0.999
TRIM_QUANTILE = 0.95
TRIMMED_BINS = 50
LOG_BINS = 100

OUTLIER_COLUMNS = ("txn_id", "date", "customer_id", "category", "amount_usd")


def trim_long_tail(frequencies: DataFrame) -> DataFrame:
    """Keep values strictly below ``TRIM_QUANTILE`` for the linear-scale histogram and its density curve."""
    return values_below_quantile(frequencies, TRIM_QUANTILE)


def build_trimmed_histogram(trimmed: DataFrame) -> DataFrame:
    """Build a histogram from the output of :func:`trim_long_tail`."""
    return histogram(trimmed, TRIMMED_BINS)


def estimate_trimmed_density(trimmed: DataFrame, exact: bool = True) -> DataFrame:
    """Estimate the density curve overlaid on the histogram from :func:`build_trimmed_histogram`."""
    return density_curve(trimmed, TRIMMED_BINS, exact=exact)


def build_log_scale_histogram(frequencies: DataFrame) -> DataFrame:
    """Build a log-scale histogram of all positive values."""
    return log_histogram(frequencies, LOG_BINS)


def find_category_outliers(df: DataFrame, box_stats: DataFrame) -> DataFrame:
    """Return the transactions outside the box plot whiskers of their category."""
    return filter_outside_whiskers(
        df.select(*OUTLIER_COLUMNS), box_stats, "category", "amount_usd"
    )


def estimate_amount_quantiles(
    staged: DataFrame,
    permilles: Sequence[int] = PROFILE_PERMILLES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate local and USD amount quantiles in one pass, returning ``measure``, ``permille``, ``n`` and ``value``."""
    probabilities = [permille / 1000 for permille in permilles]
    summaries = (
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            quantile_sketch(measure, probabilities, rank_error).alias("estimates"),
        )
        for measure in ("amount", "amount_usd")
    )
    return (
        staged.agg(array(*summaries).alias("summaries"))
        .selectExpr("inline(summaries)")
        .select("*", posexplode(lit(list(permilles))).alias("place", "permille"))
        .selectExpr(
            "measure", "bigint(permille) AS permille", "n", "estimates[place] AS value"
        )
    )
