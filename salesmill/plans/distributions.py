"""Queries that compute the data for the distribution charts of USD transaction amounts."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics import charts
from salesmill.operators.boxplots import boxplot, estimated_boxplot
from salesmill.operators.quantiles import frequency_table, rows_below_quantile
from salesmill.plans.facts import REPORT_ROWS_SQL
from salesmill.plans.feeds import Feeds
from salesmill.sources.scratch import materialize


def _amount_frequencies(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> DataFrame:
    return frequency_table(
        Feeds(spark, data_dir).report_rows, "amount_usd", group_columns
    )


def trim_below_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows whose USD amount is strictly below the exact 0.95 quantile."""
    transactions = Feeds(spark, data_dir).report_rows.select(
        "txn_id", "date", "category", "amount_usd"
    )
    return rows_below_quantile(transactions, "amount_usd", charts.TRIM_QUANTILE)


TRIM_BELOW_QUANTILE_SQL = f"""
    SELECT txn_id, date, category, amount_usd, quantile_cont(amount_usd, 0.95) OVER () AS threshold
    FROM ({REPORT_ROWS_SQL}) QUALIFY amount_usd < threshold
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
        WITH placed AS (
            SELECT a, b, least(floor((x - a) / (b - a) * {bins}), {bins - 1})::BIGINT AS bin
            FROM (
                SELECT x, if(low = high, low - 0.5, low) AS a, if(low = high, high + 0.5, high) AS b
                FROM (SELECT x, min(x) OVER () AS low, max(x) OVER () AS high FROM ({values_sql}))
            )
        )
        SELECT bin, a + (b - a) * bin / {bins} AS lo, a + (b - a) * (bin + 1) / {bins} AS hi, coalesce(n, 0) AS n
        FROM (SELECT a, b, unnest(range({bins})) AS bin FROM (SELECT DISTINCT a, b FROM placed))
        LEFT JOIN (SELECT bin, count(*) AS n FROM placed GROUP BY bin) USING (bin)
    """


def histogram_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of the amounts below the 0.95 quantile."""
    return charts.build_trimmed_histogram(
        charts.trim_long_tail(_amount_frequencies(spark, data_dir))
    )


HISTOGRAM_TRIMMED_SQL = _histogram_sql(
    f"SELECT amount_usd AS x FROM ({TRIM_BELOW_QUANTILE_SQL})", 50
)


def histogram_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100-bin log-scale histogram of all positive amounts to show the long tail."""
    return charts.build_log_scale_histogram(_amount_frequencies(spark, data_dir))


HISTOGRAM_LOG_SQL = f"""
    SELECT bin, pow(10, lo) AS lo, pow(10, hi) AS hi, n
    FROM ({_histogram_sql(f"SELECT log10(amount_usd) AS x FROM ({REPORT_ROWS_SQL}) WHERE amount_usd > 0", 100)})
"""


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gaussian kernel density estimate (KDE) of the trimmed amounts, scaled to the histogram counts."""
    return charts.estimate_trimmed_density(
        charts.trim_long_tail(_amount_frequencies(spark, data_dir))
    )


KDE_CURVE_SQL = f"""
    SELECT point, a + (b - a) * point / 199 AS x,
           (b - a) / 50 * sum(exp(-pow((a + (b - a) * point / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM (
        SELECT *, unnest(range(200)) AS point
        FROM (
            SELECT amount_usd AS v, min(v) OVER () AS a, max(v) OVER () AS b,
                   stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
            FROM ({TRIM_BELOW_QUANTILE_SQL})
        )
        WHERE a < b
    )
    GROUP BY point, a, b
"""


def approx_kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KDE curve from binned amounts, with an error of at most 1% of its peak."""
    return charts.estimate_trimmed_density(
        charts.trim_long_tail(_amount_frequencies(spark, data_dir)), exact=False
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per category."""
    return boxplot(_amount_frequencies(spark, data_dir, "category"), "category")


_WHISKERED_SQL = f"""
    SELECT *,
           least(min(amount_usd) FILTER (amount_usd >= q1 - 1.5 * (q3 - q1)) OVER box, q1) AS whisker_lo,
           greatest(max(amount_usd) FILTER (amount_usd <= q3 + 1.5 * (q3 - q1)) OVER box, q3) AS whisker_hi
    FROM ({REPORT_ROWS_SQL}) JOIN (
        SELECT category, quantile_cont(amount_usd, 0.25) AS q1, quantile_cont(amount_usd, 0.5) AS median,
               quantile_cont(amount_usd, 0.75) AS q3
        FROM ({REPORT_ROWS_SQL}) GROUP BY category
    ) USING (category)
    WINDOW box AS (PARTITION BY category)
"""
BOXPLOT_STATS_SQL = f"""
    SELECT category, count(*) AS n, q1, median, q3, whisker_lo, whisker_hi,
           count(*) FILTER (amount_usd NOT BETWEEN whisker_lo AND whisker_hi) AS n_outliers
    FROM ({_WHISKERED_SQL}) GROUP BY ALL
"""


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions outside their category's box plot whiskers."""
    df = materialize(Feeds(spark, data_dir).report_rows.select(*charts.OUTLIER_COLUMNS))
    return charts.find_category_outliers(
        df, boxplot(frequency_table(df, "amount_usd", ["category"]), "category")
    )


BOXPLOT_OUTLIERS_SQL = f"""
    SELECT txn_id, date, customer_id, category, amount_usd, if(amount_usd < whisker_lo, 'low', 'high') AS side,
           if(amount_usd < whisker_lo, whisker_lo, whisker_hi) AS whisker
    FROM ({_WHISKERED_SQL}) WHERE amount_usd NOT BETWEEN whisker_lo AND whisker_hi
"""


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate box plot statistics per category using quantile sketches, with a rank error of at most 0.001."""
    return estimated_boxplot(
        Feeds(spark, data_dir).report_rows, "category", "amount_usd"
    )
