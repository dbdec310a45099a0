"""Standard sales reports and key insights.

Reports take a *cube*: report rows aggregated by :func:`sales_cube` over at least the dimensions they use. One scan
of the facts can therefore feed every report, and the remaining work runs on small aggregates. Matrix reports read
their cube several times, so materialize it first.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    sqrt,
    when,
    zeroifnull,
)

from salesmill.core.facts import AGGREGATE_FILTER, REPORT_FILTER
from salesmill.functions.numbers import to_millions
from salesmill.functions.times import WEEKDAYS, format_weekday
from salesmill.operators.matrix import fill_matrix
from salesmill.operators.profiling import stack
from salesmill.operators.ranking import rank_rows, top_k, with_position
from salesmill.sources.scratch import create_literal_table, materialize_summary

INSIGHT_DIMENSIONS = ("region", "country", "category", "weekday")
TOP_COUNTRIES = 20


def _count_and_sum(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        count("*").alias("n_transactions"), F.sum("amount_usd").alias("total_usd")
    )


def sales_cube(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate ``n_transactions`` and ``total_usd`` by ``dimensions``."""
    return _count_and_sum(rows.groupBy(*dimensions))


def roll_up(cube: DataFrame, *dimensions: str) -> DataFrame:
    """Roll up a cube or the daily aggregate to fewer dimensions."""
    return cube.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("n_transactions", "total_usd"))
    )


def category_stats(cube: DataFrame) -> DataFrame:
    """Compute mean transaction value, revenue and transaction count per category, ranked by revenue."""
    ranked = rank_rows(
        materialize_summary(roll_up(cube, "category")), [desc("total_usd"), "category"]
    )
    mean_usd = col("total_usd") / col("n_transactions")
    return ranked.select(
        "category",
        mean_usd.alias("mean_usd"),
        "total_usd",
        "n_transactions",
        "position",
    )


def region_marketing_pivot(cube: DataFrame) -> DataFrame:
    """Return zero-filled revenue for every region and marketing source, with the region total."""
    cells = fill_matrix(
        roll_up(cube, "region", "marketing_source"),
        "region",
        "marketing_source",
        "total_usd",
    )
    region_total = F.sum("total_usd").over(Window.partitionBy("region"))
    return cells.drop("column_position").withColumn("region_total_usd", region_total)


def marketing_stacked_bars(pivot: DataFrame) -> DataFrame:
    """Build bar segments in millions from :func:`region_marketing_pivot`; positives stack up, negatives down."""
    preceding_window = (
        Window.partitionBy("region")
        .orderBy("marketing_source")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    millions = col("millions")
    positive_base, negative_base = (
        F.sum(when(condition, millions)).over(preceding_window)
        for condition in (millions > 0, millions < 0)
    )
    return (
        pivot.select(
            "region",
            "marketing_source",
            to_millions(col("total_usd")).alias("millions"),
        )
        .withColumn(
            "base",
            zeroifnull(when(millions > 0, positive_base).otherwise(negative_base)),
        )
        .withColumn("top", col("base") + millions)
    )


def daily_sales(daily_cube: DataFrame) -> DataFrame:
    """Sum revenue for each day with sales, from the daily aggregate or any cube with a ``date``."""
    return daily_cube.groupBy("date").agg(F.sum("total_usd").alias("total_usd"))


def aggregate_sales_by_day(facts: DataFrame) -> DataFrame:
    """Compute :func:`daily_sales` directly from the facts, for use when the daily aggregate is not materialized."""
    return daily_sales(sales_cube(facts.filter(AGGREGATE_FILTER), "date"))


def daily_sales_series(agg_daily: DataFrame) -> DataFrame:
    """Return :func:`daily_sales` numbered in date order for the line chart."""
    return with_position(daily_sales(agg_daily), ["date"])


def aggregate_by_weekday(cube: DataFrame) -> DataFrame:
    """Return the cube's totals for Monday (``position`` 1) to Sunday; null for a weekday without sales."""
    weekdays = create_literal_table(
        cube.sparkSession,
        enumerate(WEEKDAYS, 1),
        {"position": "bigint", "weekday": "string"},
    )
    weekday_totals = weekdays.join(roll_up(cube, "weekday"), "weekday", "left")
    return weekday_totals.select("position", "weekday", "n_transactions", "total_usd")


def weekday_sales(cube: DataFrame) -> DataFrame:
    """Return revenue for Monday to Sunday in USD and in millions; null for a weekday without sales."""
    return (
        aggregate_by_weekday(cube)
        .drop("n_transactions")
        .withColumn("total_millions", to_millions(col("total_usd")))
    )


def _build_country_category_cells(
    cube: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    return fill_matrix(
        roll_up(cube, "country", "category"),
        "country",
        "category",
        "n_transactions",
        countries,
    )


def country_category_crosstab(cube: DataFrame) -> DataFrame:
    """Return zero-filled transaction counts for every country and category."""
    return _build_country_category_cells(cube).drop("column_position")


def get_crosstab_shape(cube: DataFrame) -> DataFrame:
    """Return one row with ``n_countries`` and ``n_categories`` of the country-by-category matrix."""
    return cube.selectExpr(
        "count(DISTINCT country) AS n_countries",
        "count(DISTINCT category) AS n_categories",
    )


def get_top_countries(cube: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """Return the ``k`` countries with the most transactions."""
    return top_k(
        roll_up(cube, "country").drop("total_usd"),
        [desc("n_transactions"), "country"],
        k,
    )


def filter_top_countries(
    rows: DataFrame, cube: DataFrame, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Filter to the cube's top ``k`` countries by transaction count. The broadcast side has at most ``k`` rows."""
    return rows.join(broadcast(get_top_countries(cube, k)), "country", "left_semi")


def country_category_heatmap(cube: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """Return the crosstab cells of the top ``k`` countries, with their alphabetical row and column positions."""
    countries = with_position(
        get_top_countries(cube, k).select("country"), ["country"], "row_position"
    )
    return _build_country_category_cells(cube, countries)


def flag_country_category_anomalies(
    crosstab: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Compare each cell with its expected count under independence and flag Pearson residuals beyond ``threshold``."""
    observed = col("n_transactions")
    expected = col("expected")
    residual = col("residual")
    country_total, category_total = (
        F.sum(observed).over(Window.partitionBy(dimension))
        for dimension in ("country", "category")
    )
    return (
        crosstab.withColumn("_total", crosstab.select(F.sum(observed)).scalar())
        .withColumn(
            "expected", country_total.cast("double") * category_total / col("_total")
        )
        .withColumns(
            {
                "lift": observed / expected,
                "residual": (observed - expected) / sqrt(expected),
            }
        )
        .withColumn(
            "flag",
            when(residual > threshold, "high")
            .when(residual < -threshold, "low")
            .otherwise("normal"),
        )
        .drop("_total")
    )


def get_top_by_revenue(cube: DataFrame, dimension: str) -> DataFrame:
    """Return the value of ``dimension`` with the highest ``total_usd``, breaking ties by ascending name or date."""
    totals = cube.groupBy(dimension).agg(F.sum("total_usd").alias("total_usd"))
    return totals.orderBy(desc("total_usd"), dimension).limit(1)


def peak_weekday(cube: DataFrame) -> DataFrame:
    """The weekday with the highest revenue; ties go to the earliest from Monday."""
    weekday_totals = weekday_sales(cube).filter("total_usd IS NOT NULL")
    return (
        weekday_totals.orderBy(desc("total_usd"), "position")
        .limit(1)
        .select("weekday", "total_usd")
    )


def insights(cube: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return ``insight``, ``subject`` and ``value`` rows. Both inputs are read repeatedly; materialize them first."""
    top_results = {
        "top_category": get_top_by_revenue(cube, "category"),
        "top_region": get_top_by_revenue(cube, "region"),
        "peak_day": get_top_by_revenue(daily_totals, "date"),
        "peak_weekday": peak_weekday(cube),
    }
    insight_dfs = {
        name: df.selectExpr(f"string({df.columns[0]}) AS subject", "total_usd AS value")
        for name, df in top_results.items()
    }
    shape = get_crosstab_shape(cube).unpivot(
        [], ["n_countries", "n_categories"], "insight", "value"
    )
    return stack(insight_dfs, "insight").unionByName(shape, allowMissingColumns=True)


def compute_insights_from_facts(facts: DataFrame) -> DataFrame:
    """Compute :func:`insights` in one scan of the facts, using grouping sets for the date and the other dimensions."""
    df = facts.filter(AGGREGATE_FILTER).withColumns(
        {"weekday": format_weekday("ts"), "reported": expr(REPORT_FILTER)}
    )
    group_columns = [*INSIGHT_DIMENSIONS, "reported"]
    totals = materialize_summary(
        _count_and_sum(
            df.groupingSets([group_columns, ["date"]], *group_columns, "date")
        )
    )
    return insights(totals.filter("reported"), totals.filter("date IS NOT NULL"))
