"""The report phase: build the insights, report tables and chart data from the published outputs."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics import charts, reports
from salesmill.core.facts import report_rows
from salesmill.jobs import layout
from salesmill.jobs.publish import read_published
from salesmill.operators.boxplots import boxplot
from salesmill.operators.matrix import write_wide_matrix
from salesmill.operators.profiling import stack
from salesmill.operators.quantiles import frequency_table
from salesmill.session import run_concurrently
from salesmill.sources import files
from salesmill.sources.parquet_tables import write_parquet
from salesmill.sources.scratch import materialize, scratch_scope, materialize_summary

log = logging.getLogger(__name__)

_USED_COLUMNS = tuple(
    dict.fromkeys(
        (*charts.OUTLIER_COLUMNS, *reports.INSIGHT_DIMENSIONS, "marketing_source")
    )
)

# The row, column and value fields of each wide matrix, and the report table that holds it in long format.
MATRICES = {
    "region_marketing_matrix": ("region", "marketing_source", "total_usd"),
    "country_category_matrix": ("country", "category", "n_transactions"),
}
_LONG_FORMAT_TABLES = dict(
    zip(MATRICES, ("region_marketing_pivot", "country_category_crosstab"))
)


def write_matrix(name: str, cube: DataFrame, output_dir: str) -> None:
    """Overwrite one of :data:`MATRICES` under ``reports``, from a materialized cube that has both its dimensions."""
    write_wide_matrix(
        cube, *MATRICES[name], files.join_path(output_dir, layout.REPORTS, name)
    )


def _make_report_builders(
    facts: DataFrame, agg_daily: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Compute the shared summaries and return a builder function for each report."""
    spark = facts.sparkSession
    by_source = reports.sales_cube(facts, "region", "marketing_source")
    cube, pivot, daily, amount_counts = run_concurrently(
        spark,
        {
            "cube": lambda: materialize_summary(
                reports.sales_cube(facts, *reports.INSIGHT_DIMENSIONS)
            ),
            "pivot": lambda: materialize_summary(
                reports.region_marketing_pivot(materialize_summary(by_source))
            ),
            "daily": lambda: materialize_summary(reports.daily_sales(agg_daily)),
            "amounts": lambda: frequency_table(facts, "amount_usd", by=["category"]),
        },
    ).values()
    crosstab, trimmed, boxplot_stats = run_concurrently(
        spark,
        {
            "crosstab": lambda: materialize_summary(
                reports.country_category_crosstab(cube)
            ),
            "trimmed": lambda: charts.trim_long_tail(amount_counts),
            "boxes": lambda: materialize_summary(boxplot(amount_counts, "category")),
        },
    ).values()
    return {
        "insights": lambda: reports.insights(cube, daily),
        "kde_curve": lambda: charts.estimate_trimmed_density(trimmed),
        "histogram_trimmed": lambda: charts.build_trimmed_histogram(trimmed),
        "histogram_log": lambda: charts.build_log_scale_histogram(amount_counts),
        "boxplot_stats": lambda: boxplot_stats,
        "boxplot_outliers": lambda: charts.find_category_outliers(facts, boxplot_stats),
        "category_stats": lambda: reports.category_stats(cube),
        "daily_sales_series": lambda: reports.daily_sales_series(daily),
        "weekday_sales": lambda: reports.weekday_sales(cube),
        "region_marketing_pivot": lambda: pivot,
        "marketing_stacked_bars": lambda: reports.marketing_stacked_bars(pivot),
        "country_category_crosstab": lambda: crosstab,
        "country_category_heatmap": lambda: reports.country_category_heatmap(cube),
    }


def run_report(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite every table under ``reports`` in ``output_dir``, log the insights and return the tables by name.

    The published facts are parsed once, into a narrow scratch table shared by all reports. The wide matrices
    are also written, and are returned in long format.

    Raises:
        FileNotFoundError: if either published output is missing.
    """
    facts = read_published(spark, output_dir, layout.FACTS)
    agg_daily = read_published(spark, output_dir, layout.AGG_DAILY)

    def write_report(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return write_parquet(build(), files.join_path(output_dir, layout.REPORTS, name))

    with scratch_scope():
        builders = _make_report_builders(
            materialize(report_rows(facts).select(*_USED_COLUMNS)), agg_daily
        )
        tables = run_concurrently(
            spark,
            {
                name: partial(write_report, name, build)
                for name, build in builders.items()
            },
        )
    matrix_writers = {
        name: partial(write_matrix, name, tables[source], output_dir)
        for name, source in _LONG_FORMAT_TABLES.items()
    }
    run_concurrently(spark, matrix_writers)
    for insight, subject, value in tables["insights"].collect():
        log.info(
            "Finding %s: %s",
            insight,
            f"{subject} ({value:,.2f} USD)" if subject else int(value),
        )
    return tables


def unpivot_core_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the five core reports of :func:`run_report` into a long-format dashboard table with one row per cell."""
    measures = ["mean_usd", "total_usd", "n_transactions"]
    cells = {
        "category_stats": tables["category_stats"].unpivot(
            "category", measures, "measure", "value"
        ),
        "region_marketing_pivot": tables["region_marketing_pivot"].select(
            "region", "marketing_source", "total_usd"
        ),
        "daily_sales_series": tables["daily_sales_series"].selectExpr(
            "string(date)", "'total_usd'", "total_usd"
        ),
        "weekday_sales": tables["weekday_sales"].selectExpr(
            "weekday", "'total_usd'", "total_usd"
        ),
        "country_category_crosstab": tables["country_category_crosstab"],
    }
    return stack(
        {
            name: table.toDF("row_label", "column_label", "value")
            for name, table in cells.items()
        },
        "report",
    )
