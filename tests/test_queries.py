"""Test every catalog query against its DuckDB reference SQL on regular, edge-case and empty feeds."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from salesmill.plans.catalog import all_queries
from salesmill.plans.feeds import Feeds
from salesmill.session import temporary_settings
from salesmill.sources.scratch import materialize, scratch_scope
from tests.support import assert_matches_sql, get_physical_plan, collect_rows

QUERIES = all_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the plan of every intermediate table a query writes, not just its final result."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable(df)
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


def test_detects_cross_join_in_materialized_result(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def check(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    with scratch_scope():
        result = query.run(spark, folder)
        assert_scalable(result)
        if query.sql:
            assert_matches_sql(result, query.sql, folder)
        else:
            collect_rows(result)


@pytest.fixture(scope="module")
def running_checks(request, spark):
    """Start the selected cases of the test below concurrently, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_gives_its_result
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["feeds"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["feeds"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_its_result(running_checks, name, feeds):
    running_checks[name, feeds].result()


@pytest.mark.parametrize(
    "name",
    [
        "fact_transactions",
        "rejected_transactions",
        "duplicate_conflicts",
        "csv_scan",
        "merge_new_transactions",
        "boxplot_outliers",
        "country_category_heatmap",
        "revenue_concentration",
        "category_cross_sell",
    ],
)
def test_results_unchanged_without_small_data_optimizations(
    spark, awkward_dir, no_broadcasts, monkeypatch, name
):
    monkeypatch.setattr("salesmill.sources.scratch.MAX_SUMMARY_BYTES", 0)
    monkeypatch.setattr("salesmill.operators.joins.HOT_KEY_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("salesmill.operators.quantiles.MAX_BYTES_IN_ONE_TASK", 1)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["report_rows", "stage_job", "merge_new_transactions", "row_count_funnel"]
)
def test_results_unchanged_when_feeds_are_prefiltered(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("salesmill.core.transactions.worth_sifting", lambda raw: True)
    check(spark, name, awkward_dir)


def test_daily_aggregate_shuffles_twice_and_prunes_columns(spark, data_dir):
    plan = get_physical_plan(Feeds(spark, data_dir).agg_daily)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "row_number(), 1, Partial" in plan
    assert not [
        column
        for column in ("note", "status", "price_list", "signup_ts")
        if column in plan
    ]


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == list(QUERIES)
