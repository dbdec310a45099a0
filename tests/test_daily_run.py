"""End-to-end tests for the daily run, from CSV input to reports, including failure handling."""

import logging
import re
from dataclasses import dataclass, field, replace
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from salesmill.core.transactions import MIXED_FORMAT_RULES, CleaningRules
from salesmill.jobs.extract import extract
from salesmill.jobs.publish import publish, read_published
from salesmill.jobs.refresh import PHASES, DailyRun, full_refresh
from salesmill.jobs.report import run_report
from salesmill.jobs.stage import run_stage, write_staging
from salesmill.jobs.transform import transform
from salesmill.schemas import FACTS
from salesmill.session import temporary_settings
from tests.awkward import HEADER, RECORD
from tests.shop import SHOP_FEEDS
from tests.support import (
    assert_rows_equal,
    get_compression_codecs,
    line,
    get_physical_plan,
    write_lines,
    write_raw_folder,
)

SHOP_TOTALS = [
    ("txns_cleaned", "staging", 7, 1406.8),
    ("customers_cleaned", "staging", 4, None),
    ("products_cleaned", "staging", 2, None),
    ("fact_transactions", "output", 7, 1406.8),
    ("agg_daily", "output", 4, 1383.0),
]


def get_run_folders(root: Path) -> tuple[str, str, str]:
    return str(root / "raw"), str(root / "staging"), str(root / "output")


@pytest.fixture
def run(spark, tmp_path) -> DailyRun:
    write_raw_folder(tmp_path / "raw", SHOP_FEEDS)
    return DailyRun(spark, *get_run_folders(tmp_path), retry_delay=0)


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def counts(spark, root) -> dict:
    """Run a full refresh under ``root`` without an exchange rates feed and return its row counts."""
    write_raw_folder(
        root / "raw",
        {name: rows for name, rows in SHOP_FEEDS.items() if name != "exchange_rates"},
    )
    return full_refresh(spark, *get_run_folders(root))


@pytest.mark.usefixtures("counts")
class TestAFinishedRun:
    def test_row_counts_reconcile(self, counts):
        expected = {
            "transactions_read": 13,
            "duplicate": 3,
            "critical_null": 1,
            "null_customer_id": 1,
            "null_ts": 0,
            "null_amount": 0,
            "bad_timestamp": 1,
            "bad_amount": 1,
            "transactions_staged": 7,
            "status_paid": 5,
            "status_unknown": 2,
            "customers_read": 4,
            "countries_filled": 1,
        }
        assert {name: counts["stage"][name] for name in expected} == expected
        assert (
            counts["transform"]
            == counts["publish"]
            == {"fact_transactions": 7, "agg_daily": 4}
        )

    def test_uses_default_exchange_rates(self, spark, root):
        assert_rows_equal(
            DailyRun(spark, *get_run_folders(root)).stored_totals(), SHOP_TOTALS
        )

    def test_preserves_file_order_and_extra_columns(self, root):
        staged_pdf = pd.read_parquet(root / "staging" / "txns_cleaned")
        assert sorted(staged_pdf.seq) == [1, 5, 8, 9, 10, 11, 12]
        assert "note" in staged_pdf.columns

    def test_profiles_staged_rows(self, root):
        stats_pdf = pd.read_parquet(
            root / "staging" / "profile" / "describe_amount_usd"
        )
        assert stats_pdf[["n", "min", "p50", "max"]].values.tolist() == [
            [7, -4, 10, 1350]
        ]

    def test_publishes_csv_readable_by_pandas(self, root):
        facts_pdf = pd.concat(
            map(pd.read_csv, (root / "output" / "fact_transactions").glob("*.csv"))
        )
        assert list(facts_pdf.columns) == list(FACTS)
        refund = facts_pdf.set_index("txn_id").loc[
            "t3", ["ts", "date", "region", "amount_usd"]
        ]
        assert refund.tolist() == ["2025-03-04 09:00:00", "2025-03-04", "EU", 1350.0]

    def test_writes_insights_and_wide_matrices(self, root):
        reports_dir = root / "output" / "reports"
        assert set(pd.read_parquet(reports_dir / "insights").subject) == {
            "toys",
            "EU",
            "2025-03-04",
            "Tuesday",
            None,
        }
        matrix_pdf = pd.read_parquet(
            reports_dir / "country_category_matrix" / "block=0"
        )
        assert list(matrix_pdf.columns) == ["country", "books", "toys"]
        assert_rows_equal(
            matrix_pdf.itertuples(index=False),
            [("ES", 0, 1), ("US", 2, 0), ("Unknown", 1, 0)],
        )


def test_resume_reuses_staging_and_next_run_removes_stale_files(
    run, tmp_path, monkeypatch
):
    def interrupted_publish(self):
        partial_file = tmp_path / "output" / "agg_daily" / "part-0.csv"
        partial_file.parent.mkdir(parents=True)
        partial_file.write_text(
            "date,region,country,category,n_transactions,total_usd\n2025-03-03,NORTHAM"
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyRun, "publish", interrupted_publish)
        run.run()
    staged_files = set((tmp_path / "staging").rglob("*.parquet"))
    run.run(resume=True)
    assert set((tmp_path / "staging").rglob("*.parquet")) == staged_files
    assert_rows_equal(run.stored_totals(), SHOP_TOTALS)

    previous_files = set(tmp_path.rglob("part-*"))
    write_raw_folder(tmp_path / "raw", {"raw_transactions": [line(1, "only")]})
    assert run.run()["publish"] == {"fact_transactions": 1, "agg_daily": 1}
    assert previous_files.isdisjoint(tmp_path.rglob("part-*"))


def test_extra_columns_with_conflicting_or_special_names_are_preserved_and_typed(
    spark, run, tmp_path
):
    lines = [
        f"{HEADER},seq,defect,date,_place,a.b",
        f"t1,{RECORD},9,scratch,today,1.5,007",
        f"t1,{RECORD},1,,,NA,x",
    ]
    write_lines(tmp_path / "raw" / "transactions.csv", lines)
    run_stage(spark, run.raw_dir, run.staging_dir, CleaningRules(type_extras=True))
    staged_df = spark.read.parquet(str(tmp_path / "staging" / "txns_cleaned"))
    extras_df = staged_df.select(
        "seq", "seq (2)", "defect", "date (2)", "_place", "`a.b`"
    )
    assert_rows_equal(extras_df, [(1, 9, "scratch", "today", 1.5, "007")])
    assert [dtype for _, dtype in extras_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "double",
        "string",
    ]


@dataclass
class StubRun(DailyRun):
    """A DailyRun stub that records phase calls and raises once for each entry in ``failures``."""

    failures: list[str] = field(default_factory=list)
    calls: list[str] = field(default_factory=list)

    def run_phase(self, phase: str) -> dict:
        self.calls.append(phase)
        if phase in self.failures:
            self.failures.remove(phase)
            raise OSError(phase)
        return {}


@pytest.fixture
def scripted(spark, tmp_path) -> StubRun:
    return StubRun(spark, *get_run_folders(tmp_path), retry_delay=0)


def test_retries_failed_phase(scripted):
    scripted.failures = ["extract"]
    scripted.run()
    assert scripted.calls == [
        "stage",
        "extract",
        "extract",
        "transform",
        "publish",
        "report",
    ]


@pytest.mark.parametrize("phase", PHASES)
def test_aborts_after_second_failure_and_resumes_from_failed_phase(scripted, phase):
    phase_index = PHASES.index(phase)
    scripted.failures = [phase, phase]
    with pytest.raises(OSError, match=phase):
        scripted.run()
    assert scripted.calls == [*PHASES[:phase_index], phase, phase]
    scripted.calls.clear()
    assert list(scripted.run(resume=True)) == list(PHASES)
    assert scripted.calls == list(PHASES[phase_index:])


def test_resume_after_completed_run_starts_new_run(scripted):
    scripted.run()
    scripted.run(resume=True)
    assert scripted.calls == [*PHASES, *PHASES]


def test_resume_reruns_staging_when_cleaning_rules_change(scripted):
    with pytest.raises(OSError):
        replace(
            scripted,
            rules=MIXED_FORMAT_RULES,
            failures=["publish"],
            calls=[],
            retries=0,
        ).run()
    scripted.run(resume=True)
    assert scripted.calls == list(PHASES)


@pytest.mark.parametrize(
    "absent", ["raw_transactions", "raw_customers", "raw_products"]
)
def test_missing_feed_fails_before_writing_staging(spark, tmp_path, absent):
    raw_dir = write_raw_folder(
        tmp_path / "raw",
        {name: rows for name, rows in SHOP_FEEDS.items() if name != absent},
    )
    with pytest.raises(FileNotFoundError, match=absent.removeprefix("raw_") + ".csv"):
        run_stage(spark, raw_dir, str(tmp_path / "staging"))
    assert not (tmp_path / "staging").exists()


def test_extract_requires_staging_and_region_lookup(spark, run, shop, tmp_path):
    with pytest.raises(FileNotFoundError, match="txns_cleaned"):
        extract(spark, run.staging_dir, run.raw_dir)
    write_staging(
        shop.raw,
        shop.read("raw_customers"),
        shop.read("raw_products"),
        shop.rates,
        run.staging_dir,
    )
    with pytest.raises(FileNotFoundError, match="country_region.csv"):
        extract(spark, run.staging_dir, str(tmp_path))


def test_missing_table_is_skipped_by_publish_and_fails_report(
    spark, shop, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        assert publish({"agg_daily": shop.agg_daily}, str(tmp_path)) == {"agg_daily": 4}
    assert "No fact_transactions to publish" in caplog.text
    assert_rows_equal(read_published(spark, str(tmp_path), "agg_daily"), shop.agg_daily)
    with pytest.raises(FileNotFoundError, match="fact_transactions"):
        run_report(spark, str(tmp_path))


def test_publish_propagates_write_errors(shop, tmp_path):
    (tmp_path / "not a folder").touch()
    with pytest.raises(Py4JJavaError):
        publish({"agg_daily": shop.agg_daily}, str(tmp_path / "not a folder"))


def test_staged_tables_use_zstd_compression(spark, shop, tmp_path):
    write_staging(
        shop.raw,
        shop.read("raw_customers"),
        shop.read("raw_products"),
        shop.rates,
        str(tmp_path),
    )
    assert get_compression_codecs(
        spark.read.parquet(str(tmp_path / "txns_cleaned"))
    ) == {"ZSTD"}


def test_usd_and_date_columns_are_pruned_before_lookup_joins(
    spark, run, shop, no_broadcasts
):
    write_staging(
        shop.raw,
        shop.read("raw_customers"),
        shop.read("raw_products"),
        shop.rates,
        run.staging_dir,
    )
    facts_df = transform(extract(spark, run.staging_dir, run.raw_dir))[
        "fact_transactions"
    ]
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (read_schema,) = re.findall(
            r"ReadSchema: struct<(.*txn_id.*)>", get_physical_plan(facts_df)
        )
    assert "amount_usd" not in read_schema and "date" not in read_schema
    assert_rows_equal(facts_df, shop.facts)
