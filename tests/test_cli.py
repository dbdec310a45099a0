"""End-to-end CLI tests, from input files to stdout and output tables. All feeds are synthetic."""

import json
from pathlib import Path

import pandas as pd
import pytest

from salesmill.cli import STREAM_JOBS, main
from salesmill.schemas import CUSTOMER_FIELDS, RAW_TRANSACTIONS
from tests.awkward import HEADER, RECORD
from tests.shop import SHOP_FEEDS
from tests.support import line, write_feed, write_lines, write_raw_folder


@pytest.fixture
def salesmill(spark, tmp_path, capsys):
    """Provide a CLI runner that adds ``--<name>=<tmp_path>/<name>`` for each name in ``folders`` and returns stdout."""
    write_raw_folder(tmp_path / "raw", SHOP_FEEDS)

    def run(*args: str, folders: str = "") -> str:
        main([*args, *(f"--{name}={tmp_path / name}" for name in folders.split())])
        return capsys.readouterr().out

    return run


def read_sorted_column(path: Path, column: str) -> list:
    return sorted(pd.read_parquet(path)[column])


def test_staging_infers_date_formats_and_parses_decimal_commas(salesmill, tmp_path):
    sales = [
        line(1, "t1", ts="03/04/2025 10:00", amount="1.234,50"),
        line(2, "t2", ts="03/13/2025 10:00"),
    ]
    customers = [("c1", "US", "31.01.2025", "ads")]
    write_raw_folder(
        tmp_path / "raw", {"raw_transactions": sales, "raw_customers": customers}
    )
    options = ("--only=stage", "--guess-layouts", "--commas=by-position")
    stdout = salesmill("refresh", *options, folders="raw staging output")
    assert json.loads(stdout)["stage"]["transactions_staged"] == 2
    assert list(
        map(str, read_sorted_column(tmp_path / "staging" / "txns_cleaned", "date"))
    ) == ["2025-03-04", "2025-03-13"]
    assert read_sorted_column(tmp_path / "staging" / "txns_cleaned", "amount") == [
        10.0,
        1234.5,
    ]
    assert read_sorted_column(
        tmp_path / "staging" / "customers_cleaned", "signup_month"
    ) == ["2025-01"]


def test_inferred_timestamp_format_preserves_milliseconds(salesmill, tmp_path):
    sales = [
        line(1, "t1", ts="2025-03-01 10:00:00.123"),
        line(2, "t2", ts="2025-03-01 10:00:01.5"),
    ]
    write_raw_folder(tmp_path / "raw", {"raw_transactions": sales})
    salesmill(
        "refresh", "--only=stage", "--guess-layouts", folders="raw staging output"
    )
    assert [
        ts.microsecond
        for ts in read_sorted_column(tmp_path / "staging" / "txns_cleaned", "ts")
    ] == [123_000, 500_000]


def test_partner_lines_are_staged(salesmill, tmp_path):
    write_lines(
        tmp_path / "lines" / "day.csv",
        [f"partner,{HEADER}", f"oak,f1,{RECORD}", f"elm,f1,{RECORD}"],
    )
    assert (
        salesmill("stage-partners", folders="lines raw staging")
        == "2 transactions staged\n"
    )


def test_quarantined_lines_include_source_row_number(salesmill, tmp_path):
    assert salesmill("quarantine", folders="raw staging") == "6 lines quarantined\n"
    assert read_sorted_column(tmp_path / "staging" / "txns_rejected", "seq") == [
        2,
        3,
        4,
        6,
        7,
        13,
    ]


def test_incoming_files_are_validated_and_staged(salesmill, tmp_path):
    write_lines(
        tmp_path / "inbox" / "good.csv",
        [HEADER, f"f1,{RECORD}", f"f2,{RECORD},surplus"],
    )
    assert "can be loaded" in salesmill("check-files", folders="inbox staging")
    write_lines(tmp_path / "inbox" / "bad.csv", ["txn_id", "f1"])
    with pytest.raises(SystemExit, match="1 of 2 files"):
        salesmill("check-files", folders="inbox staging")
    assert (
        salesmill("stage-files", folders="inbox raw staging")
        == "1 transactions staged\n"
    )
    assert read_sorted_column(tmp_path / "staging" / "refused_files", "file_name") == [
        "bad.csv"
    ]
    assert read_sorted_column(tmp_path / "staging" / "malformed_lines", "line_no") == [
        3
    ]


def test_customer_corrections_apply_to_subsequent_loads(salesmill, tmp_path):
    write_lines(tmp_path / "lines" / "day.csv", [HEADER, f"f1,{RECORD}"])
    salesmill("load-feed", "--name=monday", folders="lines raw warehouse")
    write_lines(
        tmp_path / "updates" / "u.csv",
        [",".join(CUSTOMER_FIELDS), "c1,FR,,", "c1,ES,,"],
    )
    salesmill("correct-customers", "--name=moved", folders="updates raw warehouse")
    write_lines(
        tmp_path / "lines" / "day.csv", [HEADER, f"f1,{RECORD}", f"f2,{RECORD}"]
    )
    assert "holds 1 transactions" in salesmill(
        "load-feed", "--name=tuesday", folders="lines raw warehouse"
    )
    agg_daily = pd.read_parquet(tmp_path / "warehouse" / "agg_daily")
    assert agg_daily[
        ["region", "country", "n_transactions", "total_usd"]
    ].values.tolist() == [["EU", "ES", 2, 10.0]]


STREAM_RESULTS = {
    "warehouse": ("agg_daily", "total_usd", [5.0, 30.0]),
    "staging": ("staging", "txn_id", ["f1", "t1"]),
    "facts": ("fact_transactions", "amount_usd", [5.0, 30.0]),
    "agg_daily": ("agg_daily", "total_usd", [5.0, 30.0]),
    "quality_counts": ("quality_counts", "n_lines", [1, 2]),
    "rolling_sales": ("rolling_sales", "total_usd", [40.0] * 4),
    "alerts": ("alerts", "txn_id", ["t1"]),
}


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_processes_available_data_and_stops(salesmill, tmp_path, job):
    if job in ("warehouse", "facts", "agg_daily", "alerts"):
        write_lines(tmp_path / "lines" / "history.csv", [HEADER, f"f1,{RECORD}"])
        salesmill("load-feed", "--name=history", folders="lines raw warehouse")
    lines = [line(1, "t1", amount="30"), line(2, "t1"), line(3, "f1")]
    write_feed(tmp_path / "inbox" / "lines.parquet", RAW_TRANSACTIONS, lines)
    salesmill("stream", job, folders="inbox raw warehouse checkpoint")
    table, column, expected = STREAM_RESULTS[job]
    assert read_sorted_column(tmp_path / "warehouse" / table, column) == expected


def test_files_are_ingested_into_landing_zone(salesmill, tmp_path):
    write_lines(tmp_path / "inbox" / "day.csv", [HEADER, f"f1,{RECORD}"])
    salesmill("land-files", folders="inbox landing checkpoint")
    assert read_sorted_column(tmp_path / "landing" / "records", "txn_id") == ["f1"]


def test_queries_are_listed_shown_and_saved(salesmill, shop, tmp_path):
    assert "top_region: The region with the highest revenue" in salesmill("queries")
    assert "1350.0" in salesmill("query", "top_region", f"--data={shop.data_dir}")
    salesmill("query", "top_region", f"--data={shop.data_dir}", folders="save")
    assert read_sorted_column(tmp_path / "save", "region") == ["EU"]


def test_queries_run_on_raw_csv_directory(salesmill, tmp_path):
    assert "1350.0" in salesmill("query", "top_region", f"--data={tmp_path / 'raw'}")
    write_lines(
        tmp_path / "raw" / "transactions.csv", [HEADER.replace("amount", "Amount")]
    )
    with pytest.raises(ValueError, match="lacks the columns amount"):
        salesmill("query", "top_region", f"--data={tmp_path / 'raw'}")
