"""Test reading and writing gzip-compressed CSV tables."""

import gzip
from pathlib import Path
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrameWriter

from salesmill.jobs.publish import publish_table, read_published
from salesmill.plans.daily_run import refresh_resume
from salesmill.plans.facts import report_rows
from salesmill.plans.feeds import RAW_FILES
from salesmill.schemas import FACTS
from salesmill.sources import csv_tables
from salesmill.sources.csv_tables import read_csv, write_csv
from salesmill.sources.scratch import create_literal_table
from tests.shop import SHOP_FEEDS
from tests.support import assert_rows_equal, line


def files_of(df) -> list[Path]:
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


def compute_compression_ratio(paths) -> float:
    contents = [path.read_bytes() for path in paths]
    return sum(map(len, contents)) / sum(
        len(gzip.decompress(content)) for content in contents
    )


def test_report_rows_are_read_from_compressed_files(spark, make_feeds):
    feeds = make_feeds(
        **{**SHOP_FEEDS, "raw_transactions": [line(n, f"t{n}") for n in range(2000)]}
    )
    actual = report_rows(spark, feeds.data_dir)
    assert_rows_equal(actual, feeds.report_rows)
    assert compute_compression_ratio(files_of(actual)) < 1 / 3


def test_gzip_files_respect_row_limit_and_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_tables, "MAX_ROWS_PER_GZIP_FILE", 2)
    rows = [
        (str(n), text)
        for n, text in enumerate(['a,"b"', " é\\ ", "two\r\nlines", "null", None])
    ]
    write_csv(
        create_literal_table(spark, rows, {"n": "string", "text": "string"}),
        str(tmp_path),
        compress=True,
    )
    assert len(list(tmp_path.glob("*.csv.gz"))) == 3
    assert_rows_equal(read_csv(spark, str(tmp_path)), rows)


def test_compressed_output_overwrites_uncompressed_and_is_readable_by_pandas(
    spark, shop, tmp_path
):
    for compress in (False, True):
        assert (
            publish_table("fact_transactions", shop.facts, str(tmp_path), compress) == 7
        )
    assert_rows_equal(
        read_published(spark, str(tmp_path), "fact_transactions"), shop.facts
    )
    facts = pd.concat(
        map(pd.read_csv, (tmp_path / "fact_transactions").glob("*.csv.gz"))
    )
    assert (list(facts.columns), len(facts)) == (list(FACTS), 7)


def test_refresh_resume_compresses_all_csv_tables(spark, shop, monkeypatch):
    written, original_csv = [], DataFrameWriter.csv

    def csv_spy(writer, path, **options):
        original_csv(writer, path, **options)
        directory = Path(urlsplit(path).path)
        written.extend(
            {(directory.name, file.suffix) for file in directory.glob("part-*")}
        )

    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    assert_rows_equal(refresh_resume(spark, shop.data_dir), shop.agg_daily)
    tables = [
        *RAW_FILES.values(),
        "fact_transactions",
        "fact_transactions",
        "agg_daily",
    ]
    assert_rows_equal(written, [(name, ".gz") for name in tables])
