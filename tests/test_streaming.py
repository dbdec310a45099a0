"""Test the streaming jobs with out-of-order records, partial batch failures and file ingestion."""

import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from salesmill.incremental.customers import correct_customers
from salesmill.incremental.transactions import load_feed
from salesmill.plans import streams
from salesmill.plans.facts import FACT_TRANSACTIONS_SQL
from salesmill.plans.staging import STAGE_JOB_SQL
from salesmill.schemas import RAW_TRANSACTIONS, STAGED_TRANSACTIONS
from salesmill.session import temporary_settings
from salesmill.sources.delivered_files import DeliveredFiles
from salesmill.streaming import delivered, monitors, transactions
from salesmill.streaming.batches import StreamOptions, read_line_stream
from salesmill.streaming.replay import (
    assign_delivery_by_hash,
    assign_delivery_by_seq,
    replay,
)
from tests.awkward import FILES, HEADER, RECORD
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    assert_warehouse_matches_sql,
    line,
    fail_before_commit_marker,
    write_feed,
    write_lines,
)


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"))


def test_staging_is_independent_of_arrival_order(spark, awkward, tmp_path):
    table = transactions.staged_table(spark, str(tmp_path))
    replay(
        awkward.raw,
        assign_delivery_by_hash("seq", 3),
        [[2], [0, 1]],
        lambda stream, options: transactions.stream_staging(
            stream, awkward.rates, table, options
        ),
    )
    assert_matches_sql(
        table.read().select(*STAGED_TRANSACTIONS), STAGE_JOB_SQL, awkward.data_dir
    )


def test_invalid_duplicate_with_lower_seq_retracts_staged_row(
    spark, shop, tmp_path, options
):
    table = transactions.staged_table(spark, str(tmp_path / "staged"))

    def ingest_file(file_name: str, *lines: tuple) -> None:
        write_feed(tmp_path / "inbox" / file_name, RAW_TRANSACTIONS, lines)
        stream = read_line_stream(spark, str(tmp_path / "inbox"))
        transactions.stream_staging(
            stream, shop.rates, table, options
        ).awaitTermination()

    ingest_file("first.parquet", line(10, "t1"), line(11, None))
    assert_rows_equal(table.read().select("seq"), [(10,), (11,)])
    ingest_file("second.parquet", line(1, "t1", amount="abc"), line(2, "N/A"))
    assert_rows_equal(table.read().select("seq"), [(2,)])


def test_batch_that_fails_after_write_is_counted_exactly_once(spark, tmp_path, options):
    table = monitors.quality_table(spark, str(tmp_path / "quality"))

    def process_available_files() -> None:
        stream = read_line_stream(spark, str(tmp_path / "inbox"))
        monitors.stream_quality_counts(stream, table, options).awaitTermination()

    write_feed(
        tmp_path / "inbox" / "first.parquet",
        RAW_TRANSACTIONS,
        [line(1, "t1"), line(2, "t2", ts="soon")],
    )
    process_available_files()
    write_feed(
        tmp_path / "inbox" / "second.parquet",
        RAW_TRANSACTIONS,
        [line(3, "t2"), line(4, "t3")],
    )
    with fail_before_commit_marker("quality"), pytest.raises(StreamingQueryException):
        process_available_files()
    write_feed(tmp_path / "inbox" / "third.parquet", RAW_TRANSACTIONS, [line(5, "t3")])
    process_available_files()
    assert_rows_equal(
        table.read().select("outcome", "n_lines"),
        [("kept", 2), ("bad_timestamp", 1), ("duplicate", 2)],
    )


def test_redelivered_id_with_same_or_lower_seq_counts_as_duplicate(
    spark, tmp_path, options
):
    table = monitors.quality_table(spark, str(tmp_path / "quality"))
    for name, lines in (
        ("first", [line(5, "t1"), line(6, "t2")]),
        ("second", [line(5, "t1"), line(1, "t2")]),
    ):
        write_feed(tmp_path / "inbox" / f"{name}.parquet", RAW_TRANSACTIONS, lines)
        stream = read_line_stream(spark, str(tmp_path / "inbox"))
        monitors.stream_quality_counts(stream, table, options).awaitTermination()
    assert_rows_equal(
        table.read().select("outcome", "n_lines"), [("kept", 2), ("duplicate", 2)]
    )


def test_late_arriving_file_with_old_mtime_is_ingested(spark, tmp_path, options):
    input_dir = tmp_path / "inbox"
    landing_zone = delivered.LandingZone(spark, str(tmp_path / "landing"))
    for name, mtime in (("recent.csv", 1_700_000_000), ("old.csv", 1_600_000_000)):
        write_lines(input_dir / name, [HEADER, f"f1,{RECORD}"])
        os.utime(input_dir / name, (mtime, mtime))
        delivered.stream_folder(
            spark, str(input_dir), landing_zone, options
        ).awaitTermination()
    assert_rows_equal(
        landing_zone.records.read().select("file_name"), [("recent.csv",), ("old.csv",)]
    )


def test_large_month_partition_of_facts_is_written_by_multiple_tasks(
    spark, shop, warehouse, tmp_path, options
):
    for part in range(6):
        lines = [line(seq, f"t{seq}") for seq in range(part * 500, part * 500 + 500)]
        write_feed(tmp_path / "inbox" / f"{part}.parquet", RAW_TRANSACTIONS, lines)
    stream = read_line_stream(spark, str(tmp_path / "inbox"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        transactions.stream_facts(
            stream, shop.rates, shop.lookups, warehouse, options
        ).awaitTermination()
    assert warehouse.facts.read().count() == 3000
    assert len(warehouse.facts.read().inputFiles()) > 1


@pytest.mark.parametrize(
    "start", [transactions.stream_facts, transactions.stream_agg_daily]
)
def test_single_table_stream_blocks_other_writers(
    spark, shop, warehouse, tmp_path, options, start
):
    (tmp_path / "inbox").mkdir()
    stream = read_line_stream(spark, str(tmp_path / "inbox"))
    start(stream, shop.rates, shop.lookups, warehouse, options).awaitTermination()
    for other_job in (
        lambda: load_feed(warehouse, "again", shop.raw, shop.rates, shop.lookups),
        lambda: correct_customers(
            warehouse, "moved", shop.read("customer_updates"), shop.lookups
        ),
        lambda: start(
            stream,
            shop.rates,
            shop.lookups,
            warehouse,
            StreamOptions(str(tmp_path / "another")),
        ),
    ):
        with pytest.raises(RuntimeError, match="keeps only one table"):
            other_job()


def test_warehouse_stream_keeps_all_tables_consistent(awkward, warehouse):
    replay(
        awkward.raw,
        assign_delivery_by_seq(awkward.raw, 2),
        [[0], [1]],
        lambda stream, options: transactions.stream_warehouse(
            stream, awkward.rates, awkward.lookups, warehouse, options
        ),
    )
    assert_matches_sql(warehouse.staged().drop("feed"), STAGE_JOB_SQL, awkward.data_dir)
    assert_warehouse_matches_sql(warehouse, FACT_TRANSACTIONS_SQL, awkward.data_dir)


def test_stream_folder_ingests_each_file_exactly_once(spark, tmp_path, options):
    input_dir = tmp_path / "inbox"
    landing_zone = delivered.LandingZone(spark, str(tmp_path / "landing"))
    for names in (list(FILES)[3:], list(FILES)[:3], []):
        for name in names:
            write_lines(input_dir / name, FILES[name])
        delivered.stream_folder(
            spark, str(input_dir), landing_zone, options
        ).awaitTermination()
    batch_result = DeliveredFiles.from_folder(spark, str(input_dir))
    assert_rows_equal(landing_zone.records.read().drop("batch"), batch_result.records())
    assert_rows_equal(
        landing_zone.malformed.read().drop("batch"), batch_result.malformed_lines()
    )


def test_job_with_new_checkpoint_appends_and_is_not_treated_as_replay(spark, tmp_path):
    landing_zone = delivered.LandingZone(spark, str(tmp_path / "landing"))
    for source in ("north", "south"):
        write_lines(tmp_path / source / f"{source}.csv", [HEADER, f"f1,{RECORD}"])
        options = StreamOptions(str(tmp_path / f"{source} checkpoint"))
        delivered.stream_folder(
            spark, str(tmp_path / source), landing_zone, options
        ).awaitTermination()
    assert_rows_equal(
        landing_zone.records.read().select("file_name"),
        [("north.csv",), ("south.csv",)],
    )


def test_state_store_has_one_partition_per_million_historical_ids(spark, make_feeds):
    feeds = make_feeds(new_transactions=[line(1, "t1")])
    feeds.raw = spark.range(30_000_000)
    with mock.patch.object(streams, "replay") as mock_replay:
        streams._replay_in_order(feeds, "new_transactions", mock.Mock())
    assert mock_replay.call_args.args[-1] == 30
