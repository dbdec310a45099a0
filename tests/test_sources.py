"""Test file I/O, scratch storage and stored tables. The malformed inputs are synthetic."""

import csv
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from salesmill.jobs.delivered import scan_folder
from salesmill.session import temporary_settings
from salesmill.sources import files, scratch
from salesmill.sources.csv_tables import (
    read_csv,
    read_csv_in_order,
    read_typed_csv,
    write_csv,
)
from salesmill.sources.delivered_files import DeliveredFiles
from salesmill.sources.rates import DEFAULT_RATES, read_rates_or_default
from salesmill.sources.scratch import create_literal_table, materialize, scratch_scope
from salesmill.sources.stored_table import Rewrite, StoredTable
from tests.awkward import FILES, LABELS
from tests.support import assert_rows_equal, write_lines


@pytest.fixture
def tiny_splits(spark):
    """Reduce the input split size so small files are read by many tasks, like large files."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.files.openCostInBytes": "20",
    }
    with temporary_settings(spark, settings):
        yield


def test_typed_csv_round_trip_is_lossless(spark, tmp_path):
    schema = {
        "text": "string",
        "ts": "timestamp_ntz",
        "day": "date",
        "x": "double",
        "n": "bigint",
        "last": "string",
    }
    texts = (*LABELS, "null", " ")
    rows = [
        (text, datetime(2025, 3, 9, 2, 30), date(987, 1, 2), 0.1 + 0.2, -3, text)
        for text in texts
    ]
    rows += [
        (None,) * 6,
        ("tiny", datetime(2025, 3, 1, microsecond=120), None, 1e-300, None, None),
    ]
    write_csv(create_literal_table(spark, rows, schema), str(tmp_path))
    assert_rows_equal(read_typed_csv(spark, str(tmp_path), schema), rows, tolerance=0)


@pytest.mark.parametrize(
    "reading", ["spark", "tiny_splits"], ids=["whole_files", "split_files"]
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, request, reading):
    request.getfixturevalue(reading)
    rng, characters = random.Random(3), "a ,\"'\\\n\r\t\0#;é😀\u2028\N{BYTE ORDER MARK}"
    rows = [
        ["".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in "xyz"]
        for _ in range(500)
    ]
    write_csv(
        create_literal_table(spark, rows, dict.fromkeys("xyz", "string")), str(tmp_path)
    )
    assert_rows_equal(read_csv(spark, str(tmp_path)), rows)


def test_unparseable_values_are_read_as_null(spark, tmp_path):
    (tmp_path / "t.csv").write_text("x,day,ts\nNaN,2025-02-30,yesterday\n")
    typed_df = read_typed_csv(
        spark,
        str(tmp_path / "t.csv"),
        {"ts": "timestamp_ntz", "day": "date", "x": "double"},
    )
    assert_rows_equal(typed_df, [(None, None, None)])


def test_read_csv_accepts_bom_and_crlf(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("\N{BYTE ORDER MARK}a,b\r\n1,NA\r\n".encode())
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "t.csv"), required=["a", "b"]), [("1", "NA")]
    )


def test_file_order_is_preserved_across_splits(spark, tmp_path, tiny_splits):
    for name, numbers in (("b.csv", range(300, 350)), ("a.csv", range(300))):
        (tmp_path / name).write_text("n\n" + "".join(f"{n}\n" for n in numbers))
    assert read_csv(spark, str(tmp_path)).rdd.getNumPartitions() > 4
    assert_rows_equal(
        read_csv_in_order(spark, str(tmp_path)), [(str(n), n + 1) for n in range(350)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_parsed_across_splits(
    spark, tmp_path, tiny_splits, line_end
):
    notes = [*LABELS, "\n", '"\n"', "a gap\n\nand more", "spans splits\n" * 50]
    rows = [(str(n), note, notes[n * 7 % len(notes)]) for n, note in enumerate(notes)]
    for name, file_rows in (("a.csv", rows[:12]), ("b.csv", rows[12:]), ("c.csv", [])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("n", "a.note", "two words"), *file_rows, ()]
            )
    df = read_csv_in_order(spark, str(tmp_path), required=["n", "a.note", "two words"])
    assert_rows_equal(df, [(*row, seq) for seq, row in enumerate(rows, start=1)])
    assert_rows_equal(read_csv(spark, str(tmp_path)), rows)


def test_quotes_in_unquoted_fields_do_not_merge_records(spark, tmp_path, tiny_splits):
    (tmp_path / "t.csv").write_text(
        "n,note\n"
        + '1,a 5" disk\n2,"two\nlines"\n3",x\n4","ends with a break\n"\n' * 40
    )
    rows = [
        ("1", 'a 5" disk'),
        ("2", "two\nlines"),
        ('3"', "x"),
        ('4"', "ends with a break\n"),
    ] * 40
    assert_rows_equal(
        read_csv_in_order(spark, str(tmp_path / "t.csv")),
        [(*row, n) for n, row in enumerate(rows, start=1)],
    )


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
@pytest.mark.parametrize(
    "reading", ["spark", "tiny_splits"], ids=["whole_files", "split_files"]
)
def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, request, reading, note
):
    request.getfixturevalue(reading)
    (tmp_path / "a [1]%.csv").write_text(
        "customer,product,note\n" + f'c1,p1,"{note}"\n' * 30
    )
    (tmp_path / "b.csv").write_text(
        "\nproduct,till,customer\r\n" + "p2,7,c2\r\n\r\n" * 30 + "product,till,customer"
    )
    (tmp_path / "c.csv").touch()
    df = read_csv_in_order(spark, str(tmp_path), ["customer", "product"])
    rows = (
        [("c1", "p1", note, None)] * 30
        + [("c2", "p2", None, "7")] * 30
        + [("customer", "product", None, "till")]
    )
    assert df.columns == ["customer", "product", "note", "till", "seq"]
    assert_rows_equal(df, [(*row, n) for n, row in enumerate(rows, start=1)])
    with pytest.raises(ValueError, match="b.csv lacks the columns note"):
        read_csv(spark, str(tmp_path), ["note"])


@pytest.mark.parametrize(
    "later_note", ["plain", '"a, b"'], ids=["to_the_end", "to_the_next_quote"]
)
def test_unclosed_quote_raises_instead_of_dropping_records(
    spark, tmp_path, tiny_splits, later_note
):
    write_lines(
        tmp_path / "t.csv",
        ["n,note", "1,fine", '2,"cut off', *["3,plain"] * 200, f"4,{later_note}"],
    )
    with pytest.raises(ValueError, match="record 2 of .*t.csv is never closed"):
        read_csv(spark, str(tmp_path))


def test_source_seq_column_is_not_implicitly_used_for_ordering(
    spark, tmp_path, tiny_splits
):
    write_lines(tmp_path / "t.csv", ["seq,place", "A-9,20", "A-1,10"])
    file_order_df, column_order_df = (
        read_csv_in_order(spark, str(tmp_path), order_column=name)
        for name in (None, "place")
    )
    assert_rows_equal(file_order_df.select("seq", "seq (2)"), [(1, "A-9"), (2, "A-1")])
    assert_rows_equal(
        column_order_df.select("seq", "seq (2)"), [(20, "A-9"), (10, "A-1")]
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("txn_id,Amount\n")
    with pytest.raises(ValueError, match="lacks the columns amount"):
        read_csv(spark, str(tmp_path), ["txn_id", "amount"])


def test_default_rates_are_saved_without_overwriting_existing_rates(spark, tmp_path):
    path = tmp_path / "raw" / "exchange_rates.csv"
    assert_rows_equal(read_rates_or_default(spark, str(path)), DEFAULT_RATES)
    assert_rows_equal(
        read_csv(spark, str(path), ["currency", "rate_to_usd"]), DEFAULT_RATES
    )
    path.write_text("rate_to_usd,currency\n2,EUR\n")
    assert_rows_equal(
        read_rates_or_default(spark, str(path)).select("currency", "rate_to_usd"),
        [("EUR", "2")],
    )


def test_default_rates_apply_even_if_they_cannot_be_saved(spark, tmp_path):
    (tmp_path / "not a folder").touch()
    assert_rows_equal(
        read_rates_or_default(spark, str(tmp_path / "not a folder" / "rates.csv")),
        DEFAULT_RATES,
    )


def test_from_folder_preserves_file_names_and_line_numbers(
    spark, tmp_path, tiny_splits
):
    for name, lines in FILES.items():
        write_lines(tmp_path / name, lines)
    delivered_files = DeliveredFiles.from_folder(spark, str(tmp_path))
    expected = [
        (name, line_no, text.removeprefix("\N{BYTE ORDER MARK}"))
        for name, lines in FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_rows_equal(delivered_files.lines, expected)
    malformed_df = delivered_files.malformed_lines().filter(
        "file_name = 'a plain+1.csv'"
    )
    assert_rows_equal(
        malformed_df.select("line_no", "problem"),
        [(4, "too_many_fields"), (6, "broken_quoting")],
    )


def test_scan_folder_logs_malformed_line_count(spark, tmp_path, caplog):
    write_lines(tmp_path / "inbox" / "a.csv", ["amount,txn_id", "5,f1", "6,f2,surplus"])
    assert_rows_equal(
        scan_folder(spark, str(tmp_path / "inbox"), str(tmp_path)).select(
            "txn_id", "amount"
        ),
        [("f1", "5")],
    )
    assert "1 malformed lines" in caplog.text


def test_scan_folder_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_folder(spark, str(tmp_path / "absent"), str(tmp_path))


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert file_path.exists() and file_path.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not file_path.exists()


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_uses_local_directory_without_modifying_spark_context():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert scratch.get_shared_folder(
        SimpleNamespace(conf={}, sparkContext=context)
    ).startswith("file:/")


class TestStoredTable:
    SCHEMA = {"n": "bigint", "part": "string"}

    @pytest.fixture
    def table(self, spark, tmp_path) -> StoredTable:
        table = StoredTable(spark, str(tmp_path / "table"), self.SCHEMA, ["part"])
        table.add(
            "first",
            lambda: create_literal_table(spark, [(1, "01"), (10, "02")], self.SCHEMA),
        )
        return table

    @staticmethod
    def increment(table: StoredTable, change_id: str) -> None:
        table.rewrite(
            change_id,
            lambda: Rewrite(
                ["01"], table.read_partitions(["01"]).selectExpr("n + 1 AS n", "part")
            ),
        )

    def test_rewrite_is_idempotent_and_preserves_other_partitions(self, table):
        original_files = sorted(Path(table.path, "part=02").iterdir())
        self.increment(table, "one more")
        self.increment(table, "one more")
        assert_rows_equal(table.read(), [(2, "01"), (10, "02")])
        assert sorted(Path(table.path, "part=02").iterdir()) == original_files

    def test_rewrite_can_empty_partition(self, table):
        table.rewrite("clear", lambda: Rewrite(["01"], table.read().limit(0)))
        assert_rows_equal(table.read(), [(10, "02")])

    def test_rewrite_writes_once_and_retains_replaced_files(self, table):
        (old_file,) = Path(table.path, "part=01").glob("*.parquet")
        with mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy:
            self.increment(table, "one more")
        assert write_spy.call_count == 1
        assert Path(
            table.path, "_changes", "replaced", "part=01", old_file.name
        ).exists()

    @pytest.mark.parametrize(
        "n_moves", [1, 2], ids=["between_the_moves", "before_the_marker"]
    )
    def test_interrupted_commit_is_recovered_before_next_change(
        self, table, monkeypatch, n_moves
    ):
        original_move, completed_moves = files.move, []

        def move_then_fail(*args):
            completed_moves.append(original_move(*args))
            if len(completed_moves) == n_moves:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "move", move_then_fail)
            self.increment(table, "stopped")
        self.increment(table, "next")
        self.increment(table, "stopped")
        assert_rows_equal(table.read(), [(3, "01"), (10, "02")])
