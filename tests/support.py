"""Helpers for building small inputs and comparing results."""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from salesmill.incremental.warehouse import Warehouse
from salesmill.plans.facts import daily_aggregate_sql
from salesmill.plans.feeds import FEED_SCHEMAS, RAW_FILES
from salesmill.schemas import AGG_DAILY, FACTS, Schema
from salesmill.sources import files

VALID_FIELDS = {
    "customer_id": "c1",
    "product_id": "p1",
    "ts": "2025-03-03 10:00:00",
    "amount": "10",
    "currency": "USD",
    "status": "paid",
    "note": None,
}

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each feed in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query against the feeds in ``data_dir`` and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def write_feed(path: Path, schema: Schema, rows: Sequence[Sequence]) -> None:
    """Write rows with string and bigint columns to a single Parquet file."""
    types = {"bigint": pa.int64(), "string": pa.string()}
    columns = [
        pa.array([row[i] for row in rows], types[dtype])
        for i, dtype in enumerate(schema.values())
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, names=list(schema)), path)


def write_feeds(directory: Path, feeds: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every feed to ``directory`` as Parquet. Omitted feeds are written as empty tables."""
    for name, schema in FEED_SCHEMAS.items():
        write_feed(directory / f"{name}.parquet", schema, feeds.get(name, ()))
    return str(directory)


def write_raw_folder(directory: Path, feeds: Mapping[str, Sequence[Sequence]]) -> str:
    """Write feeds as raw CSV files, with columns sorted alphabetically and ``seq`` excluded."""
    directory.mkdir(exist_ok=True)
    for name, rows in feeds.items():
        columns = FEED_SCHEMAS[name]
        with open(
            directory / RAW_FILES[name], "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, sorted(columns.keys() - {"seq"}), extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(dict(zip(columns, row)) for row in rows)
    return str(directory)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


def fail_before_commit_marker(table_name: str) -> AbstractContextManager:
    """Return a context manager that fails changes to the table after the data write but before the commit marker."""
    write_text = files.write_text

    def write_or_fail_on_marker(spark, path, text, **options):
        if f"/{table_name}/_changes/" in path and path.endswith(".done"):
            raise InterruptedError
        write_text(spark, path, text, **options)

    return mock.patch.object(files, "write_text", write_or_fail_on_marker)


def line(seq: int, txn_id: str | None, **fields: str | None) -> tuple:
    """Build a raw transaction row from valid defaults, overridden by ``fields``."""
    return seq, txn_id, *{**VALID_FIELDS, **fields}.values()


def get_compression_codecs(df: DataFrame) -> set[str]:
    """Return the compression codecs used by the DataFrame's input Parquet files."""
    footers = (
        pq.read_metadata(unquote(urlparse(file).path)) for file in df.inputFiles()
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _multiset(rows: DataFrame | Iterable) -> Counter:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(map(tuple, rows))
    if rows and any(isinstance(value, list) for value in rows[0]):
        rows = [
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        ]
    return Counter(rows)


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order. Doubles are compared within ``tolerance`` because summation order varies."""
    actual, expected = _multiset(actual), _multiset(expected)
    count_message = f"{actual.total()} rows, {expected.total()} expected"
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    for row, expected_row in zip(extra, missing):
        matches = len(row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(row, expected_row)
        )
        assert matches, f"{row} != {expected_row} ({count_message})"
    assert len(extra) == len(missing), count_message


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as a DuckDB query against the feeds in ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        dtypes = [
            (name, DUCKDB_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
        assert_rows_equal(df, expected.fetchall())


def assert_warehouse_matches_sql(
    warehouse: Warehouse, facts_sql: str, data_dir: str
) -> None:
    """Assert that the warehouse's fact table and daily aggregate match those DuckDB computes from ``facts_sql``."""
    assert_matches_sql(warehouse.facts.read().select(*FACTS), facts_sql, data_dir)
    assert_matches_sql(
        warehouse.agg_daily.read().select(*AGG_DAILY),
        daily_aggregate_sql(facts_sql),
        data_dir,
    )
