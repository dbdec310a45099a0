"""Read and write CSV tables stored as a single file or a folder of files, each with its own header.

Uncompressed files of any size are split across tasks, and each file's columns are resolved by its own header names.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    from_csv,
    monotonically_increasing_id,
    struct,
    to_date,
)

from salesmill.functions.csv_text import ends_in_quoted_field
from salesmill.functions.numbers import parse_number
from salesmill.functions.quoting import deduplicate_names, quote_name
from salesmill.functions.times import (
    DATE_FORMAT,
    STANDARD_FORMAT,
    parse_mixed_timestamp,
    parse_timestamp,
)
from salesmill.operators.ranking import number_blocks
from salesmill.schemas import Schema
from salesmill.sources import files
from salesmill.sources.csv_records import read_records

# Quotes are escaped by doubling. Without the last option, Spark drops NUL characters from quoted fields.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

MAX_ROWS_PER_FILE = 1_000_000
# Gzip files are not splittable, so keep them small.
MAX_ROWS_PER_GZIP_FILE = 100_000


def _inspect_files(spark: SparkSession, path: str) -> list[Row]:
    """Return ``first_line``, ``n_lines`` and ``open_ends`` per ``file``, ignoring blank lines and blank files.

    ``open_ends`` contains ``True`` if any line ends inside a quoted field.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start", "value"
    )
    lines_df = lines_df.withColumn("row", monotonically_increasing_id()).filter(
        col("value").rlike(r"[^\x00-\x20]")
    )
    # collect_set makes Spark use hash aggregation for these few groups instead of sorting all lines.
    summaries_df = lines_df.groupBy("file").agg(
        F.min(struct("file_block_start", "row", "value"))["value"].alias("first_line"),
        count("*").alias("n_lines"),
        collect_set(ends_in_quoted_field(col("value"))).alias("open_ends"),
    )
    return summaries_df.collect()


class CsvTable:
    """A CSV file or folder, scanned on creation to read headers, detect multiline records and compute ``n_rows``.

    Raises:
        FileNotFoundError: if ``path`` does not exist.
        ValueError: if a header is missing a ``required`` column, or a quote is never closed.
    """

    def __init__(self, spark: SparkSession, path: str, required: Sequence[str] = ()):
        files.require_paths(spark, path)
        self._spark = spark
        self._path = path
        self._records = None
        file_summaries = _inspect_files(spark, path)
        if any(True in summary.open_ends for summary in file_summaries):
            self._records, self.n_rows = read_records(spark, path)
            headers = dict(
                self._records.filter("number = 0").select("file", "record").collect()
            )
        else:
            self.n_rows = sum(summary.n_lines - 1 for summary in file_summaries)
            headers = {summary.file: summary.first_line for summary in file_summaries}

        self._layouts = defaultdict(list)
        for file, header in sorted(headers.items()):
            names = tuple(
                deduplicate_names(next(csv.reader(io.StringIO(header, newline=""))))
            )
            if missing_columns := [name for name in required if name not in names]:
                raise ValueError(
                    f"{file} lacks the columns {', '.join(missing_columns)}"
                )
            self._layouts[names].append(file)
        if not headers:
            raise ValueError(f"{path} has no header")
        self._columns = list(
            dict.fromkeys(name for names in self._layouts for name in names)
        )

    def _parse(self, names: Sequence[str], file_uris: Sequence[str]) -> DataFrame:
        # Use positional column names until the final rename so that headers cannot collide with internal columns.
        schema = ", ".join(f"c{self._columns.index(name)} string" for name in names)
        if self._records:
            df = self._records.filter((col("number") > 0) & col("file").isin(file_uris))
            return df.select(
                from_csv("record", schema, _DIALECT).alias("fields"), "seq"
            ).select("fields.*", "seq")
        paths = (
            self._path
            if len(self._layouts) == 1
            else [files.escape_glob(unquote(uri)) for uri in file_uris]
        )
        csv_df = self._spark.read.options(**_DIALECT).schema(schema).csv(paths)
        return csv_df.withColumn(
            "split", struct("_metadata.file_path", "_metadata.file_block_start")
        )

    def _read(self, *generated_columns: str) -> DataFrame:
        layout_dfs = starmap(self._parse, self._layouts.items())
        df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layout_dfs,
        )
        if generated_columns and not self._records:
            df = number_blocks(df, "split", "seq")
        df = df.select(
            *(f"c{index}" for index in range(len(self._columns))), *generated_columns
        )
        return df.toDF(
            *deduplicate_names(self._columns, generated_columns), *generated_columns
        )

    def rows(self) -> DataFrame:
        """Read all columns as strings and union the files by header name, filling missing columns with null.

        Otherwise only empty fields are null. Markers such as ``NA`` and quotes in unquoted fields are preserved.
        """
        return self._read()

    def rows_in_order(self, order_column: str | None = None) -> DataFrame:
        """Return :meth:`rows` with a numeric ``seq`` from ``order_column`` or, by default, file name and line order.

        Any other input column named ``seq`` is renamed to ``seq (2)``.
        """
        if order_column is None:
            return self._read("seq")
        if invalid_files := [
            file_uris[0]
            for names, file_uris in self._layouts.items()
            if order_column not in names
        ]:
            raise ValueError(
                f"{invalid_files[0]} lacks the order column {order_column}"
            )
        df = self.rows()
        other_columns = [name for name in df.columns if name != order_column]
        sequenced_df = df.select(
            col(quote_name(order_column)).cast("bigint"),
            *map(quote_name, other_columns),
        )
        return sequenced_df.toDF("seq", *deduplicate_names(other_columns, ["seq"]))


def read_csv(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Read the CSV table at ``path`` with all columns as strings. See :meth:`CsvTable.rows`."""
    return CsvTable(spark, path, required).rows()


def read_csv_in_order(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    order_column: str | None = None,
) -> DataFrame:
    """Read the CSV table at ``path`` with a ``seq`` column. See :meth:`CsvTable.rows_in_order`."""
    return CsvTable(spark, path, required).rows_in_order(order_column)


def _restore_type(name: str, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return parse_mixed_timestamp(name, [STANDARD_FORMAT, f"{STANDARD_FORMAT}.S"])
    if data_type == "date":
        return to_date(parse_timestamp(name, DATE_FORMAT))
    if data_type == "double":
        return parse_number(name)
    return col(name).try_cast(data_type)


def read_typed_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table written by :func:`write_csv` and cast it to ``schema``. Unparseable values become null."""
    df = read_csv(spark, path)
    cast_types = {
        name: dtype
        for name, dtype in schema.items()
        if dtype != "string" and name in df.columns
    }
    return df.withColumns(
        {name: _restore_type(name, dtype) for name, dtype in cast_types.items()}
    )


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Overwrite the folder ``path`` with UTF-8 CSV files that include headers and round-trip without loss.

    Nulls are written as empty fields. With ``compress``, the output is ``.csv.gz`` files, which this module's readers
    decompress transparently.
    """
    # Cast timestamps to strings so that fractional seconds are written only when nonzero.
    timestamps = {
        name: col(quote_name(name)).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    rows.withColumns(timestamps).write.mode("overwrite").options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        dateFormat=DATE_FORMAT,
        maxRecordsPerFile=MAX_ROWS_PER_GZIP_FILE if compress else MAX_ROWS_PER_FILE,
    ).csv(path, compression="gzip" if compress else None)
