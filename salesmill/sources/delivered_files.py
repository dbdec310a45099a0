"""Parse transaction files from external shops, which vary in header and column order and may have malformed lines.

The files are processed as one DataFrame of lines (``file_name``, ``line_no``, ``line``). Each file's header is parsed
once and joined to its lines, so a file of any size can be parsed in parallel.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    regexp_replace,
    rlike,
    size,
    transform,
)

from salesmill.functions.csv_text import split_fields, unquote
from salesmill.functions.missing import nullify_markers, nullify_marker
from salesmill.functions.numbers import INTEGER_PATTERN, cast_text, parse_number
from salesmill.functions.quoting import (
    deduplicate_names,
    quote_name,
    quote_string_literals,
)
from salesmill.operators.joins import join_lookup
from salesmill.operators.ranking import number_blocks
from salesmill.schemas import FILE_LINES, STAGED_TRANSACTIONS, TRANSACTION_FIELDS
from salesmill.sources import files
from salesmill.sources.scratch import materialize_summary

_REQUIRED_COLUMNS_SQL = f"array({quote_string_literals(TRANSACTION_FIELDS)})"
_MISSING_COLUMNS_SQL = f"concat_ws(',', sort_array(array_except({_REQUIRED_COLUMNS_SQL}, names))) AS missing_columns"
_EXTRA_COLUMNS_SQL = f"concat_ws(',', sort_array(array_except(names, {_REQUIRED_COLUMNS_SQL}))) AS extra_columns"


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file name and split offset to each ``line`` of a batch or streaming text scan."""
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    file_name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    return text_df.selectExpr(
        file_name_sql, "_metadata.file_block_start AS split_start", "value AS line"
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines returned by :func:`add_file_metadata`, starting at 1 within each file."""
    return number_blocks(
        lines_df, "split_start", "line_no", within=["file_name"]
    ).select(*FILE_LINES)


def _get_field_by_index(index: Column) -> Column:
    return unquote(get("fields", index))


def _get_field_by_name(column_name: str) -> Column:
    return _get_field_by_index(array_position("names", column_name).cast("int") - 1)


class ExtraColumn(NamedTuple):
    """An extra column's source ``header``, unique output ``name`` and data type."""

    header: str
    name: str
    data_type: str


class DeliveredFiles:
    """A set of delivered files. A file's first line is its header and every other non-empty line is a record."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "DeliveredFiles":
        """Read the files directly under ``path``. Raises ``FileNotFoundError`` if the folder does not exist."""
        files.require_paths(spark, path)
        return cls(add_line_numbers(add_file_metadata(spark.read.text(path))))

    @cached_property
    def headers(self) -> DataFrame:
        """The parsed header of each file.

        Includes ``header_line_no``, the column ``names``, the indexes of the required columns (``places``) and
        whether all required columns are present (``loadable``).
        """
        header_keys_df = materialize_summary(
            self.lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        )
        # A literal upper bound allows predicate pushdown, so the scan can skip nearly all of the text.
        (max_header_line,) = header_keys_df.selectExpr(
            "coalesce(max(line_no), 0)"
        ).first()
        headers_df = self.lines.filter(f"line_no <= {max_header_line}L").join(
            header_keys_df, ["file_name", "line_no"], "left_semi"
        )
        fields = split_fields(regexp_replace("line", "^\N{BYTE ORDER MARK}", ""))
        names = coalesce(transform(fields, unquote), array())
        return materialize_summary(
            headers_df.withColumn("names", names).selectExpr(
                "file_name",
                "line_no AS header_line_no",
                "names",
                f"transform({_REQUIRED_COLUMNS_SQL}, name -> int(array_position(names, name)) - 1) AS places",
                f"size(array_except({_REQUIRED_COLUMNS_SQL}, names)) = 0 AS loadable",
            )
        )

    @cached_property
    def _body(self) -> DataFrame:
        """The non-header lines with their ``fields``, the header's column count (``width``) and any ``problem``."""
        headers_df = self.headers.withColumn("width", size("names"))
        body_df = join_lookup(
            self.lines,
            headers_df,
            "file_name",
            spread_by="line_no",
            how="inner",
            distinct_keys=True,
        )
        problem_sql = """
            CASE WHEN line = '' THEN 'blank'
                 WHEN fields IS NULL THEN 'broken_quoting'
                 WHEN size(fields) > width THEN 'too_many_fields' END
        """
        # Exploding a single-element array stops Spark from inlining the split into every downstream filter.
        fields = explode(array(split_fields(col("line"))))
        body_df = body_df.filter("line_no > header_line_no")
        return body_df.withColumn("fields", fields).withColumn(
            "problem", expr(problem_sql)
        )

    def records(
        self, loadable_only: bool = False, extras: Sequence[ExtraColumn] = ()
    ) -> DataFrame:
        """Return the well-formed records, with the transaction fields resolved by header name and left as strings.

        A field is null if the file lacks the column, the record has too few fields or the value is a missing-value
        marker. ``loadable_only`` skips files that lack a required column. Pass any of :meth:`extra_columns` as
        ``extras`` to include them, cast to their data types.
        """
        body_df = self._body.filter(
            "problem IS NULL AND loadable" if loadable_only else "problem IS NULL"
        )
        required_fields = (
            _get_field_by_index(expr(f"places[{index}]")).alias(name)
            for index, name in enumerate(TRANSACTION_FIELDS)
        )
        extra_fields = (
            _get_field_by_name(extra.header).alias(extra.name) for extra in extras
        )
        records_df = nullify_markers(
            body_df.select("file_name", "line_no", *required_fields, *extra_fields),
            keep=["file_name"],
        )
        typed_extras = {
            extra.name: cast_text(col(quote_name(extra.name)), extra.data_type)
            for extra in extras
        }
        return records_df.withColumns(typed_extras)

    def extra_columns(self) -> list[ExtraColumn]:
        """Return the non-required columns of the loadable files, each with a common type inferred across files."""
        profiles_df = self.column_types().join(
            self.headers.filter("loadable"), "file_name", "left_semi"
        )
        common_type_sql = """
            CASE WHEN bool_or(inferred_type = 'string') THEN 'string'
                 WHEN bool_and(inferred_type = 'integer') THEN 'bigint'
                 ELSE 'double' END
        """
        extras_df = profiles_df.filter(~col("column_name").isin(*TRANSACTION_FIELDS))
        data_types = dict(
            sorted(
                extras_df.groupBy("column_name").agg(expr(common_type_sql)).collect()
            )
        )
        reserved_names = {*FILE_LINES, *STAGED_TRANSACTIONS} - {"line", "seq", "note"}
        return list(
            map(
                ExtraColumn,
                data_types,
                deduplicate_names(data_types, reserved_names),
                data_types.values(),
            )
        )

    def malformed_lines(self) -> DataFrame:
        """Return the raw lines whose ``problem`` is ``broken_quoting`` or ``too_many_fields``."""
        return self._body.filter("problem <> 'blank'").select(*FILE_LINES, "problem")

    def refused_files(self) -> DataFrame:
        """Return the files that cannot be loaded, with their ``missing_columns``."""
        return self.headers.filter("NOT loadable").selectExpr(
            "file_name", _MISSING_COLUMNS_SQL
        )

    def validation(self) -> DataFrame:
        """Report each file's missing and extra columns, record and line counts, and whether it can be loaded."""
        conditions = {
            "n_records": "line <> ''",
            "n_malformed": "problem <> 'blank'",
            "n_short": "problem IS NULL AND size(fields) < width",
            "n_blank": "line = ''",
        }
        counts_df = self._body.groupBy("file_name").agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        return self.headers.join(counts_df, "file_name", "left").selectExpr(
            "file_name",
            _MISSING_COLUMNS_SQL,
            _EXTRA_COLUMNS_SQL,
            *(f"coalesce({name}, 0) AS {name}" for name in conditions),
            "loadable",
        )

    def column_types(self) -> DataFrame:
        """Infer the narrowest type for each column of each file, and report its ``n_values`` and ``n_null``.

        The type is ``empty`` if there are no non-null values, ``integer`` for integers without nulls, ``float`` for
        any other numeric column, and ``string`` otherwise.
        """
        fields_df = self._body.filter("problem IS NULL").selectExpr(
            "file_name", "posexplode(fields) AS (place, field)"
        )
        values_df = fields_df.withColumn("text", unquote(col("field"))).withColumn(
            "text", nullify_marker("text")
        )
        counts_df = values_df.groupBy("file_name", "place").agg(
            count("*").alias("n_fields"),
            count("text").alias("n_values"),
            count_if(rlike("text", lit(INTEGER_PATTERN))).alias("n_whole"),
            count(parse_number("text")).alias("n_numbers"),
        )
        columns_df = self.headers.selectExpr(
            "file_name", "names", "posexplode(names) AS (place, column_name)"
        )
        columns_df = columns_df.filter("array_position(names, column_name) = place + 1")
        # Every record has at least one field, so the maximum n_fields in a file equals its record count.
        profiles_df = columns_df.join(counts_df, ["file_name", "place"], "left").fillna(
            0
        )
        profiles_df = profiles_df.withColumn(
            "n_null", expr("max(n_fields) OVER (PARTITION BY file_name) - n_values")
        )
        inferred_type_sql = """
            CASE WHEN n_values = 0 THEN 'empty'
                 WHEN n_null = 0 AND n_whole = n_values THEN 'integer'
                 WHEN n_numbers = n_values THEN 'float'
                 ELSE 'string' END AS inferred_type
        """
        return profiles_df.selectExpr(
            "file_name", "column_name", inferred_type_sql, "n_values", "n_null"
        )
