"""Queries over transaction files delivered by external shops, stored as unparsed lines in ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.jobs.delivered import (
    unpivot_extra_columns,
    scan_delivery,
    stage_delivered_files,
)
from salesmill.plans import fragments as sql
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import FIELDS, staging_sql
from salesmill.sources.delivered_files import DeliveredFiles
from salesmill.sources.scratch import create_scratch_folder

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_REQUIRED = str(list(FIELDS))
_PARSED_FILES_CTE = f"""
    split AS (
        SELECT *, CASE WHEN regexp_full_match(text || ',', '(({_CSV_FIELD_PATTERN}),)*') THEN list_transform(
                   regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1),
                   lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               ) END AS fields
        FROM (
            SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
                   if(is_header AND starts_with(line, chr(65279)), line[2:], line) AS text
            FROM csv_lines
        )
    ),
    headers AS (SELECT file_name, coalesce(fields, []) AS names FROM split WHERE is_header),
    body AS (
        SELECT *, line <> '' AND coalesce(len(fields) > len(names), true) AS malformed
        FROM split JOIN headers USING (file_name) WHERE NOT is_header
    ),
    records AS (SELECT * FROM body WHERE line <> '' AND NOT malformed)
"""


def _read_delivered_files(spark: SparkSession, data_dir: str) -> DeliveredFiles:
    return DeliveredFiles(Feeds(spark, data_dir).read("csv_lines"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the well-formed records of all files by column name and report malformed lines."""
    return scan_delivery(
        _read_delivered_files(spark, data_dir), create_scratch_folder(spark, "staging")
    )


CSV_SCAN_SQL = f"""
    WITH {_PARSED_FILES_CTE}
    SELECT file_name, line_no, {sql.present(*FIELDS)}
    FROM (
        SELECT file_name, line_no, {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in FIELDS)}
        FROM records
    )
"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines with their failure reason, for reporting back to the shop."""
    return _read_delivered_files(spark, data_dir).malformed_lines()


CSV_MALFORMED_LINES_SQL = f"""
    WITH {_PARSED_FILES_CTE}
    SELECT file_name, line_no, line, if(fields IS NULL, 'broken_quoting', 'too_many_fields') AS problem
    FROM body WHERE malformed
"""


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns, malformed/short/blank line counts, and whether it is loadable."""
    return _read_delivered_files(spark, data_dir).validation()


CSV_FILE_VALIDATION_SQL = f"""
    WITH {_PARSED_FILES_CTE}
    SELECT file_name,
           coalesce(array_to_string(list_sort([n FOR n IN {_REQUIRED} IF n NOT IN h.names]), ','), '')
               AS missing_columns,
           coalesce(array_to_string(list_sort(list_distinct([n FOR n IN h.names IF n NOT IN {_REQUIRED}])), ','), '')
               AS extra_columns,
           count(*) FILTER (line <> '') AS n_records,
           count(*) FILTER (malformed) AS n_malformed,
           count(*) FILTER (line <> '' AND len(fields) < len(h.names)) AS n_short,
           count(*) FILTER (line = '') AS n_blank,
           list_has_all(h.names, {_REQUIRED}) AS loadable
    FROM headers h LEFT JOIN body USING (file_name)
    GROUP BY file_name, h.names
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift."""
    return _read_delivered_files(spark, data_dir).column_types()


CSV_TYPE_INFERENCE_SQL = f"""
    WITH {_PARSED_FILES_CTE},
    cells AS (
        SELECT file_name, column_name, line_no, fields[list_position(names, column_name)] AS cell
        FROM (SELECT file_name, unnest(list_distinct(names)) AS column_name FROM headers)
        LEFT JOIN records USING (file_name)
    )
    SELECT file_name, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) = count(*) THEN 'integer'
                WHEN count({sql.number("cell")}) = count(cell) THEN 'float'
                ELSE 'string' END AS inferred_type,
           count(cell) AS n_values, count(line_no) - count(cell) AS n_null
    FROM (SELECT file_name, column_name, line_no, {sql.present("cell")} FROM cells)
    GROUP BY file_name, column_name
"""


def stage_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the loadable files as one feed, deduplicating across them, and return the stored table."""
    rates = Feeds(spark, data_dir).rates
    return stage_delivered_files(
        _read_delivered_files(spark, data_dir),
        rates,
        create_scratch_folder(spark, "staging"),
    )


STAGE_CSV_FILES_SQL = staging_sql(
    f"""
    SELECT * FROM ({CSV_SCAN_SQL})
    WHERE file_name IN (SELECT file_name FROM ({CSV_FILE_VALIDATION_SQL}) WHERE loadable)
    """,
    order="file_name, line_no",
)


def stage_typed_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the loadable files with extra columns cast to their inferred types, and return those columns unpivoted."""
    delivery = _read_delivered_files(spark, data_dir)
    rates = Feeds(spark, data_dir).rates
    extra_columns = delivery.extra_columns()
    staged = stage_delivered_files(
        delivery, rates, create_scratch_folder(spark, "staging"), extras=extra_columns
    )
    return unpivot_extra_columns(staged, delivery, extra_columns)


STAGE_TYPED_EXTRAS_SQL = f"""
    WITH {_PARSED_FILES_CTE},
    extras AS (
        SELECT file_name, column_name,
               CASE WHEN bool_or(inferred_type = 'string') OVER named THEN 'string'
                    WHEN bool_and(inferred_type = 'integer') OVER named THEN 'bigint'
                    ELSE 'double' END AS stored_type
        FROM ({CSV_TYPE_INFERENCE_SQL}) JOIN headers USING (file_name)
        WHERE list_has_all(names, {_REQUIRED}) AND column_name NOT IN {_REQUIRED}
        WINDOW named AS (PARTITION BY column_name)
    ),
    cells AS (
        SELECT file_name, line_no, column_name, stored_type, fields[list_position(names, column_name)] AS cell
        FROM records JOIN extras USING (file_name)
    )
    SELECT file_name, line_no, column_name, txn_id, amount_usd, stored_type,
           CASE WHEN stored_type = 'string' THEN cell END AS text_value,
           CASE WHEN stored_type = 'bigint' THEN trim(cell)::BIGINT END AS bigint_value,
           CASE WHEN stored_type = 'double' THEN {sql.number("cell")} END AS double_value
    FROM (SELECT * REPLACE ({sql.present("cell")}) FROM cells) JOIN ({STAGE_CSV_FILES_SQL}) USING (file_name, line_no)
"""
