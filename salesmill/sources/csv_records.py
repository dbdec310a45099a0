"""Parallel reader for multiline CSV records, whose quoted fields contain line breaks.

Spark's built-in reader uses a single task per multiline file, because a task that starts mid-file cannot tell whether
it is inside quotes. This module scans each split under both possible initial quote states. A sequential pass over the
splits then resolves the actual state, which determines the record that each line belongs to.
"""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
)

from salesmill.functions.csv_text import (
    has_malformed_closing_quote,
    ends_in_quoted_field,
)
from salesmill.sources.scratch import create_literal_table, materialize

MAX_RECORD_BYTES = 64 * 1024 * 1024

_SPLIT_KEYS = ["file", "split_start"]
_SPLIT_STATE_SCHEMA = {
    "file": "string",
    "split_start": "bigint",
    "inside": "boolean",
    "earlier": "bigint",
    "base": "bigint",
}


def _scan_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Compute each line's parser state for both cases: its split starts ``outside`` or ``within`` quotes.

    Each ``line`` keeps its terminator and gets a ``row`` ID. A state records whether a quoted field is open
    ``before`` and ``after`` the line, and how many records have started so far in the split (``begun``).
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        explode(F.split(concat("value", lit("\n")), r"(?<=\r)(?!\n)")).alias("line"),
    )
    line = col("line")
    opens_quote = ends_in_quoted_field(line)
    stays_open = ends_in_quoted_field(concat(lit('"'), line))
    lines_df = lines_df.withColumns(
        {
            "row": monotonically_increasing_id(),
            "opens": opens_quote,
            "stays_open": stays_open,
        }
    )

    # Each line preserves the quote state, toggles it, or resets it to a value independent of the previous state.
    window = Window.partitionBy(_SPLIT_KEYS).orderBy("row")
    lines_df = lines_df.withColumn(
        "flipped", count_if(col("opens") & ~col("stays_open")).over(window) % 2 == 1
    )
    reset_state = expr("CASE WHEN opens = stays_open THEN opens <> flipped END")
    lines_df = lines_df.withColumn(
        "last_set", last(reset_state, ignorenulls=True).over(window)
    )
    state_columns = {}
    for name, starts_in_quotes in (("outside", False), ("within", True)):
        open_after = coalesce("last_set", lit(starts_in_quotes)) != col("flipped")
        open_before = lag(open_after, default=starts_in_quotes).over(window)
        n_records = count_if(~open_before & line.rlike(r"[^\x00-\x20]")).over(window)
        state_columns[name] = struct(
            open_before.alias("before"),
            open_after.alias("after"),
            n_records.alias("begun"),
        )
    return materialize(
        lines_df.withColumns(state_columns).select(
            *_SPLIT_KEYS, "row", "line", *state_columns
        )
    )


def _resolve_split_states(lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each split's initial quote state and record offsets, along with the total number of data rows.

    ``inside`` is whether the split starts in quotes, ``earlier`` counts preceding records in the same file, and
    ``base`` counts data rows in preceding files. Only one row per split is collected to the driver, where Spark
    already keeps a list of splits to plan the scan.
    """
    split_ends = (
        lines_df.groupBy(_SPLIT_KEYS)
        .agg(F.max(struct("row", "outside", "within")).alias("last"))
        .collect()
    )
    states, row_offset = [], 0
    for file, splits in groupby(sorted(split_ends), key=lambda split: split.file):
        in_quotes, n_prior_records = False, 0
        for split in splits:
            states.append(
                (file, split.split_start, in_quotes, n_prior_records, row_offset)
            )
            end_state = split.last.within if in_quotes else split.last.outside
            in_quotes = end_state.after
            n_prior_records = n_prior_records + end_state.begun
        row_offset += max(n_prior_records - 1, 0)
    return (
        broadcast(
            create_literal_table(lines_df.sparkSession, states, _SPLIT_STATE_SCHEMA)
        ),
        row_offset,
    )


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the unparsed CSV records at ``path`` and the record count excluding headers.

    Each ``record`` has its ``file``, its ``number`` in that file (0 for the header) and a ``seq`` across all files.

    Raises:
        ValueError: if a quote is never closed, which would merge subsequent records into one field.
    """
    lines_df = _scan_quote_states(spark, path)
    splits_df, n_rows = _resolve_split_states(lines_df)
    lines_df = lines_df.join(splits_df, _SPLIT_KEYS).withColumn(
        "reading", expr("if(inside, `within`, outside)")
    )
    lines_df = lines_df.selectExpr(
        *_SPLIT_KEYS,
        "earlier + reading.begun - 1 AS number",
        "base",
        "row",
        "line",
        "reading.*",
    )
    record_key = ["file", "number", "base"]

    multiline_groups = lines_df.filter("before OR after").groupBy(record_key)
    is_malformed = bool_and("after") | bool_or(
        col("before") & has_malformed_closing_quote(col("line"))
    )
    validation_df = multiline_groups.agg(
        (is_malformed | (F.sum(octet_length("line")) > MAX_RECORD_BYTES)).alias(
            "is_broken"
        )
    )
    if (
        malformed_record := validation_df.filter("is_broken")
        .orderBy(record_key)
        .first()
    ):
        raise ValueError(
            f"A quote in record {malformed_record.number} of {malformed_record.file} is never closed"
        )

    single_line_df = lines_df.filter(
        r"NOT (before OR after) AND line RLIKE '[^\\x00-\\x20]'"
    ).select(*record_key, "line")
    multiline_df = multiline_groups.agg(
        expr(
            "array_join(sort_array(collect_list(struct(split_start, row, line))).line, '')"
        )
    )
    record = regexp_replace("line", r"\r?\n?\z", "").alias("record")
    return (
        single_line_df.union(multiline_df).select(
            "file", "number", expr("base + number AS seq"), record
        ),
        n_rows,
    )
