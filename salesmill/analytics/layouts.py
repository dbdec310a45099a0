"""Timestamp format inference for feeds that do not declare a format.

Formats are ranked by how many values they parse, so an atypical first row cannot decide the result, and an ambiguous
date like ``03/04/2025`` is resolved by the rest of the column. Ties go to the format that gives the feed the shortest
time span. Remaining ties prefer year-first, then day-first order, and then zero-padded fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    row_number,
    split,
    struct,
    timestamp_diff,
    when,
)

from salesmill.functions.times import ZONE_OFFSET_PATTERN, parse_timestamp
from salesmill.operators.joins import join_lookup

# Capture groups: three date fields and their delimiter, the date/time separator, the time fields and the zone offset.
_DELIMITED_TIMESTAMP_PATTERN = (
    r"^(\d{1,4})([-/.])(\d\d?)\2(\d{1,4})"
    rf"(?:([ T])(\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d{{1,9}}))?)?({ZONE_OFFSET_PATTERN})?)?\z"
)
_TIMESTAMP_PARTS = (
    "first",
    "dash",
    "middle",
    "last",
    "gap",
    "hour",
    "minute",
    "second",
    "fraction",
    "zone",
)
_DATE_ORDERS = (("yyyy", "MM", "dd"), ("dd", "MM", "yyyy"), ("MM", "dd", "yyyy"))
_COMPACT_FORMATS = [
    f"yyyyMMdd{time}"
    for time in (" HH:mm:ss", "'T'HH:mm:ss", " HH:mm", "'T'HH:mm", "", "HHmmss")
]

_TIME_FORMAT_SQL = """
    concat(decode(_parts.gap, 'T', "'T'HH:mm", ' ', ' HH:mm', ''), if(_parts.second = '', '', ':ss'),
           if(_parts.fraction = '', '', '.S'), if(_parts.zone = '', '', 'XXX'))
"""
_TIME_TEXT_SQL = """
    concat(lpad(_parts.hour, 2, '0'), ':', lpad(_parts.minute, 2, '0'), ':', lpad(_parts.second, 2, '0'), '.',
           rpad(_parts.fraction, 6, '0'))
"""
_OFFSET_MINUTES_SQL = """
    CASE WHEN _parts.zone = 'Z' THEN 0L WHEN _parts.zone <> '' THEN if(_parts.zone LIKE '-%', -1, 1) *
         (60 * bigint(substr(_parts.zone, 2, 2)) + if(length(_parts.zone) > 3, bigint(right(_parts.zone, 2)), 0)) END
"""


def _build_parse_candidate(fmt: Column, ts: Column, preference: int) -> Column:
    return struct(
        fmt.alias("layout"), ts.alias("ts"), lit(preference).alias("preference")
    )


def _with_parse_candidates(df: DataFrame, column: str) -> DataFrame:
    """Add each value's components as ``_parts`` and its valid (``layout``, ``ts``) candidates as ``_readings``.

    Each delimited value is split once and its formats are derived from the parts, instead of trying a list of formats.
    """
    replacement = "|".join(f"${group}" for group in range(1, len(_TIMESTAMP_PARTS) + 1))
    parts_array = when(
        col(column).rlike(_DELIMITED_TIMESTAMP_PATTERN),
        split(regexp_replace(column, _DELIMITED_TIMESTAMP_PATTERN, replacement), r"\|"),
    )
    parts_struct = struct(
        *(
            col("_parts")[index].alias(name)
            for index, name in enumerate(_TIMESTAMP_PARTS)
        )
    )
    # Exploding a single-element array stops Spark from inlining the split into every expression that uses it.
    df = df.withColumn("_parts", explode(array(parts_array))).withColumn(
        "_parts", parts_struct
    )

    is_padded = " AND ".join(
        f"length(_parts.{name}) <> 1"
        for name in ("first", "middle", "last", *_TIMESTAMP_PARTS[5:8])
    )
    delimited_candidates = []
    for index, order in enumerate(_DATE_ORDERS):
        fields = dict(zip(order, ("_parts.first", "_parts.middle", "_parts.last")))
        year, month, day = (fields[field] for field in _DATE_ORDERS[0])
        ts = expr(f"""
            CASE WHEN length({year}) = 4 AND {year} <> '0000' AND length({month}) < 3 AND length({day}) < 3
                 THEN try_cast(concat({year}, '-', {month}, '-', {day}, ' ', {_TIME_TEXT_SQL}) AS timestamp_ntz) END
        """)
        padded_fmt = concat(
            expr(f"replace('{'_'.join(order)}', '_', _parts.dash)"),
            expr(_TIME_FORMAT_SQL),
        )
        delimited_candidates.append(
            _build_parse_candidate(padded_fmt, when(expr(is_padded), ts), 2 * index)
        )
        delimited_candidates.append(
            _build_parse_candidate(
                regexp_replace(padded_fmt, r"([MdHms])\1", "$1"), ts, 2 * index + 1
            )
        )
    compact_candidates = [
        _build_parse_candidate(lit(fmt), parse_timestamp(column, fmt), 0)
        for fmt in _COMPACT_FORMATS
    ]
    candidates = when(isnotnull("_parts.first"), array(delimited_candidates)).otherwise(
        array(compact_candidates)
    )
    return df.withColumn(
        "_readings", F.filter(candidates, lambda candidate: candidate["ts"].isNotNull())
    )


def count_format_matches(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the formats matching ``column`` in each ``by`` group, returning ``layout``, ``n_parsed`` and ``position``."""
    candidates = _with_parse_candidates(df.select(*by, column), column).select(
        *by, inline("_readings")
    )
    span = timestamp_diff("SECOND", F.min("ts"), F.max("ts"))
    match_counts = candidates.groupBy(*by, "layout", "preference").agg(
        count("*").alias("n_parsed"), span.alias("span")
    )
    rank_window = Window.partitionBy(*by).orderBy(
        desc("n_parsed"), "span", "preference", "layout"
    )
    return match_counts.select(
        *by,
        "layout",
        "n_parsed",
        row_number().over(rank_window).cast("bigint").alias("position"),
    )


def infer_timestamp_format(df: DataFrame, column: str) -> str | None:
    """Return the format that parses the most values of ``column``, or None if no format matches."""
    best_match = count_format_matches(df, column).filter("position = 1").first()
    return best_match.layout if best_match else None


def parse_with_inferred_format(df: DataFrame, column: str) -> DataFrame:
    """Add the inferred format of ``column`` as ``layout`` and the parsed timestamp as ``ts`` (null if unparseable)."""
    fmt = infer_timestamp_format(df, column)
    ts = parse_timestamp(column, fmt) if fmt else lit(None).cast("timestamp_ntz")
    return df.withColumns({"layout": lit(fmt).cast("string"), "ts": ts})


def parse_timestamps_by_feed(
    df: DataFrame, column: str, feed_formats: DataFrame, feed: str
) -> DataFrame:
    """Add ``parsed_ts``, the local time parsed with its feed's ``layout``, and the zone's ``offset_minutes`` if any.

    Formats are joined from a lookup table, so any number of feeds is supported.
    """
    format_lookup = feed_formats.selectExpr(feed, "layout AS _layout")
    joined = join_lookup(df, format_lookup, feed, spread_by="seq", distinct_keys=True)
    ts = get(
        F.filter("_readings", lambda candidate: candidate["layout"] == col("_layout")),
        0,
    )["ts"]
    parsed = _with_parse_candidates(joined, column).withColumn("parsed_ts", ts)
    offset = when(isnotnull("parsed_ts"), expr(_OFFSET_MINUTES_SQL))
    return parsed.withColumn("offset_minutes", offset).drop(
        "_layout", "_parts", "_readings"
    )
