"""Strict parsing of timezone-naive timestamps, and calendar fields independent of the session time zone.

A format (``layout``) uses the zero-padded fields ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``. A single letter,
as in ``M/d/yyyy H:mm``, also accepts an unpadded value. ``S`` matches one to nine fractional digits, truncated to
microseconds. ``XXX`` matches ``Z`` or a UTC offset, which is validated and then dropped without shifting the time.
All other characters, and any text in single quotes, are matched literally.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    regexp_replace,
    rlike,
    struct,
    substring,
    to_date,
    weekday,
    when,
)

from salesmill.functions.quoting import quote_string_literals

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
KNOWN_FORMATS = (
    STANDARD_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    DATE_FORMAT,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

ZONE_OFFSET_PATTERN = r"Z|[+-](?:0\d|1[0-8])(?::?[0-5]\d)?"

_FORMAT_TOKEN_PATTERN = re.compile("(yyyy|MM?|dd?|HH?|mm?|ss?|S+|X+)|'([^']*)'|(.)")
_FIELD_PATTERNS = {
    "y": r"(?!0000)\d{4}",
    "S": r"\d{1,9}",
    "X": f"(?:{ZONE_OFFSET_PATTERN})",
}


def _format_to_regex(layout: str, capture: bool = False) -> Column:
    """Build a full-match regex for ``layout``. With ``capture``, each field is a group named after its letter."""
    pattern = ""
    for field, quoted, literal in _FORMAT_TOKEN_PATTERN.findall(layout):
        if field:
            field_pattern = _FIELD_PATTERNS.get(
                field[0], r"\d\d" if len(field) == 2 else r"\d\d?"
            )
            pattern += f"(?<{field[0]}>{field_pattern})" if capture else field_pattern
        else:
            pattern += re.escape(quoted + literal)
    return lit(rf"^{pattern}\z")


def parse_timestamp(text: Column | str, layout: str = STANDARD_FORMAT) -> Column:
    """Parse ``text``, returning null unless the entire untrimmed string is a valid timestamp in ``layout``."""
    symbols = [
        field[0] for field, _, _ in _FORMAT_TOKEN_PATTERN.findall(layout) if field
    ]
    if not set("yMd") <= set(symbols) or len(symbols) != len(set(symbols)):
        raise ValueError(
            f"A layout needs yyyy, MM and dd, and no field twice: {layout!r}"
        )
    normalized = col(text) if isinstance(text, str) else text
    if layout not in (STANDARD_FORMAT, DATE_FORMAT):
        template = re.sub(
            r"\w",
            lambda match: f"${{{match[0]}}}" if match[0] in symbols else "00",
            "y-M-d H:m:s.S",
        )
        normalized = regexp_replace(
            text, _format_to_regex(layout, capture=True), lit(template)
        )
    return when(
        rlike(text, _format_to_regex(layout)), normalized.try_cast("timestamp_ntz")
    )


def parse_mixed_timestamp(
    text: Column | str, layouts: Sequence[str] = KNOWN_FORMATS
) -> Column:
    """Parse ``text`` with the first matching format in ``layouts``, or return null if none matches."""
    return coalesce(*(parse_timestamp(text, layout) for layout in layouts))


def match_layout(text: Column | str, layouts: Sequence[str] = KNOWN_FORMATS) -> Column:
    """Return a struct of the timestamp (``ts``) and the first matching format's 1-based index (``layout``), or null."""
    candidates = [parse_timestamp(text, layout) for layout in layouts]
    return coalesce(
        *(
            when(isnotnull(ts), struct(ts.alias("ts"), expr(f"{index}L AS layout")))
            for index, ts in enumerate(candidates, start=1)
        )
    )


def format_month(column: Column | str) -> Column:
    """Format a date or timezone-naive timestamp as ``yyyy-MM``."""
    return substring(to_date(column).cast("string"), 1, 7)


def format_weekday(column: Column | str) -> Column:
    """Return the full English weekday name of a date or timezone-naive timestamp."""
    return get(
        expr(f"array({quote_string_literals(WEEKDAYS)})"), weekday(to_date(column))
    )
