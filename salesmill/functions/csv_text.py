"""Field parsing for individual CSV lines.

Spark's CSV reader needs one schema per scan and silently repairs malformed quoting. Delivered files each have their
own schema and malformed lines must be detected, so they are split with regular expressions instead. A field either
has no double quote or is fully quoted with inner quotes doubled; backslashes are not escape characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_OPEN_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'{_OPEN_FIELD_PATTERN}"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    has_valid_quoting = terminated_line.rlike(rf"^(?:(?:{_FIELD_PATTERN}),)*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting,
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def ends_in_quoted_field(line: Column) -> Column:
    """Check whether a line ends inside a quoted field. Only a leading quote opens one, so ``5" disk`` does not."""
    return line.contains('"') & line.rlike(
        rf'^(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'
    )


def has_malformed_closing_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field continues past the closing quote without a comma."""
    return concat(lit('"'), line).rlike(rf'^{_OPEN_FIELD_PATTERN}"[^,\r\n]')
