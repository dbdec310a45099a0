"""Strict parsing of numbers and monetary amounts. Invalid input yields null, never an error, NaN or infinity."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl, replace, when

# Possessive quantifiers keep matching linear on long invalid input; unlike $, \z rejects a trailing newline.
DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"^ *+[+-]?+[0-9]{1,18}+ *+\z"
DECIMAL_COMMA_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++),[0-9]{1,2}+ *+\z"
)

CURRENCY_SYMBOLS = "$€"


class CommaMode(StrEnum):
    """How to interpret a comma in a monetary amount.

    Attributes:
        THOUSANDS: always a thousands separator, so ``12,50`` is parsed as 1250.
        DECIMAL: always the decimal separator, so ``12,50`` is 12.5 and ``1,234.56`` is invalid.
        BY_POSITION: the decimal separator before one or two trailing digits, and otherwise a thousands separator.
            This parses ``12,50`` as 12.5, and both ``1.234,50`` and ``1,234.50`` as 1234.5.
    """

    THOUSANDS = "thousands"
    DECIMAL = "decimal"
    BY_POSITION = "by-position"


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces.

    The regex check runs first because a plain cast also accepts ``12d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    text = col(text) if isinstance(text, str) else text
    value = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Adding value * 0 leaves finite numbers unchanged and turns an overflow such as 1e999 into NaN. Unlike a
    # conditional, it lets Spark parse the text once and reuse the result.
    return nanvl(value + value * 0.0, lit(None))


def cast_text(text: Column, data_type: str) -> Column:
    """Cast text to ``bigint`` without precision loss, parse it as ``double``, or leave it unchanged as ``string``."""
    return parse_number(text) if data_type == "double" else text.try_cast(data_type)


def parse_amount(text: Column | str, commas: CommaMode = CommaMode.THOUSANDS) -> Column:
    """Parse an amount, ignoring ``$`` and ``€``. By default ``12,50`` becomes 1250; see :class:`CommaMode`."""
    for symbol in CURRENCY_SYMBOLS:
        text = _replace(text, symbol)
    if commas == CommaMode.THOUSANDS:
        return parse_number(_replace(text, ","))
    if commas == CommaMode.DECIMAL:
        return parse_number(_replace(text, ",", "."))
    normalized_decimal = _replace(_replace(text, "."), ",", ".")
    return parse_number(
        when(text.rlike(DECIMAL_COMMA_PATTERN), normalized_decimal).otherwise(
            _replace(text, ",")
        )
    )


def _replace(text: Column | str, old: str, new: str = "") -> Column:
    return replace(text, lit(old), lit(new))


def to_millions(amount: Column) -> Column:
    """Scale an amount to millions for the bar charts."""
    return amount / 1_000_000.0
