"""Missing-value handling for text feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from salesmill.functions.quoting import quote_name, quote_string_literals

UNKNOWN = "Unknown"

# Whole-field markers that spreadsheets, databases and C runtimes export in place of a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Missing-value markers for the region lookup, where NA is a valid code.
LOOKUP_MISSING_MARKERS = ("", "NULL", "N/A", "n/a", "NaN")


def nullify_marker(
    column_name: str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace values in a string column with null where they exactly match one of ``markers``, without trimming."""
    quoted_name = quote_name(column_name)
    return expr(
        f"CASE WHEN {quoted_name} NOT IN ({quote_string_literals(markers)}) THEN {quoted_name} END"
    )


def nullify_markers(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Replace missing-value markers with null in all string columns except those in ``keep``."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in keep
    ]
    return df.withColumns(
        {name: nullify_marker(name, markers) for name in string_columns}
    )


def fill_unknown(column: Column | str) -> Column:
    """Replace nulls with ``Unknown``."""
    return coalesce(column, lit(UNKNOWN))
