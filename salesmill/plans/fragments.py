"""DuckDB SQL fragments shared by the reference queries.

They reimplement the rules independently of the Spark code and its constants, so a bug there cannot affect both sides.
"""

NULL_MARKERS = """
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
"""


def present(*columns: str, markers: str = NULL_MARKERS) -> str:
    """Build a select list that replaces null markers with null, preserving column names."""
    return ", ".join(
        f"CASE WHEN {name} NOT IN ({markers}) THEN {name} END AS {name}"
        for name in columns
    )


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def amount(expr: str, comma_replacement: str = "") -> str:
    """Build SQL that parses ``expr`` as an amount (null if invalid), replacing commas with ``comma_replacement``."""
    return number(
        f"replace(regexp_replace({expr}, '[$€]', '', 'g'), ',', '{comma_replacement}')"
    )


def decimal_comma_amount(expr: str) -> str:
    """Like ``amount``, but treat a comma before the last one or two digits as the decimal separator."""
    pattern = r" *[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9][0-9]? *"
    has_decimal_comma = f"regexp_full_match(translate({expr}, '$€', ''), '{pattern}')"
    return amount(f"if({has_decimal_comma}, translate({expr}, ',.', '.'), {expr})")


def timestamp(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build SQL that parses ``expr`` as a timestamp, or null unless it round-trips through ``fmt``."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def mixed_timestamps(expr: str) -> list[str]:
    """Build SQL expressions that parse ``expr`` with each of the five known timestamp formats."""
    formats = (
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%Y/%m/%d %H:%M:%S",
        "%d/%m/%Y %H:%M",
        "%Y-%m-%d",
    )
    return [timestamp(expr, fmt) for fmt in formats]


def any_timestamp(expr: str) -> str:
    """Build SQL that parses ``expr`` with the first matching timestamp format, or null if none matches."""
    return f"coalesce({', '.join(mixed_timestamps(expr))})"


STATUS = """
    CASE WHEN status IN ('paid', 'Paid', 'PAID', 'refunded', 'Refunded', 'cancelled') THEN lower(status)
         ELSE 'unknown' END
"""


def summary(
    source_sql: str, column: str, percentiles: tuple[int, ...] = (25, 50, 75)
) -> str:
    """Build a query for the count, mean, sample stddev, min, max and interpolated quantiles of ``column``."""
    quantiles = ", ".join(
        f"quantile_cont({column}, {pct / 100}) AS p{pct:02}" for pct in percentiles
    )
    return f"""
        SELECT count(*) AS n, avg({column}) AS mean, stddev_samp({column}) AS std, min({column}) AS min,
               {quantiles}, max({column}) AS max
        FROM ({source_sql})
    """
