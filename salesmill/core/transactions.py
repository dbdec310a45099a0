"""Cleaning of the transaction feed.

Rule order affects the result. Deduplication keeps the first line per ``txn_id``, even if it is invalid and a later
duplicate is valid, and treats all null IDs as one key. Validation then rejects lines on their first failed check:
a missing critical field, an unparseable timestamp or an unparseable amount.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, to_date

from salesmill.core.extras import ExtraColumns
from salesmill.functions.missing import nullify_markers, nullify_marker
from salesmill.functions.numbers import CommaMode, parse_amount
from salesmill.functions.status import STATUS_SPELLINGS, normalize_status
from salesmill.functions.times import (
    KNOWN_FORMATS,
    STANDARD_FORMAT,
    parse_mixed_timestamp,
)
from salesmill.operators.dedup import (
    keep_first,
    keep_first_sifted,
    flag_duplicates,
    find_duplicate_keys,
)
from salesmill.operators.joins import join_lookup
from salesmill.operators.sizes import worth_sifting
from salesmill.schemas import TRANSACTION_FIELDS
from salesmill.sources.scratch import materialize

CRITICAL_FIELDS = ("customer_id", "product_id", "ts", "amount")
DEFECTS = ("critical_null", "bad_timestamp", "bad_amount")

# The staging outcome of a parsed line. Requires the ``is_repeat`` duplicate flag.
OUTCOME_SQL = "CASE WHEN is_repeat THEN 'duplicate' ELSE coalesce(defect, 'kept') END"


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for parsing and cleaning the raw feeds.

    Attributes:
        timestamp_layouts: the accepted formats for a transaction's ``ts``, tried in order.
        signup_layouts: the accepted formats for a customer's ``signup_ts``, tried in order.
        commas: how to interpret a comma in ``amount``. By default ``12,50`` is parsed as 1250.
        status_spellings: the exact spellings accepted for each status.
        fallback_rate: the USD exchange rate to use when a currency's rate is missing.
        order_column: a numeric CSV column that orders lines for deduplication; defaults to file order.
        type_extras: whether to infer numeric types for extra columns instead of staging them as strings.
    """

    timestamp_layouts: Sequence[str] = (STANDARD_FORMAT,)
    signup_layouts: Sequence[str] = (STANDARD_FORMAT,)
    commas: CommaMode = CommaMode.THOUSANDS
    status_spellings: Mapping[str, Sequence[str]] = field(
        default_factory=STATUS_SPELLINGS.copy
    )
    fallback_rate: float = 1.0
    order_column: str | None = None
    type_extras: bool = False


STANDARD_RULES = CleaningRules()
MIXED_FORMAT_RULES = CleaningRules(
    timestamp_layouts=KNOWN_FORMATS, commas=CommaMode.DECIMAL
)
LENIENT_RULES = CleaningRules(
    timestamp_layouts=KNOWN_FORMATS,
    signup_layouts=KNOWN_FORMATS,
    commas=CommaMode.BY_POSITION,
)


def parse_lines(
    raw_df: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    verbatim: Sequence[str] = (),
    ts: Column | None = None,
) -> DataFrame:
    """Parse each line independently and record its first failed check in ``defect``, which is null for valid lines.

    Missing-value markers become null in all string columns except those in ``verbatim``. Pass a ``ts`` expression
    to override parsing with the timestamp formats in ``rules``.
    """
    critical_null_sql = " OR ".join(f"{name} IS NULL" for name in CRITICAL_FIELDS)
    parsed_df = nullify_markers(raw_df, keep=verbatim).withColumns(
        {
            "_incomplete": expr(critical_null_sql),
            "ts": (
                parse_mixed_timestamp("ts", rules.timestamp_layouts)
                if ts is None
                else ts
            ),
            "amount": parse_amount("amount", rules.commas),
            "status": normalize_status(col("status"), rules.status_spellings),
        }
    )
    defect_sql = """
        CASE WHEN _incomplete THEN 'critical_null'
             WHEN ts IS NULL THEN 'bad_timestamp'
             WHEN amount IS NULL THEN 'bad_amount' END
    """
    return parsed_df.withColumn("defect", expr(defect_sql)).drop("_incomplete")


def deduplicate_lines(
    raw_df: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Parse lines and keep the first per ``txn_id`` by ``order``, valid or not, with its ``defect``.

    Parsing runs first so that only compact typed values and the columns a query needs are shuffled. For large
    feeds, only lines with potentially duplicated IDs are shuffled.
    """
    deduplicate = keep_first_sifted if worth_sifting(raw_df) else keep_first
    return deduplicate(parse_lines(raw_df, rules, verbatim=order), "txn_id", order)


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Keep the parsed lines that pass all validation checks."""
    return parsed_df.filter("defect IS NULL").drop("defect")


def filter_lines_passing_check(parsed_df: DataFrame, check: str) -> DataFrame:
    """Keep the parsed lines that pass all checks up to and including ``check``, one of :data:`DEFECTS`."""
    excluded_defects = DEFECTS[: DEFECTS.index(check) + 1]
    return parsed_df.filter(
        isnull("defect") | ~col("defect").isin(*excluded_defects)
    ).drop("defect")


def join_rates(
    df: DataFrame, rates_df: DataFrame, fallback_rate: float = 1.0
) -> DataFrame:
    """Add ``rate_to_usd``. Null or unmatched currencies and null rates use the fallback and set ``rate_assumed``."""
    projected_df = (
        rates_df
        if len(rates_df.columns) == 2
        else rates_df.select("currency", "rate_to_usd")
    )
    joined_df = join_lookup(df, projected_df, "currency", spread_by="amount")
    return joined_df.withColumns(
        {
            "rate_assumed": isnull("rate_to_usd"),
            "rate_to_usd": coalesce("rate_to_usd", lit(fallback_rate)),
        }
    )


def derive_usd_and_date(df: DataFrame) -> DataFrame:
    """Add the unrounded ``amount_usd`` and the ``date`` of sale to lines that already have ``rate_to_usd``."""
    return df.withColumns(
        {"amount_usd": expr("amount * rate_to_usd"), "date": to_date("ts")}
    )


def convert_to_usd(
    parsed_df: DataFrame, rates_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Add ``rate_to_usd``, the unrounded ``amount_usd`` and the ``date`` of sale to parsed lines."""
    joined_df = join_rates(
        parsed_df.drop("rate_to_usd"), rates_df, rules.fallback_rate
    ).drop("rate_assumed")
    return derive_usd_and_date(joined_df)


def stage_transactions(
    raw_df: DataFrame,
    rates_df: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Parse, deduplicate and validate raw lines, then convert to USD. Extra columns are kept regardless of name."""
    extra_columns = ExtraColumns(raw_df, [*TRANSACTION_FIELDS, *order])
    aliased_df = extra_columns.hidden(rules.type_extras)
    return extra_columns.restore(
        convert_to_usd(
            filter_valid_lines(deduplicate_lines(aliased_df, rules, order)),
            rates_df,
            rules,
        )
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return the duplicate transaction IDs, each with its ``first_seq`` and ``n_copies``."""
    return find_duplicate_keys(
        raw_df.select(nullify_marker("txn_id").alias("txn_id"), "seq"), "txn_id"
    )


def get_rejected_lines(
    raw_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the lines that staging rejects, with their original values and the first failed rule as ``reason``."""
    lines_df = raw_df.select(
        "seq", *TRANSACTION_FIELDS, struct(*TRANSACTION_FIELDS).alias("_original")
    )
    flagged_df = flag_duplicates(
        parse_lines(lines_df, rules), materialize(find_duplicate_ids(raw_df)), "txn_id"
    )
    return flagged_df.selectExpr(
        "seq", "_original.*", f"{OUTCOME_SQL} AS reason"
    ).filter("reason <> 'kept'")
