"""The fact table, and the daily aggregate and report rows derived from it.

The fact table keeps every staged transaction. The daily aggregate excludes unmatched customers and products,
and the report rows also exclude transactions without a marketing source, so the three totals differ by design.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from salesmill.core.lookups import Lookups, select_lookup_attributes
from salesmill.core.transactions import convert_to_usd, derive_usd_and_date
from salesmill.functions.missing import MISSING_MARKERS, fill_unknown
from salesmill.functions.quoting import quote_string_literals
from salesmill.functions.times import format_weekday
from salesmill.operators.joins import join_lookups
from salesmill.schemas import FACTS

DAILY_GROUP_KEYS = ("date", "region", "country", "category")

# One predicate per column lets Spark convert the outer joins to inner joins and push filters down to the lookups.
AGGREGATE_FILTER = " AND ".join(f"{name} IS NOT NULL" for name in DAILY_GROUP_KEYS)
REPORT_FILTER = (
    "amount_usd IS NOT NULL AND category IS NOT NULL AND marketing_source IS NOT NULL AND country IS NOT NULL "
    f"AND region NOT IN ({quote_string_literals(MISSING_MARKERS)})"
)


def _join_attributes(
    df: DataFrame, lookups_by_key: Mapping[str, DataFrame], **options
) -> DataFrame:
    attribute_columns = (
        name for lookup_df in lookups_by_key.values() for name in lookup_df.columns[1:]
    )
    return join_lookups(
        df.drop(*attribute_columns), lookups_by_key, spread_by="txn_id", **options
    )


def _join_region_attributes(df: DataFrame, regions_df: DataFrame) -> DataFrame:
    return _join_attributes(df, {"country": regions_df}, match_nulls=True).withColumn(
        "region", fill_unknown("region")
    )


def join_products(
    df: DataFrame, products_df: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add category and list price; both are null for an unmatched product."""
    return _join_attributes(
        df,
        {"product_id": select_lookup_attributes("product_id", products_df)},
        key_source=key_source,
    )


def join_customers(
    df: DataFrame, customers_df: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add country, marketing source and signup time; all are null for an unmatched customer."""
    return _join_attributes(
        df,
        {"customer_id": select_lookup_attributes("customer_id", customers_df)},
        key_source=key_source,
    )


def join_regions(df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Add the region using a null-safe join on ``country``. Unmatched rows get ``Unknown``."""
    return _join_region_attributes(df, select_lookup_attributes("country", regions_df))


def enrich(
    staged_df: DataFrame, lookups: Lookups, key_source: DataFrame | None = None
) -> DataFrame:
    """Left join the lookup attributes onto staged transactions, returning one row per combination of matches.

    Every transaction is kept, and duplicate lookup keys fan it out. Lookups too large to broadcast require hot key
    detection; if ``staged_df`` is not materialized, pass the raw feed as ``key_source`` to keep that scan cheap.
    """
    id_lookups = {key: lookups.details[key] for key in ("product_id", "customer_id")}
    joined_df = _join_attributes(staged_df, id_lookups, key_source=key_source)
    return (
        _join_region_attributes(joined_df, lookups.details["country"])
        if "country" in joined_df.columns
        else joined_df
    )


def select_fact_columns(enriched_df: DataFrame) -> DataFrame:
    """Select the fact columns in their published order, skipping any missing from the input."""
    return enriched_df.select(*(name for name in FACTS if name in enriched_df.columns))


def build_facts(
    staged_df: DataFrame, lookups: Lookups, key_source: DataFrame | None = None
) -> DataFrame:
    """Build the fact table from staged transactions; see :func:`enrich`."""
    return select_fact_columns(enrich(staged_df, lookups, key_source))


def build_facts_from_lines(
    cleaned_df: DataFrame,
    rates_df: DataFrame,
    lookups: Lookups,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Build facts from valid, deduplicated lines. USD amounts and dates are added last to avoid shuffling them."""
    return select_fact_columns(
        convert_to_usd(build_facts(cleaned_df, lookups, key_source), rates_df)
    )


def build_facts_from_staging(staged_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Build facts from the stored staging table. USD amounts and dates are recomputed to avoid shuffling them."""
    if not {"amount", "rate_to_usd", "amount_usd", "ts", "date"} <= set(
        staged_df.columns
    ):
        return build_facts(staged_df, lookups)
    return select_fact_columns(derive_usd_and_date(enrich(staged_df, lookups)))


def aggregate_daily(facts_df: DataFrame) -> DataFrame:
    """Count non-null transaction IDs and sum USD revenue across all statuses by date, region, country and category."""
    grouped = facts_df.filter(AGGREGATE_FILTER).groupBy(*DAILY_GROUP_KEYS)
    return grouped.agg(
        count("txn_id").alias("n_transactions"), F.sum("amount_usd").alias("total_usd")
    )


def filter_complete_facts(facts_df: DataFrame) -> DataFrame:
    """Keep the facts that have a USD amount, category, region, marketing source and country.

    A region equal to a missing-value marker counts as missing, as it would for any reader of the published CSV.
    """
    return facts_df.filter(REPORT_FILTER)


def report_rows(facts_df: DataFrame) -> DataFrame:
    """Return the complete facts with a ``weekday`` column, as input for the reports and charts."""
    return filter_complete_facts(facts_df).withColumn("weekday", format_weekday("ts"))
