"""Cleaning of the customer, product, rate and region feeds. All rows are kept, including duplicates."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmill.functions.missing import (
    LOOKUP_MISSING_MARKERS,
    nullify_markers,
    fill_unknown,
)
from salesmill.functions.numbers import parse_number
from salesmill.functions.times import (
    STANDARD_FORMAT,
    format_month,
    parse_mixed_timestamp,
)
from salesmill.operators.sizes import fits_broadcast
from salesmill.session import run_concurrently

# The columns that each lookup adds to a transaction, by join key.
LOOKUP_ATTRIBUTES = {
    "product_id": ("category", "price_list"),
    "customer_id": ("country", "marketing_source", "signup_ts"),
    "country": ("region",),
}


def select_lookup_attributes(join_key: str, lookup_df: DataFrame) -> DataFrame:
    """Select ``join_key`` and any of its :data:`LOOKUP_ATTRIBUTES` present in the lookup."""
    return lookup_df.select(
        join_key,
        *(name for name in LOOKUP_ATTRIBUTES[join_key] if name in lookup_df.columns),
    )


@dataclass(frozen=True)
class Lookups:
    """The cleaned lookup tables used to enrich transactions."""

    products: DataFrame
    customers: DataFrame
    regions: DataFrame

    @cached_property
    def details(self) -> dict[str, DataFrame]:
        """The projected lookups by join key. Broadcast size checks run concurrently and are reused by later joins."""

        def project_and_check_size(join_key: str, lookup_df: DataFrame) -> DataFrame:
            fits_broadcast(
                projected_df := select_lookup_attributes(join_key, lookup_df)
            )
            return projected_df

        tables = zip(LOOKUP_ATTRIBUTES, (self.products, self.customers, self.regions))
        return run_concurrently(
            self.products.sparkSession,
            {key: partial(project_and_check_size, key, df) for key, df in tables},
        )


def stage_customers(
    raw_df: DataFrame, formats: Sequence[str] = (STANDARD_FORMAT,)
) -> DataFrame:
    """Fill missing countries with ``Unknown``, parse ``signup_ts`` and add ``signup_month``."""
    cleaned_columns = {
        "country": fill_unknown("country"),
        "signup_ts": parse_mixed_timestamp("signup_ts", formats),
    }
    return (
        nullify_markers(raw_df)
        .withColumns(cleaned_columns)
        .withColumn("signup_month", format_month("signup_ts"))
    )


def stage_products(raw_df: DataFrame) -> DataFrame:
    """Make ``price_list`` numeric; a price that is not a plain number becomes null."""
    return nullify_markers(raw_df).withColumn("price_list", parse_number("price_list"))


def stage_rates(raw_df: DataFrame) -> DataFrame:
    """Select ``currency`` and parse ``rate_to_usd``; missing or non-numeric rates become null."""
    return raw_df.select("currency", parse_number("rate_to_usd").alias("rate_to_usd"))


def expand_north_america_code(regions_df: DataFrame) -> DataFrame:
    """Replace the region ``NA`` with ``NORTHAMERICA`` so downstream CSV readers do not treat it as missing."""
    return regions_df.withColumn(
        "region", expr("if(region = 'NA', 'NORTHAMERICA', region)")
    )


def build_region_lookup(raw_df: DataFrame) -> DataFrame:
    """Build the country-to-region lookup. ``region`` is never null, and the country code ``NA`` is preserved."""
    regions_df = nullify_markers(
        expand_north_america_code(raw_df), LOOKUP_MISSING_MARKERS
    )
    return regions_df.withColumn("region", fill_unknown("region"))
