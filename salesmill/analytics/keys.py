"""Referential integrity checks for join keys that are missing, misspelled or duplicated in the lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from salesmill.operators.profiling import stack


def count_lookup_keys(
    customers: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count rows per ``lookup`` and ``key_value`` as ``n_listings``. Currencies without a rate are excluded."""
    keys_by_lookup = {
        "customer": customers.selectExpr("customer_id AS key_value"),
        "product": products.selectExpr("product_id AS key_value"),
        "currency": rates.filter("rate_to_usd IS NOT NULL").selectExpr(
            "currency AS key_value"
        ),
    }
    non_null_keys = stack(keys_by_lookup, "lookup").filter("key_value IS NOT NULL")
    return non_null_keys.groupBy("lookup", "key_value").agg(
        count("*").alias("n_listings")
    )


def _aggregate_key_usage(staged: DataFrame) -> DataFrame:
    """Aggregate transactions to one row per join key, so hot keys do not skew downstream joins."""
    unpivot_sql = "stack(3, 'customer', customer_id, 'product', product_id, 'currency', currency) AS (lookup, key_value)"
    return (
        staged.selectExpr(unpivot_sql, "amount_usd", "date")
        .groupBy("lookup", "key_value")
        .agg(
            count("*").alias("n_transactions"),
            F.sum("amount_usd").alias("total_usd"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_orphan_keys(staged: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Find customer, product and currency keys missing from :func:`count_lookup_keys`, with the affected revenue."""
    return _aggregate_key_usage(staged).join(
        lookup_keys, ["lookup", "key_value"], "left_anti"
    )


def find_repairable_keys(staged: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Find orphan keys that match exactly one ``listed_key`` after trimming and lowercasing."""
    normalized_key = expr("lower(trim(key_value))")
    candidates = lookup_keys.groupBy("lookup", normalized_key.alias("folded")).agg(
        F.min("key_value").alias("listed_key"),
        expr("min(key_value) = max(key_value) AS unambiguous"),
    )
    orphans = find_orphan_keys(staged, lookup_keys).withColumn("folded", normalized_key)
    matches = orphans.join(candidates.filter("unambiguous"), ["lookup", "folded"])
    return matches.select(
        "lookup", "key_value", "listed_key", "n_transactions", "total_usd"
    )


def compute_lookup_fanout(staged: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Compute the extra fact rows and revenue caused by join fan-out for each duplicate lookup key in use."""
    return (
        _aggregate_key_usage(staged)
        .join(lookup_keys.filter("n_listings > 1"), ["lookup", "key_value"])
        .selectExpr(
            "lookup",
            "key_value",
            "n_listings",
            "n_transactions",
            "n_transactions * (n_listings - 1) AS n_surplus_rows",
            "total_usd * (n_listings - 1) AS surplus_usd",
        )
    )
