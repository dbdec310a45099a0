"""Drop, flag and count rows with duplicate keys. All null keys are treated as the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, shiftrightunsigned, xxhash64

from salesmill.operators.joins import join_lookup
from salesmill.operators.sketches import bloom_prefilter

_HASH_BITS = 40


def keep_first(
    rows: DataFrame, key: str | list[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row according to ``order``.

    Spark plans the ``row_number = 1`` filter as a window group limit on both sides of the shuffle, so each map task
    emits at most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_first_sifted(
    rows: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, using a Bloom filter to reduce the shuffle when most keys are unique.

    Truncated key hashes are counted first, and only rows whose hash may be duplicated are shuffled and ranked by the
    full key. ``rows`` is scanned three times (once for the key column only), so it must be deterministic.
    """
    hashed_df = rows.withColumn(
        "_hash", shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS)
    )
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter("count > 1")
    unique_df, candidates_df = (
        bloom_prefilter(hashed_df, duplicate_hashes, "_hash", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(keep_first(candidates_df, key, order)).drop("_hash")


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its ``first_seq`` and ``n_copies``. Also supports streaming DataFrames."""
    key_counts = rows.groupBy(key).agg(
        F.min("seq").alias("first_seq"), count("*").alias("n_copies")
    )
    return key_counts.filter("n_copies > 1")


def flag_duplicates(rows: DataFrame, duplicate_keys: DataFrame, key: str) -> DataFrame:
    """Add ``is_repeat``, true where a row's ``seq`` is greater than its key's ``first_seq`` in ``duplicate_keys``.

    Any other columns of ``duplicate_keys`` are added too. A window would send all rows of a hot key to one task,
    whereas a join with the output of :func:`find_duplicate_keys` can be salted.
    """
    joined_df = join_lookup(
        rows, duplicate_keys, key, spread_by="seq", match_nulls=True
    )
    return joined_df.withColumn(
        "is_repeat", coalesce("first_seq", "seq") < col("seq")
    ).drop("first_seq")


def count_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_keys``, ``n_surplus`` and ``n_repeated_keys``.

    ``n_surplus`` counts the rows beyond the first for each key, so a key with three rows contributes two.
    """
    return (
        rows.groupBy(key)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            "count(*) AS n_keys",
            "coalesce(sum(count - 1), 0) AS n_surplus",
            "count_if(count > 1) AS n_repeated_keys",
        )
    )
