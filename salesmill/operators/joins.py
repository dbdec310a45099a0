"""Skew-aware lookup joins that broadcast lookups passing a size check and otherwise salt hot keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from salesmill.operators.sizes import fits_broadcast
from salesmill.session import run_concurrently
from salesmill.sources.scratch import materialize

HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 5
SALTS_PER_PARTITION = 8

# Row ID for a Parquet scan. It distinguishes exact duplicates and is stable across task retries.
STORED_PLACE = "xxhash64(_metadata.file_path, _metadata.row_index)"


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join on ``keys``, using null-safe equality by default. Preserves the column order of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def find_hot_keys(
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
) -> list[dict[str, Column]]:
    """Return one dict per table, mapping each skewed key column to an expression for a row's salt count.

    The expression is null for values that are not hot. A value is hot if it would fill more than half a shuffle
    partition, so a column has at most twice as many hot values as there are partitions. Frequencies are estimated in
    one pass from a sample, which affects only how work is distributed and never the join result.
    """

    def sample_key_hashes(
        table_idx: int, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        hashes = ", ".join(
            f"struct({table_idx} AS place, '{key}' AS key, xxhash64({key}) AS hash)"
            for key in keys
        )
        return (
            df.select(*keys)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .selectExpr(f"inline(array({hashes}))")
        )

    samples = reduce(
        lambda acc, df: acc.union(df),
        (sample_key_hashes(i, *table) for i, table in enumerate(tables)),
    )
    counts = samples.groupBy("place", "key", "hash").count()
    totals = broadcast(
        counts.groupBy("place", "key").agg(F.sum("count").alias("total"))
    )
    load = (
        col("count")
        / col("total")
        * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_keys = counts.join(totals, ["place", "key"]).filter(
        (load > 0.5) & (col("count") >= MIN_SAMPLE_HITS)
    )
    # Round salt counts up to powers of two so there are only a few tiers, each matched by one set lookup.
    tiers = hot_keys.groupBy(
        "place", "key", ceil(log2(load * SALTS_PER_PARTITION))
    ).agg(collect_list("hash"))

    when_clauses = [defaultdict(str) for _ in tables]
    for table_idx, key, power, hashes in tiers.collect():
        when_clauses[table_idx][
            key
        ] += f" WHEN xxhash64({key}) IN ({', '.join(f'{value}L' for value in hashes)}) THEN {2**power}"
    return [
        {key: expr(f"CASE{clauses} END") for key, clauses in by_key.items()}
        for by_key in when_clauses
    ]


def _assign_salt(n_salts: Column, by: Column) -> Column:
    """Derive a salt from 1 to ``n_salts`` from the integer column ``by``. Keys that are not hot get salt 0."""
    return zeroifnull(pmod(by, n_salts) + 1)


def _explode_salts(n_salts: Column) -> Column:
    """Replicate a row once for each salt of its key."""
    return explode(coalesce(sequence(lit(1), n_salts), lit([0])))


def join_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    *,
    spread_by: str,
    how: str = "left",
    match_nulls: bool = False,
    key_source: DataFrame | None = None,
    distinct_keys: bool = False,
) -> DataFrame:
    """Join ``df`` to one lookup table per join key, handling lookups of any size and skew on either side.

    A lookup is broadcast if its in-memory size fits the broadcast threshold. Otherwise it is shuffled, regardless of
    its size on disk. In that case, hot keys on one side are salted, and only the matching rows on the other side are
    replicated per salt. Salts are deterministic, so a retried task sends its rows to the same partitions.

    Args:
        spread_by: a column of ``df`` with high cardinality within each key, used to derive the salt.
        how: ``left`` or ``inner``; also ``left_semi`` or ``left_anti`` for lookups with unique keys.
        match_nulls: whether to use null-safe equality on the join key.
        key_source: a table with roughly the same key distribution as ``df`` that is cheaper to scan for hot keys.
        distinct_keys: whether the lookup keys are known to be unique, which skips sampling the lookups.
    """
    can_broadcast = run_concurrently(
        df.sparkSession,
        {key: partial(fits_broadcast, table) for key, table in lookups.items()},
    )
    large_lookups = {
        key: table.filter(isnotnull(key) | match_nulls)
        for key, table in lookups.items()
        if not can_broadcast[key]
    }
    left_salt_counts, lookup_salt_counts = {}, {}
    if large_lookups:
        lookups_to_sample = (
            {} if distinct_keys or how not in ("left", "inner") else large_lookups
        )
        sources = [
            (key_source or df, list(large_lookups)),
            *((table, [key]) for key, table in lookups_to_sample.items()),
        ]
        left_salt_counts, *lookup_results = find_hot_keys(sources)
        lookup_salt_counts = {
            key: n_salts for result in lookup_results for key, n_salts in result.items()
        }

    for key, lookup in lookups.items():
        if can_broadcast[key]:
            df = equi_join(df, broadcast(lookup), [key], how, match_nulls)
            continue
        lookup, join_keys = large_lookups[key], [key]
        if key in lookup_salt_counts:
            salt_columns = {
                "_part": _assign_salt(lookup_salt_counts[key], expr(STORED_PLACE)),
                "_found": lit(True),
            }
            lookup = materialize(lookup).withColumns(salt_columns)
            df = df.withColumn("_part", _explode_salts(lookup_salt_counts[key]))
            join_keys.append("_part")
        if key in left_salt_counts:
            df = df.withColumn(
                "_salt", _assign_salt(left_salt_counts[key], xxhash64(spread_by))
            )
            lookup = lookup.withColumn("_salt", _explode_salts(left_salt_counts[key]))
            join_keys.append("_salt")
        df = equi_join(df, lookup.hint("merge"), join_keys, how, match_nulls)
        # A replicated row matches under at least one salt, so drop its unmatched replicas.
        df = (df.filter("_found OR _part = 0") if "_part" in join_keys else df).drop(
            "_salt", "_part", "_found"
        )
    return df


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, **options) -> DataFrame:
    """Join ``df`` to a single lookup table. See :func:`join_lookups` for the options."""
    return join_lookups(df, {key: lookup}, **options)
