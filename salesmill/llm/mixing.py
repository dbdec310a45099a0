"""Temperature mixing: sample a token budget from sources in proportion to a power of their sizes.

An exponent of 1 keeps the original proportions and 0 weights all sources equally. The exponent is lowered until the
mix reaches the target entropy, but never so far that a small source would exceed the epoch limit.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from salesmill.functions.quoting import quote_name, make_unique_name
from salesmill.llm.common.columns import exclusive_running_sum
from salesmill.llm.common.storage import store
from salesmill.llm.tokens import Vocabulary, tokenize
from salesmill.operators.joins import equi_join

_BISECTIONS = 50
_ROUNDING = 1e-12


def _bisect_boundary(
    predicate: Callable[[float], bool], safe: float, wanted: float
) -> float:
    """Find the value closest to ``wanted`` that satisfies ``predicate``, which must be monotonic and true at ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTIONS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


@dataclass(frozen=True)
class MixTarget:
    """Entropy target and sampling limits for a data mix.

    Attributes:
        entropy: minimum entropy of the source weights, as a fraction of the entropy of uniform weights.
        max_epochs: maximum number of passes over a source. Takes precedence over ``entropy``.
        budget: number of tokens to sample, as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "entropy must be from 0 to 1, and budget positive and at most max_epochs"
            )

    def exponent(self, sizes: np.ndarray, n_sources: np.ndarray) -> float:
        """Compute the sampling exponent for a corpus in which ``n_sources[i]`` sources have ``sizes[i]`` tokens each."""
        shares = sizes / (sizes @ n_sources)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ n_sources)

        def meets_entropy_target(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ n_sources
            )
            return entropy >= self.entropy * math.log(n_sources.sum()) - _ROUNDING

        def meets_epoch_limit(exponent: float) -> bool:
            return (
                self.budget * (compute_weights(exponent) / shares).max()
                <= self.max_epochs + _ROUNDING
            )

        return _bisect_boundary(
            meets_epoch_limit,
            safe=1.0,
            wanted=_bisect_boundary(meets_entropy_target, safe=0.0, wanted=1.0),
        )


def source_weights(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute ``source_tokens``, ``exponent``, ``weight`` and ``budget_tokens`` per ``source`` from ``n_tokens``.

    Only the distinct source sizes are collected to the driver; there are fewer than sqrt(2 * total tokens) of them.
    """
    sources = store(
        token_counts.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    sizes, n_sources = np.array(
        sources.groupBy("source_tokens").count().sort("source_tokens").collect()
        or [(1, 1)]
    ).T
    exponent = target.exponent(sizes, n_sources)
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ n_sources)
    budget = F.round(weight * float(target.budget * (sizes @ n_sources))).cast("bigint")
    limit = floor(col("source_tokens") * target.max_epochs)
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget_tokens": least(budget, limit),
        }
    )


def _sample_epochs(token_counts: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Sample rows by ``key`` and return the ``epoch`` and ``position`` of each sample.

    Each source is read in epochs until its budget is exhausted, with a new permutation of its blocks and their rows in
    every epoch. The block count roughly equals the block size, which limits each sort to about sqrt(total rows).
    """
    n_blocks = math.isqrt(token_counts.count()) + 1
    rows = token_counts.withColumn(
        "block", pmod(xxhash64(lit(seed), "key"), lit(n_blocks))
    )
    blocks = rows.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = explode(expr("sequence(0L, (budget_tokens - 1) DIV source_tokens)"))
    block_epochs = equi_join(
        blocks, weights.filter("budget_tokens > 0"), ["source"]
    ).withColumn("epoch", epochs)
    block_order = [xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    preceding_tokens = exclusive_running_sum(
        "block_tokens", ["source", "epoch"], block_order
    )
    block_start = col("epoch") * col("source_tokens") + preceding_tokens
    block_epochs = block_epochs.withColumn("block_start", block_start).filter(
        "block_start < budget_tokens"
    )

    row_order = [xxhash64(lit(seed), "epoch", "key"), "key"]
    row_start = col("block_start") + exclusive_running_sum(
        "n_tokens", ["source", "block", "epoch"], row_order
    )
    position = (row_start + col("n_tokens") / 2) / col("budget_tokens")
    samples = equi_join(rows, block_epochs, ["source", "block"]).withColumn(
        "position", position
    )
    return samples.filter("position < 1").select(
        "key", "n_tokens", "weight", "epoch", "position"
    )


def mix_sources(
    docs: DataFrame,
    vocabulary: Vocabulary,
    target: MixTarget = MixTarget(),
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` (``doc_id``, ``text``, ``source``) to the target mix, returning one row per sample.

    Adds or overwrites these columns: ``n_tokens``, the source's ``weight``, the sample's zero-based ``epoch``, and a
    ``position`` from 0 to 1. Sorting by position interleaves the sources according to their weights.

    A document of any length is sampled if its midpoint falls within the budget, so a source deviates from its budget
    by at most half a document, and its documents' sample counts differ by at most one. A null source is treated as a
    separate source, and a null or empty text counts as one token. Duplicate rows and rows without an id are sampled
    like any other; ties are broken by a seeded hash, and the result does not depend on partitioning. Empty input
    produces an empty result.
    """
    docs = docs.drop("n_tokens", "weight", "epoch", "position")
    metadata = struct(*map(quote_name, docs.drop("text").columns))
    key = struct(
        "doc_id", xxhash64("text", isnull("text"), to_json(metadata)).alias("content")
    )
    token_counts = store(
        tokenize(docs.select(key.alias("key"), "source", "text"), vocabulary).drop(
            "ids"
        )
    )
    samples = _sample_epochs(token_counts, source_weights(token_counts, target), seed)

    key_col = make_unique_name(docs.columns, "row")
    sample_col = make_unique_name(docs.columns, "draw")
    distinct_rows = docs.withColumn(key_col, key).dropDuplicates([key_col])
    joined = distinct_rows.join(
        samples.select(struct("*").alias(sample_col)),
        col(key_col) == col(f"{sample_col}.key"),
    )
    return joined.select(
        *map(quote_name, docs.columns),
        *(f"{sample_col}.{name}" for name in samples.columns[1:]),
    )
