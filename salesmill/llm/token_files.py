"""Read and write a tokenised corpus as Huffman-coded files.

The directory holds two Parquet tables, so it works on any file system and task retries never leave partial files.

``codebook``
    ``token_id``, ``n_occurrences`` and ``code_bits``. The code lengths fully define the canonical code.
``documents``
    One row per document, in ascending ``doc_id`` order within and across files: ``start`` (the token offset in the
    corpus), ``n_tokens``, the encoded ``bits``, and the ``checkpoints``, which give the bit offset of every block of
    ``block_tokens`` tokens. Each block can be decoded independently.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from salesmill.llm.common.arrays import (
    slice_by_bytes,
    expand_ranges,
    flatten_bytes,
    unpack_numbers,
    lengths_to_offsets,
    pack_numbers,
    slice_by_weight,
)
from salesmill.llm.common.columns import exclusive_running_sum
from salesmill.llm.common.storage import PARQUET_OPTIONS, store
from salesmill.llm.common.tasks import Batches, map_batches
from salesmill.llm.huffman import CanonicalCode, compute_code_lengths
from salesmill.llm.tokens import Vocabulary, tokenize
from salesmill.sources.files import join_path
from salesmill.sources.scratch import scratch_scope

_DECODE_BATCH_TOKENS = 1 << 20


def _count_ids(tokens: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task emits at most one row per id."""

    def count_partition(batches: Batches) -> Iterator[dict]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["ids"], 1 << 20):
                counts += np.bincount(
                    unpack_numbers(batch["ids"][chunk], dtype)[0], minlength=vocab_size
                )
        yield {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        tokens.select("ids"), count_partition, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_file_bounds(tokens: DataFrame, n_files: int) -> np.ndarray:
    """Return the inclusive ``doc_id`` upper bound of every file but the last, roughly balancing document counts."""
    probabilities = [(i + 1) / n_files for i in range(n_files)]
    (bounds,) = tokens.select(
        percentile_approx("doc_id", probabilities, max(10_000, 10 * n_files))
    ).first()
    return np.unique(np.array(bounds or [], np.int64))[:-1]


def _encode(
    tokens: DataFrame,
    dtype: str,
    code: CanonicalCode,
    block_tokens: int,
    bounds: np.ndarray,
) -> DataFrame:
    def encode_partition(batches: Batches) -> Iterator[dict]:
        for docs in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["ids"])
        ):
            ids, n_tokens = unpack_numbers(docs["ids"], dtype)
            data, n_bytes, bit_offsets = code.encode(ids, n_tokens)
            n_blocks = -(-n_tokens // block_tokens)
            doc_starts = np.repeat(lengths_to_offsets(n_tokens)[:-1], n_blocks)
            checkpoints = (
                bit_offsets[doc_starts + block_tokens * expand_ranges(0, n_blocks)]
                - bit_offsets[doc_starts]
            )
            yield {
                "file": _file_numbers(docs["doc_id"], bounds),
                "doc_id": docs["doc_id"],
                "n_tokens": n_tokens,
                "checkpoints": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_blocks), checkpoints
                ),
                "bits": pack_numbers(data, n_bytes),
            }

    schema = "file int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
    return map_batches(tokens, encode_partition, schema)


def _file_numbers(doc_ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        bounds, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    ).astype(np.int32)


def _compute_file_offsets(tokens: DataFrame, bounds: np.ndarray) -> list[int]:
    """Return the starting token offset of each file."""

    def assign_files(batches: Batches) -> Iterator[dict]:
        return (
            {
                "file": _file_numbers(batch["doc_id"], bounds),
                "n_tokens": batch["n_tokens"],
            }
            for batch in batches
        )

    assignments = map_batches(
        tokens.select("doc_id", "n_tokens"), assign_files, "file int, n_tokens bigint"
    )
    tokens_by_file = dict(assignments.groupBy("file").sum("n_tokens").collect())
    return lengths_to_offsets(
        np.array([tokens_by_file.get(file, 0) for file in range(len(bounds) + 1)])
    ).tolist()


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    max_code_bits: int = 18,
    block_tokens: int = 128,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write them to a new directory at ``path``.

    The Huffman code is built from corpus-wide token counts. Texts are tokenised once, and only the encoded data is
    shuffled. Every row is written, including duplicates. A null or empty text is stored as just the end id. Null
    ``doc_id`` values sort first, and ties are ordered by their encoded bytes. Other columns are ignored. Empty input
    produces empty files.
    """
    spark = docs.sparkSession
    with scratch_scope():
        tokens = store(
            tokenize(docs.select(col("doc_id").cast("bigint"), "text"), vocabulary)
        )
        counts = _count_ids(tokens, vocabulary.size, vocabulary.dtype)
        code = CanonicalCode(compute_code_lengths(counts, max_code_bits))
        used_ids = np.flatnonzero(counts)
        codebook = pa.table(
            {
                "token_id": used_ids,
                "n_occurrences": counts[used_ids],
                "code_bits": code.lengths[used_ids],
            }
        )
        spark.createDataFrame(codebook).coalesce(1).write.parquet(
            join_path(path, "codebook")
        )

        n_files = max(
            math.ceil(counts.sum() / tokens_per_file),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        bounds = _compute_file_bounds(tokens, n_files)
        file_start = lit(np.array(_compute_file_offsets(tokens, bounds)))[col("file")]
        encoded = _encode(
            tokens, vocabulary.dtype, code, block_tokens, bounds
        ).repartitionById(len(bounds) + 1, "file")
        ordered = encoded.withColumn(
            "start",
            file_start
            + exclusive_running_sum("n_tokens", ["file"], ["doc_id", "bits"]),
        )
        ordered.sortWithinPartitions("file", "doc_id", "bits").select(
            "doc_id",
            "start",
            "n_tokens",
            lit(block_tokens).alias("block_tokens"),
            "checkpoints",
            "bits",
        ).write.options(**PARQUET_OPTIONS).parquet(join_path(path, "documents"))


def read_token_files(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) from the corpus at ``path``.

    ``where`` is a predicate on the first three columns. It is pushed down to skip files and row groups, and only
    matching rows are decoded.
    """
    codebook = spark.read.parquet(join_path(path, "codebook")).toArrow()
    token_ids = codebook["token_id"].to_numpy()
    code_lengths = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    code_lengths[token_ids] = codebook["code_bits"].to_numpy()
    code = CanonicalCode(code_lengths)

    def decode_batch(docs: pa.RecordBatch) -> dict:
        data, byte_offsets = flatten_bytes(docs["bits"])
        n_tokens = docs["n_tokens"].to_numpy()
        n_blocks = docs["checkpoints"].value_lengths().to_numpy()
        bit_offsets = docs["checkpoints"].flatten().to_numpy() + np.repeat(
            8 * byte_offsets[:-1], n_blocks
        )
        capacities = np.repeat(docs["block_tokens"].to_numpy(), n_blocks)
        block_sizes = np.minimum(
            capacities,
            np.repeat(n_tokens, n_blocks) - capacities * expand_ranges(0, n_blocks),
        )
        ids = pack_numbers(code.decode(data, bit_offsets, block_sizes), n_tokens)
        return {
            "doc_id": docs["doc_id"],
            "start": docs["start"],
            "n_tokens": n_tokens,
            "ids": ids,
        }

    def decode_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            weights = batch["n_tokens"].to_numpy() + batch["block_tokens"].to_numpy()
            yield from (
                decode_batch(batch[chunk])
                for chunk in slice_by_weight(weights, _DECODE_BATCH_TOKENS)
            )

    documents = spark.read.parquet(join_path(path, "documents")).filter(where)
    return map_batches(
        documents,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
