"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share (the blended spectrum
presence kernel), normalized so that self-similarity is 1. The Nyström method represents each text by its kernel values
against a few landmark texts, and a one-vs-rest ridge regression is fitted for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from salesmill.functions.quoting import make_unique_name
from salesmill.llm.common.arrays import (
    SLICE_BYTES,
    slice_by_bytes,
    lengths_to_segment_ids,
    pack_numbers,
    flag_run_starts,
)
from salesmill.llm.common.storage import store
from salesmill.llm.common.tasks import Batches, make_arrow_udf, map_batches
from salesmill.operators.ranking import top_k_per_group
from salesmill.sources.scratch import create_literal_table, scratch_scope

UNDETERMINED = "und"

_GRAM_BITS = 18
_N_GRAMS = 1 << _GRAM_BITS
_TEXTS_PER_MATMUL = 64
_LETTER = r"\p{L}"
_LANGUAGE_COUNTS_SCHEMA = {"lang": "string", "count": "bigint"}


def _hash_distinct_ngrams(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hashed id of each distinct n-gram in each lowercased text, sorted by row."""
    padded = [f" {text.lower()} " for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, ord(" "))
    row_bits = (
        lengths_to_segment_ids(np.array([len(text) for text in padded])).astype(
            np.uint32
        )
        << _GRAM_BITS
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(min(max_n, len(code_points))):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (row_bits[offset:] | hashes >> (32 - _GRAM_BITS))[
                row_bits[: len(hashes)] == row_bits[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[flag_run_starts(keys)].astype(np.int64)
    return keys >> _GRAM_BITS, keys & (_N_GRAMS - 1)


def _presence_matrices(
    texts: pa.Array, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the L2-normalized presence vectors for each slice of ``texts``, with the n-gram id of each column."""
    for text_slice in slice_by_bytes(texts, row_bytes=SLICE_BYTES // _TEXTS_PER_MATMUL):
        rows, ngram_ids = _hash_distinct_ngrams(texts[text_slice], max_n)
        is_present = np.zeros(_N_GRAMS, bool)
        is_present[ngram_ids] = True
        present_ids = np.flatnonzero(is_present)
        column_indices = np.empty(_N_GRAMS, np.int32)
        column_indices[present_ids] = np.arange(len(present_ids))
        presence = np.zeros((rows[-1] + 1, len(present_ids)))
        presence[rows, column_indices[ngram_ids]] = (np.bincount(rows) ** -0.5)[rows]
        yield presence, present_ids


class _Landmarks:
    """The n-gram sets of the landmark texts, stored as a bit matrix of n-grams by landmarks."""

    def __init__(self, ngram_sets: list[np.ndarray]):
        self.gram_sets = ngram_sets
        self.scales = np.array([len(ngram_ids) for ngram_ids in ngram_sets]) ** -0.5
        self._bits = np.zeros((_N_GRAMS, -(-len(ngram_sets) // 8)), np.uint8)
        for index, ngram_ids in enumerate(ngram_sets):
            self._bits[ngram_ids, index // 8] |= 0x80 >> index % 8

    def kernel(self, presence: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Compute the kernel between each row of a presence matrix and each landmark."""
        landmark_presence = np.unpackbits(
            self._bits[ngram_ids], axis=1, count=len(self.scales)
        )
        return (
            (presence > 0).astype(np.float32)
            @ landmark_presence
            * presence.max(axis=1, keepdims=True)
            * self.scales
        )

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        rows = zip(self.gram_sets, self.scales)
        return np.vstack(
            [
                self.kernel(np.full((1, len(ngram_ids)), scale), ngram_ids)
                for ngram_ids, scale in rows
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the number of languages.

    Attributes:
        weights: a matrix of n-grams by languages, the product of the landmarks' presence vectors and their regression
            coefficients. A presence matrix times these weights equals its kernel matrix times the coefficients.
    """

    languages: list[str]
    weights: np.ndarray
    max_n: int

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        if self.languages and len(valid_rows):
            matrices = _presence_matrices(texts, self.max_n)
            raw_scores = np.vstack(
                [presence @ self.weights[ngram_ids] for presence, ngram_ids in matrices]
            )[valid_rows]
            clipped_scores = np.maximum(raw_scores, 1e-6)
            labels[valid_rows] = np.array(self.languages, object)[
                raw_scores.round(9).argmax(axis=1)
            ]
            scores[valid_rows] = (
                clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
            ).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify the full ``text`` of each row in ``docs``, adding or replacing ``lang_pred`` and ``score``.

        The score, from 0 to 1, is the predicted language's share of the positive regression outputs. Ties are broken
        by language name. A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has no
        languages. Rows are scored independently, so duplicate rows and empty input need no special handling, and there
        is no shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        result_type = "struct<lang_pred: string, score: double>"
        temp_col = make_unique_name(docs.columns, "prediction")
        classify_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._classify(texts),
            result_type,
        )
        predictions = docs.withColumn(temp_col, classify_udf("text"))
        return predictions.withColumns(
            {field: col(temp_col)[field] for field in ("lang_pred", "score")}
        ).drop(temp_col)


def _sample_texts_per_language(
    labelled_docs: DataFrame, max_texts_per_language: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and each one's distinct texts with the smallest hashes, ranked in ``position``.

    Only the sampled texts are shuffled.
    """
    valid_docs = labelled_docs.filter(isnotnull("lang") & col("text").rlike(_LETTER))
    valid_docs = valid_docs.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    text_hashes = store(valid_docs.select("lang", "draw").distinct())
    language_counts = text_hashes.groupBy("lang").count().take(max_languages + 1)
    if len(language_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; clean the labels or raise max_languages"
        )
    hashes_with_counts = text_hashes.join(
        broadcast(
            create_literal_table(
                text_hashes.sparkSession, language_counts, _LANGUAGE_COUNTS_SCHEMA
            )
        ),
        "lang",
    )
    # Hashes are uniformly distributed, so ranks can be estimated well enough to prune most texts before sorting.
    estimated_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = hashes_with_counts.filter(
        estimated_rank <= 2 * max_texts_per_language + 50
    )
    sampled_hashes = store(
        top_k_per_group(
            candidates.drop("count"), ["lang"], ["draw"], max_texts_per_language
        )
    )
    sample = store(
        valid_docs.join(broadcast(sampled_hashes), ["lang", "draw"]).dropDuplicates(
            ["lang", "position"]
        )
    )
    return sorted(language for language, _ in language_counts), sample


def _select_landmarks(sample: DataFrame, n_landmarks: int, max_n: int) -> _Landmarks:
    def extract_ngram_sets(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for row in range(len(batch)):
                ngram_ids = _hash_distinct_ngrams(batch["text"][row : row + 1], max_n)[
                    1
                ].astype(np.int32)
                yield {"grams": pack_numbers(ngram_ids, np.array([len(ngram_ids)]))}

    landmark_rows = map_batches(
        sample.orderBy("position", "lang").limit(n_landmarks),
        extract_ngram_sets,
        "grams binary",
    ).collect()
    return _Landmarks(
        [np.frombuffer(ngram_ids, np.int32) for (ngram_ids,) in sorted(landmark_rows)]
    )


def _compute_normal_equations(
    sample: DataFrame, landmarks: _Landmarks, languages: list[str], max_n: int
) -> np.ndarray:
    """Compute [K'K | K'Y] from per-task partial sums, for the sample-landmark kernel K and one-hot language labels Y."""
    spark = sample.sparkSession
    shape = (len(landmarks.scales), len(landmarks.scales) + len(languages))
    broadcast_landmarks = spark.sparkContext.broadcast(landmarks)

    def compute_partial_sums(batches: Batches) -> Iterator[dict]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(
                [
                    broadcast_landmarks.value.kernel(*features)
                    for features in _presence_matrices(batch["text"], max_n)
                ]
            )
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages, object
            )
            total += kernel.T @ np.hstack([kernel, targets])
        yield {"cell": np.arange(total.size), "value": total.ravel()}

    repartitioned = sample.repartition(spark.sparkContext.defaultParallelism)
    cell_sums = (
        map_batches(repartitioned, compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)


def fit_language_model(
    labelled_docs: DataFrame,
    max_texts_per_language: int = 1000,
    n_landmarks: int = 256,
    max_n: int = 4,
    ridge: float = 0.1,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a classifier on ``labelled_docs`` (``text``, ``lang``), ignoring rows with a null label or no letters.

    Args:
        max_texts_per_language: the maximum training sample size per language. Whole, distinct texts are sampled by hash.
        n_landmarks: the number of sampled texts used to approximate the kernel, selected round-robin across languages.
        max_n: the maximum n-gram length.
        ridge: the L2 regularization strength for each language's regression.
        max_languages: the maximum number of languages, which bounds the data collected and broadcast (1 MB per
            language). Exceeding it raises a ``ValueError``; languages are never silently dropped.
    """
    with scratch_scope():
        languages, sample = _sample_texts_per_language(
            labelled_docs, max_texts_per_language, max_languages
        )
        weights = np.zeros((_N_GRAMS, len(languages)), np.float32)
        if not languages:
            return LanguageModel(languages, weights, max_n)
        landmarks = _select_landmarks(sample, max(n_landmarks, len(languages)), max_n)
        gram_matrix, cross_products = np.hsplit(
            _compute_normal_equations(sample, landmarks, languages, max_n),
            [len(landmarks.scales)],
        )

    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.own_kernel())
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening_matrix = eigenvectors[:, above_tolerance] / np.sqrt(
        eigenvalues[above_tolerance]
    )
    regularized_gram = (
        whitening_matrix.T @ gram_matrix @ whitening_matrix
        + ridge * np.eye(above_tolerance.sum())
    )
    coefficients = whitening_matrix @ np.linalg.solve(
        regularized_gram, whitening_matrix.T @ cross_products
    )
    for ngram_ids, landmark_weights in zip(
        landmarks.gram_sets, coefficients * landmarks.scales[:, None]
    ):
        weights[ngram_ids] += landmark_weights
    return LanguageModel(languages, weights, max_n)
