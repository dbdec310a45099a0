"""Document tokenisation with a pretrained tokenizer from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from salesmill.functions.quoting import quote_name
from salesmill.llm.common.arrays import (
    slice_by_bytes,
    expand_ranges,
    flatten_bytes,
    unpack_numbers,
    hash_ranges,
    lengths_to_offsets,
    pack_numbers,
)
from salesmill.llm.common.tasks import Batches, map_batches

_SLICE_BYTES = 1 << 20
_CALL_BYTES = 1 << 12

_OTHER, _SPACE, _STOP, _LOWER, _UPPER = range(5)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE
_BYTE_KINDS[list(b'.,;:!?")#$%&*')] = _STOP
_BYTE_KINDS[list(string.ascii_lowercase.encode())] = _LOWER
_BYTE_KINDS[list(string.ascii_uppercase.encode())] = _UPPER

# A tokenizer that starts with these steps lowercases, drops whitespace and splits after each run of letters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches words that the steps above neither change nor split.
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the end-of-document id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load tokenizer file ``name`` from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @property
    def size(self) -> int:
        """The vocabulary size: the largest token id plus one."""
        return _get_encoder(self).size

    @property
    def dtype(self) -> str:
        """The narrowest NumPy dtype for packing the token ids."""
        return _get_encoder(self).dtype


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into words that can be tokenised independently. Return the words and per-text word offsets.

    Trailing punctuation is split off and initial capitals are lowercased, so a word has the same form in any position.
    """
    data, offsets = flatten_bytes(texts)
    kinds = _BYTE_KINDS[data]
    prev_kinds = np.insert(kinds, 0, _SPACE)
    prev_kinds[offsets] = _SPACE
    is_non_space = kinds != _SPACE
    is_start = is_non_space & (
        (prev_kinds[:-1] == _SPACE) | ((kinds == _STOP) & (prev_kinds[:-1] >= _LOWER))
    )
    starts = np.flatnonzero(is_start)
    # A capital may be followed by a combining mark, so only lowercase it before an ASCII lowercase letter.
    capitals = starts[
        (kinds[starts] == _UPPER) & (kinds.take(starts + 1, mode="clip") == _LOWER)
    ]
    normalized = data.copy()
    normalized[capitals] += ord("a") - ord("A")
    normalized = normalized[is_non_space]
    lengths = np.diff(np.flatnonzero(is_start[is_non_space]), append=len(normalized))
    return pack_numbers(normalized, lengths), np.searchsorted(starts, offsets)


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


class _WordCache:
    """A fixed-size, direct-mapped cache from words to token ids. Each word hashes to a single slot."""

    SLOTS, WORD_BYTES, IDS = 1 << 21, 23, 10

    def __init__(self, dtype: str):
        self._keys = np.zeros((self.SLOTS, (self.WORD_BYTES + 1) // 8), np.uint64)
        self._ids, self._n_ids = np.zeros((self.SLOTS, self.IDS), dtype), np.zeros(
            self.SLOTS, np.uint8
        )

    def ids_of(
        self, words: pa.Array, tokenize_misses: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids for each of the distinct ``words``, tokenising any cache misses."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        keys = np.zeros((len(words), self.WORD_BYTES + 1), np.uint8)
        slots = (hash_ranges(data, offsets[:-1], lengths) % np.uint64(self.SLOTS)).view(
            np.int64
        )
        fits_key = lengths <= self.WORD_BYTES
        key_lengths = np.minimum(lengths, self.WORD_BYTES)
        keys[np.arange(self.WORD_BYTES + 1) < key_lengths[:, None]] = data[
            expand_ranges(offsets[:-1], key_lengths)
        ]
        keys[:, -1] = key_lengths
        keys = keys.view(np.uint64)
        is_hit = fits_key & (self._keys[slots] == keys).all(axis=1)

        n_ids = self._n_ids[slots[is_hit]]
        cached_ids = pack_numbers(
            self._ids[slots[is_hit]][np.arange(self.IDS) < n_ids[:, None]], n_ids
        )
        misses = np.flatnonzero(~is_hit)
        new_ids = tokenize_misses(words.take(misses).cast(pa.string()))
        self._remember(slots[misses], keys[misses], new_ids, fits_key[misses])
        return _interleave(is_hit, cached_ids, new_ids)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, ids: pa.Array, fits_key: np.ndarray
    ) -> None:
        cacheable = np.flatnonzero(
            fits_key & (unpack_numbers(ids, self._ids.dtype)[1] <= self.IDS)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        flat_ids, n_ids = unpack_numbers(
            ids.take(cacheable[first_indices]), self._ids.dtype
        )
        padded_ids = np.zeros((len(slots), self.IDS), self._ids.dtype)
        padded_ids[np.arange(self.IDS) < n_ids[:, None]] = flat_ids
        self._keys[slots], self._ids[slots], self._n_ids[slots] = (
            keys[cacheable[first_indices]],
            padded_ids,
            n_ids,
        )


class _Encoder:
    """Produces exactly the tokenizer's ids, tokenising each distinct word once if words are encoded independently."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        token_to_id = self._tokenizer.get_vocab()
        self.size = max(self._end_id, *token_to_id.values()) + 1
        self.dtype = "<u2" if self.size <= 1 << 16 else "<u4"
        self._cache = _WordCache(self.dtype)
        config = json.loads(vocabulary.definition)
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and config["model"].get("end_of_word_suffix") == "</w>"
            and all(
                self._is_never_cut(token["content"]) for token in config["added_tokens"]
            )
        )
        self._model_only = Tokenizer(self._tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._model_only.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        self._ends_word = np.zeros(self.size, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in token_to_id.items()
                if token.endswith("</w>")
            ]
        ] = True

    @staticmethod
    def _is_never_cut(token: str) -> bool:
        kinds = _BYTE_KINDS[list(token.encode())]
        return kinds[0] == _OTHER and not np.isin(kinds, [_SPACE, _STOP]).any()

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for chunk in slice_by_bytes(texts, _CALL_BYTES)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        return pack_numbers(
            np.fromiter(chain.from_iterable(ids), self.dtype),
            np.fromiter(map(len, ids), np.int64),
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Like :meth:`_tokenize`, but batch plain words directly to the model and split on end-of-word tokens."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain)
        lines = (
            [" ".join(plain[chunk].to_numpy(zero_copy_only=False))]
            for chunk in slice_by_bytes(plain, _CALL_BYTES)
        )
        encodings = (
            self._model_only.encode_batch_fast(line, add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return _interleave(
            is_plain,
            pack_numbers(ids, lengths),
            self._tokenize(words.filter(~is_plain)),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with the end id after each text, and per-text counts."""
        if self._by_word:
            words, word_offsets = _split_words(texts)
            dict_encoded = pc.dictionary_encode(words)
            word_ids = self._cache.ids_of(
                dict_encoded.dictionary, self._tokenize_words
            ).take(dict_encoded.indices)
            ids, lengths = unpack_numbers(word_ids, self.dtype)
            offsets = lengths_to_offsets(lengths)[word_offsets]
        else:
            ids, lengths = unpack_numbers(
                self._tokenize(texts.fill_null("")), self.dtype
            )
            offsets = lengths_to_offsets(lengths)
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(vocabulary)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with ``n_tokens`` and ``ids``, packed as ``vocabulary.dtype``.

    The end id is the only special token added, so a null or empty text yields just that id. Input columns named
    ``n_tokens`` or ``ids`` are replaced.
    """
    docs = docs.drop("n_tokens", "ids")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Batches) -> Batches:
        encoder = _get_encoder(broadcast_vocabulary.value)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, lengths = encoder.encode(batch["text"][chunk])
                metadata = batch[chunk].drop_columns(["text"])
                yield metadata.append_column(
                    "n_tokens", pa.array(lengths)
                ).append_column("ids", pack_numbers(ids, lengths))

    # Arrow tasks do not support all column names, so alias the passthrough columns by position.
    fields = docs.drop("text").dtypes
    aliased = docs.select(
        *(col(quote_name(name)).alias(f"_{n}") for n, (name, _) in enumerate(fields)),
        "text",
    )
    schema = ", ".join(
        [
            *(f"_{n} {dtype}" for n, (_, dtype) in enumerate(fields)),
            "n_tokens bigint",
            "ids binary",
        ]
    )
    return map_batches(aliased, encode_partition, schema).toDF(
        *dict(fields), "n_tokens", "ids"
    )
