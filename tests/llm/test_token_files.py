"""Test tokenization against the reference tokenizer, Huffman codes against brute force, and token file round trips."""

from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmill.llm import tokens
from salesmill.llm.huffman import CanonicalCode, compute_code_lengths
from salesmill.llm.token_files import read_token_files, write_token_files
from salesmill.llm.tokens import Vocabulary, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    unpack_ids,
    with_conflicting_columns,
)
from tests.support import collect_rows

FRAGMENTS = [
    *"aAsJΣ1'.,%<| \n\x1c\x85",
    "ll",
    "<|endoftext|>",
    "\N{COMBINING CARON}",
    "\N{IDEOGRAPHIC SPACE}",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    ids, lengths = tokens._get_encoder(vocabulary).encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(plain_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=70_000)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    actual = (
        tokenize(
            with_conflicting_columns(table(spark, enumerate(EDGE_CASE_TEXTS))),
            vocabulary,
        )
        .sort("doc_id")
        .select("ids")
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        for text in EDGE_CASE_TEXTS
    ]
    assert [unpack_ids(ids) for (ids,) in collect_rows(actual)] == expected


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    feasible = (
        x
        for x in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**bits for bits in x) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert lengths @ counts == min(np.dot(candidate, counts) for candidate in feasible)


def test_insufficient_max_bits_raises():
    with pytest.raises(ValueError, match="room for 5 ids"):
        compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    data, _, _ = CanonicalCode(np.array([2, 1, 0, 3, 3])).encode(
        np.array([1, 0, 3, 4]), np.array([4])
    )
    assert "".join(map(str, np.unpackbits(data))) == "".join(
        ["0", "10", "110", "111", "0000000"]
    )


@pytest.mark.parametrize("max_bits", [6, 24])
def test_blocks_decode_independently(max_bits):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    ids = np.random.default_rng(0).integers(0, 40, 1000)
    data, _, positions = code.encode(ids, np.array([1, 699, 300]))
    decoded = code.decode(data, positions[[990, 5, 0]], np.array([10, 600, 1]))
    assert decoded.tolist() == [*ids[990:], *ids[5:605], ids[0]]


def test_token_files_store_all_rows_in_order(spark, tmp_path, vocabulary, plain_ids):
    rows = [(1000 - 7 * i, generate_text(i, i)) for i in range(120)] + list(
        enumerate(EDGE_CASE_TEXTS, start=-3)
    )
    rows += [
        (2**62, generate_text("long", 60_000)),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    write_token_files(
        with_conflicting_columns(table(spark, rows)),
        str(tmp_path / "ids"),
        vocabulary,
        block_tokens=16,
    )

    expected = [
        (doc_id, plain_ids(text)) for doc_id, text in [rows[-1], *sorted(rows[:-1])]
    ]
    actual = read_token_files(spark, str(tmp_path / "ids")).sort("start").collect()
    assert [(row.doc_id, unpack_ids(row.ids)) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(ids) for _, ids in expected)
    )

    parts = [
        pq.read_table(part)
        for part in sorted((tmp_path / "ids" / "documents").glob("part-*"))
    ]
    stored = pa.concat_tables(parts)
    assert len(parts) > 1 and stored["start"].to_pylist() == [
        row.start for row in actual
    ]
    assert sum(map(len, stored["bits"].to_pylist())) < 1.5 * sum(
        row.n_tokens for row in actual
    )
    assert (
        read_token_files(spark, str(tmp_path / "ids"), where="doc_id = 50").count() == 2
    )


def test_empty_table_round_trips(spark, tmp_path, vocabulary):
    write_token_files(table(spark, []), str(tmp_path / "ids"), vocabulary)
    assert collect_rows(read_token_files(spark, str(tmp_path / "ids"))) == []
