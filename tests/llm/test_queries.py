"""Test the corpus queries on 1,000 documents against SQL or Python reference implementations."""

import html
import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from salesmill.llm import queries
from tests.llm.test_passage_dedup import brute_force_deduplicate as remove_passages
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def select(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts(select):
    return dict(select("SELECT doc_id, text FROM documents ORDER BY doc_id"))


@pytest.fixture(scope="module")
def token_ids(texts, plain_ids):
    return {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()}


def test_exact_duplicates(spark, data_dir, select):
    assert_rows_equal(
        queries.exact_duplicates(spark, data_dir), select(queries.EXACT_DUPLICATES_SQL)
    )


def test_near_duplicate_groups(spark, data_dir, select):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir),
        select(queries.NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_token_file_round_trip(spark, data_dir, token_ids):
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(token_ids.items(), starts)
    ]
    assert_rows_equal(queries.token_file_round_trip(spark, data_dir), expected)


def test_packed_pieces(spark, data_dir, token_ids):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in pieces
    )
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) <= total_tokens / 4096 + 2


def test_predicted_languages(spark, data_dir, select):
    labels = dict(select("SELECT doc_id, lang FROM documents"))
    held_out = [
        row
        for row in queries.predicted_languages(spark, data_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            spans.count("{"),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in remove_passages(texts.items(), 50)
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_deduplicated_lines(spark, data_dir, texts):
    actual = collect_rows(queries.deduplicated_lines(spark, data_dir))
    lines = [
        line
        for _, text, _ in actual
        for line in text.split("\n")
        if re.search(r"\w", line)
    ]
    assert len(actual) == len(texts) and len(lines) == len(set(lines))
    assert len(lines) > 0.9 * len(
        {line for text in texts.values() for line in text.split("\n")}
    )


def test_page_articles(spark, data_dir, select):
    def extract_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, lines))

    expected = [
        (page_id, url, extract_text(page), len(extract_text(page)))
        for page_id, url, page in select("FROM pages")
    ]
    assert_rows_equal(queries.extract_page_articles(spark, data_dir), expected)
