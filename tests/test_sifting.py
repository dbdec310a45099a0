"""Test deduplication of feeds that are too large for a full shuffle."""

import pytest

from salesmill.core.transactions import deduplicate_lines
from salesmill.operators import dedup, sketches
from salesmill.operators.dedup import keep_first
from salesmill.session import temporary_settings
from tests.support import assert_rows_equal, line, collect_rows

LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "100"}


def test_only_rows_with_duplicate_ids_are_ranked(spark, make_feeds, monkeypatch):
    ranked_rows = []

    def keep_first_spy(df, *args):
        ranked_rows.extend(collect_rows(df.select("seq")))
        return keep_first(df, *args)

    monkeypatch.setattr(dedup, "keep_first", keep_first_spy)
    lines = [
        *(line(n, f"t{n}") for n in range(500)),
        line(500, "t7"),
        line(501, "NA"),
        line(502, None),
    ]
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        deduplicated_df = deduplicate_lines(make_feeds(raw_transactions=lines).raw)
        assert_rows_equal(
            deduplicated_df.select("seq"), [(n,) for n in (*range(500), 501)]
        )
    assert_rows_equal(ranked_rows, [(7,), (500,), (501,), (502,)])


@pytest.mark.parametrize(
    ("hash_bits", "bloom_words"), [(40, 1 << 22), (6, 1 << 22), (40, 1)]
)
def test_hash_collisions_do_not_affect_deduplication(
    spark, awkward, monkeypatch, hash_bits, bloom_words
):
    expected = collect_rows(deduplicate_lines(awkward.raw))
    monkeypatch.setattr(dedup, "_HASH_BITS", hash_bits)
    monkeypatch.setattr(sketches, "BLOOM_WORDS", bloom_words)
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        assert_rows_equal(deduplicate_lines(awkward.raw), expected)
