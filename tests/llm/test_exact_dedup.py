"""Tests for streaming exact deduplication across batches, including failure recovery and hash collisions."""

import hashlib
import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length

from salesmill.llm.exact_dedup import ExactDeduplicator
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

LONG_TEXT = "word " * 200_000
FIRST_BATCH = [
    (5, "a b"),
    (6, "ab"),
    (7, None),
    (8, "A b"),
    (9, "a\N{NO-BREAK SPACE}b"),
    (10, LONG_TEXT),
    (None, "x"),
    (21, "é"),
]
SECOND = [
    (1, "ab"),
    (11, "a\t\r\n\v\fb"),
    (2, ""),
    (12, LONG_TEXT),
    (20, "x"),
    (21, "é"),
]
# doc_id, keep_id, group_size, kept
EXPECTED = [
    *[(doc_id, 11, 4, doc_id == 11) for doc_id in (1, 5, 6, 11)],
    *[
        (2, 2, 2, True),
        (7, 2, 2, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 10, 2, True),
        (12, 10, 2, False),
    ],
    *[(20, 20, 2, True), (None, 20, 2, False), (21, 21, 2, True), (21, 21, 2, False)],
]


class CollidingDeduplicator(ExactDeduplicator):
    """Deduplicator that uses text length as the state key to force hash collisions."""

    @staticmethod
    def digest(content):
        return length(content).cast("string").cast("binary")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source and creates a new deduplicator, simulating a restart."""

    def append_batch(rows, deduplicator_cls=ExactDeduplicator):
        with_conflicting_columns(table(spark, rows)).write.mode("append").parquet(
            str(tmp_path / "docs")
        )
        return deduplicator_cls(spark, str(tmp_path / "docs"), str(tmp_path / "work"))

    return append_batch


def test_state_persists_across_runs_and_batch_replay_is_idempotent(
    spark, tmp_path, deliver
):
    assert (
        deliver(FIRST_BATCH)
        .ingest(max_bytes_per_batch=1)
        .decisions()
        .filter("doc_id = 6")
        .first()
        .keep_id
        == 5
    )
    existing_files = set((tmp_path / "docs").iterdir())
    deduplicator = deliver(SECOND)
    original_write = DataFrameWriter.parquet
    for late_file in set((tmp_path / "docs").iterdir()) - existing_files:
        os.utime(late_file, (1_000_000_000, 1_000_000_000))

    def write_then_fail(writer, path):
        original_write(writer, path)
        raise InterruptedError

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        StreamingQueryException
    ):
        deduplicator.ingest()
    decisions_df = deduplicator.ingest().decisions()
    assert_rows_equal(decisions_df.drop("digest", "locator"), EXPECTED)
    assert (
        decisions_df.filter("doc_id = 11").first().digest
        == hashlib.sha256(b"ab").digest()
    )
    deduplicated_df = deduplicator.kept_documents().select("doc_id", "row")
    assert_rows_equal(
        deduplicated_df, [(doc_id, "extra") for doc_id in (2, 8, 9, 10, 11, 20, 21)]
    )
    assert list(
        (tmp_path / "work" / "checkpoints" / "state").rglob("*.changelog")
    ), "the state is kept in RocksDB"


def test_hash_collisions_are_resolved_by_byte_comparison(deliver):
    decisions_df = (
        deliver(FIRST_BATCH + SECOND, CollidingDeduplicator).ingest().decisions()
    )
    assert_rows_equal(decisions_df.drop("digest", "locator"), EXPECTED)


def test_empty_source_returns_no_rows(deliver):
    assert collect_rows(deliver([]).ingest().decisions()) == []
