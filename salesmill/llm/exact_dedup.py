"""Incremental exact deduplication of a document folder, using stateful streaming and only built-in Spark functions.

The first stream appends each new document's digest and *locator* (file and row) to a ledger. The second aggregates
the ledger into RocksDB state that never expires. For each digest, the state stores a count and the id and locator of
the retained document, but no text. Documents with a matching digest are verified against it byte by byte.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from salesmill.llm.common.storage import store
from salesmill.operators.joins import join_lookup
from salesmill.operators.sketches import bloom_prefilter
from salesmill.session import temporary_settings
from salesmill.sources import files
from salesmill.streaming.batches import create_file_stream_reader

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

_LOCATOR_TYPE = "struct<file: string, row: bigint>"
# Fields are ordered so that the candidate to retain sorts first.
_CANDIDATE_TYPE = f"struct<shortness: int, unnamed: boolean, doc_id: bigint, locator: {_LOCATOR_TYPE}>"
_CANDIDATE_SCHEMA = f"digest binary, claim {_CANDIDATE_TYPE}"
_DUPLICATE_GROUP_SCHEMA = f"digest binary, keeper {_CANDIDATE_TYPE}, group_size bigint"


def remove_whitespace(text: Column) -> Column:
    """Return ``text`` as UTF-8 bytes without spaces, tabs, line breaks, vertical tabs or form feeds.

    Null is treated as empty.
    """
    for character in "\t\n\v\f\r ":
        text = replace(text, lit(character))
    return coalesce(text, lit("")).cast("binary")


def _build_row_locator() -> Column:
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


class ExactDeduplicator:
    """Finds documents in the Parquet file or folder ``source`` whose ``text`` is identical, ignoring whitespace.

    Checkpoints and state are stored in ``work_folder``. Call :meth:`ingest` from any application after adding files;
    it resumes after a shutdown or executor loss without double-counting rows. Ingested files must remain in place.
    """

    def __init__(self, spark: SparkSession, source: str, work_folder: str):
        self._spark = spark
        self._source = source.rstrip("/")
        self._work_folder = work_folder
        self._ledger = files.join_path(work_folder, "ledger")
        self._entries = files.join_path(work_folder, "entries")

    @staticmethod
    def digest(content: Column) -> Column:
        """Return the SHA-256 hash used as the state key. Results remain exact even with a weaker hash."""
        return unhex(sha2(content, 256))

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint = files.join_path(self._work_folder, "checkpoints", name)
        with temporary_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def ingest(self, max_bytes_per_batch: int = 1 << 40) -> "ExactDeduplicator":
        """Process the files added since the last call and update the state."""
        spark = self._spark
        # The file stream source accepts a glob pattern, but not a plain path to a single file.
        pattern = re.sub(r"([^/]+)$", r"{\1}", self._source)
        reader = create_file_stream_reader(spark).schema(
            spark.read.parquet(self._source).select("doc_id", "text").schema
        )
        candidate = struct(
            -zeroifnull(length("text")),
            isnull("doc_id"),
            "doc_id",
            _build_row_locator(),
        ).cast(_CANDIDATE_TYPE)
        new_documents = reader.option(
            "maxBytesPerTrigger", max_bytes_per_batch
        ).parquet(pattern)
        digest = self.digest(remove_whitespace(col("text")))
        new_documents = new_documents.select(
            digest.alias("digest"), candidate.alias("claim")
        )
        self._run(
            new_documents.writeStream.format("parquet").option("path", self._ledger),
            "ledger",
        )

        def write_state_updates(updates: DataFrame, batch_id: int) -> None:
            updates.write.mode("overwrite").parquet(
                files.join_path(self._entries, f"batch={batch_id}")
            )

        files.make_folder(spark, self._entries)
        groups = (
            spark.readStream.schema(_CANDIDATE_SCHEMA)
            .parquet(self._ledger)
            .groupBy("digest")
        )
        state = groups.agg(
            F.min("claim").alias("keeper"), count("*").alias("group_size")
        )
        self._run(
            state.writeStream.outputMode("update").foreachBatch(write_state_updates),
            "state",
        )
        return self

    def _with_entries(self) -> DataFrame:
        """Join each ledger row to the latest state for its digest, which is the one with the largest count."""
        updates = (
            self._spark.read.schema(_DUPLICATE_GROUP_SCHEMA)
            .parquet(self._entries)
            .filter("group_size > 1")
        )
        latest_state = updates.groupBy("digest").agg(
            F.min("keeper").alias("keeper"), F.max("group_size").alias("group_size")
        )
        ledger = self._spark.read.schema(_CANDIDATE_SCHEMA).parquet(self._ledger)
        rows = join_lookup(
            ledger, store(latest_state), "digest", spread_by="claim", distinct_keys=True
        )
        return store(
            rows.withColumn("keeper", coalesce("keeper", "claim")).fillna(
                {"group_size": 1}
            )
        )

    def _with_content(self, rows: DataFrame) -> DataFrame:
        """Add ``content`` to ``rows`` by locator. A Bloom filter keeps most unrelated texts out of the shuffle."""
        texts = self._spark.read.parquet(self._source).select(
            _build_row_locator().alias("locator"), "text"
        )
        texts = bloom_prefilter(texts, rows.select("claim.locator"), "locator")
        joined = rows.join(texts, col("claim.locator") == col("locator"))
        return store(
            joined.select(
                *rows.columns, remove_whitespace(col("text")).alias("content")
            )
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` for each ingested row.

        Among duplicates, the text with the most characters is retained. Ties are broken by smallest id (nulls last),
        then by locator, so exactly one row per group is ``kept``, even among identical rows. Null and empty texts are
        treated as equal, texts may be of any length, other columns are ignored, and an empty source returns no rows.
        """
        rows = self._with_entries()
        digest_matches = self._with_content(rows.filter("group_size > 1"))
        retained_content = digest_matches.filter("claim = keeper").selectExpr(
            "digest", "content AS original"
        )
        compared = join_lookup(
            digest_matches,
            retained_content,
            "digest",
            spread_by="claim",
            distinct_keys=True,
        )
        collisions = store(
            compared.filter("content <> original").select("digest").distinct()
        )
        if not collisions.isEmpty():
            colliding_rows = digest_matches.join(collisions, "digest").select(
                "digest", "claim", "content"
            )
            groups = colliding_rows.groupBy("content").agg(
                F.min("claim").alias("keeper"), count("*").alias("group_size")
            )
            regrouped = join_lookup(
                colliding_rows, groups, "content", spread_by="claim", distinct_keys=True
            ).drop("content")
            rows = rows.join(collisions, "digest", "left_anti").unionByName(regrouped)
        return rows.selectExpr(
            "claim.doc_id",
            "keeper.doc_id keep_id",
            "group_size",
            "claim = keeper AS kept",
            "digest",
            "claim.locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the ingested rows retained after deduplication, with all source columns."""
        kept_locators = self.decisions().filter("kept").select("locator")
        documents = self._spark.read.parquet(self._source).select(
            struct("*").alias("row"), _build_row_locator().alias("locator")
        )
        return documents.join(kept_locators, "locator", "left_semi").select("row.*")
