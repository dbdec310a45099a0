"""Streaming reads of transaction lines, with duplicate id detection across micro-batches."""

import math
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from salesmill import schemas
from salesmill.core.transactions import (
    STANDARD_RULES,
    CleaningRules,
    parse_lines,
    find_duplicate_ids,
)
from salesmill.operators.dedup import flag_duplicates
from salesmill.operators.sizes import choose_num_partitions
from salesmill.session import temporary_settings
from salesmill.sources import files
from salesmill.sources.scratch import scratch_scope, materialize_summary

BatchHandler = Callable[[DataFrame, str], None]

# State has one entry per transaction id ever seen, too large for the heap, so it is kept in RocksDB on executor disks.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keep write buffers small: each partition has its own, and an executor may host many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

IDS_PER_STATE_PARTITION = 1_000_000

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job.

    Attributes:
        checkpoint_dir: the checkpoint location. Restarting with the same directory resumes the job; a new directory
            starts a new job that reads all input files.
        interval: the trigger interval, such as ``"1 minute"``. If unset, the job processes all available data
            and stops.
        rules: the rules for parsing and cleaning transaction lines.
        partitions: the number of state partitions, fixed on first start. Defaults to the session's shuffle
            partition count; see :func:`estimate_state_partitions` for a large history.
    """

    checkpoint_dir: str
    interval: str | None = None
    rules: CleaningRules = STANDARD_RULES
    partitions: int | None = None


def estimate_state_partitions(lines: DataFrame) -> int:
    """Estimate the state partitions needed for ``lines``, given that each task aggregates its ids in memory."""
    return max(
        choose_num_partitions(lines), math.ceil(lines.count() / IDS_PER_STATE_PARTITION)
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that accepts old files. By default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_line_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw transaction lines from Parquet files in ``input_dir``. ``seq`` must be unique within each batch."""
    reader = create_file_stream_reader(spark).schema(
        schemas.to_ddl(schemas.RAW_TRANSACTIONS)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def _get_or_create_job_name(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return a unique job name, persisted with the checkpoint, that distinguishes this job's batches from others."""
    path = files.join_path(checkpoint_dir, "job.json")
    if not (metadata := files.read_progress(spark, path)):
        metadata = {"name": f"stream-{uuid.uuid4().hex[:12]}"}
        files.write_progress(spark, path, metadata)
    return metadata["name"]


def start_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, options: StreamOptions
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its name, which is stable across retries."""
    job_name = _get_or_create_job_name(stream_df.sparkSession, options.checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"{job_name}-{batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(options.partitions)}
        if options.partitions
        else {}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", options.checkpoint_dir
    )
    # A query snapshots the session config on start; the lock prevents concurrent starts from mixing their settings.
    with _QUERY_START_LOCK, temporary_settings(
        stream_df.sparkSession, _STATE_SETTINGS | shuffle_settings
    ):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _flag_duplicates(batch_df: DataFrame) -> DataFrame:
    """Flag duplicate lines in a batch that also contains state rows (non-null ``first_seq``) for its duplicate ids."""
    id_stats_df = batch_df.groupBy("txn_id").agg(
        F.max("first_seq").alias("first_seq"),
        (F.max("n_copies") > count("seq")).alias("seen_before"),
    )
    # This consumes the entire batch, which Spark requires in order to commit its state.
    duplicate_ids_df = materialize_summary(id_stats_df.filter("first_seq IS NOT NULL"))
    flagged_df = flag_duplicates(
        batch_df.filter("first_seq IS NULL").drop("first_seq", "n_copies"),
        duplicate_ids_df,
        "txn_id",
    )
    lower_seq_exists = col("is_repeat")
    seen_before = col("seen_before").eqNullSafe(True)
    flags = {
        "is_repeat": lower_seq_exists | seen_before,
        "overtakes": seen_before & ~lower_seq_exists,
    }
    return flagged_df.withColumns(flags).drop("seen_before")


def start_flagged_batches(
    lines: DataFrame,
    handler: BatchHandler,
    options: StreamOptions,
    columns: Sequence[str],
    known_ids: DataFrame | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each batch of parsed lines, with duplicates flagged across all batches so far.

    ``is_repeat`` is true if the line's id appeared in an earlier batch, or with a lower ``seq`` in the same batch.
    ``overtakes`` is true if the id appeared in an earlier batch but no occurrence has a lower ``seq``.

    State holds the minimum ``seq`` and a count per id and never expires, so the cost of a batch does not grow with
    the history. A streaming aggregation is used instead of ``dropDuplicates``, which would keep an arbitrary row
    and shuffle all rows of a hot key to one task.

    Args:
        columns: the columns that ``handler`` needs besides ``seq``, ``txn_id`` and ``defect``; the rest are pruned.
        known_ids: a stream of ``txn_id`` values staged before this job started; all matching lines are duplicates.
    """
    parsed_df = parse_lines(lines, options.rules).select(
        *dict.fromkeys(("seq", "txn_id", "defect", *columns))
    )
    ids_df = lines.select("txn_id", "seq")
    if known_ids is not None:
        ids_df = ids_df.unionByName(
            known_ids.select("txn_id"), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df.persist()
        try:
            handler(_flag_duplicates(batch_df), batch_name)
        finally:
            batch_df.unpersist()

    return start_foreach_batch(
        parsed_df.unionByName(find_duplicate_ids(ids_df), allowMissingColumns=True),
        process_batch,
        options,
    )
