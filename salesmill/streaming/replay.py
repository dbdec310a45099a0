"""Replay a stored feed through a streaming job to test the job and its checkpoint recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from salesmill.sources import files
from salesmill.sources.scratch import create_scratch_folder, scratch_scope
from salesmill.streaming.batches import StreamOptions

StartJob = Callable[[DataFrame, StreamOptions], StreamingQuery]


def assign_delivery_by_seq(lines: DataFrame, n_deliveries: int) -> Column:
    """Assign zero-based delivery numbers by splitting ``seq`` into consecutive ranges with similar row counts."""
    boundaries = lines.approxQuantile(
        "seq", [i / n_deliveries for i in range(1, n_deliveries)], relativeError=0.01
    )
    return sum(((col("seq") > boundary).cast("int") for boundary in boundaries), lit(0))


def assign_delivery_by_hash(column: str, n_deliveries: int) -> Column:
    """Assign zero-based delivery numbers by hashing ``column``, so rows with the same value share a delivery."""
    return pmod(xxhash64(column), lit(n_deliveries))


@scratch_scope()
def replay(
    rows: DataFrame,
    delivery: Column,
    runs: Sequence[Sequence[int]],
    start_job: StartJob,
    partitions: int | None = None,
) -> None:
    """Stream ``rows`` through a job, one micro-batch per value of ``delivery``.

    ``runs`` lists the deliveries that arrive during each run of the job and must cover all of them. Between runs,
    the job is stopped and restarted from its checkpoint. For ``partitions``, see :class:`StreamOptions`.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    pending_dir = files.join_path(scratch_dir, "waiting")
    input_dir = files.join_path(scratch_dir, "inbox")
    rows.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        pending_dir
    )
    files.make_folder(spark, input_dir)
    stream_df = (
        spark.readStream.schema(rows.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    options = StreamOptions(
        files.join_path(scratch_dir, "checkpoint"),
        interval="0 seconds",
        partitions=partitions,
    )
    for run in runs:
        query = start_job(stream_df, options)
        try:
            for partition_dir in (f"delivery={number}" for number in run):
                if files.exists(spark, files.join_path(pending_dir, partition_dir)):
                    files.move(
                        spark,
                        files.join_path(pending_dir, partition_dir),
                        files.join_path(input_dir, partition_dir),
                    )
                query.processAllAvailable()
        finally:
            query.stop()
