"""Exactly-once streaming ingestion of delivered transaction files, each parsed using its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from salesmill.schemas import FILE_LINES, TRANSACTION_FIELDS
from salesmill.sources import files
from salesmill.sources.delivered_files import (
    DeliveredFiles,
    add_file_metadata,
    add_line_numbers,
)
from salesmill.sources.stored_table import StoredTable
from salesmill.streaming.batches import (
    StreamOptions,
    create_file_stream_reader,
    start_foreach_batch,
)

RECORD_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    **dict.fromkeys(TRANSACTION_FIELDS, "string"),
}


class LandingZone:
    """Landing tables for delivered files under one directory: parsed ``records`` and ``malformed`` lines."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.records = StoredTable(
            spark,
            files.join_path(base_dir, "records"),
            {**RECORD_SCHEMA, "batch": "string"},
            ["batch"],
        )
        malformed_schema = {**FILE_LINES, "problem": "string", "batch": "string"}
        self.malformed = StoredTable(
            spark,
            files.join_path(base_dir, "malformed_lines"),
            malformed_schema,
            ["batch"],
        )

    def land(self, lines: DataFrame, batch_name: str) -> None:
        """Write the lines of complete files to the landing tables, unless the batch is already committed."""
        delivered = DeliveredFiles(lines)
        self.records.add(
            batch_name, lambda: delivered.records().withColumn("batch", lit(batch_name))
        )
        self.malformed.add(
            batch_name,
            lambda: delivered.malformed_lines().withColumn("batch", lit(batch_name)),
        )


def stream_file_lines(
    lines: DataFrame, landing_zone: LandingZone, options: StreamOptions
) -> StreamingQuery:
    """Ingest a stream of numbered lines (``file_name``, ``line_no``, ``line``). A file must not span batches."""
    return start_foreach_batch(lines, landing_zone.land, options)


def stream_folder(
    spark: SparkSession,
    input_dir: str,
    landing_zone: LandingZone,
    options: StreamOptions,
) -> StreamingQuery:
    """Ingest CSV files arriving in ``input_dir``. Each must be fully written before it appears under its final name."""
    lines_with_metadata = add_file_metadata(
        create_file_stream_reader(spark).text(input_dir)
    )
    return start_foreach_batch(
        lines_with_metadata,
        lambda lines, batch_name: landing_zone.land(
            add_line_numbers(lines), batch_name
        ),
        options,
    )
