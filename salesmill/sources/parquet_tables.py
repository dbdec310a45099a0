"""Read and write Parquet tables that are fully overwritten on each write."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.sources import files

# IDs are mostly digits, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, creating folders as needed, and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path`` with its stored schema. Raises ``FileNotFoundError`` if it does not exist."""
    files.require_paths(spark, path)
    return spark.read.parquet(path)
