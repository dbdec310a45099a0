"""Intermediate tables for the corpus operators, written to the shared folder so they survive executor loss."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from salesmill.session import temporary_settings
from salesmill.sources.files import join_path
from salesmill.sources.scratch import create_scratch_folder, scratch_scope

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows may contain whole documents, so use small row groups to limit writer and reader memory.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}
# Packed hashes are incompressible, and their min/max statistics are of no use for data skipping.
HASHED_PARQUET_OPTIONS = PARQUET_OPTIONS | {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def _write(df: DataFrame, folder: str, options: dict = PARQUET_OPTIONS) -> DataFrame:
    spark = df.sparkSession
    path = join_path(folder, "rows")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, options: dict = PARQUET_OPTIONS) -> DataFrame:
    """Materialise ``df`` as a scratch table, clean up its shuffle files and return a scan of the table."""
    return _write(df, create_scratch_folder(df.sparkSession, "table"), options)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialise its result like :func:`store` and clean up its intermediate scratch data.

    The first argument of ``step`` must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, "result")
        with scratch_scope():
            return _write(step(df, *args, **kwargs), folder)

    return wrapper
