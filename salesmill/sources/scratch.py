"""Scratch storage for intermediate results that are computed once and survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmill.schemas import Schema, to_ddl
from salesmill.sources.files import ManagedFolder, join_path, get_total_size
from salesmill.sources.parquet_tables import COMPRESSION

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

MAX_SUMMARY_BYTES = 512 * 1024

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='salesmill-')}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, removed when its :func:`scratch_scope` or the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"salesmill-{label}")
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch directories created in the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _write_scratch_table(df: DataFrame) -> tuple[DataFrame, str]:
    path = join_path(create_scratch_folder(df.sparkSession, "table"), "rows")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    materialized_df, _ = _write_scratch_table(df)
    return materialized_df


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """:func:`materialize` a result that is expected to be small, such as one row per category.

    If it is small, it is coalesced to one partition so downstream steps can group and rank without a shuffle.
    """
    materialized_df, path = _write_scratch_table(summary_df)
    return (
        materialized_df.coalesce(1)
        if get_total_size(summary_df.sparkSession, path) <= MAX_SUMMARY_BYTES
        else materialized_df
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small in-memory DataFrame from literal rows, with size statistics available to the optimizer."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema)).coalesce(1)
