"""Helpers for running numpy code inside Spark tasks."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from salesmill.llm.common.arrays import lengths_to_offsets, find_runs, slice_by_weight
from salesmill.sources import files
from salesmill.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per session, so it does not have to be installed on them."""
    package_dir = Path(__file__).parents[2]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    folder = files.ManagedFolder(spark, get_shared_folder(spark), "salesmill-code")
    folder.remove_at_exit()
    path = files.join_path(folder.path, f"{Path(folder.path).name}.zip")
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


@cache
def _freeze_imports() -> None:
    """Exclude imported libraries from the full garbage collection that a reused worker runs after every task."""
    gc.collect()
    gc.freeze()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[dict | pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield named columns matching the order and types of ``schema``."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _freeze_imports()
        return map(pa.record_batch, func(batches))

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF, marked nondeterministic so a filter on its result does not evaluate it twice."""
    ship_library(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type).asNondeterministic()


def rebatch_by_key(
    batches: Batches, key_col: str, max_weight: int, split_heavy: bool = False
) -> Iterator[pa.Table]:
    """Rebatch at key boundaries into tables whose ``weight`` column sums to at most ``max_weight``.

    ``batches`` must be sorted by ``key_col``. A key that exceeds ``max_weight`` gets its own table, or is split across
    several if ``split_heavy`` is set.
    """

    def split_table(table: pa.Table) -> list[pa.Table]:
        weights = table["weight"].to_numpy().astype(np.int64)
        starts, lengths = find_runs(table[key_col].to_numpy())
        offsets, tables = lengths_to_offsets(lengths), []
        for key_slice in slice_by_weight(np.add.reduceat(weights, starts), max_weight):
            row_slice = slice(offsets[key_slice.start], offsets[key_slice.stop])
            chunks = (
                slice_by_weight(weights[row_slice], max_weight)
                if split_heavy
                else [slice(None)]
            )
            tables += [table[row_slice][chunk] for chunk in chunks]
        return tables

    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        *completed, last = split_table(pa.concat_tables([*pending, pa.table(batch)]))
        yield from completed
        pending = [last]
    yield from pending
