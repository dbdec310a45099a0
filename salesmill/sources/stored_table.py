"""Partitioned Parquet tables with exactly-once writes, keyed by change id."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from salesmill.operators.joins import STORED_PLACE
from salesmill.schemas import Schema, to_ddl
from salesmill.sources import files
from salesmill.sources.parquet_tables import COMPRESSION
from salesmill.sources.scratch import create_literal_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rewrite:
    """Replacement ``rows`` for a set of entire ``partitions`` and individual ``files``.

    Partitions are values of the leading partition column and must be safe in a directory name: letters, digits,
    dots, dashes and underscores. Files are paths as returned by :meth:`StoredTable.files_of`.
    """

    partitions: Sequence[int | str]
    rows: DataFrame
    files: Sequence[str] = ()


@dataclass(frozen=True)
class StoredTable:
    """A plain Parquet table, readable by any tool, in which each change writes only the affected partitions.

    Every change has an id, such as a delivery or micro-batch name. A commit marker is written on completion, so a
    replayed change is skipped and an interrupted one is resumed. Concurrent writers are not supported.

    A rewrite never deletes data. Replaced files are archived under ``_changes/replaced``, where readers ignore
    them. Cleanup is left to the table owner's retention policy.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]

    def read(self) -> DataFrame:
        """Read the current table, or return an empty DataFrame if nothing has been written yet."""
        if not files.exists(self.spark, self.path):
            return create_literal_table(self.spark, [], self.schema)
        return self._scan(self.path)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, without partition columns. The first batch contains all existing rows."""
        files.make_folder(self.spark, self.path)
        schema = {
            name: data_type
            for name, data_type in self.schema.items()
            if name not in self.partition_by
        }
        return (
            self.spark.readStream.schema(to_ddl(schema))
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct values of the leading partition column in ``df``."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def read_partitions(self, values: Sequence) -> DataFrame:
        """Read the rows whose leading partition column is in ``values``, pruning all other partitions."""
        return self.read().filter(col(self.partition_by[0]).isin(list(values)))

    def read_placed(self) -> DataFrame:
        """Read the table with each row's source ``_file`` and a ``_place`` id, unique even among exact duplicates."""
        if not files.exists(self.spark, self.path):
            return create_literal_table(
                self.spark, [], {**self.schema, "_file": "string", "_place": "bigint"}
            )
        return self.read().selectExpr(
            "*", "_metadata.file_path AS _file", f"{STORED_PLACE} AS _place"
        )

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the distinct source file paths of ``df``, which must be derived from :meth:`read_placed`."""
        return [file for (file,) in df.select("_file").distinct().collect()]

    def read_files(self, file_paths: Sequence[str]) -> DataFrame:
        """Return the :meth:`read_placed` rows in the given files, pruning all other files."""
        return self.read_placed().filter(col("_file").isin(list(file_paths)))

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change has been committed."""
        return files.exists(self.spark, self._marker(change_id))

    def add(self, change_id: str, build_df: Callable[[], DataFrame]) -> None:
        """Add rows unless ``change_id`` is already committed. They must not share partitions with existing rows."""
        if self._begin(change_id):
            self._writer(build_df()).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
            files.write_text(self.spark, self._marker(change_id), "")

    def rewrite(
        self, change_id: str, build_rewrite: Callable[[], Rewrite | None]
    ) -> None:
        """Replace partitions or files with rows derived from the table, unless ``change_id`` is already committed.

        New rows are written once to a staging directory, then moved into the table. Recovery resumes the moves
        instead of recomputing from a partially updated table. ``build_rewrite`` returns None for a no-op.
        """
        if not self._begin(change_id):
            return
        if (rewrite := build_rewrite()) is None:
            files.write_text(self.spark, self._marker(change_id), "")
            return
        staging_dir = files.ManagedFolder(
            self.spark, files.join_path(self.path, "_changes"), "rows"
        )
        staging_path = files.join_path(staging_dir.path, "table")
        self._writer(rewrite.rows).parquet(staging_path)
        partition_dirs = tuple(
            f"{self.partition_by[0]}={value}/" for value in rewrite.partitions
        )
        old_files = files.to_relative_paths(self.spark, self.path, rewrite.files)
        if partition_dirs:
            old_files += [
                name
                for name in files.list_data_files(self.spark, self.path)
                if name.startswith(partition_dirs)
            ]
        manifest = {
            "change": change_id,
            "saved": staging_path,
            "new": files.list_data_files(self.spark, staging_path),
            "old": old_files,
        }
        files.write_progress(self.spark, self._note, manifest)
        self.finish_pending()
        staging_dir.remove()

    def finish_pending(self) -> None:
        """Complete any pending rewrite whose files are staged but not yet all moved into the table."""
        manifest = files.read_progress(self.spark, self._note)
        if not manifest or self.has_applied(manifest["change"]):
            return
        self._move(
            manifest["old"],
            self.path,
            files.join_path(self.path, "_changes", "replaced"),
        )
        self._move(manifest["new"], manifest["saved"], self.path)
        files.write_text(self.spark, self._marker(manifest["change"]), "")

    def _move(
        self, relative_paths: Sequence[str], source_dir: str, target_dir: str
    ) -> None:
        """Move the listed files that are still in ``source_dir``. Safe to retry, as Spark file names are unique."""
        for path in relative_paths:
            if files.exists(self.spark, files.join_path(source_dir, path)):
                files.move(
                    self.spark,
                    files.join_path(source_dir, path),
                    files.join_path(target_dir, path),
                )

    def _begin(self, change_id: str) -> bool:
        """Recover any interrupted rewrite, then return whether ``change_id`` still needs to be applied."""
        self.finish_pending()
        if self.has_applied(change_id):
            log.info("Skipping %s, which %s has already taken", change_id, self.path)
            return False
        return True

    @property
    def _note(self) -> str:
        return files.join_path(self.path, "_changes", "pending.json")

    def _marker(self, change_id: str) -> str:
        return files.join_path(
            self.path, "_changes", f"{quote(change_id, safe='')}.done"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*self.schema)
            .write.partitionBy(*self.partition_by)
            .option("compression", COMPRESSION)
        )

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(path)
            .select(*self.schema)
        )
