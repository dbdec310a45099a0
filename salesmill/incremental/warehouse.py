"""The tables maintained by incremental and streaming jobs, stored under one directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmill import schemas
from salesmill.core.transactions import filter_valid_lines
from salesmill.incremental.changes import CHANGE_COLUMNS
from salesmill.sources import files
from salesmill.sources.stored_table import StoredTable


class Warehouse:
    """Tables loaded incrementally from *feeds*: named batches of transaction lines, such as a daily delivery.

    Attributes:
        lines: the first line seen for each transaction ID, partitioned by feed. Invalid lines are retained and
            flagged in ``defect``, because their IDs are still needed to deduplicate later feeds.
        customers: the staged customers, hash-bucketed by ID.
        facts: the fact table, partitioned by month and feed.
        agg_daily: the daily aggregate, partitioned by month.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        def make_table(
            name: str, schema: schemas.Schema, **partitions: str
        ) -> StoredTable:
            return StoredTable(
                spark,
                files.join_path(base_dir, name),
                {**schema, **partitions},
                list(partitions),
            )

        self._spark = spark
        self._claim = files.join_path(base_dir, "_single_table_stream.json")
        self.lines = make_table(
            "lines", {**schemas.STAGED_TRANSACTIONS, "defect": "string"}, feed="string"
        )
        self.customers = make_table(
            "customers", {**schemas.STAGED_CUSTOMERS, **CHANGE_COLUMNS}, bucket="int"
        )
        self.facts = make_table(
            "fact_transactions", schemas.FACTS, month="string", feed="string"
        )
        self.agg_daily = make_table(
            "agg_daily", {**schemas.AGG_DAILY, **CHANGE_COLUMNS}, month="string"
        )

    def staged(self, feed: str | None = None) -> DataFrame:
        """Return the staged transactions of one feed or all feeds, with ``feed`` as the first column."""
        lines = (
            self.lines.read() if feed is None else self.lines.read_partitions([feed])
        )
        return filter_valid_lines(lines).select("feed", *schemas.STAGED_TRANSACTIONS)

    def claim_for_stream(self, checkpoint_dir: str) -> None:
        """Reserve the warehouse for the single-table stream at ``checkpoint_dir``, which tracks seen IDs itself."""
        if (
            files.read_progress(self._spark, self._claim).get("checkpoint")
            != checkpoint_dir
        ):
            self.require_in_step()
            files.write_progress(
                self._spark, self._claim, {"checkpoint": checkpoint_dir}
            )

    def require_in_step(self) -> None:
        """Raise ``RuntimeError`` if a single-table stream has claimed the warehouse.

        Any other write would duplicate or lose that stream's rows.
        """
        if claim := files.read_progress(self._spark, self._claim):
            raise RuntimeError(
                f"The stream at {claim['checkpoint']} keeps only one table of this warehouse, so no other job can use "
                "it. Stream into the whole warehouse to mix streams, feeds and corrections."
            )
