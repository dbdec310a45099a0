"""Build matrices from two-key aggregates. Labels are inferred from the data and must not be null."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence, zeroifnull

from salesmill.functions.quoting import deduplicate_names
from salesmill.operators.ranking import rank_rows

COLUMNS_PER_BLOCK = 1000


def fill_matrix(
    cells: DataFrame,
    row: str,
    column: str,
    value: str,
    row_labels: DataFrame | None = None,
) -> DataFrame:
    """Densify materialized, aggregated ``cells`` into a zero-filled, long-format matrix with a ``column_position``.

    If ``row_labels`` is given, only those rows are filled, still across all columns. Each row label is exploded into
    column positions and equi-joined to the column labels and cells, so the cost is proportional to the output size.
    """
    column_labels = cells.select(column).distinct()
    row_labels = row_labels or cells.select(row).distinct()
    positions = row_labels.withColumn(
        "_width", column_labels.select(count("*")).scalar()
    )
    positions = positions.withColumn(
        "column_position", explode(sequence(lit(1), "_width"))
    )
    grid = positions.join(
        rank_rows(column_labels, [column], "column_position"), "column_position"
    )
    dense_df = grid.join(
        cells.select(row, column, value), [row, column], "left"
    ).withColumn(value, zeroifnull(value))
    return dense_df.select(
        row, column, value, *row_labels.drop(row).columns, "column_position"
    )


def wide_blocks(
    cells: DataFrame, row: str, column: str, value: str
) -> Iterator[DataFrame]:
    """Pivot materialized ``cells`` to one column per label in sorted order, yielding numbered blocks of columns.

    Each ``block`` contains all rows and at most :data:`COLUMNS_PER_BLOCK` labels, with missing cells filled with 0.
    Only the current block's labels are collected to the driver.
    """
    remaining, block_idx = cells.select(column).distinct(), 0
    while labels := [
        label for (label,) in remaining.orderBy(column).take(COLUMNS_PER_BLOCK)
    ]:
        temp_names = [f"_{i}" for i in range(len(labels))]
        pivoted_df = (
            cells.groupBy(row)
            .pivot(column, labels)
            .sum(value)
            .toDF(row, *temp_names)
            .fillna(0)
        )
        yield pivoted_df.toDF(
            row, *deduplicate_names(labels, [row, "block"])
        ).withColumn("block", lit(block_idx))
        if len(labels) < COLUMNS_PER_BLOCK:
            return
        remaining, block_idx = (
            cells.select(column).distinct().filter(col(column) > labels[-1]),
            block_idx + 1,
        )


def write_wide_matrix(
    cells: DataFrame, row: str, column: str, value: str, path: str
) -> None:
    """Overwrite ``path`` with the output of :func:`wide_blocks` as Parquet tables ``block=0``, ``block=1``, etc."""
    blocks = wide_blocks(cells, row, column, value)
    first_block = next(blocks, None) or cells.select(row, lit(0).alias("block"))
    first_block.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("block").parquet(path)
    for block in blocks:
        block.write.mode("append").partitionBy("block").parquet(path)
