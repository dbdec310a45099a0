"""Count nulls per column and union per-table summaries into one report."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from salesmill.functions.quoting import quote_name, quote_string_literals


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and ``n_null`` for each of ``columns`` (all by default) in a single pass."""
    struct_exprs = ", ".join(
        f"struct({quote_string_literals([name])} AS column_name, count(*) AS n_rows, "
        f"count_if({quote_name(name)} IS NULL) AS n_null)"
        for name in columns or df.columns
    )
    return df.selectExpr(f"array({struct_exprs}) AS entries").selectExpr(
        "inline(entries)"
    )


def stack(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables with the same columns, prepending a ``label_column`` that holds the source table's name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
