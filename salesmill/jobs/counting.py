"""Row counts collected during a write, avoiding a second pass over the data."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

Counts = dict[str, int]
Write = Callable[[DataFrame], object]


def write_with_metrics(
    df: DataFrame, conditions: Mapping[str, str], write: Write
) -> Counts:
    """Run ``write`` on ``df`` and count the rows that match each named SQL condition.

    ``write`` must not shuffle: Spark counts a retried task exactly once only in the final stage of a job.
    """
    observation = Observation()
    write(
        df.observe(
            observation,
            *(
                F.expr(f"count_if({expr})").alias(name)
                for name, expr in conditions.items()
            ),
        )
    )
    return observation.get


def write_and_count(
    df: DataFrame, write: Callable[[DataFrame, str], object], path: str
) -> int:
    """Run ``write(df, path)`` and return the row count."""
    return write_with_metrics(
        df, {"n_rows": "true"}, lambda observed: write(observed, path)
    )["n_rows"]
