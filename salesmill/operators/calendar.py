"""Operators for daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, sequence, when


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Zero-fill the gaps between the first and last date of a table with one row per ``date``."""
    date = col("date")
    gap_end = date_sub(lead(date).over(Window.orderBy(date)), 1)
    days = daily.withColumn("_last", coalesce(gap_end, date))
    days = days.withColumn("_day", explode(sequence(date, "_last")))
    measures = [name for name in daily.columns if name != "date"]
    return days.select(
        col("_day").alias("date"),
        *(
            when(col("_day") == date, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
