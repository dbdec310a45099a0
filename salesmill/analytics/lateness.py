"""Metrics for late-arriving transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from salesmill.sources.scratch import materialize, materialize_summary

SEQ_BUCKETS = 8192


def with_days_late(staged: DataFrame) -> DataFrame:
    """Add ``days_late``: how many days a row's ``date`` lags the high watermark (the latest date up to its ``seq``).

    The watermark is a running maximum over the whole feed, computed without a global sort of the rows. It advances
    only where a date first appears, so there is at most one ``seq`` range per calendar day. The ranges are bucketed
    by ``seq`` and broadcast, so each row is matched to its range with an equi-join.
    """
    daily_bounds = materialize_summary(
        staged.groupBy("date").agg(
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
        )
    )
    min_seq, max_seq = daily_bounds.selectExpr(
        "coalesce(min(first_seq), 0)", "coalesce(max(last_seq), 0)"
    ).first()
    bucket_width = (max_seq - min_seq) // SEQ_BUCKETS + 1
    watermark_ranges = (
        daily_bounds.withColumn("_latest", expr("max(date) OVER (ORDER BY first_seq)"))
        .filter("date = _latest")
        .selectExpr(
            "_latest",
            "first_seq AS _from",
            f"coalesce(lead(first_seq) OVER (ORDER BY first_seq) - 1, {max_seq}L) AS _to",
        )
        .withColumn(
            "_bucket",
            expr(
                f"explode(sequence(_from div {bucket_width}L, _to div {bucket_width}L))"
            ),
        )
    )
    join_condition = expr(
        f"seq div {bucket_width}L = _bucket AND seq >= _from AND seq <= _to"
    )
    return staged.join(broadcast(watermark_ranges), join_condition).selectExpr(
        *staged.columns, "bigint(datediff(_latest, date)) AS days_late"
    )


def summarize_late_arrivals(staged: DataFrame) -> DataFrame:
    """Aggregate transaction count and revenue by ``days_late``, with the cumulative share of transactions."""
    df = with_days_late(materialize(staged.select("seq", "date", "amount_usd")))
    delays = df.groupBy("days_late").agg(
        count("*").alias("n_transactions"), F.sum("amount_usd").alias("total_usd")
    )
    share_sql = (
        "sum(n_transactions) OVER (ORDER BY days_late) / sum(n_transactions) OVER ()"
    )
    return delays.withColumn("cumulative_share", expr(share_sql))
