"""Stage the feeds of sales partners, each of which uses its own timestamp format."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from salesmill.analytics.layouts import count_format_matches, parse_timestamps_by_feed
from salesmill.core.extras import ExtraColumns
from salesmill.core.transactions import (
    DEFECTS,
    STANDARD_RULES,
    CleaningRules,
    convert_to_usd,
    parse_lines,
    filter_valid_lines,
)
from salesmill.jobs import layout
from salesmill.operators.dedup import keep_first
from salesmill.schemas import TRANSACTION_FIELDS
from salesmill.sources import files
from salesmill.sources.parquet_tables import write_parquet
from salesmill.sources.scratch import materialize, scratch_scope, materialize_summary

log = logging.getLogger(__name__)


def _build_feed_report(
    raw: DataFrame, deduplicated: DataFrame, formats: DataFrame
) -> DataFrame:
    outcomes = deduplicated.groupBy("partner").agg(
        count("*").alias("n_first"),
        *(count_if(col("defect") == defect).alias(f"n_{defect}") for defect in DEFECTS),
        count_if(isnull("defect")).alias("n_staged"),
    )
    counts = (
        raw.groupBy("partner").agg(count("*").alias("n_read")).join(outcomes, "partner")
    )
    return counts.join(formats, "partner", "left").selectExpr(
        "partner",
        "layout",
        "n_read",
        "n_read - n_first AS n_duplicate",
        *outcomes.columns[2:],
    )


@scratch_scope()
def stage_partner_feeds(
    raw: DataFrame,
    rates: DataFrame,
    staging_dir: str,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Stage the lines of each ``partner`` as a separate feed, then overwrite and return the staged table.

    IDs are deduplicated per partner, and timestamps are parsed with the format that matches the most lines for that
    partner. They stay in the partner's local time, with any UTC offset in ``offset_minutes``. A separate table
    reports each feed's format and line counts.
    """
    extras = ExtraColumns(raw, ["seq", "partner", *TRANSACTION_FIELDS])
    raw = extras.hidden(rules.type_extras)
    formats = materialize_summary(
        count_format_matches(raw, "ts", by=["partner"])
        .filter("position = 1")
        .select("partner", "layout")
    )
    with_timestamps = parse_timestamps_by_feed(raw, "ts", formats, feed="partner")
    parsed = parse_lines(
        with_timestamps, rules, verbatim=["partner"], ts=col("parsed_ts")
    )
    after_ts = raw.columns.index("ts") + 1
    parsed = parsed.select(
        *raw.columns[:after_ts], "offset_minutes", *raw.columns[after_ts:], "defect"
    )
    deduplicated = materialize(keep_first(parsed, ["partner", "txn_id"], ["seq"]))

    report_path = files.join_path(staging_dir, layout.PARTNER_FEEDS)
    write_parquet(_build_feed_report(raw, deduplicated, formats), report_path)
    log.info("The layout and line counts of each partner are in %s", report_path)
    staged = extras.restore(
        convert_to_usd(filter_valid_lines(deduplicated), rates, rules)
    )
    return write_parquet(
        staged, files.join_path(staging_dir, layout.PARTNER_TRANSACTIONS)
    )
