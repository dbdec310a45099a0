"""Tests for timestamp format inference and its use in staging partner feeds. The feeds are synthetic."""

import re
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest

from salesmill.analytics import layouts
from salesmill.jobs.partners import stage_partner_feeds
from salesmill.plans import formats
from salesmill.sources.scratch import create_literal_table
from tests.awkward import build_edge_case_feeds
from tests.support import assert_rows_equal, line, collect_rows

DATE_FORMATS = [
    template.replace("_", sep)
    for template in ("yyyy_MM_dd", "dd_MM_yyyy", "MM_dd_yyyy")
    for sep in "-/."
]
TIME_FORMATS = [
    "",
    *(
        sep + time + zone
        for sep in (" ", "'T'")
        for time in ("HH:mm", "HH:mm:ss")
        for zone in ("", "XXX")
    ),
]
STRPTIME_DIRECTIVES = {
    "yyyy": "%Y",
    "MM": "%m",
    "dd": "%d",
    "HH": "%H",
    "mm": "%M",
    "ss": "%S",
    "XXX": "%z",
    "'T'": "T",
}


def parse_with_all_formats(text: str | None) -> dict[str, datetime]:
    """Try every candidate format on ``text`` and return the parsed timestamps, keyed by matching format."""
    matches = {}
    for fmt in (
        date + time
        for date in DATE_FORMATS
        for time in TIME_FORMATS
        if text and text.isascii() and text == text.strip()
    ):
        pattern = re.sub(r"[yMdHms]+", r"\\d+", fmt.replace("'", "")).replace(
            "XXX", "Z"
        )
        if not re.fullmatch(pattern.replace(".", r"\."), text):
            continue
        try:
            ts = datetime.strptime(
                text,
                re.sub(
                    "|".join(STRPTIME_DIRECTIVES),
                    lambda match: STRPTIME_DIRECTIVES[match[0]],
                    fmt,
                ),
            )
        except ValueError:
            continue
        matches[re.sub(r"([MdHms])\1", r"\1", fmt)] = ts
        if not re.search(r"(?<!\d)\d(?!\d)", text):
            matches[fmt] = ts
    return matches


@pytest.mark.parametrize(
    ("texts", "layout"),
    [
        (["03/04/2025 10:00", "03/13/2025 10:00"], "MM/dd/yyyy HH:mm"),
        (["03/04/2025 10:00", "13/03/2025 10:00"], "dd/MM/yyyy HH:mm"),
        (["03/04/2025"], "dd/MM/yyyy"),
        (["03/04/2025", "03/05/2025"], "MM/dd/yyyy"),
        (
            ["2025-03-04 10:00:00", None, "soon", "04.03.2025", "05.03.2025"],
            "dd.MM.yyyy",
        ),
        (["2025-03-04T10:00:00"], "yyyy-MM-dd'T'HH:mm:ss"),
        (
            ["2025-03-04T10:00:00.5Z", "2025-03-04T10:00:00.123456789-0330"],
            "yyyy-MM-dd'T'HH:mm:ss.SXXX",
        ),
        (["12/25/2025 10:00", "1/2/2025 7:05"], "M/d/yyyy H:m"),
        (["20250304100000"], "yyyyMMddHHmmss"),
        (["soon", "99999999", "2025-03-04 10:00+25:00", None], None),
    ],
)
def test_infers_format_that_parses_most_values(spark, texts, layout):
    assert (
        layouts.infer_timestamp_format(
            create_literal_table(spark, [(text,) for text in texts], {"t": "string"}),
            "t",
        )
        == layout
    )


def test_format_votes_match_brute_force(spark, awkward_dir):
    feeds = build_edge_case_feeds()
    ts_columns = (("raw_transactions", 4), ("raw_customers", 2))
    ts_strings = [
        (table, row[column_index])
        for table, column_index in ts_columns
        for row in feeds[table]
    ]
    votes = Counter(
        (table, fmt)
        for table, text in ts_strings
        for fmt in parse_with_all_formats(text)
    )
    expected = [(table, fmt, n) for (table, fmt), n in votes.items()]
    assert_rows_equal(
        formats.timestamp_layout_votes(spark, awkward_dir).drop("position"), expected
    )


def test_parses_feed_with_inferred_format(spark, awkward_dir):
    parsed_df = formats.guess_timestamp_format(spark, awkward_dir).where(
        "table_name = 'raw_transactions'"
    )
    ts_strings = [row[4] for row in build_edge_case_feeds()["raw_transactions"]]
    fmt = "yyyy-M-d H:m:s"
    assert_rows_equal(
        parsed_df.select("ts_text", "layout", "ts"),
        [(text, fmt, parse_with_all_formats(text).get(fmt)) for text in ts_strings],
    )


def test_stages_each_partner_independently(make_feeds, tmp_path):
    partner_records = [
        ("oak", "t1", "2025-03-01T23:30:00.123456789-03:30"),
        ("oak", "t1", "2025-03-02T10:00:00.5Z"),
        ("oak", None, "2025-03-02T10:00:00.5Z"),
        ("oak", "t3", "13/3/2025 7:05"),
        ("Oak", "t1", "13/3/2025 7:05"),
        ("Oak", None, "NA"),
        ("Oak", "N/A", "1/4/2025 17:00"),
        ("NA", "t1", "2025-03-01"),
        ("elm", "t1", "soon"),
    ]
    rows = [
        (seq, partner, *line(seq, txn_id, ts=ts)[1:])
        for seq, (partner, txn_id, ts) in enumerate(partner_records)
    ]
    feeds = make_feeds(partner_transactions=rows)
    staged_df = stage_partner_feeds(
        feeds.read("partner_transactions"), feeds.rates, str(tmp_path)
    )
    assert sorted(
        collect_rows(
            staged_df.selectExpr(
                "seq", "partner", "string(ts)", "offset_minutes", "string(date)"
            )
        )
    ) == [
        (0, "oak", "2025-03-01 23:30:00.123456", -210, "2025-03-01"),
        (2, "oak", "2025-03-02 10:00:00.5", 0, "2025-03-02"),
        (4, "Oak", "2025-03-13 07:05:00", None, "2025-03-13"),
        (7, "NA", "2025-03-01 00:00:00", None, "2025-03-01"),
    ]
    assert sorted(pd.read_parquet(tmp_path / "partner_feeds").values.tolist()) == [
        ["NA", "yyyy-MM-dd", 1, 0, 0, 0, 0, 1],
        ["Oak", "d/M/yyyy H:m", 3, 1, 1, 0, 0, 1],
        ["elm", None, 1, 0, 0, 1, 0, 0],
        ["oak", "yyyy-MM-dd'T'HH:mm:ss.SXXX", 4, 1, 0, 1, 0, 2],
    ]
