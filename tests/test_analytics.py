"""Test analytics that have no reference SQL, plus tie-breaking and boundary conditions in reports."""

from datetime import date, timedelta

from salesmill.analytics import baskets, currencies, lateness, reports, spikes
from salesmill.models.recommendations import recommend
from salesmill.sources.scratch import create_literal_table, materialize
from tests.support import assert_rows_equal, line

CUBE_SCHEMA = {"n_transactions": "bigint", "total_usd": "double"}


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(offset)


def test_classifies_each_spike_type(make_feeds):
    def make_sales(offset: int, times: list[str], **fields: str) -> list[dict]:
        return [{"ts": f"{day(offset)} {time}:00", **fields} for time in times]

    baseline = [
        sale
        for offset in range(45)
        for sale in make_sales(offset, [f"{hour}:00" for hour in range(10, 20)])
    ]
    anomalies = [
        *make_sales(
            30,
            [
                f"{hour}:{minute}"
                for hour in range(10, 20)
                for minute in (10, 20, 30, 40)
            ],
        ),
        *make_sales(32, ["12:34"], amount="10,00"),
        *make_sales(34, ["12:34"], amount="1500", currency="JPY"),
        *make_sales(36, ["12:34"], amount="1500"),
        *make_sales(38, ["03:00"] * 40),
    ]
    feeds = make_feeds(
        raw_transactions=[
            line(seq, f"t{seq}", **sale)
            for seq, sale in enumerate(baseline + anomalies)
        ],
        raw_customers=[("c1", "US", None, "ads")],
        raw_products=[("p1", "books", "10")],
        exchange_rates=[("USD", "1")],
    )
    classified = spikes.classify_spikes(
        spikes.decompose_daily_revenue(feeds.raw, feeds.rates, feeds.lookups)
    )
    expected = {
        30: "sales_event",
        32: "data_error",
        34: "data_error",
        36: "bulk_load",
        38: "bulk_load",
    }
    assert_rows_equal(
        classified.select("date", "verdict"),
        [(day(offset), verdict) for offset, verdict in expected.items()],
    )


def test_high_volume_day_with_baseline_error_rate_is_not_a_data_error(spark):
    def make_row(offset: int, n: int, error_usd: float) -> tuple:
        return day(offset), n, n, n + error_usd, float(n), 0.0, error_usd

    rows = [
        *(make_row(offset, 100, 150.0) for offset in range(30)),
        make_row(30, 500, 750.0),
        make_row(31, 100, 750.0),
    ]
    count_fields = dict.fromkeys(["n_transactions", "n_regular"], "bigint")
    usd_fields = dict.fromkeys(
        ["total_usd", "regular_usd", "bulk_usd", "error_usd"], "double"
    )
    classified = spikes.classify_spikes(
        create_literal_table(
            spark, rows, {"date": "date", **count_fields, **usd_fields}
        )
    )
    assert_rows_equal(
        classified.select("date", "sales_event_usd", "data_error_usd", "verdict"),
        [(day(30), 1000.0, 0.0, "sales_event"), (day(31), 0.0, 600.0, "data_error")],
    )


def test_spike_flags_start_after_four_weeks_and_use_inclusive_thresholds(spark):
    totals = [(day(n), 10.0) for n in range(28)] + [
        (day(28), 20.0),
        (day(30), 5.0),
        (day(31), 19.0),
    ]
    flagged = spikes.flag_spikes(
        create_literal_table(spark, totals, {"date": "date", "total_usd": "double"})
    )
    expected = [
        (day(28), "peak"),
        (day(29), "slump"),
        (day(30), "slump"),
        (day(31), "normal"),
    ]
    assert_rows_equal(
        flagged.filter("flag IS NOT NULL").select("date", "flag"), expected
    )


def test_lateness_supports_full_bigint_seq_range(spark):
    rows = [
        (-(2**63), day(5)),
        (-7, day(3)),
        (0, day(9)),
        (1, day(5)),
        (2**63 - 1, day(9)),
    ]
    actual = lateness.with_days_late(
        create_literal_table(spark, rows, {"seq": "bigint", "date": "date"})
    )
    assert_rows_equal(
        actual, [(*row, days) for row, days in zip(rows, (0, 2, 0, 4, 0))]
    )


def test_ties_are_broken_by_name_or_weekday_order(spark):
    cube = create_literal_table(
        spark,
        [("apple", "Friday", 1, 5.0), ("Zebra", "Tuesday", 1, 5.0)],
        {"country": "string", "weekday": "string", **CUBE_SCHEMA},
    )
    assert_rows_equal(reports.get_top_by_revenue(cube, "country"), [("Zebra", 5.0)])
    assert_rows_equal(reports.get_top_countries(cube, k=1), [("Zebra", 1, 1)])
    assert_rows_equal(reports.peak_weekday(cube), [("Tuesday", 5.0)])


def test_positive_and_negative_bars_stack_separately(spark):
    totals = {"a": 2e6, "b": -1e6, "c": 0.0, "d": 3e6}
    cells = [("r", source, 1, usd) for source, usd in totals.items()]
    cube = create_literal_table(
        spark, cells, {"region": "string", "marketing_source": "string", **CUBE_SCHEMA}
    )
    pivot = reports.region_marketing_pivot(cube)
    bars = reports.marketing_stacked_bars(pivot).select(
        "marketing_source", "base", "top"
    )
    assert_rows_equal(
        bars, [("a", 0.0, 2.0), ("b", 0.0, -1.0), ("c", -1.0, -1.0), ("d", 2.0, 5.0)]
    )


def test_heatmap_includes_categories_from_excluded_countries(spark):
    cells = [("US", "toys", 2, 1.0), ("ES", "books", 1, 1.0)]
    cube = create_literal_table(
        spark, cells, {"country": "string", "category": "string", **CUBE_SCHEMA}
    )
    assert_rows_equal(
        reports.country_category_heatmap(cube, k=1),
        [("US", "books", 0, 1, 1), ("US", "toys", 2, 1, 2)],
    )


def test_cross_sell_stays_sparse_with_high_category_cardinality(spark):
    adjacent_pairs = spark.range(120_000).selectExpr(
        "id AS customer_id", "explode(array(id, id + 1)) AS category"
    )
    large_basket = spark.range(200_000, 200_300).selectExpr("-1 AS customer_id", "id")
    purchases = adjacent_pairs.union(large_basket).selectExpr(
        "string(customer_id)", "lpad(category, 6, '0') AS category"
    )
    assert baskets.category_cross_sell(purchases).count() == 2 * 120_000 + 300 * 299

    recommendations = materialize(recommend(baskets.build_customer_baskets(purchases)))
    assert recommendations.count() == 3 * 120_001
    co_purchased_then_popular = [(1, "000499"), (2, "000502"), (3, "000001")]
    assert_rows_equal(
        recommendations.filter("customer_id = '500'").select("position", "category"),
        co_purchased_then_popular,
    )


def test_itemset_with_exactly_two_percent_support_is_frequent(spark):
    buyers_by_category = {"common": range(350), "rare": range(7), "too rare": range(6)}
    rows = [
        (f"c{n}", category)
        for category, buyers in buyers_by_category.items()
        for n in buyers
    ]
    purchases = create_literal_table(
        spark, rows * 2, {"customer_id": "string", "category": "string"}
    )
    itemsets = baskets.find_frequent_category_sets(purchases)
    assert_rows_equal(
        itemsets,
        [
            (["common"], 1, 350, 1.0),
            (["rare"], 1, 7, 0.02),
            (["common", "rare"], 2, 7, 0.02),
        ],
    )


def test_implied_rates_detect_missing_and_incorrect_exchange_rates(spark):
    units_per_usd = {"USD": 1, "EUR": 0.8, "MXN": 20, "JPY": 150}
    sales = [
        (code, 10.0 * quantity * units, 10.0)
        for code, units in units_per_usd.items()
        for quantity in (1, 1, 2)
    ]
    invalid = [("USD", -5.0, 10.0), ("USD", 5.0, 0.0), ("CHF", 5.0, None)]
    sales_df = create_literal_table(
        spark,
        sales + invalid,
        {"currency": "string", "amount": "double", "price_list": "double"},
    )
    rate_rows = [("USD", 1.0), ("EUR", 1.25), ("MXN", 0.005)]
    rates_df = create_literal_table(
        spark, rate_rows, {"currency": "string", "rate_to_usd": "double"}
    )
    assert_rows_equal(
        currencies.compute_implied_rates(sales_df, rates_df).select(
            "currency", "implied_rate", "verdict"
        ),
        [
            ("USD", 1.0, "plausible"),
            ("EUR", 1.25, "plausible"),
            ("MXN", 0.05, "too_low"),
            ("JPY", 1 / 150, "too_high"),
        ],
    )
