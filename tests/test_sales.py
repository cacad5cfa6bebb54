"""Example-based tests for the sales rules, and checks of approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col

from ovenbird.functions.numbers import divide_to_cents
from ovenbird.operators.sales import clean_sales
from ovenbird.plans import sales, sales_sql
from ovenbird.plans.daily_refresh import DAILY, refresh_daily_kpis
from ovenbird.sources.snapshots import Snapshot, SnapshotStore
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import make_sale


def get_cleaned_values(spark, shop, column: str, cases: list[dict], **options) -> list:
    rows = [
        make_sale(order_details_id=f"{i:03d}", **case) for i, case in enumerate(cases)
    ]
    cleaned_df = clean_sales(
        Snapshot.open(spark, shop(ventas=rows))["ventas"], **options
    )
    return [value for _, value in collect_rows(cleaned_df, "order_details_id", column)]


def test_prices_accept_decimal_comma_but_not_thousands_separator(spark, shop):
    prices = {
        "12,5": 12.5,
        "1,234": 1.234,
        " -7 ": -7,
        "0.00005": 0.0001,
        "1e2": 100,
        "1e-999999999": 0,
    }
    invalid_prices = [
        "1,234.50",
        "NaN",
        "Infinity",
        "$5",
        "",
        "1e14",
        "1e999999999",
        "9" * 500,
        "٣",
    ]
    amounts = get_cleaned_values(
        spark,
        shop,
        "amount",
        [{"total_price": text} for text in [*prices, *invalid_prices]],
    )
    assert [amount and float(amount) for amount in amounts] == [
        *prices.values(),
        *[None] * len(invalid_prices),
    ]


def test_amount_falls_back_to_price_times_truncated_quantity(spark, shop):
    cases = [
        (None, "2.7"),
        ("0", "2"),
        (None, "-2.7"),
        (None, "2,5"),
        (None, "2147483648"),
    ]
    lines = [
        {"total_price": total, "quantity": quantity, "unit_price": "4.25"}
        for total, quantity in cases
    ]
    assert get_cleaned_values(spark, shop, "amount", lines) == [
        8.5,
        0,
        -8.5,
        None,
        None,
    ]


def test_timestamps_are_parsed_day_first_and_fall_back_to_midnight(spark, shop):
    cases = {
        ("1/2/2015", "3:4:5"): datetime(2015, 2, 1, 3, 4, 5),
        ("1/13/2015", None): datetime(2015, 1, 13),
        ("2015-01-01", "9:05:00"): datetime(2015, 1, 1),
        ("2025-03-09", "02:30:00"): datetime(2025, 3, 9, 2, 30),
        ("2025-03-09", "12:00:60"): datetime(2025, 3, 9),
        ("1500-01-01", "10:00:00"): datetime(1500, 1, 1, 10),
        ("31/2/2015", "10:00:00"): None,
        ("2015-01-01\n", None): None,
        ("1/2/15", None): None,
    }
    lines = [{"order_date": day, "order_time": time} for day, time in cases]
    assert get_cleaned_values(spark, shop, "order_ts", lines) == list(cases.values())


def test_month_first_only_affects_ambiguous_dates(spark, shop):
    lines = [{"order_date": "1/2/2015"}, {"order_date": "13/2/2015"}]
    assert get_cleaned_values(
        spark, shop, "order_date_std", lines, month_first=True
    ) == [date(2015, 1, 2), date(2015, 2, 13)]


def test_average_ticket_equals_daily_sales_when_order_ids_are_missing(spark, shop):
    data_dir = shop(
        ventas=[make_sale(order_id=None), make_sale(order_id="", total_price="5.25")]
    )
    assert collect_rows(sales.daily_kpis(spark, data_dir)) == [
        (date(2025, 1, 1), 15.25, 2, 0, 15.25)
    ]


def test_divide_to_cents_avoids_double_rounding(spark):
    operands_df = spark.createDataFrame(
        [(1, 49_996, 10**7), (2, 1, 200), (3, -1, 200), (4, 1, 0)],
        "id int, top long, bottom long",
    )
    quotient = divide_to_cents(col("top").cast("decimal(38,2)"), col("bottom")).cast(
        "double"
    )
    assert collect_rows(operands_df.select("id", quotient.alias("quotient"))) == [
        (1, 0),
        (2, 0.01),
        (3, -0.01),
        (4, None),
    ]


def test_merged_corrections_feed_downstream_job_and_rows_without_id_are_quarantined(
    spark, shop, tmp_path
):
    rows = [
        make_sale(order_details_id="1", archivo="2025-02.csv", total_price="0"),
        make_sale(order_details_id="1", archivo="2025-01.csv"),
        make_sale(order_details_id="2", total_price="7"),
        make_sale(order_details_id="", total_price="99"),
    ]
    out_dir = str(tmp_path / "merged")
    sales.merge_sales_corrections(spark, shop(ventas=rows), out_dir)
    assert collect_rows(sales.sales_by_size(spark, out_dir)) == [("M", 7, 2)]
    assert collect_rows(
        Snapshot.open(spark, out_dir)["sales_quarantine"], "total_price"
    ) == [("99",)]


def test_incremental_loads_apply_late_data_and_are_idempotent(spark, shop, tmp_path):
    state_dir = str(tmp_path / "daily")
    initial_dir = shop(
        ventas=[
            make_sale(total_price="0.004"),
            make_sale(order_date="2025-01-02", quantity=None),
        ]
    )
    late_dir = shop(
        ventas=[
            make_sale(total_price="0.004"),
            make_sale(order_id="2", total_price="4"),
            make_sale(order_date="junk"),
        ]
    )
    for data_dir, load_id in (
        (initial_dir, 1),
        (late_dir, 2),
        (initial_dir, 1),
        (late_dir, 2),
    ):
        kpis_df = refresh_daily_kpis(spark, data_dir, state_dir, load_id)
    assert collect_rows(kpis_df) == [
        (date(2025, 1, 1), 4.01, 3, 2, 2.01, 2),
        (date(2025, 1, 2), 10, None, 1, 10, 1),
    ]
    state = SnapshotStore(spark, state_dir).latest()
    assert state.progress["loads"] == [1, 2]
    assert collect_rows(
        spark.read.parquet(state.tables[DAILY].folders[-1]), "order_date_std"
    ) == [(date(2025, 1, 1),)]


@pytest.mark.parametrize("data_set", ["sample", "messy", "empty"])
def test_approx_distinct_orders_are_within_five_percent(spark, data_sets, data_set):
    estimates = {
        row[:2]: row[2:]
        for row in sales.approx_distinct_orders(spark, data_sets[data_set]).collect()
    }
    _, exact = run_sql(sales_sql.EXACT_DISTINCT_ORDERS, data_sets[data_set])
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    }


@pytest.mark.parametrize("data_set", ["sample", "messy", "empty"])
def test_approx_percentiles_are_actual_tickets_within_rank_tolerance(
    spark, data_sets, data_set
):
    estimates = {
        row.period: row
        for row in sales.approx_ticket_percentiles(spark, data_sets[data_set]).collect()
    }
    exact = dict(run_sql(sales_sql.SORTED_TICKETS, data_sets[data_set])[1])
    assert estimates.keys() == exact.keys()
    for period, tickets in exact.items():
        _, count, *values = estimates[period]
        assert count == len(tickets)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            tolerance = 0.005 * count + 1
            assert value in tickets
            assert (
                bisect_left(tickets, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(tickets, value) + tolerance
            )
