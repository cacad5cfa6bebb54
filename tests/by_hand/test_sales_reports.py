"""Tests for the sales reports on small hand-written inputs."""

from datetime import date

import pytest

from ovenbird.plans import sales
from tests.support.compare import collect_rows
from tests.support.tables import make_sale

pytestmark = pytest.mark.side_by_side


def test_categories_match_exactly_and_totals_are_rounded_after_aggregation(spark, shop):
    lines = [
        *[make_sale(total_price="0.0025")] * 2,
        make_sale(pizza_category="classic", total_price="-3", quantity="-1"),
        make_sale(pizza_category="", quantity=None),
        make_sale(pizza_category=None, quantity="many"),
        make_sale(pizza_category="Undated", order_date="soon"),
    ]
    report = sales.sales_by_category(spark, shop(ventas=lines))
    assert collect_rows(report) == [
        (None, 20, None),
        ("Classic", 0.01, 2),
        ("classic", -3, -1),
    ]


def test_hourly_sales_aggregates_across_days_and_maps_invalid_times_to_hour_zero(
    spark, shop
):
    times = ["23:59:59", "00:59:59", None, "24:00:00"]
    lines = [
        *(make_sale(order_time=time) for time in times),
        make_sale(order_date="9/3/2025", order_time="23:0:0", quantity="2"),
    ]
    assert collect_rows(sales.hourly_sales(spark, shop(ventas=lines))) == [
        (0, 30, 3),
        (23, 20, 3),
    ]


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_orders(
    spark, shop
):
    lines = [
        make_sale(),
        make_sale(pizza_category=None, total_price="5", quantity=None),
        make_sale(order_id=None, total_price="1"),
    ]
    assert collect_rows(sales.sales_cube(spark, shop(ventas=lines))) == [
        (0, "2025-01", None, "M", 5, None, 1),
        (0, "2025-01", "Classic", "M", 11, 2, 1),
        (1, "2025-01", None, None, 5, None, 1),
        (1, "2025-01", "Classic", None, 11, 2, 1),
        (2, "2025-01", None, "M", 16, 2, 1),
        (3, "2025-01", None, None, 16, 2, 1),
        (4, None, None, "M", 5, None, 1),
        (4, None, "Classic", "M", 11, 2, 1),
        (5, None, None, None, 5, None, 1),
        (5, None, "Classic", None, 11, 2, 1),
        (6, None, None, "M", 16, 2, 1),
        (7, None, None, None, 16, 2, 1),
    ]


def test_trend_fills_missing_dates_and_resets_running_total_each_month(spark, shop):
    sales_by_date = {"2024-01-31": "14", "2024-02-02": "7", "2025-01-29": "70"}
    lines = [
        make_sale(order_date=day, total_price=price)
        for day, price in sales_by_date.items()
    ]
    trend_by_date = {
        row[1]: row[2:]
        for row in collect_rows(sales.sales_trend(spark, shop(ventas=lines)))
    }
    assert len(trend_by_date) == 365
    assert trend_by_date[date(2024, 1, 31)] == (14, 14, 14, None)
    assert trend_by_date[date(2024, 2, 1)] == (0, 7, 0, None)
    assert trend_by_date[date(2024, 2, 6)] == (0, 3, 7, None)
    assert trend_by_date[date(2024, 2, 7)] == (0, 1, 7, None)
    assert trend_by_date[date(2025, 1, 28)] == (0, 0, 0, None)
    assert trend_by_date[date(2025, 1, 29)] == (70, 10, 70, 14)


def test_topping_demand_deduplicates_per_line_and_computes_share_of_all_lines(
    spark, shop
):
    quantity_by_toppings = {
        "Jamón, JAMON,,\tpiña": "3",
        "jamon": "-1",
        "Ajo": None,
        None: "1",
    }
    lines = [
        make_sale(pizza_ingredients=toppings, quantity=quantity)
        for toppings, quantity in quantity_by_toppings.items()
    ]
    assert collect_rows(sales.topping_demand(spark, shop(ventas=lines))) == [
        ("2025-01", "ajo", 1, 0, 0.25),
        ("2025-01", "jamon", 2, 2, 0.5),
        ("2025-01", "pina", 1, 3, 0.25),
    ]


def test_basket_pairs_require_minimum_support_of_three(spark, shop):
    baskets = {
        "1": "Baa",
        "2": "aBc",
        "3": "Bac",
        "4": "B",
        "5": "a",
        "6": "a",
        "7": "a",
        "8": "d",
        None: "ac",
    }
    lines = [
        make_sale(order_id=order_id, pizza_name=name)
        for order_id, names in baskets.items()
        for name in names
    ]
    report = sales.basket_pairs(
        spark, shop(ventas=[*lines, make_sale(order_id="9", pizza_name=None)])
    )
    assert collect_rows(report) == [("B", "a", 3, 0.75, 0.5, 1)]
