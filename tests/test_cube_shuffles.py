"""Tests that the sales cube shuffles its lines once and avoids task skew from large orders. All sales are synthetic."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from ovenbird.operators import grouping, sales_analysis
from ovenbird.plans import sales, sales_sql
from ovenbird.plans.common import format_report, load_valid_sales
from tests.support.compare import assert_matches_sql
from tests.support.tables import make_sale


def test_sales_lines_are_shuffled_once(spark, shop, capsys):
    sales.sales_cube(
        spark, shop(ventas=[make_sale(), make_sale(order_id="2")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(order_id") == plan.count("FileScan") == 1


def test_large_orders_and_missing_order_ids_do_not_cause_skew(spark, shop, monkeypatch):
    max_group_sizes = []

    def spread_spy(df, keys, count):
        max_group_sizes.append(df.groupBy(keys).count().agg(F.max("count")).first()[0])
        return grouping.spread(df, keys, count)

    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(sales_analysis, "spread", spread_spy)
    lines = [
        *[
            make_sale(pizza_size="M"),
            make_sale(pizza_size="L"),
            make_sale(order_id=None),
        ]
        * 50,
        *(make_sale(order_id="", order_details_id=f"line {i}") for i in range(50)),
    ]
    data_dir = shop(ventas=lines)
    assert_matches_sql(
        sales.sales_cube(spark, data_dir), sales_sql.SALES_CUBE, data_dir
    )
    assert max_group_sizes == [2]


@pytest.mark.parametrize("large_orders", [None, [], ["1", "", "unknown"]])
@pytest.mark.side_by_side
def test_counts_of_null_empty_and_duplicate_ids_do_not_depend_on_large_orders(
    spark, shop, large_orders
):
    column_values = {
        "order_id": [None, "", "1", "2", "3"],
        "order_details_id": [None, "", "1", "2"],
        "order_date": ["2025-01-31", "1/2/2025", "soon"],
        "pizza_category": [None, "", "Classic", "classic"],
        "pizza_size": [None, "M", "L"],
        "quantity": [None, "2"],
    }
    sampled_rows = Random(0).sample(list(product(*column_values.values())), 80)
    lines = [
        make_sale(**dict(zip(column_values, row)))
        for row in sampled_rows + sampled_rows[:20]
    ]
    data_dir = shop(ventas=lines)
    cube_df = sales_analysis.build_sales_cube(
        load_valid_sales(spark, data_dir), len(lines), large_orders
    )
    assert_matches_sql(format_report(cube_df), sales_sql.SALES_CUBE, data_dir)
