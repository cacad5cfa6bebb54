"""Check that results are unchanged when lowered size thresholds force small inputs down the large-data code paths."""

from random import Random

import pytest
from ovenbird.operators.components import connected_components
from ovenbird.operators.running import (
    running_max,
    running_min,
    running,
    running_by_seq,
    total,
)
from ovenbird.plans import orders, orders_sql
from tests.support.compare import assert_matches_sql, collect_rows

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("by_arrival", [True, False])
def test_running_aggregates_carry_across_block_boundaries(spark, by_arrival):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), seq, rng.choice([None, *range(-5, 20)]))
        for seq in range(-40, 200, 3)
    ]
    aggregates = {
        "sum": total("value"),
        "low": running_min("value").before(),
        "high": running_max("value"),
    }
    df = spark.createDataFrame(rows, "key string, seq long, value long")
    if by_arrival:
        result_df = running_by_seq(df, ["key"], **aggregates)
    else:
        result_df = running(df, ["key"], ["seq"], **aggregates)

    def get_values_before(key, end_seq):
        return [
            value
            for row_key, seq, value in rows
            if row_key == key and seq < end_seq and value is not None
        ]

    expected = [
        (
            seq,
            sum(get_values_before(key, seq + 1)),
            min(get_values_before(key, seq), default=None),
            max(get_values_before(key, seq + 1), default=None),
        )
        for key, seq, _ in rows
    ]
    assert collect_rows(result_df, "seq", *aggregates) == expected


def test_connected_components_resolves_long_chains_across_partitions(spark):
    chain = Random(4).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = {
        **dict.fromkeys(range(1, 400), 0),
        **dict.fromkeys([*range(1001, 1100), 2000], 1000),
    }
    assert collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sorted(expected.items())


def test_multi_page_ticket_preserves_line_order(spark, data_sets):
    assert_matches_sql(
        orders.order_tickets(spark, data_sets["messy"]),
        orders_sql.ORDER_TICKETS,
        data_sets["messy"],
    )
