"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ovenbird.plans.common import QUARANTINE
from ovenbird.plans.sales_sql import DAILY_KPIS, ROW_QUALITY_COUNTS
from ovenbird.schemas import LEDGER, REQUESTS
from ovenbird.sources.snapshots import FOLDERS_PER_TIER, Snapshot, SnapshotStore
from ovenbird.streaming import orders, results_sql, sales, stock
from ovenbird.streaming.runner import TriggerConfig
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.sequential import BackOfficeSimulator
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_ledger_entry,
    make_movement_request,
    make_order_request,
    make_order_line,
    read_tables,
    make_sale,
    write_rows,
)

pytestmark = pytest.mark.side_by_side

ONE_FILE_AT_A_TIME = TriggerConfig(files_per_batch=1)


def write_stream_file(
    data_dir: str, table: str, file_index: int, rows: list[dict]
) -> None:
    path = Path(data_dir, f"{table}.parquet", f"{file_index}.parquet")
    write_rows(path, table, rows)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


@pytest.fixture(scope="module")
def doomed():
    """Yield a mutable set of state directory names whose jobs fail right after committing their second batch."""
    failing_dirs = set()
    original_advance = SnapshotStore.advance

    def advance_and_inject_failure(snapshot_store, *args, **progress):
        original_advance(snapshot_store, *args, **progress)
        assert (
            progress["batch"] != 1 or Path(snapshot_store.root).name not in failing_dirs
        ), "stopped by the test"

    with patch.object(SnapshotStore, "advance", advance_and_inject_failure):
        yield failing_dirs


@pytest.fixture(scope="module")
def messy(data_sets):
    return data_sets["messy"]


@pytest.fixture(scope="module")
def streamed(spark, shop, messy, new_path, doomed):
    """Provide a function that streams ``messy`` tables in three batches and returns the report and latest snapshot.

    The first run fails after committing its second batch but before Spark checkpoints it, so the second run
    replays that batch. The third batch arrives between the runs.
    """

    def run_with_restart(job, *table_names: str, in_order: bool = False):
        tables = read_tables(messy)
        out_dir = str(new_path())
        data_dir = shop(**tables | dict.fromkeys(table_names))
        rows_by_table = {
            name: (
                tables[name]
                if in_order
                else Random(1).sample(tables[name], len(tables[name]))
            )
            for name in table_names
        }

        def write_batch(batch_id: int) -> None:
            for name, rows in rows_by_table.items():
                write_stream_file(
                    data_dir,
                    name,
                    batch_id,
                    rows[len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3],
                )

        write_batch(0)
        write_batch(1)
        doomed.add(Path(out_dir).name)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, out_dir, ONE_FILE_AT_A_TIME)
        doomed.remove(Path(out_dir).name)
        write_batch(2)
        return (
            job(spark, data_dir, out_dir, ONE_FILE_AT_A_TIME),
            SnapshotStore(spark, out_dir).latest(),
        )

    return run_with_restart


def test_daily_kpis(streamed, messy):
    report_df, state = streamed(sales.stream_daily_kpis, "ventas")
    assert_matches_sql(report_df, DAILY_KPIS, messy)
    ((total_rows, valid_rows),) = run_sql(ROW_QUALITY_COUNTS, messy)[1]
    assert state["sales_quarantine"].count() == total_rows - valid_rows


def test_order_intake(streamed, messy):
    report_df, state = streamed(orders.stream_place_orders, REQUESTS, in_order=True)
    simulator = BackOfficeSimulator(messy, "order.create")
    assert_same_rows(report_df, simulator.answers)
    stocked_ids = {lot["ingrediente_id"] for lot in simulator.tables["stock"]}
    assert dict(collect_rows(state["balances"])) == {
        ingredient_id: simulator.balance(ingredient_id) for ingredient_id in stocked_ids
    }


def test_stock_counts(streamed, messy):
    report_df, state = streamed(stock.stream_stock_upserts, REQUESTS)
    assert_matches_sql(report_df, results_sql.LATEST_COUNTS, messy)
    rejected = [
        response
        for response in BackOfficeSimulator(messy, "stock.upsert").answers
        if response["outcome"] != "OK"
    ]
    assert_same_rows(state[QUARANTINE].select("seq", "outcome"), rejected)


def test_stock_alerts(streamed, messy):
    report_df, state = streamed(stock.stream_stock_alerts, REQUESTS, in_order=True)
    assert_matches_sql(report_df, results_sql.URGENCY_CHANGES, messy)
    assert_same_rows(
        state["stock"], BackOfficeSimulator(messy, "stock.issue").tables["stock"]
    )


def test_ledger_totals(streamed, messy):
    report_df, state = streamed(stock.stream_ledger_totals, LEDGER)
    assert_matches_sql(report_df, results_sql.LEDGER_TOTALS, messy)
    assert_same_rows(state[LEDGER], read_tables(messy)[LEDGER])


@pytest.fixture(scope="module")
def rows_read():
    """Record the row count of each snapshot read in ``watched*`` state directories, keyed by directory name."""
    row_counts = defaultdict(list)
    original_read = Snapshot.read

    def read_and_count(snapshot, *args, **kwargs):
        df = original_read(snapshot, *args, **kwargs)
        dir_name = Path(snapshot.folder).parent.name
        if dir_name.startswith("watched"):
            row_counts[dir_name].append(df.count())
        return df

    with patch.object(Snapshot, "read", read_and_count):
        yield row_counts


def test_ledger_batches_do_not_read_history(spark, shop, tmp_path, rows_read):
    data_dir = shop(**{LEDGER: None})
    out_dir = str(tmp_path / "watched-ledger")
    num_batches = FOLDERS_PER_TIER + 1
    for batch_id in range(num_batches):
        write_stream_file(
            data_dir,
            LEDGER,
            batch_id,
            [
                make_ledger_entry(2 * batch_id, 1, 100),
                make_ledger_entry(2 * batch_id + 1, 1, batch_id),
            ],
        )
    report_df = stock.stream_ledger_totals(spark, data_dir, out_dir, ONE_FILE_AT_A_TIME)
    assert collect_rows(report_df) == [
        (
            1,
            "2026-01",
            num_batches + 1,
            num_batches - 1,
            0,
            100 + sum(range(num_batches)),
        )
    ]
    assert rows_read["watched-ledger"] == [report_df.count()]
    state = SnapshotStore(spark, out_dir).latest()
    assert [
        len(table.folders) + len(table.monthly_folders)
        for table in state.tables.values()
    ] == [2, 2]
    assert state[LEDGER].count() == 2 * num_batches


def test_order_batches_read_only_referenced_orders(spark, shop, tmp_path, rows_read):
    data_dir = shop(
        ordenes=[make_order_line(f"old-{i}", 5) for i in range(50)], solicitudes=None
    )
    for batch_id in range(4):
        requests = [
            make_order_request(2 * batch_id, "old-7", None),
            make_order_request(2 * batch_id + 1, None, None),
        ]
        write_stream_file(data_dir, REQUESTS, batch_id, requests)
    report_df = orders.stream_place_orders(
        spark, data_dir, str(tmp_path / "watched-orders"), ONE_FILE_AT_A_TIME
    )
    assert [line_no for _, line_no in collect_rows(report_df, "seq", "line_no")] == [
        6,
        1,
        7,
        1,
        8,
        1,
        9,
        1,
    ]
    assert max(rows_read["watched-orders"][:-1]) == 1


def test_kitchen_load(streamed, messy):
    assert_matches_sql(
        streamed(orders.stream_kitchen_load, REQUESTS)[0],
        results_sql.KITCHEN_LOAD,
        messy,
    )


def test_cashier_shifts(streamed, messy):
    assert_matches_sql(
        streamed(orders.stream_cashier_shifts, "ordenes")[0],
        results_sql.CASHIER_SHIFTS,
        messy,
    )


def test_late_order_line_merges_two_existing_shifts(spark, shop, tmp_path):
    data_dir = shop(ordenes=None)
    for batch_id, hours in enumerate([(0, 8, 12.001), (4,)]):
        write_stream_file(
            data_dir,
            "ordenes",
            batch_id,
            [
                make_order_line(
                    str(hour), created_at=DEFAULT_TIMESTAMP + timedelta(hours=hour)
                )
                for hour in hours
            ],
        )
    shifts_df = orders.stream_cashier_shifts(
        spark, data_dir, str(tmp_path / "state"), ONE_FILE_AT_A_TIME
    )
    assert collect_rows(shifts_df, "first_at", "lines") == [
        (DEFAULT_TIMESTAMP, 3),
        (DEFAULT_TIMESTAMP + timedelta(hours=12.001), 1),
    ]


def test_delivery_reconciliation(streamed, messy):
    report_df, _ = streamed(
        orders.stream_delivery_reconciliation, "ordenes", "domicilios"
    )
    assert_matches_sql(report_df, results_sql.DELIVERY_FINDINGS, messy)


def test_ordered_stream_fails_on_out_of_order_request(spark, shop, tmp_path):
    data_dir = shop(solicitudes=None)
    for batch_id, seq in enumerate([5, 4]):
        write_stream_file(
            data_dir,
            REQUESTS,
            batch_id,
            [make_movement_request(seq, "stock.issue", 1, 1)],
        )
    with pytest.raises(
        StreamingQueryException, match="request 4 arrived after request 5"
    ):
        stock.stream_stock_alerts(
            spark, data_dir, str(tmp_path / "state"), ONE_FILE_AT_A_TIME
        )


def test_stream_starts_with_empty_source_dir(spark, shop, tmp_path):
    data_dir = shop(ventas=None)
    out_dir = str(tmp_path / "state")
    Path(data_dir, "ventas.parquet").mkdir()
    assert sales.stream_daily_kpis(spark, data_dir, out_dir).isEmpty()
    write_stream_file(data_dir, "ventas", 0, [make_sale()])
    assert collect_rows(
        sales.stream_daily_kpis(spark, data_dir, out_dir), "daily_sales", "orders"
    ) == [(10, 1)]


def test_stream_accepts_single_file_source(spark, messy, tmp_path):
    assert_matches_sql(
        orders.stream_kitchen_load(spark, messy, str(tmp_path)),
        results_sql.KITCHEN_LOAD,
        messy,
    )
