"""Tests that snapshot publishing is atomic, recoverable and idempotent."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from ovenbird.plans import inventory
from ovenbird.plans.common import QUARANTINE
from ovenbird.schemas import LEDGER
from ovenbird.session import run_concurrently
from ovenbird.sources import files, scratch, snapshots
from ovenbird.sources.snapshots import Snapshot, SnapshotStore, append, merge
from tests.support.compare import collect_rows
from tests.support.tables import (
    make_ledger_entry,
    make_ingredient,
    make_lot,
    make_movement_request,
    make_order_line,
    write_rows,
)

RECEIPTS = [
    make_movement_request(1, "stock.receive", 1, 5),
    make_movement_request(2, "stock.receive", 1, 5, lote="unknown"),
]


@pytest.fixture
def store(shop):
    ledger = [
        make_ledger_entry(7, 1, 1, fecha_movimiento=datetime(2024, 5, 1)),
        make_ledger_entry(8, 1, 2, fecha_movimiento=None),
    ]
    return shop(
        ingredientes=[make_ingredient(1)],
        stock=[make_lot(1, 1, 10)],
        solicitudes=RECEIPTS,
        **{LEDGER: ledger}
    )


def read_published_state(spark, folder) -> tuple:
    snapshot = Snapshot.open(spark, str(folder))
    row_counts = (snapshot[name].count() for name in (LEDGER, QUARANTINE))
    return (snapshot["stock"].first().cantidad_disponible, *row_counts)


def test_rerun_raises_when_input_has_changed(spark, store, tmp_path):
    inventory.stock_alerts(spark, store, str(tmp_path / "out"))
    write_rows(Path(store, "stock.parquet"), "stock", [make_lot(1, 1, 0)])
    with pytest.raises(FileExistsError):
        inventory.stock_alerts(spark, store, str(tmp_path / "out"))


def test_appends_to_partitioned_parquet_table(spark, shop):
    data_dir = shop(ordenes=None)
    write_rows(
        Path(data_dir, "ordenes.parquet/zone=north/0.parquet"),
        "ordenes",
        [make_order_line("A")],
    )
    snapshot = Snapshot.open(spark, data_dir)
    updated = snapshot.publish(
        None,
        "test",
        {"ordenes": append(snapshot["ordenes"].withColumn("order_id", lit("B")))},
    )
    assert collect_rows(updated["ordenes"], "order_id") == [("A",), ("B",)]


def test_merge_keeps_latest_rows_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_TIER", 2)
    snapshot_store, expected = SnapshotStore(spark, str(tmp_path)), {}
    for changes in (
        {"a": 1, "b": 1, None: 1},
        {"a": None, "b": -1},
        {"c": 3},
        {"b": 4, None: -1},
        {},
    ):
        changes_df = spark.createDataFrame(
            list(changes.items()), "name string, value int"
        )
        snapshot_store.advance(
            snapshot_store.latest(),
            {"values": merge(changes_df, "name", removed=expr("value <=> -1"))},
        )
        expected = {
            name: value for name, value in (expected | changes).items() if value != -1
        }
        assert dict(collect_rows(snapshot_store.latest()["values"])) == expected
        assert len(snapshot_store.latest().tables["values"].folders) <= 2


@pytest.mark.parametrize("month_from", [None, "fecha_movimiento"])
def test_repeated_appends_are_compacted_without_data_loss(
    spark, store, monkeypatch, month_from
):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_TIER", 3)
    snapshot = Snapshot.open(spark, store)
    entry_df = snapshot[LEDGER].filter("id = 7")
    folder_counts = []
    for entry_id in range(10, 20):
        snapshot = snapshot.publish(
            None,
            "test",
            {LEDGER: append(entry_df.withColumn("id", lit(entry_id)), month_from)},
        )
        folder_counts.append(
            len(snapshot.tables[LEDGER].folders)
            + len(snapshot.tables[LEDGER].monthly_folders)
        )
    assert folder_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert collect_rows(snapshot[LEDGER], "id") == [
        (entry_id,) for entry_id in (7, 8, *range(10, 20))
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_step_scratch_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> str:
        return scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()[0]

    existing_file = write_scratch_file()
    with scratch.step_scratch(spark):
        step_file = run_concurrently(spark, {"in another thread": write_scratch_file})[
            "in another thread"
        ]
    assert [
        files.exists(spark, path)
        for path in (existing_file, step_file, write_scratch_file())
    ] == [True, False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
