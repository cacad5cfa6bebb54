"""Tests for how many passes the CSV jobs make over their input. All exports, including malformed ones, are synthetic."""

import logging
from random import Random

import pytest
from pyspark.sql.functions import lit

from ovenbird.plans import sales_files
from ovenbird.sources import exports, kpi_folders
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import Snapshot
from tests.support.compare import collect_rows

HEADER = "order_id,order_date,total_price"
SALES = [f"{i},2025-01-01,5" for i in range(50)]


def write_export_dir(tmp_path, **files: list[str]) -> str:
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, lines in files.items():
        (export_dir / name).write_text("\n".join(lines), encoding="utf-8", newline="")
    return str(export_dir)


@pytest.fixture
def stored(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table materialized while reading exports."""
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(exports, "materialize", materialize_spy)
    return row_counts


def test_exports_with_balanced_quotes_are_ingested_without_materializing_lines(
    spark, tmp_path, stored
):
    export_dir = write_export_dir(
        tmp_path,
        tidy=[HEADER, *SALES],
        ragged=["", HEADER, "short", '1,2025-01-01,"2,5",x', " "],
    )
    report_df = sales_files.ingest_exports(spark, export_dir)
    assert collect_rows(report_df, "archivo", "total_rows", "sales") == [
        ("ragged", 2, 2.5),
        ("tidy", 50, 250),
    ]
    assert max(stored) == report_df.count()


def test_joining_irregular_lines_does_not_scan_regular_lines(
    spark, tmp_path, monkeypatch
):
    scanned_files = []
    original_join = exports.join_irregular_lines

    def join_spy(lines_df):
        scanned_files.extend(lines_df.inputFiles())
        return original_join(lines_df)

    monkeypatch.setattr(exports, "join_irregular_lines", join_spy)
    export_dir = write_export_dir(
        tmp_path, broken=[HEADER, *SALES, '"two', 'lines",2025-01-01,5']
    )
    assert collect_rows(
        sales_files.ingest_exports(spark, export_dir), "total_rows", "sales"
    ) == [(51, 255)]
    assert spark.read.parquet(*scanned_files).count() < len(SALES)


def test_irregular_lines_and_files_are_loaded_as_is(spark, tmp_path):
    export_dir = write_export_dir(
        tmp_path,
        blank=["", " ", "\t"],
        empty=[],
        gaps=["\t", f"{HEADER}\r", ",,\r", "\r", '"",,', "1,,", "1,,"],
        headers=[HEADER, "1,,", HEADER],
        narrow=["order_date", "", "soon"],
        undated=["order_id,note", "1,order_date", "order_id,note"],
    )
    report_df = sales_files.ingest_exports(spark, export_dir, str(tmp_path / "out"))
    assert collect_rows(report_df, "archivo", "total_rows") == [
        ("gaps", 5),
        ("headers", 2),
        ("narrow", 2),
        ("undated", 2),
    ]
    assert collect_rows(
        Snapshot.open(spark, str(tmp_path / "out"))["ventas"], "archivo", "order_id"
    ) == [
        *(("gaps", order_id) for order_id in (None, "", "\t", "1", "1")),
        *(("headers", order_id) for order_id in ("1", "order_id")),
        *[("narrow", None)] * 2,
        *(("undated", order_id) for order_id in ("1", "order_id")),
    ]


def test_rows_match_order_sensitive_read_of_every_file(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = Random(0)
    line_variants = [
        *SALES[:4],
        HEADER,
        '"open',
        'shut",2025-01-01,5',
        "",
        " \r",
        "short",
        "1,2,3,4",
        'a"b"c,,',
        '"a,""b",,',
    ]
    export_dir = write_export_dir(
        tmp_path,
        **{f"file{i}": [HEADER, *rng.choices(line_variants, k=5)] for i in range(30)},
    )
    metadata_df = exports.describe_exports(spark, export_dir)
    assert set(collect_rows(metadata_df, "order_matters")) == {(False,), (True,)}
    expected_df = exports.read_exports(
        spark, export_dir, metadata_df.withColumn("order_matters", lit(True))
    )
    assert collect_rows(
        exports.read_exports(spark, export_dir, metadata_df)
    ) == collect_rows(expected_df)


def test_header_detection_uses_one_task_for_multi_block_export(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "64"})
    sc = spark.sparkContext
    export_dir = write_export_dir(tmp_path, sales=["", HEADER, *SALES])
    sc.setLocalProperty("spark.jobGroup.id", export_dir)
    try:
        lines_df = exports.read_sales_csv(spark, export_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert lines_df.count() == len(SALES)
    tracker = sc.statusTracker()
    header_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(export_dir)))
    assert [
        tracker.getStageInfo(stage_id).numTasks for stage_id in header_job.stageIds
    ] == [1]


def test_only_daily_kpis_rescan_sales_lines(spark, tmp_path, monkeypatch):
    scanned_row_counts = {}

    def fake_write_kpis(_, tables, out_dir):
        scanned_row_counts.update(
            {
                name: spark.read.parquet(*df.inputFiles()).count()
                for name, df in tables.items()
            }
        )

    monkeypatch.setattr(kpi_folders, "write_kpis", fake_write_kpis)
    sales_files.run_sales_etl(
        spark, write_export_dir(tmp_path, sales=[HEADER, *SALES]), str(tmp_path / "out")
    )
    assert [
        name
        for name, row_count in scanned_row_counts.items()
        if row_count >= len(SALES)
    ] == ["daily_kpis"]


def test_kpis_keep_null_labels_and_duplicates_and_are_rounded_once(
    spark, tmp_path, caplog
):
    lines = [
        f"{HEADER},quantity,pizza_name,pizza_category,pizza_size",
        *["1,2025-01-01,0.002,1,A,Classic,M"] * 2,
        "1,2025-01-01,0.001,2,B,Classic,",
        ',2025-01-01,-3,,,"",M',
        "2,soon,100,1,A,Classic,M",
        "3,2025-01-01,,1,Unpriced,Unpriced,L",
        ",,,,,,",
    ]
    with caplog.at_level(logging.INFO, "ovenbird"):
        report_df = sales_files.run_sales_etl(
            spark, write_export_dir(tmp_path, sales=lines), str(tmp_path / "out")
        )
    assert "total_rows=7 valid_rows=4" in caplog.text
    assert collect_rows(report_df, "kpi", "label", "sales", "qty", "orders") == [
        ("daily_kpis", "2025-01-01", -3, 4, 1),
        ("hourly_sales", "0", -3, 4, None),
        ("sales_by_category", None, -3, None, None),
        ("sales_by_category", "Classic", 0.01, 4, None),
        ("sales_by_size", None, 0, 2, None),
        ("sales_by_size", "M", -3, 2, None),
        ("top_pizzas", None, -3, None, None),
        ("top_pizzas", "A", 0, 2, None),
        ("top_pizzas", "B", 0, 2, None),
    ]
