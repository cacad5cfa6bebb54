"""Tests for the CSV export to KPI folder ETL. All exports, including the malformed ones, are synthetic."""

import csv
import json
import logging
from datetime import datetime
from random import Random

import pytest
from ovenbird.operators.kpis import KPIS
from ovenbird.plans.sales_files import dashboard_feed, ingest_exports, run_sales_etl
from ovenbird.sources.exports import BYTE_ORDER_MARK, read_sales_csv
from ovenbird.sources.kpi_folders import is_marked_empty
from ovenbird.sources.snapshots import Snapshot
from tests.support.compare import collect_rows

COMMA_CSV = (
    f"{BYTE_ORDER_MARK} order_id ,order_date,order_time,quantity,total_price, pizza_name\n"
    '1,2025-01-02,09:00:00,1,"2,5","Dos; ""x"", más"\n'
    "1,1/1/2025,20:1:1,2,10, Uno\\\n"
    "too,short\n"
    '2,"never closed\n'
    "3,2025-01-01,20:00:00,1,5,Tres,and,too,long\n"
)
SEMICOLON_CSV = (
    "pizza_name;order_id;order_date;order_time;quantity;total_price\n"
    '"Dos; ""x"", más";1;2025-01-02;09:00:00;1;2,5\n'
    " Uno\\;1;1/1/2025;20:1:1;2;10\n"
    "Tres;3;2025-01-01;20:00:00;1;5\n"
)


def write(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def read_published_records(folder) -> list[dict]:
    (file,) = folder.glob("*.json")
    return [json.loads(line) for line in file.read_text(encoding="utf-8").splitlines()]


def test_comma_and_semicolon_exports_produce_same_sorted_output(
    spark, tmp_path, caplog
):
    out_dir = tmp_path / "out"
    with caplog.at_level(logging.INFO, "ovenbird"):
        comma_rows = collect_rows(
            run_sales_etl(spark, write(tmp_path / "a.csv", COMMA_CSV), str(out_dir))
        )
    assert "total_rows=5 valid_rows=3" in caplog.text
    assert (
        collect_rows(
            run_sales_etl(spark, write(tmp_path / "b.csv", SEMICOLON_CSV), str(out_dir))
        )
        == comma_rows
    )
    assert ("daily_kpis", "2025-01-01", 15, 3, 2, 7.5) in comma_rows
    assert {folder.name for folder in out_dir.iterdir()} == set(KPIS)
    assert [
        row["pizza_name"] for row in read_published_records(out_dir / "top_pizzas")
    ] == [" Uno\\", "Tres", 'Dos; "x", más']
    assert [
        row["order_hour"] for row in read_published_records(out_dir / "hourly_sales")
    ] == [9, 20]
    assert read_published_records(out_dir / "sales_by_size") == [
        {"pizza_size": None, "total_sales": 17.5, "total_qty": 4}
    ]


@pytest.mark.side_by_side
def test_header_with_both_delimiters_is_parsed_as_comma_separated(spark, tmp_path):
    path = write(tmp_path / "a.csv", "note;remark,order_id\nx;y,7\n")
    assert collect_rows(read_sales_csv(spark, path), "order_id", "order_time") == [
        ("7", None)
    ]


@pytest.mark.side_by_side
def test_quoted_empty_value_in_unused_column_does_not_affect_other_columns(
    spark, tmp_path
):
    path = write(
        tmp_path / "a.csv",
        'order_id,pizza_id,quantity,pizza_ingredients,pizza_name\n1,"",2,"a ""b""",Uno\n',
    )
    assert collect_rows(
        read_sales_csv(spark, path), "order_id", "quantity", "pizza_name"
    ) == [("1", "2", "Uno")]


@pytest.mark.side_by_side
def test_preserves_newlines_in_quoted_fields(spark, tmp_path):
    path = write(tmp_path / "a.csv", 'order_id,pizza_name\n1,"two\nlines"\n2,""\n3,\n')
    assert collect_rows(read_sales_csv(spark, path), "pizza_name") == [
        (None,),
        ("",),
        ("two\nlines",),
    ]


@pytest.mark.side_by_side
def test_excess_columns_and_unclosed_quote_do_not_affect_other_rows(spark, tmp_path):
    valid_lines = [f"{order_id},Plain,5" for order_id in range(100, 150)]
    lines = [
        "order_id,pizza_name,total_price",
        "," * 21_000,
        '1,"never closed,5',
        '2,"two\nlines",5',
        *valid_lines,
        '3,12",5',
    ]
    assert collect_rows(
        read_sales_csv(spark, write(tmp_path / "a.csv", "\n".join(lines))),
        *lines[0].split(","),
    ) == [
        (None, None, None),
        ("1", '"never closed', "5"),
        *(tuple(line.split(",")) for line in valid_lines),
        ("2", "two\nlines", "5"),
        ("3", '12"', "5"),
    ]


@pytest.mark.parametrize("separator", ",;")
def test_random_values_round_trip_across_input_splits(
    spark, settings, tmp_path, separator
):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    rng = Random(1)
    columns = ("order_id", "pizza_name", "pizza_size")

    def generate_value() -> str:
        # The trailing letter prevents one line of a multiline record from parsing as a complete record.
        prefix, suffix = (
            "".join(rng.choices('a ñ,;""\\\r', k=rng.randrange(5))) for _ in range(2)
        )
        return (
            prefix
            + rng.choice(["", "\n", "\r\n", "\n\n", '\nsay "x"\n'])
            + suffix
            + "z"
        )

    rows = [
        columns,
        *((generate_value(), generate_value(), generate_value()) for _ in range(300)),
    ]
    with open(tmp_path / "a.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=separator, quoting=csv.QUOTE_ALL).writerows(
            [columns, *rows]
        )
    assert collect_rows(
        read_sales_csv(spark, str(tmp_path / "a.csv")), *columns
    ) == sorted(rows)


@pytest.mark.side_by_side
def test_dashboard_feed_reflects_latest_run(spark, tmp_path):
    valid_csv = write(tmp_path / "a.csv", SEMICOLON_CSV)
    empty_csv = write(tmp_path / "b.csv", "")
    out_dir = str(tmp_path / "out")
    for export in (valid_csv, empty_csv, valid_csv):
        run_sales_etl(spark, export, out_dir)
        assert (
            is_marked_empty(spark, out_dir)
            == dashboard_feed(spark, out_dir).isEmpty()
            == (export == empty_csv)
        )


@pytest.mark.side_by_side
def test_ingest_rerun_raises_when_export_has_changed(spark, tmp_path):
    exports_dir = str(tmp_path / "exports")
    out_dir = str(tmp_path / "out")
    write(
        tmp_path / "exports/a.csv",
        'order_date,total_price,pizza_name\n2025-01-01,10,"two\nlines"\n',
    )
    for _ in range(2):
        assert collect_rows(
            ingest_exports(spark, exports_dir, out_dir),
            "total_rows",
            "valid_rows",
            "sales",
        ) == [(1, 1, 10)]
    write(tmp_path / "exports/a.csv", "order_date,total_price\n2025-01-01,100\n")
    with pytest.raises(FileExistsError):
        ingest_exports(spark, exports_dir, out_dir)


@pytest.mark.parametrize(
    "text", ["", "order_date,total_price\n", "order_date,total_price\nsoon,5\n"]
)
@pytest.mark.side_by_side
def test_export_without_valid_rows_writes_only_empty_marker(spark, tmp_path, text):
    assert run_sales_etl(
        spark, write(tmp_path / "a.csv", text), str(tmp_path / "out")
    ).isEmpty()
    assert [path.name for path in (tmp_path / "out").glob("[!.]*")] == [
        "_EMPTY_OUTPUT.txt"
    ]


@pytest.mark.side_by_side
def test_dashboard_feed_drops_only_malformed_records(spark, tmp_path):
    write(
        tmp_path / "hourly_sales/a.json",
        'not JSON\n{"order_hour": 10, "sales": 1.5, "qty": 1}\n{"order_hour": 1',
    )
    write(tmp_path / "hourly_sales/b.json", '{"order_hour": 9, "sales": 2}\n\n{}\n')
    write(tmp_path / "hourly_sales/notes.txt", '{"order_hour": 3, "sales": 99}\n')
    write(
        tmp_path / "top_pizzas/a.json",
        '{"pizza_name": "A", "total_sales": 4}\n{"total_sales": 4}\n',
    )
    assert collect_rows(dashboard_feed(spark, str(tmp_path))) == [
        ("hourly_sales", 1, "sales", "9", 2),
        ("hourly_sales", 2, "sales", "10", 1.5),
        ("top_pizzas", 1, "total_sales", None, 4),
        ("top_pizzas", 2, "total_sales", "A", 4),
    ]


def test_ingests_mixed_format_exports_into_one_table(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "64"})
    exports_dir = tmp_path / "from the tills"
    write(exports_dir / "north [1] + 5%.csv", COMMA_CSV)
    write(exports_dir / "south.csv/part-0", SEMICOLON_CSV)
    write(
        exports_dir / "south.csv/part-1", "total_price;order_date\r\n1,25;3/1/2025\r\n"
    )
    write(exports_dir / "idle.csv", "order_id\n")
    assert collect_rows(
        ingest_exports(spark, str(exports_dir), str(tmp_path / "out"))
    ) == [
        ("idle.csv", ",", 0, 0, None, None),
        ("north [1] + 5%.csv", ",", 5, 3, 17.5, datetime(2025, 1, 2, 9)),
        ("south.csv", ";", 4, 4, 18.75, datetime(2025, 1, 3)),
    ]
    loaded_df = Snapshot.open(spark, str(tmp_path / "out"))["ventas"].filter(
        "order_date = '2025-01-02'"
    )
    assert (
        collect_rows(loaded_df, "pizza_name", "total_price")
        == [('Dos; "x", más', "2,5")] * 2
    )
