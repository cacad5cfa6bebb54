"""Tests for merging irregular CSV lines into records. All lines are synthetic, and most are malformed."""

import random

from ovenbird.sources import csv_records

HEADER = "a,b"


def make_irregular_lines(spark, **files):
    rows = [
        (file, i // 4, i % 4, line)
        for file, lines in files.items()
        for i, line in enumerate([HEADER, *lines])
    ]
    df = spark.createDataFrame(
        rows, "file string, block long, number long, line string"
    )
    return df.selectExpr("*", f"'{HEADER}' AS header", "',' AS separator", "2 AS width")


def test_only_lines_between_unbalanced_quotes_are_processed_sequentially(
    spark, monkeypatch
):
    sequential_lines = []
    original_walk = csv_records.walk_partitions

    def walk_spy(df, *args):
        sequential_lines.extend(row.line for row in df.collect())
        return original_walk(df, *args)

    monkeypatch.setattr(csv_records, "walk_partitions", walk_spy)
    lines_df = make_irregular_lines(
        spark,
        wide=['1,"x",'] * 9 + [" \r", HEADER],
        broken=["1", '2,"one', "", 'value"', "3"],
    )
    records = sorted(map(tuple, csv_records.join_irregular_lines(lines_df).collect()))
    assert sequential_lines == ['2,"one', "", 'value"']
    assert records[:3] == [
        ("broken", "1"),
        ("broken", '2,"one\n\nvalue"'),
        ("broken", "3"),
    ]
    assert records[3:] == [("wide", '1,"x",')] * 9 + [("wide", HEADER)]


def test_records_match_fully_sequential_parsing(spark):
    rng = random.Random(0)
    line_variants = [
        '1,"x',
        'y"',
        '"',
        '""',
        '",2',
        'x","y',
        "plain",
        "",
        "1,2,3",
        'x"y',
    ]
    files = {f"file{i}": rng.choices(line_variants, k=8) for i in range(200)}
    expected = [
        (file, row)
        for file, lines in files.items()
        for row in csv_records._merge_multiline_records(lines, ",", 2)
        if row
    ]
    records = csv_records.join_irregular_lines(
        make_irregular_lines(spark, **files)
    ).collect()
    assert sorted(map(tuple, records)) == sorted(expected)
