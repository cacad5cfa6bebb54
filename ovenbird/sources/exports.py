"""Readers for POS CSV exports. All columns are read as strings, and malformed lines never fail the read."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    try_url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from ovenbird import schemas
from ovenbird.functions.text import WHITESPACE, trim
from ovenbird.operators.joins import skew_safe_join
from ovenbird.sources import files
from ovenbird.sources.csv_records import (
    unquote_field,
    has_unbalanced_quote,
    is_blank,
    is_well_formed,
    join_irregular_lines,
    split_raw_fields,
)
from ovenbird.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

type AddColumns = Callable[[DataFrame], DataFrame]


def detect_separator(header: Column) -> Column:
    """Return a semicolon if the header contains one and no commas, otherwise a comma."""
    return when(header.contains(";") & ~header.contains(","), ";").otherwise(",")


def clean_headers(header: Column, separator: Column) -> Column:
    """Parse a header line into column names, stripping byte-order marks, quotes and surrounding whitespace."""
    fields = split_raw_fields(replace(header, lit(BYTE_ORDER_MARK)), separator)
    return transform(fields, lambda raw_field: trim(unquote_field(trim(raw_field))))


def read_sales_csv(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    derive: AddColumns | None = None,
    columns: Sequence[str] = schemas.EXPORT_COLUMNS,
) -> DataFrame:
    """Read one export (a file, or a folder of part files with the same header) into the twelve export columns.

    The text is scanned once and the result is materialized. To select other ``columns``, add them with ``derive``.
    """
    lines = read_text_lines(spark, path)
    # first() stops the scan at the header. The empty fallback row is reached only if the export has no header.
    candidates_df = (
        _mark_header_candidates(lines)
        .filter("opening IS NOT NULL")
        .selectExpr("line AS header")
    )
    header_df = candidates_df.union(spark.sql("SELECT ''"))
    layout = header_df.withColumns(
        _layout_columns(
            lit(separator) if separator else detect_separator(col("header"))
        )
    ).first()
    layout_literals = {name: lit(value) for name, value in layout.asDict().items()}
    return _read(
        lines, lambda df: df.withColumns(layout_literals), derive, columns
    ).drop("file")


def describe_exports(
    spark: SparkSession, folder: str, lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``file`` under ``folder``, with its ``header``, layout and export name (``archivo``).

    ``order_matters`` is false when lines can be parsed independently: no quotes are unbalanced and no later line
    repeats the header. Pass the folder's :func:`read_text_lines` result as ``lines`` to avoid listing it again.
    """
    lines = read_text_lines(spark, folder) if lines is None else lines
    line, header = col("line"), col("header")
    headers_df = (
        _mark_header_candidates(lines)
        .groupBy("file")
        .agg(
            min_by("line", "opening").alias("header"),
            bool_or(has_unbalanced_quote(line)).alias("unbalanced"),
            count_if(_looks_like_header(line)).alias("lookalikes"),
        )
    )
    # The header is known only after the scan. If it is the only header-like line, it cannot have a duplicate.
    header_is_unique = _looks_like_header(header) & (col("lookalikes") == 1)
    columns = {
        **_layout_columns(detect_separator(header)),
        "archivo": _export_name(spark, folder),
        "order_matters": col("unbalanced") | ~header_is_unique,
    }
    return materialize(
        headers_df.filter(isnotnull(header))
        .withColumns(columns)
        .drop("unbalanced", "lookalikes")
    )


def read_exports(
    spark: SparkSession,
    folder: str,
    described: DataFrame,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Read all files found by :func:`describe_exports`, tagging each row with its export name.

    Files where line order matters are materialized first to isolate their irregular lines. The rest are parsed
    directly from the text each time the result is evaluated. Pass ``lines`` to avoid listing the folder again.
    """
    lines = read_text_lines(spark, folder) if lines is None else lines
    line = col("line")
    columns = [*schemas.EXPORT_COLUMNS, "archivo"]
    # Materialize the groups separately so the planner knows when one is small and can join without shuffling all lines.
    ordered_files_df, unordered_files_df = (
        materialize(described.filter(condition))
        for condition in ("order_matters", "NOT order_matters")
    )
    # With a single-column header, a blank line has the expected field count and is a record.
    is_record = (line != col("header")) & (~is_blank(line) | (col("width") == 1))
    lazy_df = _parse_lines(
        skew_safe_join(lines, unordered_files_df, "file", "inner").filter(is_record)
    )
    materialized_df = _read(
        lines,
        lambda df: skew_safe_join(df, ordered_files_df, "file", "inner"),
        columns=columns,
    )
    return lazy_df.select(columns).union(materialized_df.select(columns))


def compute_listing_digest(spark: SparkSession, folder: str) -> int:
    """Return a hash that changes when a file under ``folder`` is added, removed, renamed, resized or rewritten."""
    listing_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return listing_df.agg(
        zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the files currently under ``path``, with its ``file`` and ``block`` start offset."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    # Each block is read sequentially by a single task, so the generated IDs follow line order within the block.
    return lines.withColumn("number", monotonically_increasing_id())


def _mark_header_candidates(lines: DataFrame) -> DataFrame:
    """Set ``opening`` to the line number for header candidates. The lowest number in each file is its header."""
    is_candidate = (col("block") == 0) & (ltrim("line", lit(WHITESPACE)) != "")
    return _add_line_numbers(lines).withColumn(
        "opening", when(is_candidate, col("number"))
    )


def _looks_like_header(line: Column) -> Column:
    """Check whether the line contains ``order_date``, the one column that every valid sale requires."""
    return line.contains("order_date")


def _layout_columns(separator: Column) -> dict[str, Column]:
    """Derive a file's layout from its ``header``. ``places`` holds each export column's index, or -1 if missing."""
    names = clean_headers(col("header"), separator)
    indices = transform(
        lit(list(schemas.EXPORT_COLUMNS)), lambda name: array_position(names, name) - 1
    )
    return {
        "separator": separator,
        "width": size(names),
        "places": indices.cast("array<int>"),
    }


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and the export columns. The input must include the layout columns."""
    export_columns = {
        name: unquote_field(get("fields", col("places")[index]))
        for index, name in enumerate(schemas.EXPORT_COLUMNS)
    }
    return lines.withColumn(
        "fields", split_raw_fields(col("line"), col("separator"))
    ).withColumns(export_columns)


def _read(
    text: DataFrame,
    with_layout: AddColumns,
    derive: AddColumns | None = None,
    columns: Sequence[str] = schemas.EXPORT_COLUMNS,
) -> DataFrame:
    line = col("line")
    separator = col("separator")

    def parse_and_materialize(df: DataFrame, irregular: Column) -> DataFrame:
        parsed_df = _parse_lines(with_layout(df)).withColumn("irregular", irregular)
        return materialize(
            (derive(parsed_df) if derive else parsed_df).select(
                "file", *columns, "irregular"
            )
        )

    is_regular = (
        (size("fields") == col("width"))
        & is_well_formed(line, separator)
        & (line != col("header"))
    )
    lines = parse_and_materialize(
        _add_line_numbers(text), when(~is_regular, struct("block", "number", "line"))
    )
    # join_irregular_lines scans its input three times, so materialize it to filter the full dataset only once.
    irregular_df = materialize(
        lines.select("file", "irregular.*").filter("line IS NOT NULL")
    )
    records_df = join_irregular_lines(with_layout(irregular_df))
    reparsed_df = parse_and_materialize(
        records_df.withColumnRenamed("record", "line"), lit(True)
    )
    return (
        lines.filter("irregular IS NULL")
        .drop("irregular")
        .union(reparsed_df.drop("irregular"))
    )


def _export_name(spark: SparkSession, folder: str) -> Column:
    """Return the first path segment of ``file`` below ``folder``, or NAME for a partition folder ``archivo=NAME``."""
    depth = len(
        [segment for segment in files.qualify_path(spark, folder).split("/") if segment]
    )
    entry = _percent_decode(get(array_remove(split("file", "/"), ""), depth))
    return when(
        entry.startswith("archivo="), _percent_decode(substr(entry, lit(9)))
    ).otherwise(entry)


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
