"""Parse raw point-of-sale exports, where every column is a string, into typed sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, zeroifnull

from ovenbird.functions.dates import (
    combine_date_time,
    parse_export_date,
    normalize_export_time,
    extract_hour,
)
from ovenbird.functions.evaluation import with_pushdown_barrier
from ovenbird.functions.numbers import sum_where, to_number, to_truncated_int
from ovenbird.functions.text import null_if_empty
from ovenbird.schemas import EXPORT_COLUMNS

# Use exact decimals for money so that totals do not depend on summation order.
MONEY_TYPE = "decimal(18,4)"

LABEL_COLUMNS = (
    "order_details_id",
    "order_id",
    "pizza_id",
    "pizza_name",
    "pizza_category",
    "pizza_size",
)


def cast_measures(sales: DataFrame) -> DataFrame:
    """Add the numeric columns ``quantity_i``, ``unit_price_f`` and ``total_price_f``.

    Prices may use a decimal comma, so thousands separators are not supported: 1,234 is parsed as 1.234.
    """
    price_columns = {
        f"{name}_f": to_number(expr(f"replace({name}, ',', '.')"), MONEY_TYPE)
        for name in ("unit_price", "total_price")
    }
    return sales.withColumns(
        {"quantity_i": to_truncated_int(col("quantity")), **price_columns}
    )


def parse_order_time(sales: DataFrame, month_first: bool = False) -> DataFrame:
    """Add ``order_date_std``, ``order_ts`` and ``order_hour``. An invalid time on a valid date defaults to midnight."""
    order_time = normalize_export_time(col("order_date"), col("order_time"))
    sales_with_date = sales.withColumn(
        "order_date_std",
        with_pushdown_barrier(parse_export_date(col("order_date"), month_first)),
    )
    return sales_with_date.withColumns(
        {
            "order_ts": combine_date_time(col("order_date_std"), order_time),
            "order_hour": extract_hour(col("order_date_std"), order_time),
        }
    )


def derive_amount(sales: DataFrame) -> DataFrame:
    """Add ``amount``: the line total, falling back to unit price times quantity when the total is missing."""
    return sales.withColumn(
        "amount",
        with_pushdown_barrier(
            expr("coalesce(total_price_f, unit_price_f * quantity_i)")
        ),
    )


def clean_sales(export: DataFrame, month_first: bool = False) -> DataFrame:
    """Add typed columns to every export line and flag it as ``valid`` if it has both a date and an amount."""
    normalized = export.withColumns(
        {column: null_if_empty(column) for column in LABEL_COLUMNS}
    )
    parsed = derive_amount(cast_measures(parse_order_time(normalized, month_first)))
    return parsed.withColumn(
        "valid", expr("order_date_std IS NOT NULL AND amount IS NOT NULL")
    )


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the valid cleaned lines, including refunds, duplicates and lines with missing labels."""
    return sales.filter("valid")


def count_total_and_valid_rows(
    sales: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return a single row with the total and valid counts of cleaned lines.

    If ``sales`` is pre-aggregated, ``weight`` names the column that holds each row's line count.
    """
    row_weight = col(weight) if weight else lit(1)
    total_count = zeroifnull(F.sum(row_weight))
    valid_count = sum_where(col("valid"), row_weight)
    return sales.agg(total_count.alias("total_rows"), valid_count.alias("valid_rows"))


def merge_corrections(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by line id, returning the latest row for each id and, separately, the rows with no id.

    The latest export takes precedence and ties go to the greatest values, so the result is independent of arrival order.
    ``copies`` counts the merged rows and ``corrected`` flags whether their content differed.
    """
    has_id = isnotnull(null_if_empty("order_details_id"))
    content = struct(
        *(column for column in EXPORT_COLUMNS if column != "order_details_id")
    )
    deduplicated = (
        export.filter(has_id)
        .groupBy("order_details_id")
        .agg(
            F.max(struct("archivo", content.alias("content"))).alias("winner"),
            count("*").alias("copies"),
            (F.min(content) != F.max(content)).alias("corrected"),
        )
    )
    latest_records = deduplicated.select(
        "order_details_id", "winner.content.*", "winner.archivo", "copies", "corrected"
    )
    return latest_records, export.filter(~has_id).select(*EXPORT_COLUMNS, "archivo")
