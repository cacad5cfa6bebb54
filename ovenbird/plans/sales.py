"""Reports over the stored sales table, ``ventas``."""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import baskets, grouping, kpis, sales, sales_analysis
from ovenbird.plans.common import load_cleaned_sales, format_report, load_valid_sales
from ovenbird.sources.snapshots import Snapshot, append, replace


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export line with parsed numbers, a timestamp, an amount and a validity flag."""
    lines = load_cleaned_sales(spark, data_dir)
    measures = ("quantity_i", "unit_price_f", "total_price_f", "amount")
    return format_report(
        lines,
        *sales.LABEL_COLUMNS,
        *measures,
        "order_ts",
        "order_date_std",
        "order_hour",
        "valid"
    )


def row_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all export lines and the valid lines included in the KPIs."""
    return sales.count_total_and_valid_rows(load_cleaned_sales(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and units by product category."""
    return format_report(kpis.sales_by_category(load_valid_sales(spark, data_dir)))


def sales_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and units by the raw size label in the point-of-sale exports."""
    return format_report(kpis.sales_by_size(load_valid_sales(spark, data_dir)))


def top_pizzas(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    return format_report(kpis.top_pizzas(load_valid_sales(spark, data_dir), k))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, units, distinct orders and average order value per day."""
    return format_report(kpis.daily_kpis(load_valid_sales(spark, data_dir)))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and units by hour of day to show peak hours."""
    return format_report(kpis.hourly_sales(load_valid_sales(spark, data_dir)))


def merge_sales_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate repeated and corrected export lines, keeping the latest row per line id.

    Publishes the result as the new ``ventas``, and the rows without a line id as ``sales_quarantine``.
    """
    snapshot = Snapshot.open(spark, data_dir)
    latest_rows, missing_id_rows = sales.merge_corrections(snapshot["ventas"])
    writes = {
        "ventas": replace(latest_rows, extra=("copies", "corrected")),
        "sales_quarantine": append(missing_id_rows),
    }
    merged = snapshot.publish(out_dir, "merge_sales_corrections", writes).read("ventas")
    return format_report(
        merged,
        "order_details_id",
        "order_id",
        "pizza_id",
        "quantity",
        "total_price",
        "archivo",
        "copies",
        "corrected",
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units and orders by month, category and size, including all subtotals."""
    raw_sales = Snapshot.open(spark, data_dir)["ventas"]
    line_count, hot_order_keys = grouping.get_count_and_hot_keys(
        raw_sales, sales_analysis.order_key()
    )
    return format_report(
        sales_analysis.build_sales_cube(
            load_valid_sales(spark, data_dir), line_count, hot_order_keys
        )
    )


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per category with a 7-day moving average, month-to-date and prior-year sales."""
    trend = sales_analysis.calculate_sales_trend(load_valid_sales(spark, data_dir))
    return format_report(
        trend, "pizza_category", "day", "sales", "avg_7d", "month_to_date", "year_ago"
    )


def topping_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales volume for each topping."""
    return sales_analysis.calculate_topping_demand(load_valid_sales(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find pairs of pizzas frequently ordered together, with their confidence and lift."""
    return baskets.find_frequent_pairs(
        baskets.get_basket_items(load_valid_sales(spark, data_dir)), min_baskets
    )


def frequent_pizza_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10, min_share: float = 0.001
) -> DataFrame:
    """Find frequent pizza itemsets of any length as candidates for combo offers."""
    itemsets = baskets.find_frequent_itemsets(
        baskets.get_basket_items(load_valid_sales(spark, data_dir)),
        min_baskets,
        min_share,
    )
    return format_report(
        itemsets,
        "array_join(names, ' | ') AS pizzas",
        "size(names) AS set_size",
        "baskets",
        "support",
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders per category and period.

    Publishes one small sketch per day and category as ``order_sketches`` and computes the estimates from them.
    Later queries can reuse the sketches for other periods.
    """
    sketches = replace(sales_analysis.order_sketches(load_valid_sales(spark, data_dir)))
    published = Snapshot.open(spark, data_dir).publish(
        out_dir, "approx_distinct_orders", {"order_sketches": sketches}
    )
    return sales_analysis.estimate_distinct_orders(published["order_sketches"])


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per month and overall."""
    return sales_analysis.estimate_ticket_percentiles(load_valid_sales(spark, data_dir))
