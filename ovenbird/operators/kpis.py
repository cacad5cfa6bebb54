"""Compute the five sales KPI tables and reshape them for the dashboard."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    lit,
    row_number,
    when,
)

from ovenbird.functions.numbers import divide_to_cents


def _aggregate_totals(
    lines: DataFrame,
    key: str,
    sales_col: str = "total_sales",
    qty_col: str = "total_qty",
) -> DataFrame:
    return lines.groupBy(key).agg(
        F.round(F.sum("amount"), 2).alias(sales_col), F.sum("quantity_i").alias(qty_col)
    )


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Aggregate sales and units by product category."""
    return _aggregate_totals(lines, "pizza_category")


def sales_by_size(lines: DataFrame) -> DataFrame:
    """Aggregate sales and units by size, using the size values as exported."""
    return _aggregate_totals(lines, "pizza_size")


def top_pizzas(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by sales, breaking ties by ascending name."""
    return (
        _aggregate_totals(lines, "pizza_name")
        .orderBy(desc("total_sales"), "pizza_name")
        .limit(k)
    )


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales and units by hour of day, across all days."""
    return _aggregate_totals(lines, "order_hour", "sales", "qty")


def daily_kpis(lines: DataFrame) -> DataFrame:
    """Compute sales, units, distinct orders and average ticket per day."""
    totals = lines.groupBy("order_date_std").agg(
        F.sum("amount").alias("amount"),
        F.sum("quantity_i").alias("daily_qty"),
        count_distinct("order_id").alias("orders"),
    )
    return with_daily_ratios(totals).select(
        "order_date_std", "daily_sales", "daily_qty", "orders", "avg_ticket"
    )


def with_daily_ratios(totals: DataFrame) -> DataFrame:
    """Add ``daily_sales`` and ``avg_ticket``, derived from each day's unrounded ``amount`` and its ``orders``.

    The average ticket uses the rounded sales to keep the published figures consistent.
    """
    rounded = totals.withColumn("daily_sales", F.round("amount", 2))
    return rounded.withColumn(
        "avg_ticket", divide_to_cents(col("daily_sales"), expr("greatest(orders, 1)"))
    )


@dataclass(frozen=True)
class KpiSpec:
    """Definition of a KPI table: its compute function, column names and dashboard measures."""

    compute: Callable[[DataFrame], DataFrame]
    label: str
    label_type: str = "string"
    sales: str = "total_sales"
    qty: str = "total_qty"
    counts_orders: bool = False

    @property
    def schema(self) -> str:
        order_fields = (
            ", orders bigint, avg_ticket double" if self.counts_orders else ""
        )
        return f"{self.label} {self.label_type}, {self.sales} double, {self.qty} bigint{order_fields}"

    @property
    def measures(self) -> list[str]:
        return (
            [self.sales, "orders", "avg_ticket"] if self.counts_orders else [self.sales]
        )

    @property
    def order(self) -> list[Column]:
        """Sort order: chronological for time labels, otherwise by descending sales."""
        return (
            [desc(self.sales), asc(self.label)]
            if self.label_type == "string"
            else [asc(self.label)]
        )


KPIS = {
    "sales_by_category": KpiSpec(sales_by_category, "pizza_category"),
    "top_pizzas": KpiSpec(top_pizzas, "pizza_name"),
    "sales_by_size": KpiSpec(sales_by_size, "pizza_size"),
    "daily_kpis": KpiSpec(
        daily_kpis,
        "order_date_std",
        "date",
        "daily_sales",
        "daily_qty",
        counts_orders=True,
    ),
    "hourly_sales": KpiSpec(hourly_sales, "order_hour", "int", "sales", "qty"),
}


def aggregate_label_totals(sales: DataFrame) -> DataFrame:
    """Compute unrounded sums and counts of cleaned ``lines`` per label, in one pass, for KPIs without order counts.

    ``grouped_by`` names a row's label column. In each grouping set, lines that are not ``valid`` form a single row.
    """
    labels = [kpi.label for kpi in KPIS.values() if not kpi.counts_orders]
    masked_sales = sales.withColumns(
        {label: when(col("valid"), col(label)) for label in labels}
    )
    return masked_sales.groupingSets(
        [["valid", label] for label in labels], "valid", *labels
    ).agg(
        coalesce(*(when(grouping(label) == 0, label) for label in labels)).alias(
            "grouped_by"
        ),
        F.sum("amount").alias("amount"),
        F.sum("quantity_i").alias("quantity_i"),
        count("*").alias("lines"),
    )


def compute_all_kpis(
    lines: DataFrame, totals: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Compute the five KPI tables from valid sales lines and return them keyed by name.

    Given ``totals``, the valid rows of :func:`aggregate_label_totals`, only the KPI that counts orders scans ``lines``.
    """

    def select_source(kpi: KpiSpec) -> DataFrame:
        return (
            lines
            if totals is None or kpi.counts_orders
            else totals.filter(col("grouped_by") == kpi.label)
        )

    return {name: kpi.compute(select_source(kpi)) for name, kpi in KPIS.items()}


def union_kpis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the KPI tables under a common schema."""
    aligned_tables = []
    for name, table in tables.items():
        kpi = KPIS[name]
        orders_expr, avg_ticket_expr = (
            ("orders", "avg_ticket") if kpi.counts_orders else ("NULL", "NULL")
        )
        aligned_tables.append(
            table.selectExpr(
                f"'{name}' AS kpi",
                f"CAST({kpi.label} AS STRING) AS label",
                f"{kpi.sales} AS sales",
                f"{kpi.qty} AS qty",
                f"CAST({orders_expr} AS BIGINT) AS orders",
                f"CAST({avg_ticket_expr} AS DOUBLE) AS avg_ticket",
            )
        )
    return reduce(DataFrame.unionByName, aligned_tables)


def build_kpi_series(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the KPI tables into chart points, with one row per chart, position and measure."""
    charts = []
    for name, table in tables.items():
        kpi = KPIS[name]
        points = table.withColumn("chart", lit(name)).select(
            "chart",
            row_number()
            .over(Window.partitionBy("chart").orderBy(*kpi.order))
            .alias("position"),
            col(kpi.label).cast("string").alias("label"),
            *(col(measure).cast("double") for measure in kpi.measures),
        )
        charts.append(
            points.unpivot(
                ["chart", "position", "label"], kpi.measures, "measure", "value"
            )
        )
    return reduce(DataFrame.unionByName, charts).select(
        "chart", "position", "measure", "label", "value"
    )
