"""Jobs that report on, create, update and delete customer orders."""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import customers, order_changes, order_intake, orders
from ovenbird.operators.recipes import build_available_menu
from ovenbird.operators.verdicts import body_field, with_parsed_body
from ovenbird.plans.common import (
    commit,
    load_active_recipe_lines,
    load_requests,
    load_pending_requests,
    format_report,
    build_stock_writes,
)
from ovenbird.plans.deliveries import dispatch_writes
from ovenbird.plans.recipes import load_recipe_availability
from ovenbird.sources.snapshots import Snapshot, append, replace


def order_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ticket per order, with its total and a formatted item list."""
    return format_report(
        orders.build_order_tickets(Snapshot.open(spark, data_dir)["ordenes"])
    )


def search_orders(spark: SparkSession, data_dir: str, text: str = "RI_A") -> DataFrame:
    """Search order lines by customer name substring, ignoring case and accents. ``_`` and ``%`` are wildcards."""
    matched_lines = orders.search_orders(
        Snapshot.open(spark, data_dir)["ordenes"], text
    )
    return format_report(
        matched_lines,
        "order_id",
        "line_no",
        "nombre",
        "pizza_name",
        "total_price",
        "estado",
    )


def orders_by_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines of each cashier specified in an ``order.by_cashier`` request."""
    tables = Snapshot.open(spark, data_dir)
    requested_emails = with_parsed_body(
        load_requests(tables, "order.by_cashier")
    ).select(body_field("correo").alias("correo"))
    matched_lines = orders.get_orders_by_cashier(tables["ordenes"], requested_emails)
    return format_report(
        matched_lines,
        "order_id",
        "line_no",
        "correo_cajero",
        "total_price",
        "estado",
        "requests",
    )


def order_allergens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allergens in each order, derived from its recipes' ingredients."""
    tables = Snapshot.open(spark, data_dir)
    return orders.get_order_allergens(
        tables["ordenes"], tables["receta_ingredientes"], tables["ingredientes"]
    )


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households: connected components linked by shared delivery addresses."""
    return customers.assign_households(Snapshot.open(spark, data_dir)["ordenes"])


def normalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize incoming order lines by applying defaults, generating missing order ids and standardizing sizes."""
    return format_report(
        orders.normalize_order_lines(
            load_requests(Snapshot.open(spark, data_dir), "order.create")
        ),
        *(
            "seq",
            "order_id",
            "pizza_name",
            "pizza_size",
            "size_label",
            "quantity",
            "unit_price",
            "total_price",
        ),
        *("modo_entrega", "nombre", "orden_direccion", "estado"),
    )


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price incoming order lines from the available menu and report the difference from the submitted totals."""
    tables = Snapshot.open(spark, data_dir)
    return format_report(
        orders.price_order_lines(
            load_requests(tables, "order.create"),
            build_available_menu(load_recipe_availability(tables)),
        )
    )


def place_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process incoming order lines in arrival order and report the outcome of each.

    Publishes the accepted lines, remaining stock, ledger entries and deliveries in a single commit.
    """
    tables = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(tables, "order.create")
    intake = order_intake.place_orders(
        requests,
        tables["recetas"],
        load_active_recipe_lines(tables),
        tables["stock"],
        tables["ordenes"],
        tables["domicilios"],
        tables["repartidores"],
    )
    writes = {
        "ordenes": append(intake.order_lines),
        **build_stock_writes(tables, intake.stock, intake.entries),
        **dispatch_writes(intake.dispatch),
    }
    commit(tables, out_dir, "place_orders", requests, intake.verdicts, writes)
    return format_report(intake.verdicts, *order_intake.DECISION_COLUMNS)


def update_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite order lines with full updates from the cashier who owns them, and return all order lines."""
    tables = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(tables, "order.update")
    outcomes, updated_lines = order_changes.update_orders(requests, tables["ordenes"])
    writes = {"ordenes": replace(updated_lines, extra=["last_seq"])}
    return format_report(
        commit(tables, out_dir, "update_orders", requests, outcomes, writes).read(
            "ordenes"
        ),
        *(
            "order_id",
            "line_no",
            "receta_id",
            "quantity",
            "unit_price",
            "total_price",
            "pizza_size",
            "pizza_name",
        ),
        *("orden_direccion", "estado", "modo_entrega", "nombre", "last_seq"),
    )


def patch_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge partial updates and status changes into orders, using last-write-wins per field."""
    tables = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(tables, "order.patch", "order.status")
    outcomes, patched_lines = order_changes.patch_orders(requests, tables["ordenes"])
    writes = {"ordenes": replace(patched_lines, extra=["last_seq"])}
    published = commit(tables, out_dir, "patch_orders", requests, outcomes, writes)
    return format_report(
        published.read("ordenes"),
        *order_changes.LINE_KEY,
        *order_changes.PATCHABLE,
        "last_seq",
    )


def delete_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete entire orders at the owning cashier's request. Does not cascade to deliveries or restore stock."""
    tables = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(tables, "order.delete")
    outcomes, remaining_lines = order_changes.delete_orders(
        requests, tables["ordenes"], tables["domicilios"]
    )
    commit(
        tables,
        out_dir,
        "delete_orders",
        requests,
        outcomes,
        {"ordenes": replace(remaining_lines)},
    )
    return format_report(
        outcomes, "seq", "order_id", "outcome", "lines_deleted", "deliveries_left"
    )
