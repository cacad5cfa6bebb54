"""Jobs for purchasing."""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.functions.dates import DateLike
from ovenbird.operators import purchasing
from ovenbird.plans.common import (
    DEFAULT_AS_OF,
    commit,
    load_pruned_ledger,
    load_pending_requests,
    format_report,
)
from ovenbird.schemas import SUPPLIER_REQUESTS
from ovenbird.sources.snapshots import Snapshot, append, replace

SUPPLIER_ITEMS = "proveedor_ingredientes"
SUPPLIER_QUARANTINE = "supplier_quarantine"


def purchase_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase orders enriched with the ingredient name."""
    tables = Snapshot.open(spark, data_dir)
    return purchasing.get_purchase_order_detail(
        tables["pedidos"], tables["ingredientes"]
    )


def purchase_needs(
    spark: SparkSession, data_dir: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Calculate each ingredient's days of cover and reorder quantity net of usable stock and open purchase orders."""
    tables = Snapshot.open(spark, data_dir)
    ledger = load_pruned_ledger(tables, purchasing.get_lookback_start(as_of), as_of)
    return format_report(
        purchasing.calculate_purchase_needs(
            tables["ingredientes"], tables["stock"], ledger, tables["pedidos"], as_of
        )
    )


def maintain_purchase_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new purchase orders, apply status changes to existing ones, and return all purchase orders."""
    tables = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(tables, "purchase.create", "purchase.status")
    outcomes, purchase_orders = purchasing.apply_purchase_order_changes(
        requests, tables["pedidos"], tables["ingredientes"]
    )
    commit(
        tables,
        out_dir,
        "maintain_purchase_orders",
        requests,
        outcomes,
        {"pedidos": replace(purchase_orders)},
    )
    return purchase_orders


def create_supplier_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid new items to the purchasing catalog and report the outcome of each request.

    The catalog is seeded with the ingredients' ids, names, stock counters and suppliers. Inventory is not modified.
    """
    tables = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(tables, "item.create", log=SUPPLIER_REQUESTS)
    catalog_exists = SUPPLIER_ITEMS in tables
    existing_items = tables[
        SUPPLIER_ITEMS if catalog_exists else "ingredientes"
    ].select(*purchasing.SUPPLIER_ITEM_COLUMNS)
    outcomes, new_items = purchasing.create_supplier_items(requests, existing_items)
    writes = {
        SUPPLIER_ITEMS: append(
            new_items if catalog_exists else existing_items.union(new_items)
        )
    }
    commit(
        tables,
        out_dir,
        "create_supplier_items",
        requests,
        outcomes,
        writes,
        SUPPLIER_QUARANTINE,
    )
    return format_report(
        outcomes,
        "seq",
        "outcome",
        "array_join(errors.field, ',') AS errors",
        *purchasing.SUPPLIER_ITEM_COLUMNS
    )


def receive_supplier_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add quantities received from suppliers to each ingredient's purchasing stock counter (``stock_actual``)."""
    tables = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(tables, "purchase.receive")
    outcomes, ingredients = purchasing.add_supplier_stock(
        requests, tables["ingredientes"]
    )
    commit(
        tables,
        out_dir,
        "receive_supplier_stock",
        requests,
        outcomes,
        {"ingredientes": replace(ingredients)},
    )
    return format_report(ingredients, "id", "proveedor", "receipts", "stock_actual")
