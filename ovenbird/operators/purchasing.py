"""Purchase orders, supplier deliveries and replenishment planning."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, zeroifnull

from ovenbird.functions.dates import (
    DateLike,
    date_literal,
    timestamp_literal,
    to_datetime,
)
from ovenbird.operators.changes import (
    InsertResult,
    ChangeResult,
    increment_columns,
    set_status,
    with_new_ids,
)
from ovenbird.operators.inventory import (
    select_active_ingredients,
    select_ingredient_columns,
)
from ovenbird.operators.ledger import filter_entries
from ovenbird.operators.validation import (
    validate_purchase_statuses,
    validate_purchases,
    validate_supplier_items,
    validate_supplier_receipts,
)
from ovenbird.operators.verdicts import (
    INVALID_REFERENCE,
    filter_accepted,
    check_references,
    filter_by_operation,
    nullify_if_rejected,
    union_verdicts,
)
from ovenbird.schemas import ISSUE
from ovenbird.sources.scratch import materialize

COVER_DAYS = 28

SUPPLIER_ITEM_COLUMNS = ("id", "nombre", "stock_actual", "proveedor")


def get_purchase_order_detail(
    purchases: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return the purchase orders for existing ingredients, with the ingredient name."""
    joined = purchases.join(
        select_ingredient_columns(ingredients, "nombre AS ingrediente"),
        "ingrediente_id",
    )
    return joined.select("id", "ingrediente_id", "ingrediente", "cantidad", "estado")


def apply_purchase_order_changes(
    requests: DataFrame, purchases: DataFrame, ingredients: DataFrame
) -> ChangeResult:
    """Insert new purchase orders and update the status of existing ones. ``action`` records each row's change type."""
    create_requests = validate_purchases(
        filter_by_operation(requests, "purchase.create")
    )
    create_requests = materialize(
        check_references(
            create_requests,
            select_ingredient_columns(ingredients),
            "ingrediente_id",
            INVALID_REFERENCE,
        )
    )
    status_requests = validate_purchase_statuses(
        filter_by_operation(requests, "purchase.status")
    )
    status_requests = materialize(
        check_references(
            status_requests, purchases.selectExpr("id AS pedido_id"), "pedido_id"
        )
    )

    existing_orders = set_status(
        purchases,
        filter_accepted(status_requests).withColumnRenamed("pedido_id", "id"),
        "id",
    )
    existing_orders = existing_orders.select(
        *purchases.columns, expr("IF(last_seq IS NULL, 'kept', 'updated') AS action")
    )
    new_orders = with_new_ids(filter_accepted(create_requests), purchases).select(
        *purchases.columns, lit("inserted").alias("action")
    )
    return ChangeResult(
        union_verdicts(create_requests, status_requests),
        existing_orders.unionByName(new_orders),
    )


def create_supplier_items(requests: DataFrame, items: DataFrame) -> InsertResult:
    """Assign ids to valid new purchasing catalog items. Names need not be unique, so each valid request adds a row."""
    verdicts = materialize(
        nullify_if_rejected(
            validate_supplier_items(requests), *SUPPLIER_ITEM_COLUMNS[1:]
        )
    )
    new_items = materialize(
        with_new_ids(filter_accepted(verdicts), items).select(
            "seq", *SUPPLIER_ITEM_COLUMNS
        )
    )
    return InsertResult(
        verdicts.join(new_items.select("seq", "id"), "seq", "left"),
        new_items.to(items.schema),
    )


def add_supplier_stock(requests: DataFrame, ingredients: DataFrame) -> ChangeResult:
    """Add supplier deliveries to ``stock_actual``, which purchasing tracks independently of the stock lots."""
    verdicts = check_references(
        validate_supplier_receipts(requests),
        select_ingredient_columns(ingredients),
        "ingrediente_id",
    )
    verdicts = materialize(verdicts)
    deliveries = filter_accepted(verdicts).withColumnRenamed("ingrediente_id", "id")
    return ChangeResult(
        verdicts,
        increment_columns(ingredients, deliveries, "id", {"stock_actual": "cantidad"}),
    )


def get_lookback_start(as_of: DateLike) -> DateLike:
    """Return the start of the lookback period that :func:`calculate_purchase_needs` uses to forecast usage."""
    return to_datetime(as_of) - timedelta(days=COVER_DAYS)


def calculate_purchase_needs(
    ingredients: DataFrame,
    stock: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
    as_of: DateLike,
) -> DataFrame:
    """Calculate each active ingredient's days of cover and the quantity to order for the next four weeks.

    Both assume that usage continues at the rate of the last four weeks.
    """
    is_unexpired = isnull("fecha_vencimiento") | (
        col("fecha_vencimiento") >= date_literal(as_of)
    )
    recent_issues = filter_entries(ledger, kind=ISSUE, start=get_lookback_start(as_of))
    sources = {
        "usable": stock.filter(is_unexpired).withColumnRenamed(
            "cantidad_disponible", "cantidad"
        ),
        "used_28d": recent_issues.filter(
            col("fecha_movimiento") < timestamp_literal(as_of)
        ),
        "on_order": purchases.filter(
            "estado IN ('pendiente', 'en_proceso') AND cantidad > 0"
        ),
    }
    needs = select_active_ingredients(ingredients, "proveedor")
    for name, source_df in sources.items():
        totals = source_df.groupBy("ingrediente_id").agg(F.sum("cantidad").alias(name))
        needs = needs.join(totals, "ingrediente_id", "left").withColumn(
            name, zeroifnull(name)
        )
    return needs.withColumns(
        {
            "days_of_cover": expr(
                f"IF(used_28d > 0, double({COVER_DAYS} * usable) / double(used_28d), NULL)"
            ),
            "to_order": expr("greatest(used_28d - usable - on_order, 0)"),
        }
    )
