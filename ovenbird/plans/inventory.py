"""Stock and inventory ledger reports."""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.functions.dates import DateLike
from ovenbird.operators import catalog_changes, costs, inventory, ledger
from ovenbird.operators.stock_changes import in_hundredths
from ovenbird.operators.validation import validate_ingredients, validate_movements
from ovenbird.operators.verdicts import filter_accepted
from ovenbird.plans.common import (
    DEFAULT_AS_OF,
    load_pruned_ledger,
    load_requests,
    format_report,
)
from ovenbird.schemas import ISSUE, LEDGER
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import Snapshot, replace


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active ingredients, numbered in name order, with their total stock."""
    snapshot = Snapshot.open(spark, data_dir)
    ingredients = inventory.list_ingredients(
        snapshot["ingredientes"], snapshot["stock"]
    )
    return format_report(
        ingredients,
        "ingrediente_id",
        "position",
        "nombre",
        "unidad_medida",
        "lots",
        "balance AS total_disponible",
    )


def stock_detail(
    spark: SparkSession, data_dir: str, ingredient_id: int | None = None
) -> DataFrame:
    """Return the lots of one or all active ingredients, with quantities rounded according to the unit of measure."""
    snapshot = Snapshot.open(spark, data_dir)
    lots = inventory.get_stock_detail(
        snapshot["stock"], snapshot["ingredientes"], ingredient_id
    )
    quantity_cols = ("decimals", "disponible", "minimo")
    return format_report(
        lots,
        "id",
        "ingrediente_id",
        "nombre",
        "unidad_medida",
        "lote",
        "fecha_vencimiento",
        *quantity_cols,
    )


def stock_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every lot at or below its low-stock threshold.

    Publishes the alerts, most urgent first, as ``stock_alerts`` and the counts per urgency as ``alert_summary``.
    """
    snapshot = Snapshot.open(spark, data_dir)
    alerts = inventory.stock_alerts(snapshot["stock"], snapshot["ingredientes"])
    writes = {
        "stock_alerts": replace(inventory.sort_by_urgency(alerts)),
        "alert_summary": replace(inventory.alert_summary(alerts)),
    }
    return format_report(
        snapshot.publish(out_dir, "stock_alerts", writes)["stock_alerts"]
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-stock lots, in total and per urgency level."""
    snapshot = Snapshot.open(spark, data_dir)
    return inventory.alert_summary(
        inventory.stock_alerts(snapshot["stock"], snapshot["ingredientes"])
    )


def get_valid_issue_requests(requests: DataFrame) -> DataFrame:
    """Return the issue requests that pass field validation, with quantities at the stock table's 2-decimal scale."""
    return filter_accepted(in_hundredths(validate_movements(requests)))


def check_ingredient_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether current stock covers each valid issue request, independently of the other requests."""
    snapshot = Snapshot.open(spark, data_dir)
    availability = inventory.check_ingredient_stock(
        get_valid_issue_requests(load_requests(snapshot, "stock.issue")),
        snapshot["stock"],
    )
    return format_report(
        availability,
        "seq",
        "ingrediente_id",
        "cantidad",
        "balance AS total_disponible",
        "stock_suficiente",
    )


def deletable_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active ingredients eligible for soft deletion: neither in stock nor in an active recipe."""
    snapshot = Snapshot.open(spark, data_dir)
    return catalog_changes.deletable_ingredients(
        snapshot["ingredientes"],
        snapshot["stock"],
        snapshot["receta_ingredientes"],
        snapshot["recetas"],
    )


def expiry_exposure(
    spark: SparkSession, data_dir: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the stock value per supplier, broken down by time to expiry."""
    snapshot = Snapshot.open(spark, data_dir)
    return format_report(
        inventory.compute_expiry_exposure(
            snapshot["stock"], snapshot["ingredientes"], as_of
        )
    )


def movement_summary(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2025-01-01",
    end: DateLike = "2025-12-31",
) -> DataFrame:
    """Summarize receipts and issues per ingredient in a period. Both bounds are required; dates mean midnight."""
    snapshot = Snapshot.open(spark, data_dir)
    return format_report(
        ledger.summarize_movements(
            load_pruned_ledger(snapshot, start, end),
            snapshot["ingredientes"],
            start,
            end,
        )
    )


def movement_history(
    spark: SparkSession,
    data_dir: str,
    ingredient_id: int | None = None,
    kind: str | None = ISSUE,
    start: DateLike | None = "2024-07-01",
    end: DateLike | None = "2025-12-01",
    limit: int = 50,
) -> DataFrame:
    """Return the latest ledger entries per ingredient and overall. Filters are ANDed; None disables a filter."""
    snapshot = Snapshot.open(spark, data_dir)
    entries = ledger.filter_entries(
        load_pruned_ledger(snapshot, start, end), ingredient_id, kind, start, end
    )
    return format_report(
        ledger.get_movement_history(entries, snapshot["ingredientes"], limit),
        *("id", "ingrediente_id", "ingrediente_nombre", "unidad_medida"),
        *(
            "motivo",
            "cantidad",
            "referencia",
            "usuario",
            "fecha_movimiento",
            "position",
            "overall_position",
        ),
    )


def ledger_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ingredient's closing balance for every day with movements, working back from current stock."""
    snapshot = Snapshot.open(spark, data_dir)
    daily_balances = ledger.compute_daily_balance(snapshot[LEDGER], snapshot["stock"])
    return format_report(
        daily_balances, "ingrediente_id", "day", "entradas", "salidas", "closing"
    )


def ledger_outliers(
    spark: SparkSession, data_dir: str, factor: int = 20, min_entries: int = 5
) -> DataFrame:
    """Find ledger entries far above the median quantity for their ingredient, such as misplaced decimal points."""
    outliers = ledger.find_outliers(
        Snapshot.open(spark, data_dir)[LEDGER], factor, min_entries
    )
    return format_report(
        outliers,
        "id",
        "ingrediente_id",
        "tipo_movimiento",
        "cantidad",
        "median",
        "group_size",
        "ratio",
    )


def reconcile_order_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose ledger deductions are missing, too low, too high or unexpected."""
    snapshot = Snapshot.open(spark, data_dir)
    return format_report(
        ledger.reconcile_order_issues(
            snapshot["ordenes"], snapshot["receta_ingredientes"], snapshot[LEDGER]
        )
    )


def usage_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly issues per ingredient with the usage expected from orders, to find waste beyond tolerance."""
    snapshot = Snapshot.open(spark, data_dir)
    return format_report(
        ledger.compute_usage_variance(
            snapshot["ordenes"],
            snapshot["recetas"],
            snapshot["receta_ingredientes"],
            snapshot[LEDGER],
        )
    )


def issue_costs_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Value each issue request at the cost effective as of its timestamp, and publish the ``cost_history`` table."""
    snapshot = Snapshot.open(spark, data_dir)
    updates = filter_accepted(
        validate_ingredients(load_requests(snapshot, "ingredient.update"))
    )
    cost_changes = materialize(
        costs.get_cost_changes(updates, snapshot["ingredientes"])
    )
    snapshot.publish(
        out_dir,
        "issue_costs_as_of",
        {"cost_history": replace(costs.cost_history(cost_changes))},
    )
    issues = get_valid_issue_requests(load_requests(snapshot, "stock.issue")).select(
        "seq", "ts", "ingrediente_id", "cantidad"
    )
    return format_report(costs.value_issues(materialize(issues), cost_changes))
