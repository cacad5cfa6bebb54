"""Data quality jobs: field-level request validation and audits of the stored tables.

Validation jobs do not modify source tables or mark requests as processed. They publish cleaned valid requests
to ``passed_requests`` and quarantine invalid requests, unchanged and with their errors, in ``failed_requests``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws, transform

from ovenbird.operators import audits, validation
from ovenbird.operators.joins import union_by_name
from ovenbird.operators.verdicts import (
    filter_accepted,
    is_ok,
    nullify_if_rejected,
    get_rejected_requests,
)
from ovenbird.plans.common import load_requests, format_report
from ovenbird.schemas import CONSTRAINTS, REQUESTS
from ovenbird.sources.scratch import materialize
from ovenbird.sources.snapshots import Snapshot, replace

_FAILED_FIELDS = "array_join(errors.field, ',') AS errors"


def _validate_and_quarantine(
    tables: Snapshot,
    out_dir: str | None,
    operations: Sequence[str],
    validator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    requests = load_requests(tables, *operations)
    outcomes = materialize(validator(requests))
    writes = {
        "passed_requests": replace(filter_accepted(outcomes).drop("outcome", "errors")),
        "failed_requests": replace(get_rejected_requests(requests, outcomes)),
    }
    tables.publish(out_dir, validator.__name__, writes)
    return outcomes.withColumn("valid", is_ok())


def validate_ingredient_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and clean the fields of ingredient create and update requests."""
    operations = ["ingredient.create", "ingredient.update"]
    outcomes = _validate_and_quarantine(
        Snapshot.open(spark, data_dir),
        out_dir,
        operations,
        validation.validate_ingredients,
    )
    cleaned_columns = ("nombre", "costo_unitario")
    return format_report(
        nullify_if_rejected(outcomes, *cleaned_columns),
        "seq",
        "valid",
        _FAILED_FIELDS,
        *cleaned_columns
    )


def validate_stock_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the fields of stock count, receipt and issue requests."""
    operations = ["stock.upsert", "stock.receive", "stock.issue"]
    outcomes = _validate_and_quarantine(
        Snapshot.open(spark, data_dir),
        out_dir,
        operations,
        validation.validate_stock_requests,
    )
    return format_report(outcomes, "seq", "operacion", "valid", _FAILED_FIELDS)


def validate_recipe_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate nested recipe documents and their ingredient lines."""
    operations = ["recipe.create", "recipe.update"]
    outcomes = _validate_and_quarantine(
        Snapshot.open(spark, data_dir), out_dir, operations, validation.validate_recipes
    )
    return format_report(outcomes, "seq", "valid", _FAILED_FIELDS, "bad_lines")


def validate_order_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming order lines against the service's minimum requirements and the order form's stricter rules."""
    outcomes = _validate_and_quarantine(
        Snapshot.open(spark, data_dir),
        out_dir,
        ["order.create"],
        validation.validate_orders,
    )
    return format_report(outcomes, "seq", "accepted", "valid", _FAILED_FIELDS)


def validate_order_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate order line updates against the order table's not-null, type, domain and length constraints."""
    outcomes = _validate_and_quarantine(
        Snapshot.open(spark, data_dir),
        out_dir,
        ["order.update"],
        validation.validate_order_edits,
    )
    formatted_errors = transform(
        "errors", lambda error: concat_ws(":", error["field"], error["code"])
    )
    return outcomes.select(
        "seq", "valid", array_join(formatted_errors, ",").alias("errors")
    )


def audit_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, length, domain and range constraint, which would fail a database write."""
    tables = Snapshot.open(spark, data_dir)
    return union_by_name(
        *(audits.check_columns(tables[name], name) for name in CONSTRAINTS)
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a duplicate natural key where the database does not enforce uniqueness."""
    return audits.audit_duplicate_keys(Snapshot.open(spark, data_dir))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key references to missing or inactive parent rows, within and across the services' tables."""
    return audits.audit_references(Snapshot.open(spark, data_dir))


def audit_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change requests whose actor is unknown, has the wrong role, or targets another cashier's order."""
    tables = Snapshot.open(spark, data_dir)
    return audits.audit_actors(tables[REQUESTS], tables["usuarios"], tables["ordenes"])
