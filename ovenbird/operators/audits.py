"""Audits for rules that file storage does not enforce: column constraints, logical keys, foreign keys and access."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ovenbird.functions.numbers import sum_where
from ovenbird.functions.text import null_if_empty, trim, normalize_key, trim_lower
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.orders import get_order_headers
from ovenbird.operators.verdicts import filter_by_operation
from ovenbird.schemas import CONSTRAINTS, LEDGER, MAX_AMOUNT, PRIMARY_KEYS, TABLES
from ovenbird.session import run_concurrently
from ovenbird.sources.scratch import materialize

# The natural key of each table: the columns, other than its ID, that should uniquely identify a row.
LOGICAL_KEYS = {
    "stock": ("ingrediente_id", "lote"),
    "recetas": ("tipo_pizza", "tamano"),
    "receta_ingredientes": ("receta_id", "ingrediente_id"),
    "domicilios": ("order_id",),
    "repartidores": ("correo",),
    "usuarios": ("email",),
    LEDGER: tuple(column for column in TABLES[LEDGER] if column != "id"),
}

# Operations restricted to admins, to cashiers, and to the cashier who owns the order.
ADMIN_OPERATIONS = (
    "stock.upsert",
    "stock.receive",
    "stock.issue",
    *(
        f"{entity}.{action}"
        for entity in ("ingredient", "recipe")
        for action in ("create", "update", "delete")
    ),
)
CASHIER_OPERATIONS = (
    "order.create",
    "order.update",
    "order.patch",
    "order.status",
    "order.delete",
)
OWNER_OPERATIONS = ("order.update", "order.delete")


def check_columns(rows: DataFrame, table: str) -> DataFrame:
    """Count ``violations`` of a table's column constraints in a single scan, returning one row per constraint."""
    required, max_lengths, domains = CONSTRAINTS[table]
    decimal_columns = [
        name for name, dtype in TABLES[table].items() if dtype.startswith("decimal")
    ]
    checks = [
        *(
            (name, "NULL", f"{name} IS NULL")
            for name in (*PRIMARY_KEYS[table], *required)
        ),
        *(
            (name, "LENGTH", f"length({name}) > {max_length}")
            for name, max_length in max_lengths.items()
        ),
        *(
            (name, "DOMAIN", f"{name} NOT IN {allowed}")
            for name, allowed in domains.items()
        ),
        *((name, "RANGE", f"abs({name}) > {MAX_AMOUNT}") for name in decimal_columns),
    ]
    counts_sql = ", ".join(
        f"struct('{table}', '{name}', '{rule}', count_if({predicate}))"
        for name, rule, predicate in checks
    )
    violation_counts = rows.selectExpr(f"array({counts_sql}) AS rules").select(
        inline("rules")
    )
    return violation_counts.toDF("table_name", "column_name", "rule", "violations")


def repeated_keys(rows: DataFrame, table: str) -> DataFrame:
    """Find rows that duplicate the logical key of a row with a lower ID."""
    key_parts = [
        normalize_key(name) if TABLES[table][name] == "string" else col(name)
        for name in LOGICAL_KEYS[table]
    ]
    row_keys = rows.select(
        col(PRIMARY_KEYS[table][0]).alias("id"), struct(*key_parts).alias("key")
    )
    duplicate_keys = (
        row_keys.groupBy("key")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = skew_safe_join(
        row_keys, materialize(duplicate_keys), "key", "inner"
    ).filter("id > first_id")
    return duplicates.select(lit(table).alias("table_name"), "id", "first_id", "copies")


def _filter_duplicate_candidates(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose hash of ``columns`` is not unique, so the rest skip text normalization and the shuffle.

    The duplicate hashes are materialized to give the planner accurate size statistics. Otherwise it would estimate
    their size from the source table and shuffle every full row for the join.
    """
    hashed = rows.withColumn("digest", xxhash64(*columns))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return materialize(
        skew_safe_join(hashed, duplicate_hashes, "digest", "left_semi").drop("digest")
    )


def audit_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate logical keys in all tables, excluding inactive recipes and couriers without an email."""
    candidates = {name: tables[name] for name in LOGICAL_KEYS}
    candidates["recetas"] = candidates["recetas"].filter("activa")
    candidates["repartidores"] = candidates["repartidores"].filter(trim("correo") != "")
    candidates[LEDGER] = _filter_duplicate_candidates(
        candidates[LEDGER], "ingrediente_id", "cantidad", "fecha_movimiento"
    )
    audit_tasks = {
        name: partial(repeated_keys, rows, name) for name, rows in candidates.items()
    }
    return reduce(
        DataFrame.union,
        run_concurrently(candidates[LEDGER].sparkSession, audit_tasks).values(),
    )


def audit_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows with a null key, a missing parent or only inactive parents."""

    def get_parent_keys(table: str, key: Column, is_active: Column) -> DataFrame:
        return (
            tables[table]
            .groupBy(key.alias("key"))
            .agg(bool_or(is_active).alias("active"))
        )

    def audit_foreign_key(
        table: str, column: str, parent_keys: DataFrame, key_fn=col
    ) -> DataFrame:
        child_counts = (
            tables[table]
            .groupBy(key_fn(column).alias("key"))
            .agg(count("*").alias("rows"))
        )
        return child_counts.join(parent_keys, "key", "left").agg(
            lit(f"{table}.{column}").alias("link"),
            zeroifnull(F.sum("rows")).alias("child_rows"),
            sum_where(isnull("key"), "rows").alias("null_keys"),
            sum_where(expr("key IS NOT NULL AND active IS NULL"), "rows").alias(
                "missing"
            ),
            sum_where(expr("NOT active"), "rows").alias("inactive"),
        )

    is_active_staff = ~trim_lower("estado").eqNullSafe("inactivo")
    ingredients = tables["ingredientes"].selectExpr("id AS key", "activo AS active")
    results = [
        audit_foreign_key(
            "ordenes",
            "receta_id",
            tables["recetas"].selectExpr("id AS key", "activa AS active"),
        ),
        audit_foreign_key(
            "ordenes",
            "correo_cajero",
            get_parent_keys("usuarios", trim_lower("email"), is_active_staff),
            trim_lower,
        ),
        audit_foreign_key(
            "domicilios",
            "order_id",
            get_parent_keys("ordenes", col("order_id"), lit(True)),
        ),
        audit_foreign_key(
            "domicilios",
            "repartidor_id",
            get_parent_keys("repartidores", col("repartidor_id"), is_active_staff),
        ),
        *(
            audit_foreign_key(child, "ingrediente_id", ingredients)
            for child in ("stock", "receta_ingredientes", LEDGER, "pedidos")
        ),
    ]
    return reduce(DataFrame.union, results)


def audit_actors(requests: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Find change requests whose actor is unknown, has the wrong role or modifies another cashier's order."""
    user_roles = users.groupBy(null_if_empty(trim_lower("email")).alias("sender")).agg(
        F.min("id").alias("usuario_id"), min_by(lower("rol"), "id").alias("role")
    )
    operation = col("operacion")
    changes = filter_by_operation(
        requests, *ADMIN_OPERATIONS, *CASHIER_OPERATIONS
    ).select(
        "seq",
        "operacion",
        trim_lower("actor").alias("sender"),
        when(operation.isin(*ADMIN_OPERATIONS), "admin")
        .otherwise("cajero")
        .alias("required"),
    )
    order_requests = skew_safe_join(
        filter_by_operation(requests, *OWNER_OPERATIONS),
        get_order_headers(orders, "correo_cajero"),
        "order_id",
        "inner",
    )
    non_owner_requests = order_requests.filter("actor <> correo_cajero").selectExpr(
        "seq", "true AS not_own"
    )
    finding = expr(
        "CASE WHEN usuario_id IS NULL THEN 'UNKNOWN_ACTOR' WHEN role <> required THEN 'WRONG_ROLE' "
        "WHEN not_own THEN 'NOT_OWNER' END AS finding"
    )
    enriched_changes = skew_safe_join(changes, user_roles, "sender").join(
        non_owner_requests, "seq", "left"
    )
    return enriched_changes.select("seq", "operacion", finding, "usuario_id").filter(
        "finding IS NOT NULL"
    )
