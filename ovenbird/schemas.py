"""Declared schemas and allowed values for the stored tables.

Column names and status values are in Spanish to match the POS terminals and services that write them.
Back-office timestamps are in UTC; sales times are in the shop's local time.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(10,2)"
MAX_AMOUNT = Decimal("99999999.99")

# Cumulative quantities use a higher precision than the services do, so valid stock receipts cannot overflow.
QUANTITY_TYPE = "decimal(18,2)"

LEDGER = "movimientos_inventario"
REQUESTS = "solicitudes"

# The request log for the days after ``REQUESTS``, and the purchasing catalog's log, which has its own sequence numbers.
LATER_REQUESTS = "solicitudes_nuevas"
SUPPLIER_REQUESTS = "solicitudes_proveedor"

# Allowed values for enum columns.
ORDER_STATUSES = ("pendiente", "preparando", "en_camino", "entregado", "cancelado")
ORDER_SIZES = ("S", "M", "L", "XL")
DELIVERY_MODES = ("para_llevar", "domicilio")
PURCHASE_STATUSES = ("pendiente", "en_proceso", "entregado", "cancelado")
RECIPE_SIZES = ("PEQUEÑA", "MEDIANA", "GRANDE", "FAMILIAR")
USER_ROLES = ("admin", "cajero", "domiciliario", "supervisor")
USER_STATUSES = ("activo", "inactivo")
RECEIPT, ISSUE = "ENTRADA", "SALIDA"

# Header columns of a POS sales export.
EXPORT_COLUMNS = (
    "order_details_id",
    "order_id",
    "pizza_id",
    "quantity",
    "order_date",
    "order_time",
    "unit_price",
    "total_price",
    "pizza_size",
    "pizza_category",
    "pizza_ingredients",
    "pizza_name",
)

TABLES = {
    "ventas": dict.fromkeys((*EXPORT_COLUMNS, "archivo"), "string"),
    "ingredientes": {
        "id": "bigint",
        "nombre": "string",
        "unidad_medida": "string",
        "costo_unitario": AMOUNT_TYPE,
        "alergenos": "string",
        "vida_util": "int",
        "proveedor": "string",
        "activo": "boolean",
        "fecha_creacion": "timestamp_ntz",
        "stock_actual": "bigint",
    },
    "stock": {
        "id": "bigint",
        "ingrediente_id": "bigint",
        "cantidad_disponible": QUANTITY_TYPE,
        "min_threshold": AMOUNT_TYPE,
        "lote": "string",
        "fecha_vencimiento": "date",
        "fecha_creacion": "timestamp_ntz",
    },
    "recetas": {
        "id": "bigint",
        "nombre": "string",
        "tipo_pizza": "string",
        "tamano": "string",
        "precio_base": AMOUNT_TYPE,
        "tolerancia_merma": "decimal(5,2)",
        "activa": "boolean",
        "fecha_creacion": "timestamp_ntz",
    },
    "receta_ingredientes": {
        "id": "bigint",
        "receta_id": "bigint",
        "ingrediente_id": "bigint",
        "cantidad_requerida": AMOUNT_TYPE,
    },
    LEDGER: {
        "id": "bigint",
        "ingrediente_id": "bigint",
        "tipo_movimiento": "string",
        "motivo": "string",
        "cantidad": QUANTITY_TYPE,
        "referencia": "string",
        "usuario": "string",
        "fecha_movimiento": "timestamp_ntz",
    },
    "pedidos": {
        "id": "bigint",
        "ingrediente_id": "bigint",
        "cantidad": "int",
        "estado": "string",
    },
    "ordenes": {
        "order_id": "string",
        "line_no": "int",
        "pizza_id": "bigint",
        "quantity": "int",
        "unit_price": AMOUNT_TYPE,
        "total_price": AMOUNT_TYPE,
        "pizza_size": "string",
        "pizza_category": "string",
        "pizza_name": "string",
        "orden_direccion": "string",
        "receta_id": "bigint",
        "estado": "string",
        "modo_entrega": "string",
        "nombre": "string",
        "correo_cajero": "string",
        "created_at": "timestamp_ntz",
    },
    "domicilios": {
        "domicilio_id": "bigint",
        "order_id": "string",
        "direccion_entrega": "string",
        "nombre": "string",
        "fecha_asignacion": "date",
        "hora_entrega": "string",
        "repartidor_id": "bigint",
        "estado": "string",
    },
    "repartidores": {
        "repartidor_id": "bigint",
        "nombre": "string",
        "correo": "string",
        "telefono": "string",
        "estado": "string",
    },
    "usuarios": {
        "id": "bigint",
        "nombre": "string",
        "email": "string",
        "telefono": "string",
        "password": "string",
        "rol": "string",
        "estado": "string",
        "fecha_registro": "timestamp_ntz",
    },
    REQUESTS: {
        "seq": "bigint",
        "ts": "timestamp_ntz",
        "operacion": "string",
        "actor": "string",
        "order_id": "string",
        "ingrediente_id": "bigint",
        "receta_id": "bigint",
        "pedido_id": "bigint",
        "domicilio_id": "bigint",
        "repartidor_id": "bigint",
        "usuario_id": "bigint",
        "cuerpo": "string",
    },
    SUPPLIER_REQUESTS: {
        "seq": "bigint",
        "ts": "timestamp_ntz",
        "operacion": "string",
        "cuerpo": "string",
    },
}
TABLES[LATER_REQUESTS] = {**TABLES[REQUESTS], "movimiento_id": "bigint"}

# Fields that can appear in a request's JSON body, across all operations.
BODY_FIELDS = (
    *(
        "nombre",
        "unidad_medida",
        "costo_unitario",
        "alergenos",
        "vida_util",
        "proveedor",
        "stock_actual",
    ),
    *("cantidad_disponible", "min_threshold", "lote", "fecha_vencimiento"),
    *("tipo_movimiento", "motivo", "cantidad", "referencia", "usuario"),
    *("tipo_pizza", "tamano", "precio_base", "tolerancia_merma", "ingredientes"),
    *(
        "line_no",
        "pizza_id",
        "pizza_name",
        "pizza_size",
        "pizza_category",
        "quantity",
        "unit_price",
        "total_price",
    ),
    *(
        "modo_entrega",
        "orden_direccion",
        "estado",
        "nuevoEstado",
        "correo",
        "telefono",
        "email",
        "rol",
    ),
)

# Primary keys of the operational tables, with parent tables listed before child tables.
PRIMARY_KEYS = {
    "ingredientes": ("id",),
    "stock": ("id",),
    "recetas": ("id",),
    "receta_ingredientes": ("id",),
    LEDGER: ("id",),
    "pedidos": ("id",),
    "ordenes": ("order_id", "line_no"),
    "repartidores": ("repartidor_id",),
    "domicilios": ("domicilio_id",),
    "usuarios": ("id",),
}


class Constraints(NamedTuple):
    """A table's column constraints, which the services' database enforces but file storage does not."""

    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = {}
    domains: Mapping[str, tuple[str, ...]] = {}


CONSTRAINTS = {
    "ingredientes": Constraints(
        ("nombre", "unidad_medida", "costo_unitario", "activo", "stock_actual"),
        {"nombre": 100, "unidad_medida": 50, "alergenos": 255, "proveedor": 100},
    ),
    "stock": Constraints(
        ("ingrediente_id", "cantidad_disponible", "min_threshold", "lote"),
        {"lote": 100},
    ),
    "recetas": Constraints(
        ("nombre", "tipo_pizza", "tamano", "precio_base", "activa"),
        {"nombre": 100, "tipo_pizza": 100, "tamano": 50},
    ),
    "receta_ingredientes": Constraints(
        ("receta_id", "ingrediente_id", "cantidad_requerida")
    ),
    LEDGER: Constraints(
        ("ingrediente_id", "tipo_movimiento", "cantidad"),
        {"motivo": 255, "referencia": 100, "usuario": 100},
        {"tipo_movimiento": (RECEIPT, ISSUE)},
    ),
    "pedidos": Constraints(
        ("ingrediente_id", "cantidad", "estado"), domains={"estado": PURCHASE_STATUSES}
    ),
    "ordenes": Constraints(
        (
            "pizza_id",
            "quantity",
            "unit_price",
            "total_price",
            "pizza_size",
            "estado",
            "modo_entrega",
            "correo_cajero",
        ),
        {
            "order_id": 50,
            "pizza_category": 100,
            "pizza_name": 100,
            "orden_direccion": 255,
            "nombre": 100,
            "correo_cajero": 100,
        },
        {
            "pizza_size": ORDER_SIZES,
            "estado": ORDER_STATUSES,
            "modo_entrega": DELIVERY_MODES,
        },
    ),
    "repartidores": Constraints(
        lengths={"nombre": 100, "correo": 100, "telefono": 50, "estado": 20}
    ),
    "domicilios": Constraints(
        ("order_id",), {"direccion_entrega": 255, "nombre": 100, "estado": 20}
    ),
    "usuarios": Constraints(
        ("nombre", "email", "telefono", "password", "rol", "estado"),
        {"nombre": 100, "email": 150, "telefono": 20, "password": 255},
        {"rol": USER_ROLES, "estado": USER_STATUSES},
    ),
}


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLES[table].items())


def conform_to_schema(
    df: DataFrame, table: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the declared columns in order, followed by ``extra_columns``. Raise if a column is missing."""
    missing = [column for column in TABLES[table] if column not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    cast_exprs = [
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in TABLES[table].items()
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)
