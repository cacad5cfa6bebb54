"""Helpers for building small test tables. Row factories supply defaults for fields a test does not set."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ovenbird.schemas import TABLES

DEFAULT_TIMESTAMP = datetime(2026, 1, 2, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with a table's schema. Missing values are null."""
    columns = {}
    for name, data_type in TABLES[table].items():
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write all tables to ``data_dir``. Omitted tables are written empty, and tables set to None are skipped."""
    for table in TABLES:
        if (rows := tables.get(table, [])) is not None:
            write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read each table in ``data_dir`` as a list of row dicts."""
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in TABLES
    }


def make_sale(**values) -> dict:
    defaults = {
        "order_id": "1",
        "quantity": "1",
        "order_date": "2025-01-01",
        "order_time": "12:00:00",
        "total_price": "10",
    }
    return {
        **defaults,
        "pizza_name": "Plain",
        "pizza_category": "Classic",
        "pizza_size": "M",
        **values,
    }


def make_ingredient(row_id: int, **values) -> dict:
    defaults = {
        "nombre": f"Item {row_id}",
        "unidad_medida": "kg",
        "costo_unitario": 1,
        "activo": True,
        "stock_actual": 0,
    }
    return {"id": row_id, **defaults, **values}


def make_lot(row_id: int, ingredient_id: int, quantity, **values) -> dict:
    stock_fields = {"ingrediente_id": ingredient_id, "cantidad_disponible": quantity}
    return {
        "id": row_id,
        **stock_fields,
        "min_threshold": 0,
        "lote": f"L{row_id}",
        **values,
    }


def make_recipe(row_id: int, **values) -> dict:
    defaults = {
        "nombre": f"Pizza {row_id}",
        "tipo_pizza": f"Type {row_id}",
        "tamano": "GRANDE",
        "precio_base": 20,
    }
    return {"id": row_id, **defaults, "activa": True, **values}


def make_recipe_line(row_id: int, recipe_id: int, ingredient_id: int, quantity) -> dict:
    return {
        "id": row_id,
        "receta_id": recipe_id,
        "ingrediente_id": ingredient_id,
        "cantidad_requerida": quantity,
    }


def make_ledger_entry(row_id: int, ingredient_id: int, quantity, **values) -> dict:
    movement_fields = {"ingrediente_id": ingredient_id, "cantidad": quantity}
    return {
        "id": row_id,
        **movement_fields,
        "tipo_movimiento": "SALIDA",
        "fecha_movimiento": DEFAULT_TIMESTAMP,
        **values,
    }


def make_order_line(order_id: str, line_no: int = 1, **values) -> dict:
    item_defaults = {
        "pizza_id": 1,
        "quantity": 1,
        "unit_price": 10,
        "total_price": 10,
        "pizza_size": "M",
    }
    order_defaults = {
        "estado": "pendiente",
        "modo_entrega": "para_llevar",
        "correo_cajero": "till@shop.example",
    }
    return {
        "order_id": order_id,
        "line_no": line_no,
        **item_defaults,
        **order_defaults,
        "created_at": DEFAULT_TIMESTAMP,
        **values,
    }


def make_user(row_id: int, **values) -> dict:
    # The contact details and password are synthetic test data.
    contact = {
        "email": f"user{row_id}@shop.example",
        "telefono": f"555{row_id}",
        "password": "made-up-hash",
    }
    return {
        "id": row_id,
        "nombre": f"User {row_id}",
        **contact,
        "rol": "cajero",
        "estado": "activo",
        **values,
    }


def make_request(
    seq: int, operation: str, body: dict | str | None = None, **values
) -> dict:
    serialized_body = json.dumps(body) if isinstance(body, dict) else body
    return {
        "seq": seq,
        "ts": DEFAULT_TIMESTAMP,
        "operacion": operation,
        "actor": "till@shop.example",
        "cuerpo": serialized_body,
        **values,
    }


def make_movement_request(
    seq: int, operation: str, ingredient_id: int, quantity, **fields
) -> dict:
    body = {
        "tipo_movimiento": "SALIDA",
        "motivo": "Test",
        "cantidad": quantity,
        "usuario": "store",
        **fields,
    }
    return make_request(seq, operation, body, ingrediente_id=ingredient_id)


def make_stock_count_request(
    seq: int,
    ingredient_id: int,
    lot_code: str,
    quantity,
    expiry_date: str = "2026-06-01",
) -> dict:
    body = {
        "cantidad_disponible": quantity,
        "min_threshold": 1,
        "lote": lot_code,
        "fecha_vencimiento": expiry_date,
    }
    return make_request(seq, "stock.upsert", body, ingrediente_id=ingredient_id)


def make_order_request(
    seq: int, order_id: str | None, recipe_id: int | None, **fields
) -> dict:
    body = {
        "pizza_id": 1,
        "pizza_size": "GRANDE",
        "quantity": 1,
        "unit_price": 10,
        "total_price": 10,
        **fields,
    }
    return make_request(
        seq, "order.create", body, order_id=order_id, receta_id=recipe_id
    )
