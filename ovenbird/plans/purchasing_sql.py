"""DuckDB SQL equivalents of the purchasing reports."""

from ovenbird.plans.common_sql import (
    to_double,
    columns_to_double,
    failed_fields,
    json_field,
    next_id,
    whole,
)

_STATUSES = "('pendiente', 'en_proceso', 'entregado', 'cancelado')"
_UNITS = whole(json_field("cantidad"), "INTEGER")

PURCHASE_ORDER_DETAIL = """
SELECT p.id, ingrediente_id, nombre AS ingrediente, cantidad, estado
FROM pedidos p JOIN ingredientes i ON i.id = ingrediente_id"""

PURCHASE_NEEDS = f"""
WITH totals AS (
    SELECT id, proveedor,
           (SELECT coalesce(sum(cantidad_disponible), 0) FROM stock WHERE ingrediente_id = i.id
            AND (fecha_vencimiento IS NULL OR fecha_vencimiento >= DATE '2026-01-01')) AS usable,
           (SELECT coalesce(sum(cantidad), 0) FROM movimientos_inventario WHERE ingrediente_id = i.id
            AND tipo_movimiento = 'SALIDA' AND fecha_movimiento >= TIMESTAMP '2025-12-04'
            AND fecha_movimiento < TIMESTAMP '2026-01-01') AS used_28d,
           (SELECT CAST(coalesce(sum(cantidad), 0) AS BIGINT) FROM pedidos WHERE ingrediente_id = i.id
            AND estado IN ('pendiente', 'en_proceso') AND cantidad > 0) AS on_order
    FROM ingredientes i WHERE activo)
SELECT id AS ingrediente_id, proveedor, {columns_to_double("usable used_28d")}, on_order,
       IF(used_28d > 0, {to_double("28 * usable")} / {to_double("used_28d")}, NULL) AS days_of_cover,
       {to_double("greatest(used_28d - usable - on_order, 0)")} AS to_order
FROM totals"""

MAINTAIN_PURCHASE_ORDERS = f"""
WITH statuses AS (
    SELECT pedido_id AS id, arg_max({json_field("estado")}, seq) AS status FROM solicitudes
    WHERE operacion = 'purchase.status' AND {json_field("estado")} IN {_STATUSES} GROUP BY 1),
created AS (
    SELECT seq, ingrediente_id, {_UNITS} AS cantidad, coalesce(nullif({json_field("estado")}, ''), 'pendiente') AS estado
    FROM solicitudes
    WHERE operacion = 'purchase.create' AND ingrediente_id IN (SELECT id FROM ingredientes)
      AND cantidad IS NOT NULL AND estado IN {_STATUSES})
SELECT id, ingrediente_id, cantidad, coalesce(status, estado) AS estado, IF(status IS NULL, 'kept', 'updated') AS action
FROM pedidos LEFT JOIN statuses USING (id)
UNION ALL
SELECT {next_id("pedidos", "seq")}, ingrediente_id, cantidad, estado, 'inserted' FROM created"""

_ITEM_ERRORS = failed_fields(
    nombre="length(nombre) BETWEEN 1 AND 100",
    stock_actual="stock_actual IS NOT NULL",
    proveedor="length(proveedor) BETWEEN 1 AND 100",
)

CREATE_SUPPLIER_ITEMS = f"""
WITH judged AS (
    SELECT seq, {json_field("nombre")} AS nombre, {whole(json_field("stock_actual"), "INTEGER")} AS stock_actual,
           {json_field("proveedor")} AS proveedor, {_ITEM_ERRORS} AS errors
    FROM solicitudes_proveedor WHERE operacion = 'item.create')
SELECT seq, 'OK' AS outcome, errors, {next_id("ingredientes", "seq")} AS id, nombre, stock_actual, proveedor
FROM judged WHERE errors = ''
UNION ALL
SELECT seq, 'INVALID', errors, NULL, NULL, NULL, NULL FROM judged WHERE errors <> ''"""

RECEIVE_SUPPLIER_STOCK = f"""
WITH delivered AS (SELECT ingrediente_id AS id, {_UNITS} AS units FROM solicitudes
                   WHERE operacion = 'purchase.receive' AND units > 0)
SELECT id, proveedor, count(units) AS receipts,
       CAST(min(stock_actual) + coalesce(sum(units), 0) AS BIGINT) AS stock_actual
FROM ingredientes LEFT JOIN delivered USING (id) GROUP BY 1, 2"""
