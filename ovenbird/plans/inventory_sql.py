"""DuckDB SQL equivalents of the stock and ledger reports, using the jobs' default parameters."""

from ovenbird.plans.common_sql import (
    BALANCES_CTE,
    to_double,
    columns_to_double,
    fold_case_and_accents,
    trim,
)
from ovenbird.plans.quality_sql import INGREDIENT_REQUESTS_CTE, STOCK_REQUESTS_CTE

# Stock lots of active ingredients, with the number of decimal places for each unit of measure.
ACTIVE_LOTS_CTE = """lots AS (
    SELECT s.*, nombre, unidad_medida, proveedor,
           CASE WHEN unit LIKE '%kg%' OR unit LIKE '%lt%' THEN 3
                WHEN unit LIKE '%und%' OR unit LIKE '%g%' OR unit LIKE '%ml%' OR unit IN ('unidad', 'unid') THEN 0
                ELSE 3 END AS decimals
    FROM stock s JOIN (SELECT *, lower(unidad_medida) AS unit FROM ingredientes WHERE activo) i
      ON i.id = s.ingrediente_id)"""

_TOTAL_RECEIVED = "coalesce(sum(cantidad) FILTER (tipo_movimiento = 'ENTRADA'), 0)"
_TOTAL_ISSUED = "coalesce(sum(cantidad) FILTER (tipo_movimiento = 'SALIDA'), 0)"

STOCK_ON_HAND = f"""
SELECT i.id AS ingrediente_id, row_number() OVER (ORDER BY {fold_case_and_accents("nombre")}, i.id) AS position, nombre, unidad_medida,
       count(s.id) AS lots, {to_double("coalesce(sum(cantidad_disponible), 0)")} AS total_disponible
FROM ingredientes i LEFT JOIN stock s ON s.ingrediente_id = i.id WHERE activo GROUP BY i.id, nombre, unidad_medida"""

STOCK_DETAIL = f"""WITH {ACTIVE_LOTS_CTE}
SELECT id, ingrediente_id, nombre, unidad_medida, lote, fecha_vencimiento, decimals,
       {to_double("IF(decimals = 0, round(cantidad_disponible), cantidad_disponible)")} AS disponible,
       {to_double("IF(decimals = 0, round(min_threshold), min_threshold)")} AS minimo
FROM lots"""

STOCK_ALERTS = f"""WITH {ACTIVE_LOTS_CTE}
SELECT id AS stock_id, ingrediente_id, nombre, unidad_medida, proveedor,
       {to_double("cantidad_disponible")} AS cantidad_actual, {to_double("min_threshold")} AS umbral_minimo,
       {to_double("min_threshold - cantidad_disponible")} AS deficit,
       CASE WHEN cantidad_disponible = 0 THEN 'CRITICA' WHEN cantidad_disponible < min_threshold * 0.5 THEN 'ALTA'
            ELSE 'MEDIA' END AS urgencia
FROM lots WHERE cantidad_disponible <= min_threshold"""

ALERT_SUMMARY = f"""
SELECT count(*) AS total_alertas, count(*) FILTER (urgencia = 'CRITICA') AS criticas,
       count(*) FILTER (urgencia = 'ALTA') AS altas, count(*) FILTER (urgencia = 'MEDIA') AS medias
FROM ({STOCK_ALERTS})"""

CHECK_INGREDIENT_STOCK = f"""WITH {STOCK_REQUESTS_CTE}, {BALANCES_CTE}
SELECT seq, ingrediente_id, {columns_to_double("cantidad")}, {to_double("coalesce(balance, 0)")} AS total_disponible,
       r.cantidad <= coalesce(balance, 0) AS stock_suficiente
FROM stock_requests r LEFT JOIN balances USING (ingrediente_id) WHERE operacion = 'stock.issue' AND errors = ''"""

DELETABLE_INGREDIENTS = """
SELECT id AS ingrediente_id, nombre FROM ingredientes
WHERE activo AND id NOT IN (SELECT ingrediente_id FROM stock WHERE cantidad_disponible > 0)
  AND id NOT IN (SELECT l.ingrediente_id FROM receta_ingredientes l JOIN recetas r ON r.id = receta_id AND activa)"""

EXPIRY_EXPOSURE = f"""
SELECT nullif({fold_case_and_accents(trim("proveedor"))}, '') AS proveedor,
       CASE WHEN fecha_vencimiento IS NULL THEN 'none' WHEN fecha_vencimiento < DATE '2026-01-01' THEN 'expired'
            WHEN fecha_vencimiento <= DATE '2026-01-08' THEN 'week'
            WHEN fecha_vencimiento <= DATE '2026-01-31' THEN 'month' ELSE 'later' END AS bucket,
       count(*) AS lots, count(DISTINCT i.id) AS ingredients,
       {to_double("sum(CAST(cantidad_disponible AS DECIMAL(20,2)) * costo_unitario)")} AS value
FROM stock s JOIN ingredientes i ON i.id = s.ingrediente_id WHERE cantidad_disponible > 0 GROUP BY 1, 2"""

MOVEMENT_SUMMARY = f"""
SELECT ingrediente_id, nombre AS ingrediente, {to_double(_TOTAL_RECEIVED)} AS total_entradas, {to_double(_TOTAL_ISSUED)} AS total_salidas,
       count(*) AS total_movimientos
FROM movimientos_inventario JOIN ingredientes i ON i.id = ingrediente_id
WHERE fecha_movimiento BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31' GROUP BY 1, 2"""

MOVEMENT_HISTORY = f"""
SELECT m.id, ingrediente_id, nombre AS ingrediente_nombre, unidad_medida, motivo, {columns_to_double("cantidad")}, referencia,
       usuario, fecha_movimiento, CAST(row_number() OVER own AS INTEGER) AS position,
       CAST(IF(row_number() OVER everything <= 50, row_number() OVER everything, NULL) AS INTEGER) AS overall_position
FROM movimientos_inventario m JOIN ingredientes i ON i.id = ingrediente_id
WHERE tipo_movimiento = 'SALIDA' AND fecha_movimiento BETWEEN TIMESTAMP '2024-07-01' AND TIMESTAMP '2025-12-01'
WINDOW own AS (PARTITION BY ingrediente_id ORDER BY fecha_movimiento DESC, m.id DESC),
       everything AS (ORDER BY fecha_movimiento DESC, m.id DESC)
QUALIFY position <= 50"""

LEDGER_DAILY_BALANCE = f"""WITH {BALANCES_CTE},
days AS (
    SELECT ingrediente_id, CAST(fecha_movimiento AS DATE) AS day, {_TOTAL_RECEIVED} AS entradas, {_TOTAL_ISSUED} AS salidas,
           entradas - salidas AS net
    FROM movimientos_inventario WHERE fecha_movimiento IS NOT NULL GROUP BY 1, 2)
SELECT ingrediente_id, day, {columns_to_double("entradas salidas")},
       {to_double("coalesce(balance, 0) + net - sum(net) OVER (PARTITION BY ingrediente_id ORDER BY day DESC)")} AS closing
FROM days LEFT JOIN balances USING (ingrediente_id)"""

LEDGER_OUTLIERS = f"""
WITH entries AS (SELECT * FROM movimientos_inventario WHERE cantidad > 0),
usual AS (
    SELECT ingrediente_id, tipo_movimiento, median(CAST(cantidad AS DECIMAL(18,3))) AS median, count(*) AS group_size
    FROM entries GROUP BY 1, 2)
SELECT id, ingrediente_id, tipo_movimiento, {columns_to_double("cantidad median")}, group_size,
       {to_double("e.cantidad")} / {to_double("u.median")} AS ratio
FROM entries e JOIN usual u USING (ingrediente_id, tipo_movimiento)
WHERE group_size >= 5 AND e.cantidad > 20 * u.median"""

RECONCILE_ORDER_ISSUES = f"""
WITH needed AS (
    SELECT order_id, ingrediente_id, sum(quantity * CAST(cantidad_requerida AS DECIMAL(20,2))) AS amount
    FROM ordenes JOIN receta_ingredientes USING (receta_id) GROUP BY 1, 2),
taken AS (
    SELECT referencia AS order_id, ingrediente_id, sum(cantidad) AS amount FROM movimientos_inventario
    WHERE tipo_movimiento = 'SALIDA' AND referencia IN (SELECT order_id FROM ordenes) GROUP BY 1, 2),
compared AS (
    SELECT order_id, ingrediente_id, coalesce(needed.amount, 0) AS expected, coalesce(taken.amount, 0) AS issued
    FROM needed FULL JOIN taken USING (order_id, ingrediente_id))
SELECT order_id, ingrediente_id, {columns_to_double("expected issued")},
       CASE WHEN issued = 0 THEN 'MISSING' WHEN expected = 0 THEN 'UNEXPECTED' WHEN issued < expected THEN 'SHORT'
            ELSE 'EXCESS' END AS finding
FROM compared WHERE expected <> issued"""

USAGE_VARIANCE = f"""
WITH uses AS (
    SELECT ingrediente_id, strftime(created_at, '%Y-%m') AS month, coalesce(tolerancia_merma, 5) AS waste,
           quantity * CAST(cantidad_requerida AS DECIMAL(20,2)) AS amount
    FROM ordenes JOIN receta_ingredientes USING (receta_id) JOIN recetas r ON r.id = receta_id
    WHERE estado <> 'cancelado' AND created_at IS NOT NULL),
needed AS (
    SELECT ingrediente_id, month, sum(amount) AS amount, sum(amount * waste) * 0.01 AS slack FROM uses GROUP BY 1, 2),
taken AS (
    SELECT ingrediente_id, strftime(fecha_movimiento, '%Y-%m') AS month, sum(cantidad) AS amount
    FROM movimientos_inventario WHERE tipo_movimiento = 'SALIDA' AND fecha_movimiento IS NOT NULL GROUP BY 1, 2),
compared AS (
    SELECT ingrediente_id, month, coalesce(needed.amount, 0) AS expected, coalesce(slack, 0) AS allowance,
           coalesce(taken.amount, 0) AS issued, issued - expected AS variance
    FROM needed FULL JOIN taken USING (ingrediente_id, month))
SELECT ingrediente_id, month, {columns_to_double("expected allowance issued variance")}, variance > allowance AS over_tolerance
FROM compared"""

ISSUE_COSTS_AS_OF = f"""WITH {STOCK_REQUESTS_CTE}, {INGREDIENT_REQUESTS_CTE},
priced AS (
    SELECT r.seq, r.ingrediente_id, e.seq AS cost_seq, cantidad,
           CAST(coalesce(e.costo_unitario, i.costo_unitario) AS DECIMAL(20,2)) AS costo_unitario
    FROM stock_requests r JOIN ingredientes i ON i.id = r.ingrediente_id
    LEFT JOIN ingredient_requests e
      ON e.operacion = 'ingredient.update' AND e.errors = '' AND e.ingrediente_id = i.id AND e.ts <= r.ts
    WHERE r.operacion = 'stock.issue' AND r.errors = ''
    QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY e.ts DESC, e.seq DESC) = 1)
SELECT seq, ingrediente_id, cost_seq, {columns_to_double("costo_unitario")}, {to_double("costo_unitario * cantidad")} AS value
FROM priced"""
