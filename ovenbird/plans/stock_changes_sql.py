"""DuckDB SQL equivalents of the stock job reports whose logic can be expressed in SQL."""

from ovenbird.plans.common_sql import (
    BALANCES_CTE,
    to_double,
    columns_to_double,
    merge_columns,
    fold_case_and_accents,
    next_id,
)
from ovenbird.plans.inventory_sql import ACTIVE_LOTS_CTE
from ovenbird.plans.quality_sql import STOCK_REQUESTS_CTE


def build_valid_requests_query(operation: str) -> str:
    """Build a query for valid ``operation`` requests that reference an active ingredient."""
    return f"""
SELECT * FROM stock_requests
WHERE operacion = '{operation}' AND errors = '' AND ingrediente_id IN (SELECT id FROM ingredientes WHERE activo)"""


UPSERT_STOCK = f"""WITH {STOCK_REQUESTS_CTE},
counts AS ({build_valid_requests_query("stock.upsert")}),
winners AS (
    SELECT *, min(seq) OVER lot AS first_seq, arg_min(lote, seq) OVER lot AS first_lote,
           arg_min(ts, seq) OVER lot AS born
    FROM counts WINDOW lot AS (PARTITION BY ingrediente_id, lote_key) QUALIFY seq = max(seq) OVER lot),
keyed AS (SELECT *, {fold_case_and_accents("lote")} AS lote_key FROM stock),
merged AS (
    SELECT id, ingrediente_id, t.lote, {merge_columns("cantidad_disponible min_threshold fecha_vencimiento")}, fecha_creacion,
           IF(seq IS NULL, 'kept', 'updated') AS action
    FROM keyed t LEFT JOIN winners w USING (ingrediente_id, lote_key)
    UNION ALL
    SELECT {next_id("stock", "first_seq")}, ingrediente_id, first_lote, cantidad_disponible, min_threshold,
           fecha_vencimiento, born, 'inserted'
    FROM winners ANTI JOIN keyed USING (ingrediente_id, lote_key))
SELECT * REPLACE ({columns_to_double("cantidad_disponible min_threshold")}) FROM merged"""

RECEIVE_STOCK = f"""WITH {STOCK_REQUESTS_CTE},
booked AS (
    SELECT s.id, cantidad
    FROM ({build_valid_requests_query("stock.receive")}) r
    JOIN stock s ON s.ingrediente_id = r.ingrediente_id AND (r.lote IS NULL OR {fold_case_and_accents("s.lote")} = lote_key)
    QUALIFY row_number() OVER (
        PARTITION BY seq ORDER BY IF(r.lote IS NULL, fecha_creacion, NULL) NULLS FIRST, s.id) = 1)
SELECT id, ingrediente_id, lote, count(cantidad) AS receipts,
       {to_double("min(cantidad_disponible) + coalesce(sum(cantidad), 0)")} AS cantidad_disponible
FROM stock LEFT JOIN booked USING (id) GROUP BY 1, 2, 3"""

# Quantity allocated from each lot to each row of ``demands``.
_LOT_ALLOCATIONS_CTE = """
queue AS (
    SELECT *, sum(cantidad_disponible) OVER (
        PARTITION BY ingrediente_id ORDER BY fecha_vencimiento NULLS FIRST, id) AS upto
    FROM stock WHERE cantidad_disponible > 0),
spans AS (SELECT *, sum(cantidad) OVER (PARTITION BY ingrediente_id ORDER BY seq) AS upto FROM demands),
takes AS (
    SELECT seq, q.id AS stock_id, ingrediente_id, q.upto AS place, q.min_threshold,
           least(d.upto, q.upto) - greatest(d.upto - d.cantidad, q.upto - q.cantidad_disponible) AS taken,
           greatest(q.upto - d.upto, 0) AS restante
    FROM spans d JOIN queue q USING (ingrediente_id) WHERE taken > 0)"""

ALLOCATE_LOTS = f"""WITH {STOCK_REQUESTS_CTE},
demands AS (SELECT seq, ingrediente_id, cantidad FROM stock_requests WHERE operacion = 'stock.issue' AND errors = ''),
{_LOT_ALLOCATIONS_CTE}
SELECT seq, stock_id, ingrediente_id, {to_double("taken")} AS cantidad, {columns_to_double("restante")} FROM takes
UNION ALL
SELECT seq, NULL, ingrediente_id, {to_double("cantidad - coalesce(sum(taken), 0)")} AS unmet, NULL
FROM demands LEFT JOIN takes USING (seq, ingrediente_id) GROUP BY seq, ingrediente_id, cantidad HAVING unmet > 0"""

# ``walked`` applies each ingredient's stock issues sequentially; ``takes`` holds the accepted issues' lot allocations.
WITH_ISSUES = f"""WITH RECURSIVE {STOCK_REQUESTS_CTE}, {BALANCES_CTE},
turns AS MATERIALIZED (
    SELECT seq, ingrediente_id, cantidad, row_number() OVER (PARTITION BY ingrediente_id ORDER BY seq) AS turn
    FROM ({build_valid_requests_query("stock.issue")})),
walked AS (
    SELECT id AS ingrediente_id, CAST(0 AS BIGINT) AS turn, false AS served,
           CAST(coalesce(balance, 0) AS DECIMAL(30,2)) AS balance
    FROM ingredientes LEFT JOIN balances ON id = balances.ingrediente_id
    UNION ALL
    SELECT t.ingrediente_id, t.turn, cantidad <= balance, balance - IF(cantidad <= balance, cantidad, 0)
    FROM walked w JOIN turns t ON t.ingrediente_id = w.ingrediente_id AND t.turn = w.turn + 1),
decided AS (SELECT * FROM turns JOIN walked USING (ingrediente_id, turn)),
demands AS (SELECT seq, ingrediente_id, cantidad FROM decided WHERE served),
{_LOT_ALLOCATIONS_CTE}"""

ISSUE_STOCK = f"""{WITH_ISSUES}
SELECT seq, CASE WHEN errors <> '' THEN 'INVALID' WHEN served IS NULL THEN 'NOT_FOUND' WHEN served THEN 'OK'
                 ELSE 'stock_insuficiente' END AS outcome,
       {columns_to_double("balance")}, count(stock_id) AS lots_used, arg_max(stock_id, place) AS last_lot_id
FROM stock_requests LEFT JOIN decided USING (seq) LEFT JOIN takes USING (seq)
WHERE operacion = 'stock.issue' GROUP BY 1, 2, 3"""

RESTOCK_LOW_LOTS = f"""WITH {ACTIVE_LOTS_CTE},
short AS (
    SELECT *, min_threshold - cantidad_disponible AS gap, IF(decimals = 0, round(gap), gap) AS deficit,
           deficit + greatest(1, min_threshold * 0.1) AS cantidad
    FROM lots)
SELECT id AS stock_id, ingrediente_id, lote, {columns_to_double("deficit cantidad")}, 'COMPRA-1767225600000' AS referencia,
       {to_double("cantidad_disponible + round(cantidad, 2)")} AS cantidad_final
FROM short WHERE deficit > 0"""
