"""DuckDB SQL for the expected contents of each streaming job's table once all input has been processed."""

from ovenbird.plans.common_sql import (
    ORDER_HEADERS_CTE,
    to_double,
    columns_to_double,
    trim,
)
from ovenbird.plans.orders_sql import NORMALIZED_LINES_CTE
from ovenbird.plans.quality_sql import STOCK_REQUESTS_CTE
from ovenbird.plans.stock_changes_sql import WITH_ISSUES, build_valid_requests_query

LATEST_COUNTS = f"""WITH {STOCK_REQUESTS_CTE}
SELECT ingrediente_id, lote_key, seq AS last_seq, {columns_to_double("cantidad_disponible min_threshold")}, fecha_vencimiento,
       count(*) OVER lot AS counts
FROM ({build_valid_requests_query("stock.upsert")})
WINDOW lot AS (PARTITION BY ingrediente_id, lote_key) QUALIFY seq = max(seq) OVER lot"""


def _urgency_sql(amount: str) -> str:
    return f"""CASE WHEN {amount} > min_threshold THEN NULL WHEN {amount} = 0 THEN 'CRITICA'
                    WHEN {amount} < min_threshold * 0.5 THEN 'ALTA' ELSE 'MEDIA' END"""


URGENCY_CHANGES = f"""{WITH_ISSUES}
SELECT seq, stock_id, ingrediente_id, {_urgency_sql("restante + taken")} AS previous, {_urgency_sql("restante")} AS urgencia,
       {to_double("restante")} AS cantidad_actual
FROM takes WHERE previous IS DISTINCT FROM urgencia"""

LEDGER_TOTALS = f"""
SELECT ingrediente_id, coalesce(strftime(fecha_movimiento, '%Y-%m'), 'unknown') AS month, count(*) AS entries,
       CAST(sum(posted - 1) AS BIGINT) AS repeats,
       {to_double("coalesce(sum(cantidad) FILTER (tipo_movimiento = 'ENTRADA'), 0)")} AS total_entradas,
       {to_double("coalesce(sum(cantidad) FILTER (tipo_movimiento = 'SALIDA'), 0)")} AS total_salidas
FROM (SELECT * EXCLUDE (id), count(*) AS posted FROM movimientos_inventario GROUP BY ALL) GROUP BY 1, 2"""

KITCHEN_LOAD = f"""WITH {NORMALIZED_LINES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(back) AS window_start, modo_entrega = 'domicilio' AS domicilio,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS pizzas, {to_double("sum(total_price)")} AS sales
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM normalized) GROUP BY 1, 2"""

CASHIER_SHIFTS = f"""
WITH lines AS (SELECT *, lower({trim("correo_cajero")}) AS cashier FROM ordenes WHERE created_at IS NOT NULL),
paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY cashier ORDER BY created_at) + INTERVAL 4 HOUR AS resumes
    FROM lines),
numbered AS (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY cashier ORDER BY created_at) AS shift FROM paused)
SELECT cashier, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS lines,
       count(*) FILTER (estado = 'cancelado') AS cancelled,
       {to_double("coalesce(sum(total_price) FILTER (estado <> 'cancelado'), 0)")} AS takings
FROM numbered GROUP BY cashier, shift"""

DELIVERY_FINDINGS = f"""WITH {ORDER_HEADERS_CTE},
sent AS (
    SELECT order_id, count(*) AS n, max(domicilio_id) AS domicilio_id, max(estado) AS status FROM domicilios GROUP BY 1)
SELECT order_id, coalesce(n, 0) AS deliveries, domicilio_id,
       CASE WHEN line_no IS NULL THEN 'NO_ORDER' WHEN n IS NULL THEN 'NO_DELIVERY' WHEN n > 1 THEN 'DUPLICATE'
            WHEN lower({trim("status")}) IS DISTINCT FROM lower({trim("estado")}) THEN 'STATUS_DIFFERS'
            ELSE 'OK' END AS finding
FROM heads FULL JOIN sent USING (order_id) WHERE n > 0 OR modo_entrega = 'domicilio'"""
