"""DuckDB SQL equivalents of the bulk lookups and control totals."""

from ovenbird.plans.common_sql import ORDER_HEADERS_CTE, to_double
from ovenbird.schemas import TABLES

LOOKUP_BY_ID = f"""WITH {ORDER_HEADERS_CTE}
SELECT seq, operacion, coalesce(i.id, r.id, u.id, o.line_no) IS NOT NULL AS found,
       coalesce(i.nombre, r.nombre, u.nombre, o.nombre) AS nombre
FROM solicitudes s
LEFT JOIN ingredientes i ON i.id = IF(operacion = 'ingredient.get', s.ingrediente_id, NULL) AND activo
LEFT JOIN recetas r ON r.id = IF(operacion = 'recipe.get', s.receta_id, NULL) AND activa
LEFT JOIN usuarios u ON u.id = IF(operacion = 'user.get', s.usuario_id, NULL)
LEFT JOIN heads o ON o.order_id = IF(operacion = 'order.get', s.order_id, NULL)
WHERE operacion IN ('ingredient.get', 'recipe.get', 'user.get', 'order.get')"""

LOOKUP_DELIVERIES = """
SELECT seq, s.domicilio_id, d.domicilio_id IS NOT NULL AS found, d.* EXCLUDE (domicilio_id)
FROM solicitudes_nuevas s LEFT JOIN domicilios d ON d.domicilio_id = s.domicilio_id WHERE operacion = 'delivery.get'"""

LOOKUP_LEDGER_ENTRIES = f"""
SELECT seq, movimiento_id, m.id IS NOT NULL AS found, m.ingrediente_id, nombre AS ingrediente_nombre, unidad_medida,
       tipo_movimiento, motivo, {to_double("cantidad")} AS cantidad, referencia, usuario, fecha_movimiento
FROM solicitudes_nuevas
LEFT JOIN (movimientos_inventario m JOIN ingredientes i ON i.id = m.ingrediente_id) ON m.id = movimiento_id
WHERE operacion = 'movement.get'"""


def _build_control_totals_query(
    table: str, control_expr: str = "0", month_expr: str | None = None
) -> str:
    null_count_expr = " + ".join(
        f"count(*) - count({column})" for column in TABLES[table]
    )
    return f"""
SELECT '{table}' AS table_name, {month_expr or "'all'"} AS month, count(*) AS row_count, {null_count_expr} AS null_cells,
       {to_double(f"coalesce(sum({control_expr}), 0)")} AS control_total
FROM {table} {"GROUP BY 2" if month_expr else ""}"""


CONTROL_TOTALS = " UNION ALL ".join(
    [
        _build_control_totals_query("ingredientes", "costo_unitario"),
        _build_control_totals_query("stock", "cantidad_disponible"),
        _build_control_totals_query("recetas", "precio_base"),
        _build_control_totals_query("receta_ingredientes", "cantidad_requerida"),
        _build_control_totals_query(
            "movimientos_inventario",
            "cantidad",
            "coalesce(strftime(fecha_movimiento, '%Y-%m'), 'unknown')",
        ),
        _build_control_totals_query("pedidos", "cantidad"),
        _build_control_totals_query("ordenes", "total_price"),
        _build_control_totals_query("domicilios"),
        _build_control_totals_query("repartidores"),
        _build_control_totals_query("usuarios"),
    ]
)
