"""DuckDB SQL equivalents of the order reports whose logic can be expressed in SQL."""

from ovenbird.plans.common_sql import (
    ORDER_HEADERS_CTE,
    ORDER_STATUSES,
    to_double,
    columns_to_double,
    merge_columns,
    json_field,
    fold_case_and_accents,
    is_json_object,
    number,
    trim,
    whole,
)
from ovenbird.plans.quality_sql import ORDER_EDITS_CTE
from ovenbird.plans.recipes_sql import AVAILABLE_MENU

_SIZE_LABEL = """CASE pizza_size WHEN 'S' THEN 'Pequeña' WHEN 'M' THEN 'Mediana' WHEN 'L' THEN 'Grande'
                                 WHEN 'XL' THEN 'Familiar' ELSE pizza_size END"""

ORDER_TICKETS = f"""WITH {ORDER_HEADERS_CTE},
totals AS (
    SELECT order_id, count(*) AS lines, {to_double("sum(total_price)")} AS total,
           string_agg(concat_ws(' ', pizza_name, {_SIZE_LABEL}, 'x' || quantity), ', ' ORDER BY line_no) AS pizzas
    FROM ordenes GROUP BY 1)
SELECT order_id, nombre, estado, correo_cajero, created_at, lines, total, pizzas
FROM heads JOIN totals USING (order_id)"""

SEARCH_ORDERS = f"""
SELECT order_id, line_no, nombre, pizza_name, {columns_to_double("total_price")}, estado
FROM ordenes WHERE {fold_case_and_accents("nombre")} LIKE '%ri_a%'"""

ORDERS_BY_CASHIER = f"""
WITH asked AS (
    SELECT {fold_case_and_accents(json_field("correo"))} AS email, count(*) AS requests FROM solicitudes
    WHERE operacion = 'order.by_cashier' GROUP BY 1)
SELECT order_id, line_no, correo_cajero, {columns_to_double("total_price")}, estado, requests
FROM ordenes JOIN asked ON email = {fold_case_and_accents("correo_cajero")}"""

ORDER_ALLERGENS = f"""
WITH allergens AS (
    SELECT id AS ingrediente_id, nullif({fold_case_and_accents(trim("piece"))}, '') AS allergen
    FROM (SELECT id, unnest(string_split(alergenos, ',')) AS piece FROM ingredientes))
SELECT order_id, coalesce(string_agg(DISTINCT allergen, ', ' ORDER BY allergen), '') AS alergenos,
       count(*) FILTER (l.id IS NULL) AS untraced_lines
FROM ordenes LEFT JOIN receta_ingredientes l USING (receta_id) LEFT JOIN allergens USING (ingrediente_id) GROUP BY 1"""


def _parse_amount(field: str) -> str:
    return f"IF(abs({number(json_field(field))}) < 100000000, {number(json_field(field))}, NULL)"


NORMALIZED_LINES_CTE = f"""normalized AS (
    SELECT seq, ts,
           coalesce(nullif(order_id, ''), 'ORD-' || epoch_ms(date_trunc('millisecond', ts)) || '-' || seq) AS order_id,
           nullif({json_field("pizza_name")}, '') AS pizza_name,
           CASE WHEN size IN ('PEQUEÑA', 'PEQUEÑO', 'SMALL', 'S') THEN 'S'
                WHEN size IN ('GRANDE', 'LARGE', 'L') THEN 'L'
                WHEN size IN ('FAMILIAR', 'FAMILY', 'XL', 'EXTRA_LARGE') THEN 'XL' ELSE 'M' END AS pizza_size,
           {_SIZE_LABEL} AS size_label,
           CAST(round(coalesce(nullif({_parse_amount("quantity")}, 0), 1)) AS INTEGER) AS quantity,
           round(coalesce({_parse_amount("unit_price")}, 0), 2) AS unit_price,
           round({_parse_amount("total_price")}, 2) AS total_price,
           coalesce(nullif({json_field("modo_entrega")}, ''), 'para_llevar') AS modo_entrega,
           nullif({json_field("nombre")}, '') AS nombre, nullif({json_field("orden_direccion")}, '') AS orden_direccion,
           'pendiente' AS estado
    FROM (SELECT *, {json_field("pizza_size")} AS size FROM solicitudes WHERE operacion = 'order.create')
    WHERE size <> '' AND total_price IS NOT NULL)"""

NORMALIZE_ORDER_LINES = f"""WITH {NORMALIZED_LINES_CTE}
SELECT * EXCLUDE (ts) REPLACE ({columns_to_double("unit_price total_price")}) FROM normalized"""

PRICE_ORDER_LINES = f"""
WITH menu AS (SELECT *, CAST(precio_base AS DECIMAL(20,2)) AS price FROM ({AVAILABLE_MENU}))
SELECT seq, coalesce(nullif(try_cast(trunc({number(json_field("quantity"))}) AS INTEGER), 0), 1) AS quantity, menu.receta_id,
       precio_base AS unit_price, {to_double("price * quantity")} AS total_price,
       {to_double(f"round({_parse_amount('total_price')}, 2) - price * quantity")} AS difference
FROM solicitudes LEFT JOIN menu ON tipo = {json_field("pizza_name")} AND tamano = {json_field("pizza_size")}
WHERE operacion = 'order.create'"""

_EDITABLE_COLUMNS = "receta_id quantity unit_price total_price pizza_size pizza_name orden_direccion estado modo_entrega nombre"

UPDATE_ORDERS = f"""WITH {ORDER_EDITS_CTE},
edits AS (
    SELECT seq, actor, order_id, {whole(json_field("line_no"))} AS line_no, nullif(receta_id, 0) AS receta_id,
           {whole(json_field("quantity"), "INTEGER")} AS quantity, round({number(json_field("unit_price"))}, 2) AS unit_price,
           round({number(json_field("total_price"))}, 2) AS total_price, {json_field("pizza_size")} AS pizza_size,
           {json_field("pizza_name")} AS pizza_name, nullif({json_field("orden_direccion")}, '') AS orden_direccion, estado,
           modo_entrega, nullif({json_field("nombre")}, '') AS nombre
    FROM order_edits WHERE errors = '')
SELECT * REPLACE ({columns_to_double("unit_price total_price")})
FROM (SELECT t.order_id, t.line_no, {merge_columns(_EDITABLE_COLUMNS)}, seq AS last_seq
      FROM ordenes t LEFT JOIN edits w ON w.order_id = t.order_id AND w.line_no = t.line_no AND actor = correo_cajero
      QUALIFY row_number() OVER (PARTITION BY t.order_id, t.line_no ORDER BY seq DESC) = 1)"""

_PATCHED_COLUMNS = ", ".join(
    f"coalesce(arg_max([value], seq) FILTER (name = '{name}'), [any_value({name})])[1] AS {name}"
    for name in ("nombre", "orden_direccion", "estado", "modo_entrega")
)

PATCH_ORDERS = f"""
WITH named AS (
    SELECT seq, order_id, IF({is_json_object()}, cuerpo, NULL) AS body,
           unnest(IF(operacion = 'order.status', ['estado'], json_keys(body))) AS name
    FROM solicitudes WHERE operacion IN ('order.patch', 'order.status')),
writes AS (
    SELECT seq, order_id, name, json_extract_string(body, name) AS value
    FROM named WHERE name IN ('nombre', 'orden_direccion', 'estado', 'modo_entrega')
    QUALIFY bool_and(CASE name WHEN 'nombre' THEN coalesce(length(value), 0) <= 100
                               WHEN 'orden_direccion' THEN coalesce(length(value), 0) <= 255
                               WHEN 'estado' THEN coalesce(value, '') IN {ORDER_STATUSES}
                               ELSE coalesce(value, '') IN ('para_llevar', 'domicilio') END) OVER (PARTITION BY seq))
SELECT order_id, line_no, {_PATCHED_COLUMNS}, max(seq) AS last_seq
FROM ordenes LEFT JOIN writes USING (order_id) GROUP BY 1, 2"""

DELETE_ORDERS = f"""WITH {ORDER_HEADERS_CTE},
judged AS (
    SELECT seq, order_id,
           CASE WHEN correo_cajero IS NULL
                  OR seq > min(seq) FILTER (actor = correo_cajero) OVER (PARTITION BY order_id) THEN 'NOT_FOUND'
                WHEN actor = correo_cajero THEN 'OK' ELSE 'FORBIDDEN' END AS outcome
    FROM solicitudes LEFT JOIN heads USING (order_id) WHERE operacion = 'order.delete')
SELECT *, (SELECT count(*) FROM ordenes o WHERE o.order_id = j.order_id AND outcome = 'OK') AS lines_deleted,
       (SELECT count(*) FROM domicilios d WHERE d.order_id = j.order_id AND outcome = 'OK') AS deliveries_left
FROM judged j"""
