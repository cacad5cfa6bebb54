"""DuckDB SQL equivalents of the request validation and audit reports."""

from ovenbird.plans.common_sql import (
    ORDER_HEADERS_CTE,
    ORDER_STATUSES,
    to_double,
    failed_fields,
    json_field,
    fold_case_and_accents,
    number,
    parse_quantity,
    text,
    trim,
    whole,
)
from ovenbird.schemas import CONSTRAINTS, PRIMARY_KEYS, TABLES

_INGREDIENT_ERRORS = failed_fields(
    nombre="length(nombre) BETWEEN 1 AND 100",
    unidad_medida="length(unidad_medida) BETWEEN 1 AND 20",
    costo_unitario="costo_unitario > 0 AND costo_unitario <= 99999999.99",
    alergenos="coalesce(length(alergenos), 0) <= 500",
    vida_util="vida_util > 0",
    proveedor="coalesce(length(proveedor), 0) <= 100",
)

INGREDIENT_REQUESTS_CTE = f"""ingredient_requests AS (
    SELECT *, {_INGREDIENT_ERRORS} AS errors FROM (
        SELECT seq, ts, operacion, ingrediente_id, {text("nombre")} AS nombre, {text("unidad_medida")} AS unidad_medida,
               {number(json_field("costo_unitario"), "DECIMAL(18,2)")} AS costo_unitario, {text("alergenos")} AS alergenos,
               {whole(json_field("vida_util"), "INTEGER")} AS vida_util, {text("proveedor")} AS proveedor
        FROM solicitudes WHERE operacion IN ('ingredient.create', 'ingredient.update')))"""

VALIDATE_INGREDIENT_REQUESTS = f"""WITH {INGREDIENT_REQUESTS_CTE}
SELECT seq, errors = '' AS valid, errors, IF(valid, nombre, NULL) AS nombre,
       IF(valid, {to_double("costo_unitario")}, NULL) AS costo_unitario
FROM ingredient_requests"""

_STOCK_COUNT_ERRORS = failed_fields(
    ingrediente_id="ingrediente_id > 0",
    cantidad_disponible="counted >= 0",
    min_threshold="threshold >= 0",
    lote="length(lote) BETWEEN 1 AND 50",
    fecha_vencimiento="fecha_vencimiento IS NOT NULL",
)
_MOVEMENT_ERRORS = failed_fields(
    ingrediente_id="ingrediente_id > 0",
    tipo_movimiento=f"{json_field('tipo_movimiento')} IN ('ENTRADA', 'SALIDA')",
    motivo=f"length({text('motivo')}) BETWEEN 1 AND 100",
    cantidad="moved > 0",
    referencia=f"coalesce(length({text('referencia')}), 0) <= 100",
    usuario=f"length({text('usuario')}) BETWEEN 1 AND 50",
    lote="coalesce(length(lote), 1) BETWEEN 1 AND 50",
)
_EXPIRY = json_field("fecha_vencimiento")
_ISO_8601_PATTERN = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"

STOCK_REQUESTS_CTE = f"""stock_requests AS (
    SELECT *, IF(operacion = 'stock.upsert', {_STOCK_COUNT_ERRORS}, {_MOVEMENT_ERRORS}) AS errors, {fold_case_and_accents("lote")} AS lote_key,
           round(moved, 2) AS cantidad, round(counted, 2) AS cantidad_disponible, round(threshold, 2) AS min_threshold
    FROM (SELECT seq, ts, operacion, ingrediente_id, cuerpo, {text("lote")} AS lote,
                 {parse_quantity(json_field("cantidad"))} AS moved, {parse_quantity(json_field("cantidad_disponible"))} AS counted,
                 {parse_quantity(json_field("min_threshold"))} AS threshold,
                 try_cast(IF(regexp_full_match({_EXPIRY}, '{_ISO_8601_PATTERN}'), left({_EXPIRY}, 10), NULL) AS DATE)
                     AS fecha_vencimiento
          FROM solicitudes WHERE operacion IN ('stock.upsert', 'stock.receive', 'stock.issue')))"""

VALIDATE_STOCK_REQUESTS = f"""WITH {STOCK_REQUESTS_CTE}
SELECT seq, operacion, errors = '' AS valid, errors FROM stock_requests"""

_RECIPE_ERRORS = failed_fields(
    nombre="length(nombre) BETWEEN 1 AND 100",
    tipo_pizza="length(tipo_pizza) BETWEEN 1 AND 50",
    tamano="tamano IN ('PEQUEÑA', 'MEDIANA', 'GRANDE', 'FAMILIAR')",
    precio_base="precio_base > 0 AND precio_base <= 99999999.99",
    tolerancia_merma="tolerancia_merma BETWEEN 0 AND 100",
    ingredientes="bad = 0",
)

RECIPE_REQUESTS_CTE = f"""
documents AS (SELECT * FROM solicitudes WHERE operacion IN ('recipe.create', 'recipe.update')),
sent_lines AS (
    SELECT seq, {whole(json_field("ingrediente_id", "line"))} AS ingrediente_id,
           {parse_quantity(json_field("cantidad_requerida", "line"))} AS cantidad_requerida
    FROM (SELECT seq, unnest(json_extract(IF(json_valid(cuerpo), cuerpo, NULL), '$.ingredientes[*]')) AS line
          FROM documents)),
recipe_requests AS (
    SELECT *, {_RECIPE_ERRORS} AS errors, CAST(coalesce(bad, 0) AS INTEGER) AS bad_lines
    FROM (SELECT seq, operacion, receta_id, {text("nombre")} AS nombre, {text("tipo_pizza")} AS tipo_pizza,
                 {json_field("tamano")} AS tamano, {number(json_field("precio_base"), "DECIMAL(18,2)")} AS precio_base,
                 {number(f"coalesce({json_field('tolerancia_merma')}, '5')", "DECIMAL(18,2)")} AS tolerancia_merma
          FROM documents)
    LEFT JOIN (SELECT seq, count(*) FILTER ((ingrediente_id > 0 AND cantidad_requerida > 0) IS NOT TRUE) AS bad
               FROM sent_lines GROUP BY seq) USING (seq))"""

VALIDATE_RECIPE_REQUESTS = f"""WITH {RECIPE_REQUESTS_CTE}
SELECT seq, errors = '' AS valid, errors, bad_lines FROM recipe_requests"""

_HAS_TOTAL = f"{number(json_field('total_price'), 'DOUBLE')} IS NOT NULL"
_FORM_ERRORS = failed_fields(
    **{
        field: f"{text(field)} <> ''"
        for field in ("nombre", "pizza_name", "pizza_size")
    },
    **{
        field: f"{number(json_field(field), 'DOUBLE')} > 0"
        for field in ("quantity", "unit_price")
    },
    total_price=_HAS_TOTAL,
    modo_entrega=f"{text('modo_entrega')} <> ''",
    orden_direccion=f"{json_field('modo_entrega')} IS DISTINCT FROM 'domicilio' OR {text('orden_direccion')} <> ''",
)

VALIDATE_ORDER_FORMS = f"""
SELECT seq, coalesce({json_field("pizza_size")}, '') <> '' AND {_HAS_TOTAL} AS accepted, errors = '' AS valid, errors
FROM (SELECT *, {_FORM_ERRORS} AS errors FROM solicitudes WHERE operacion = 'order.create')"""


def _required_field_error(field: str, valid_condition: str, error_code: str) -> str:
    return f"CASE WHEN {json_field(field)} IS NULL THEN '{field}:NULL' WHEN ({valid_condition}) IS NOT TRUE THEN '{field}:{error_code}' END"


def _max_length_error(field: str, max_length: int) -> str:
    return f"CASE WHEN length({json_field(field)}) > {max_length} THEN '{field}:LENGTH' END"


ORDER_EDITS_CTE = f"""order_edits AS (
    SELECT *, concat_ws(',',
        {_required_field_error("pizza_id", whole(json_field("pizza_id")) + " IS NOT NULL", "TYPE")},
        {_required_field_error("quantity", whole(json_field("quantity"), "INTEGER") + " IS NOT NULL", "TYPE")},
        {_required_field_error("unit_price", f"abs({number(json_field('unit_price'))}) <= 99999999.99", "TYPE")},
        {_required_field_error("total_price", f"abs({number(json_field('total_price'))}) <= 99999999.99", "TYPE")},
        {_required_field_error("pizza_size", json_field("pizza_size") + " IN ('S', 'M', 'L', 'XL')", "DOMAIN")},
        {_max_length_error("pizza_category", 100)}, {_max_length_error("pizza_name", 100)}, {_max_length_error("orden_direccion", 255)},
        CASE WHEN estado NOT IN {ORDER_STATUSES} THEN 'estado:DOMAIN' END,
        CASE WHEN modo_entrega NOT IN ('para_llevar', 'domicilio') THEN 'modo_entrega:DOMAIN' END,
        {_max_length_error("nombre", 100)}) AS errors
    FROM (SELECT *, coalesce(nullif({json_field("estado")}, ''), 'pendiente') AS estado,
                 coalesce(nullif({json_field("modo_entrega")}, ''), 'para_llevar') AS modo_entrega
          FROM solicitudes WHERE operacion = 'order.update'))"""

VALIDATE_ORDER_COLUMNS = (
    f"WITH {ORDER_EDITS_CTE} SELECT seq, errors = '' AS valid, errors FROM order_edits"
)


def _build_violation_queries(table: str) -> list[str]:
    constraints = CONSTRAINTS[table]
    conditions = {
        (column, "NULL"): f"{column} IS NOT NULL"
        for column in PRIMARY_KEYS[table] + constraints.required
    }
    conditions |= {
        (column, "LENGTH"): f"length({column}) <= {max_length}"
        for column, max_length in constraints.lengths.items()
    }
    conditions |= {
        (column, "DOMAIN"): f"{column} IN {allowed}"
        for column, allowed in constraints.domains.items()
    }
    conditions |= {
        (column, "RANGE"): f"abs({column}) < 100000000"
        for column, dtype in TABLES[table].items()
        if "decimal" in dtype
    }
    return [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{error_code}' AS rule, count(*) AS violations "
        f"FROM {table} WHERE NOT ({condition})"
        for (column, error_code), condition in conditions.items()
    ]


AUDIT_COLUMN_RULES = " UNION ALL ".join(
    query for table in CONSTRAINTS for query in _build_violation_queries(table)
)


def _build_duplicate_key_query(
    table: str,
    exact_columns: str,
    text_columns: str,
    where: str = "true",
    row_id: str = "id",
) -> str:
    key = ", ".join(
        [
            *exact_columns.split(),
            *(fold_case_and_accents(trim(column)) for column in text_columns.split()),
        ]
    )
    return f"""
SELECT '{table}' AS table_name, {row_id} AS id, min({row_id}) OVER same AS first_id, count(*) OVER same AS copies
FROM {table} WHERE {where} WINDOW same AS (PARTITION BY {key}) QUALIFY {row_id} > first_id"""


AUDIT_DUPLICATE_KEYS = " UNION ALL ".join(
    [
        _build_duplicate_key_query("stock", "ingrediente_id", "lote"),
        _build_duplicate_key_query("recetas", "", "tipo_pizza tamano", "activa"),
        _build_duplicate_key_query(
            "receta_ingredientes", "receta_id ingrediente_id", ""
        ),
        _build_duplicate_key_query("domicilios", "", "order_id", row_id="domicilio_id"),
        _build_duplicate_key_query(
            "repartidores", "", "correo", f"{trim('correo')} <> ''", "repartidor_id"
        ),
        _build_duplicate_key_query("usuarios", "", "email"),
        _build_duplicate_key_query(
            "movimientos_inventario",
            "ingrediente_id cantidad fecha_movimiento",
            "tipo_movimiento motivo referencia usuario",
        ),
    ]
)


def _build_foreign_key_query(
    child: str,
    foreign_key: str,
    parent: str,
    parent_key: str,
    active_condition: str,
    normalize_key=str,
) -> str:
    parent_lookup = f"SELECT 1 FROM {parent} p WHERE {normalize_key(f'p.{parent_key}')} = {normalize_key(f'c.{foreign_key}')}"
    return f"""
SELECT '{child}.{foreign_key}' AS link, count(*) AS child_rows, count(*) FILTER (unset) AS null_keys,
       count(*) FILTER (NOT unset AND NOT known) AS missing, count(*) FILTER (known AND NOT live) AS inactive
FROM (SELECT c.{foreign_key} IS NULL AS unset, EXISTS ({parent_lookup}) AS known, EXISTS ({parent_lookup} AND {active_condition}) AS live
      FROM {child} c)"""


def _lower_trim(value: str) -> str:
    return f"lower({trim(value)})"


_IS_ACTIVE_STAFF = f"{_lower_trim('p.estado')} IS DISTINCT FROM 'inactivo'"

AUDIT_REFERENCES = " UNION ALL ".join(
    [
        _build_foreign_key_query("ordenes", "receta_id", "recetas", "id", "p.activa"),
        _build_foreign_key_query(
            "ordenes",
            "correo_cajero",
            "usuarios",
            "email",
            _IS_ACTIVE_STAFF,
            _lower_trim,
        ),
        _build_foreign_key_query(
            "domicilios", "order_id", "ordenes", "order_id", "true"
        ),
        _build_foreign_key_query(
            "domicilios",
            "repartidor_id",
            "repartidores",
            "repartidor_id",
            _IS_ACTIVE_STAFF,
        ),
        *(
            _build_foreign_key_query(
                child, "ingrediente_id", "ingredientes", "id", "p.activo"
            )
            for child in (
                "stock",
                "receta_ingredientes",
                "movimientos_inventario",
                "pedidos",
            )
        ),
    ]
)

AUDIT_ACTORS = f"""WITH {ORDER_HEADERS_CTE},
senders AS (
    SELECT id, rol, {_lower_trim("email")} AS sender FROM usuarios
    QUALIFY row_number() OVER (PARTITION BY sender ORDER BY id) = 1),
changes AS (
    SELECT *, CASE WHEN regexp_full_match(operacion, 'order[.](create|update|patch|status|delete)') THEN 'cajero'
                   WHEN regexp_full_match(operacion, 'stock[.](upsert|receive|issue)')
                     OR regexp_full_match(operacion, '(ingredient|recipe)[.](create|update|delete)') THEN 'admin'
              END AS required
    FROM solicitudes)
SELECT seq, operacion,
       CASE WHEN u.id IS NULL THEN 'UNKNOWN_ACTOR' WHEN lower(rol) <> required THEN 'WRONG_ROLE'
            WHEN operacion IN ('order.update', 'order.delete') AND correo_cajero <> actor
            THEN 'NOT_OWNER' END AS finding,
       u.id AS usuario_id
FROM changes LEFT JOIN senders u ON sender = nullif({_lower_trim("actor")}, '') LEFT JOIN heads USING (order_id)
WHERE required IS NOT NULL AND finding IS NOT NULL"""
