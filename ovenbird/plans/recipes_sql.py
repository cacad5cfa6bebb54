"""DuckDB SQL equivalents of the recipe reports."""

from ovenbird.plans.common_sql import (
    BALANCES_CTE,
    ACTIVE_RECIPE_LINES_CTE,
    to_double,
    columns_to_double,
    json_field,
    fold_case_and_accents,
    is_json_object,
    ratio_in_cents,
    whole,
)

_CATALOG_ORDER = f"{fold_case_and_accents('r.tipo_pizza')}, {fold_case_and_accents('r.tamano')}, r.id"
_LINE_TEXT = "ingrediente || ' ' || cantidad_requerida || ' ' || unidad_medida"

# Shared CTEs: ``costed`` holds each recipe with its cost, and ``needs`` its required quantity per ingredient.
_WITH_RECIPE_COSTS = f"""WITH {ACTIVE_RECIPE_LINES_CTE}, {BALANCES_CTE},
costed AS (
    SELECT *, (SELECT coalesce(sum(CAST(cantidad_requerida AS DECIMAL(20,2)) * costo_unitario), 0)
               FROM counting WHERE receta_id = r.id) AS costo_estimado
    FROM recetas r),
needs AS (
    SELECT receta_id, ingrediente_id, ingrediente, unidad_medida, coalesce(balance, 0) AS on_hand,
           sum(cantidad_requerida) AS cantidad_requerida
    FROM counting LEFT JOIN balances USING (ingrediente_id) GROUP BY ALL)"""

RECIPE_LINES = f"""WITH {ACTIVE_RECIPE_LINES_CTE}
SELECT id AS line_id, receta_id, ingrediente_id, ingrediente, {columns_to_double("cantidad_requerida")}, unidad_medida,
       {columns_to_double("costo_unitario")}
FROM counting"""

RECIPE_CATALOG = f"""{_WITH_RECIPE_COSTS}
SELECT r.id AS receta_id, nombre, tipo_pizza, tamano, {columns_to_double("precio_base tolerancia_merma")},
       count(l.id) AS line_count,
       coalesce(string_agg({_LINE_TEXT}, '; ' ORDER BY {fold_case_and_accents("ingrediente")}, l.id), '') AS ingredientes,
       {columns_to_double("costo_estimado")}
FROM costed r LEFT JOIN counting l ON l.receta_id = r.id WHERE activa GROUP BY ALL"""

RECIPE_MARGINS = f"""{_WITH_RECIPE_COSTS}
SELECT id AS receta_id, nombre, {columns_to_double("precio_base costo_estimado")},
       {to_double("precio_base - costo_estimado")} AS margen,
       {ratio_in_cents("100 * (precio_base - costo_estimado)", "precio_base")} AS porcentaje_margen
FROM costed WHERE activa"""

RECIPE_AVAILABILITY = f"""{_WITH_RECIPE_COSTS}
SELECT r.id AS receta_id, nombre, tipo_pizza, tamano, {columns_to_double("precio_base costo_estimado")},
       count(ingrediente_id) = 0 AS disponible,
       coalesce(string_agg({_LINE_TEXT}, '; ' ORDER BY {fold_case_and_accents("ingrediente")}, ingrediente_id), '')
           AS ingredientes_faltantes
FROM costed r LEFT JOIN needs n ON n.receta_id = r.id AND cantidad_requerida > on_hand WHERE activa GROUP BY ALL"""

AVAILABILITY_SUMMARY = f"""
SELECT count(*) AS total_recetas, count(*) FILTER (disponible) AS disponibles,
       count(*) FILTER (NOT disponible) AS no_disponibles
FROM ({RECIPE_AVAILABILITY})"""

AVAILABLE_MENU = f"""
SELECT tipo, size AS tamano, receta_id, nombre, precio_base
FROM (SELECT *, receta_id AS id, coalesce(nullif(tamano, ''), 'MEDIANA') AS size,
             coalesce(nullif(tipo_pizza, ''), nullif(string_split(nombre, ' ')[2], ''), 'Desconocido') AS tipo
      FROM ({RECIPE_AVAILABILITY}) WHERE disponible) r
QUALIFY row_number() OVER (PARTITION BY tipo, size ORDER BY {_CATALOG_ORDER}) = 1"""

CHECK_RECIPE_STOCK = f"""{_WITH_RECIPE_COSTS},
questions AS (
    SELECT seq, receta_id, {whole(f"coalesce({json_field('cantidad')}, '1')")} AS pizzas,
           CASE WHEN ({is_json_object()} AND receta_id > 0 AND pizzas > 0) IS NOT TRUE THEN 'INVALID'
                WHEN receta_id NOT IN (SELECT id FROM recetas WHERE activa) THEN 'NOT_FOUND' ELSE 'OK' END AS outcome
    FROM solicitudes WHERE operacion = 'recipe.check'),
answers AS (
    SELECT seq, pizzas AS cantidad, count(ingrediente_id) AS checked,
           coalesce(string_agg(ingrediente_id, ',' ORDER BY ingrediente_id)
                    FILTER (pizzas * cantidad_requerida > on_hand), '') AS short_ids
    FROM questions LEFT JOIN needs USING (receta_id) WHERE outcome = 'OK' GROUP BY 1, 2)
SELECT seq, outcome, cantidad, checked, short_ids, short_ids = '' AS stock_suficiente
FROM questions LEFT JOIN answers USING (seq)"""

MATCH_RECIPE_NAME = f"""
WITH searches AS (
    SELECT seq, nullif(lower({json_field("nombre")}), '') AS term FROM solicitudes WHERE operacion = 'recipe.search')
SELECT seq, r.id AS receta_id, nombre
FROM searches LEFT JOIN (SELECT *, lower(nombre) AS lowered FROM recetas WHERE activa) r ON contains(lowered, term)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY {_CATALOG_ORDER}) = 1"""

MATCH_RECIPE_TYPE_SIZE = f"""{_WITH_RECIPE_COSTS}
SELECT seq, r.id AS receta_id, {columns_to_double("precio_base")}, {to_double("costo_estimado")} AS costo_actual
FROM solicitudes LEFT JOIN costed r
  ON activa AND lower(tipo_pizza) = nullif(lower({json_field("tipo_pizza")}), '')
 AND upper(tamano) = nullif(upper({json_field("tamano")}), '')
WHERE operacion = 'recipe.by_type' QUALIFY row_number() OVER (PARTITION BY seq ORDER BY r.id) = 1"""

MENU_PROFIT = f"""{_WITH_RECIPE_COSTS},
sold AS (
    SELECT receta_id, CAST(sum(quantity) AS BIGINT) AS units, sum(total_price) AS revenue,
           units * costo_estimado AS cost,
           CAST(revenue AS DECIMAL(30,4)) - cost AS profit
    FROM ordenes JOIN costed ON id = receta_id WHERE estado <> 'cancelado' GROUP BY receta_id, costo_estimado)
SELECT receta_id, units, {columns_to_double("revenue cost profit")}, row_number() OVER ranking AS position,
       {to_double("sum(profit) OVER ranking")} / nullif({to_double("sum(profit) OVER ()")}, 0) AS cumulative_share
FROM sold WINDOW ranking AS (ORDER BY sold.profit DESC, receta_id)"""
