"""DuckDB reference queries for the catalog jobs' reports."""

from ovenbird.plans.common_sql import (
    columns_to_double,
    merge_columns,
    fold_case_and_accents,
    next_id,
)
from ovenbird.plans.quality_sql import INGREDIENT_REQUESTS_CTE, RECIPE_REQUESTS_CTE

_WITH_VALID_INGREDIENTS = f"""WITH {INGREDIENT_REQUESTS_CTE},
storable AS (
    SELECT *, {fold_case_and_accents("nombre")} AS name
    FROM ingredient_requests WHERE errors = '' AND coalesce(length(alergenos), 0) <= 255),
names AS (SELECT id, {fold_case_and_accents("nombre")} AS name FROM ingredientes)"""

CREATE_INGREDIENTS = f"""{_WITH_VALID_INGREDIENTS},
firsts AS (
    SELECT * FROM storable ANTI JOIN names USING (name) WHERE operacion = 'ingredient.create'
    QUALIFY seq = min(seq) OVER (PARTITION BY name)),
created AS (
    SELECT seq, {next_id("ingredientes", "seq")} AS id, nombre, costo_unitario, ts AS fecha_creacion FROM firsts)
SELECT seq, CASE WHEN id IS NOT NULL THEN 'OK' WHEN seq IN (SELECT seq FROM storable) THEN 'DUPLICATE_ENTRY'
                 ELSE 'INVALID' END AS outcome,
       id, nombre, {columns_to_double("costo_unitario")}, fecha_creacion
FROM solicitudes LEFT JOIN created USING (seq) WHERE operacion = 'ingredient.create'"""

UPDATE_INGREDIENTS = f"""{_WITH_VALID_INGREDIENTS},
passed AS (
    SELECT * FROM storable r
    WHERE operacion = 'ingredient.update' AND ingrediente_id IN (SELECT id FROM ingredientes WHERE activo)
      AND NOT EXISTS (SELECT 1 FROM names n WHERE n.name = r.name AND n.id <> r.ingrediente_id)
    QUALIFY ingrediente_id = arg_min(ingrediente_id, seq) OVER (PARTITION BY name)),
winners AS (SELECT * FROM passed QUALIFY seq = max(seq) OVER (PARTITION BY ingrediente_id))
SELECT * REPLACE ({columns_to_double("costo_unitario")})
FROM (SELECT id, {merge_columns("nombre unidad_medida costo_unitario alergenos vida_util proveedor")}, activo, seq AS last_seq
      FROM ingredientes t LEFT JOIN winners w ON ingrediente_id = id)"""

_RECIPE_KEY = (
    f"[{fold_case_and_accents('tipo_pizza')}, {fold_case_and_accents('tamano')}]"
)

SAVE_RECIPES = f"""WITH {RECIPE_REQUESTS_CTE},
on_offer AS (SELECT id, {_RECIPE_KEY} AS recipe_key FROM recetas WHERE activa),
passed AS (
    SELECT * FROM (SELECT *, {_RECIPE_KEY} AS recipe_key, IF(operacion = 'recipe.update', receta_id, NULL) AS target
                   FROM recipe_requests WHERE errors = '') r
    WHERE (operacion = 'recipe.create' OR target IN (SELECT id FROM on_offer))
      AND NOT EXISTS (SELECT 1 FROM sent_lines l WHERE l.seq = r.seq
                      AND ingrediente_id NOT IN (SELECT id FROM ingredientes WHERE activo))
      AND NOT EXISTS (SELECT 1 FROM on_offer o WHERE o.recipe_key = r.recipe_key AND o.id IS DISTINCT FROM target)
    WINDOW same AS (PARTITION BY recipe_key ORDER BY seq)
    QUALIFY row_number() OVER same = 1 OR target = first_value(target) OVER same),
winners AS (SELECT * FROM passed QUALIFY seq = max(seq) OVER (PARTITION BY target)),
saved AS (
    SELECT id, {merge_columns("nombre tipo_pizza tamano precio_base tolerancia_merma")}, activa, seq AS last_seq
    FROM recetas t LEFT JOIN winners w ON target = id
    UNION ALL
    SELECT {next_id("recetas", "seq")}, nombre, tipo_pizza, tamano, precio_base,
           IF(tolerancia_merma = 0, 5, tolerancia_merma), true, seq
    FROM passed WHERE target IS NULL),
saved_lines AS (
    SELECT saved.id, cantidad_requerida AS amount FROM saved JOIN receta_ingredientes ON receta_id = saved.id
    WHERE last_seq IS NULL
    UNION ALL
    SELECT id, round(cantidad_requerida, 2) FROM saved JOIN sent_lines ON seq = last_seq)
SELECT * REPLACE ({columns_to_double("precio_base tolerancia_merma line_total")})
FROM (SELECT saved.* EXCLUDE (last_seq), count(amount) AS line_count, coalesce(sum(amount), 0) AS line_total, last_seq
      FROM saved LEFT JOIN saved_lines USING (id) GROUP BY ALL)"""

RETIRE_CATALOG_ENTRIES = """
WITH of_recipes AS (
    SELECT seq, operacion, receta_id AS target_id,
           IF(receta_id IN (SELECT id FROM recetas WHERE activa) AND seq = min(seq) OVER (PARTITION BY receta_id),
              'OK', 'NOT_FOUND') AS outcome
    FROM solicitudes WHERE operacion = 'recipe.delete'),
uses AS (
    SELECT ingrediente_id, seq AS until FROM receta_ingredientes JOIN recetas r ON r.id = receta_id AND activa
    LEFT JOIN of_recipes ON target_id = r.id AND outcome = 'OK'),
tried AS (
    SELECT seq, operacion, s.ingrediente_id AS target_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM ingredientes WHERE id = s.ingrediente_id AND activo) THEN 'NOT_FOUND'
                WHEN s.ingrediente_id IN (SELECT ingrediente_id FROM stock WHERE cantidad_disponible > 0)
                THEN 'HAS_STOCK'
                WHEN EXISTS (SELECT 1 FROM uses u WHERE u.ingrediente_id = s.ingrediente_id
                             AND (until IS NULL OR until > s.seq)) THEN 'IN_RECIPE'
                ELSE 'OK' END AS alone
    FROM solicitudes s WHERE operacion = 'ingredient.delete')
SELECT * FROM of_recipes
UNION ALL
SELECT seq, operacion, target_id,
       IF(seq > min(seq) FILTER (alone = 'OK') OVER (PARTITION BY target_id), 'NOT_FOUND', alone)
FROM tried"""

PURGE_RETIRED_INGREDIENTS = """
SELECT id AS ingrediente_id, IF(stays, 'REFERENCED_ROW', 'DELETED') AS outcome,
       IF(stays, 0, (SELECT count(*) FROM pedidos p WHERE p.ingrediente_id = i.id)) AS pedidos_deleted
FROM (SELECT id, id IN (SELECT ingrediente_id FROM stock UNION SELECT ingrediente_id FROM receta_ingredientes
                        UNION SELECT ingrediente_id FROM movimientos_inventario) AS stays
      FROM ingredientes WHERE NOT activo) i"""
