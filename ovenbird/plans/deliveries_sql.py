"""DuckDB reference queries for the delivery reports."""

from ovenbird.plans.common_sql import (
    ORDER_HEADERS_CTE,
    ORDER_STATUSES,
    json_field,
    fold_case_and_accents,
    next_id,
    trim,
)

_SENDERS_CTE = f"""
reports AS (
    SELECT * EXCLUDE (repartidor_id),
           CASE WHEN {json_field("correo")} <> '' THEN 'correo'
                WHEN {json_field("telefono")} <> '' THEN 'telefono' END AS matched_by,
           {fold_case_and_accents(f"IF(matched_by = 'correo', {json_field('correo')}, {json_field('telefono')})")} AS contact
    FROM solicitudes WHERE operacion IN ('delivery.status', 'courier.status')),
contacts AS (
    SELECT repartidor_id, estado, unnest(['correo', 'telefono']) AS matched_by,
           unnest([{fold_case_and_accents("correo")}, {fold_case_and_accents("telefono")}]) AS contact
    FROM repartidores),
senders AS (
    SELECT reports.*, repartidor_id, repartidor_id IS NOT NULL AND estado IS DISTINCT FROM 'inactivo' AS authorized
    FROM reports LEFT JOIN contacts USING (matched_by, contact)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY repartidor_id) = 1)"""

MATCH_COURIERS = f"WITH {_SENDERS_CTE} SELECT seq, matched_by, repartidor_id, authorized FROM senders"

DISPATCH_DELIVERIES = f"""
WITH waiting AS (
    SELECT *, timezone('America/Bogota', timezone('UTC', created_at)) AS local_time
    FROM ordenes ANTI JOIN domicilios USING (order_id)
    WHERE modo_entrega = 'domicilio' AND orden_direccion <> '' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1)
SELECT order_id, {next_id("domicilios", "created_at, order_id", "domicilio_id")} AS domicilio_id,
       orden_direccion AS direccion_entrega, nombre, CAST(local_time AS DATE) AS fecha_asignacion,
       strftime(local_time + INTERVAL 2 HOUR, '%H:%M:%S') AS hora_entrega, repartidor_id, 'pendiente' AS estado
FROM waiting, (SELECT repartidor_id FROM repartidores WHERE lower(estado) = 'activo' ORDER BY 1 LIMIT 1)"""

SYNC_DELIVERY_STATUS = f"""WITH {_SENDERS_CTE}, {ORDER_HEADERS_CTE},
passed AS (
    SELECT seq, domicilio_id, d.order_id, {json_field("nuevoEstado")} AS status
    FROM senders JOIN domicilios d USING (domicilio_id)
    WHERE operacion = 'delivery.status' AND authorized AND status IN {ORDER_STATUSES}),
per_delivery AS (SELECT domicilio_id, arg_max(status, seq) AS status, count(*) AS changes FROM passed GROUP BY 1),
per_order AS (
    SELECT order_id, coalesce(arg_max(status, seq), any_value(estado)) AS order_estado
    FROM heads LEFT JOIN passed USING (order_id) GROUP BY 1)
SELECT domicilio_id, order_id, coalesce(status, estado) AS estado, coalesce(changes, 0) AS changes, order_estado
FROM domicilios LEFT JOIN per_delivery USING (domicilio_id) LEFT JOIN per_order USING (order_id)"""

MAINTAIN_COURIERS = f"""WITH {_SENDERS_CTE},
winners AS (
    SELECT repartidor_id, arg_max({json_field("estado")}, seq) AS status, max(seq) AS last_seq FROM senders
    WHERE operacion = 'courier.status' AND length({json_field("estado")}) BETWEEN 1 AND 20 GROUP BY 1),
named AS (SELECT DISTINCT repartidor_id, true AS asked FROM solicitudes WHERE operacion = 'courier.delete')
SELECT repartidor_id, nombre, coalesce(status, estado) AS estado, last_seq, asked IS NOT NULL AS delete_refused
FROM repartidores r LEFT JOIN winners USING (repartidor_id) LEFT JOIN named USING (repartidor_id)
WHERE asked IS NULL OR EXISTS (SELECT 1 FROM domicilios d WHERE d.repartidor_id = r.repartidor_id)"""

COURIER_PEAK_LOAD = f"""
WITH promised AS (
    SELECT domicilio_id, repartidor_id, fecha_asignacion,
           fecha_asignacion + IF(hora_entrega < '02:00:00', 1, 0) + try_cast(hora_entrega AS TIME) AS due,
           due - INTERVAL 2 HOUR AS opened
    FROM domicilios
    WHERE regexp_full_match(hora_entrega, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND lower({trim("estado")}) IS DISTINCT FROM 'cancelado'),
loads AS (
    SELECT a.domicilio_id, a.repartidor_id, strftime(a.fecha_asignacion, '%Y-%m') AS month, a.opened,
           count(*) AS open_now
    FROM promised a JOIN promised b ON a.repartidor_id = b.repartidor_id AND b.opened <= a.opened AND a.opened < b.due
    GROUP BY ALL)
SELECT repartidor_id, month, count(*) AS deliveries, max(open_now) AS peak,
       first(opened ORDER BY open_now DESC, opened) AS peak_at
FROM loads GROUP BY 1, 2"""
