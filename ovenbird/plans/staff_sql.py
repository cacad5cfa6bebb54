"""DuckDB SQL equivalents of the staff reports."""

from ovenbird.plans.common_sql import (
    merge_columns,
    fold_case_and_accents,
    next_id,
    text,
    trim,
)

_EMAIL_PATTERN = r"[^\s\pZ@]+@[^\s\pZ@]+\.[^\s\pZ@]+"

_WITH_RECORDS = f"""
WITH records AS (
    SELECT seq, operacion, usuario_id, {text("nombre")} AS nombre, {text("telefono")} AS telefono,
           lower({text("email")}) AS email, lower({text("rol")}) AS rol, lower({text("estado")}) AS estado,
           {fold_case_and_accents("email")} AS email_key
    FROM solicitudes
    WHERE operacion IN ('user.create', 'user.update') AND length(nombre) BETWEEN 1 AND 100
      AND length(telefono) BETWEEN 1 AND 20 AND length(email) <= 150 AND regexp_full_match(email, '{_EMAIL_PATTERN}')
      AND rol IN ('admin', 'cajero', 'domiciliario', 'supervisor') AND estado IN ('activo', 'inactivo')),
emails AS (SELECT id, {fold_case_and_accents(trim("email"))} AS email_key FROM usuarios)"""

REGISTER_USERS = f"""{_WITH_RECORDS},
firsts AS (
    SELECT * FROM records ANTI JOIN emails USING (email_key) WHERE operacion = 'user.create'
    QUALIFY seq = min(seq) OVER (PARTITION BY email_key)),
created AS (SELECT seq, {next_id("usuarios", "seq")} AS id, email, rol, estado FROM firsts)
SELECT seq, CASE WHEN id IS NOT NULL THEN 'OK' WHEN seq IN (SELECT seq FROM records) THEN 'DUPLICATE_ENTRY'
                 ELSE 'INVALID' END AS outcome,
       id, email, rol, estado
FROM solicitudes LEFT JOIN created USING (seq) WHERE operacion = 'user.create'"""

MAINTAIN_USERS = f"""{_WITH_RECORDS},
passed AS (
    SELECT * FROM records r
    WHERE operacion = 'user.update' AND usuario_id IN (SELECT id FROM usuarios)
      AND NOT EXISTS (SELECT 1 FROM emails e WHERE e.email_key = r.email_key AND e.id <> r.usuario_id)
    QUALIFY usuario_id = arg_min(usuario_id, seq) OVER (PARTITION BY email_key)),
winners AS (SELECT * FROM passed QUALIFY seq = max(seq) OVER (PARTITION BY usuario_id)),
changed AS (
    SELECT id, {merge_columns("nombre email telefono rol estado")} FROM usuarios t LEFT JOIN winners w ON usuario_id = id),
removed AS (SELECT nullif({fold_case_and_accents(text("email"))}, '') AS email_key FROM solicitudes WHERE operacion = 'user.delete')
SELECT *, '' AS password, lower({trim("estado")}) = 'activo' AS activo
FROM changed ANTI JOIN removed ON email_key = {fold_case_and_accents(trim("email"))}"""

MATCH_USERS = f"""
WITH probes AS (
    SELECT seq, CASE WHEN {text("email")} <> '' THEN 'email'
                     WHEN {text("telefono")} <> '' THEN 'telefono' END AS matched_by,
           IF(matched_by = 'email', lower({text("email")}), {text("telefono")}) AS contact
    FROM solicitudes WHERE operacion = 'user.find'),
contacts AS (
    SELECT *, unnest(['email', 'telefono']) AS matched_by, unnest([lower({trim("email")}), telefono]) AS contact
    FROM usuarios)
SELECT seq, matched_by, id AS usuario_id, nombre, rol, estado FROM probes LEFT JOIN contacts USING (matched_by, contact)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY id) = 1"""
