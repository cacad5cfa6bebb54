"""DuckDB SQL fragments and expression builders shared by the ``*_sql`` modules."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def trim(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def fold_case_and_accents(expr: str) -> str:
    """Lowercase a string and strip Spanish accents."""
    return f"translate(lower({expr}), 'áéíóúüñ', 'aeiouun')"


def number(expr: str, sql_type: str = "DECIMAL(38,18)") -> str:
    """Parse a string as a number, rounded half up to the scale of ``sql_type``; null if malformed or on overflow."""
    return f"(CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN try_cast(trim({expr}) AS {sql_type}) END)"


def whole(expr: str, sql_type: str = "BIGINT") -> str:
    """Parse a string as an integer; null if it has a fractional part or overflows ``sql_type``."""
    return f"(CASE WHEN {number(expr)} = trunc({number(expr)}) THEN try_cast({number(expr)} AS {sql_type}) END)"


def is_json_object(body: str = "cuerpo") -> str:
    """Check whether a string is a JSON object."""
    return f"coalesce(json_type(CASE WHEN json_valid({body}) THEN {body} END) = 'OBJECT', false)"


def json_field(name: str, body: str = "cuerpo") -> str:
    """Extract a field of a JSON body as a string; null if it is missing or the body is malformed."""
    return (
        f"json_extract_string(CASE WHEN json_valid({body}) THEN {body} END, '$.{name}')"
    )


def to_double(expr: str) -> str:
    """Cast a decimal to the nearest double."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DOUBLE)"


def ratio_in_cents(dividend: str, divisor: str) -> str:
    """Divide two amounts of scale at most 4 using integer arithmetic, rounding half away from zero to 2 decimals."""
    numerator = f"CAST(({dividend}) * 10000 AS HUGEINT)"
    denominator = f"CAST(({divisor}) * 10000 AS HUGEINT)"
    cents = f"(abs({numerator}) * 200 + abs({denominator})) // nullif(abs({denominator}) * 2, 0)"
    return to_double(
        f"CAST(sign({numerator}) * sign({denominator}) * ({cents}) AS DECIMAL(34,0)) * 0.01"
    )


def failed_fields(**rules: str) -> str:
    """Build a comma-separated list of the names of the failed validation rules."""
    names = ", ".join(
        f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
        for name, rule in rules.items()
    )
    return f"concat_ws(',', {names})"


def text(name: str) -> str:
    """Extract and trim a field of the request body."""
    return trim(json_field(name))


def parse_quantity(expr: str) -> str:
    """Parse a quantity to 3 decimal places; null if it is malformed or exceeds the maximum stock quantity."""
    rounded = number(expr, "DECIMAL(18,3)")
    return f"(CASE WHEN {rounded} <= 99999999.99 THEN {rounded} END)"


def next_id(table: str, order_by: str, id_col: str = "id") -> str:
    """Generate sequential ids starting after the table's maximum id."""
    return f"(SELECT coalesce(max({id_col}), 0) FROM {table}) + row_number() OVER (ORDER BY {order_by})"


def merge_columns(
    columns: str, target_alias: str = "t", source_alias: str = "w"
) -> str:
    """Select the space-separated columns from the source request if one matched, otherwise from the target row."""
    return ", ".join(
        f"IF({source_alias}.seq IS NULL, {target_alias}.{name}, {source_alias}.{name}) AS {name}"
        for name in columns.split()
    )


def columns_to_double(columns: str) -> str:
    """Cast the space-separated decimal columns to doubles, preserving their names."""
    return ", ".join(f"{to_double(name)} AS {name}" for name in columns.split())


ORDER_STATUSES = "('pendiente', 'preparando', 'en_camino', 'entregado', 'cancelado')"

# The first line of each order.
ORDER_HEADERS_CTE = "heads AS (SELECT * FROM ordenes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1)"

BALANCES_CTE = "balances AS (SELECT ingrediente_id, sum(cantidad_disponible) AS balance FROM stock GROUP BY 1)"

# The recipe lines of active ingredients.
ACTIVE_RECIPE_LINES_CTE = """counting AS (
    SELECT l.*, i.nombre AS ingrediente, unidad_medida, costo_unitario
    FROM receta_ingredientes l JOIN ingredientes i ON i.id = l.ingrediente_id AND i.activo)"""
