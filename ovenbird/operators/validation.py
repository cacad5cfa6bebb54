"""Field validation rules for each request type.

Each validator takes requests and returns validation results with the cleaned fields as columns. All invalid
fields are reported, in rule order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    struct,
    transform,
    when,
    zeroifnull,
)

from ovenbird import schemas
from ovenbird.functions.dates import parse_iso_date
from ovenbird.functions.numbers import to_count, to_number, to_exact_int
from ovenbird.functions.text import (
    fold_case_and_accents,
    null_if_empty,
    default_if_empty,
    trim,
    normalize_key,
    trim_lower,
)
from ovenbird.operators.verdicts import (
    apply_error_codes,
    parse_json_fields,
    filter_by_operation,
    apply_validation_rules,
    body_field,
    body_object_array,
    with_parsed_body,
)

DEFAULT_WASTE_PERCENT = 5

# Matches local@domain, where the domain contains a dot and neither part contains whitespace.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"

ORDER_TEXT_FIELDS = (
    "pizza_size",
    "pizza_category",
    "pizza_name",
    "orden_direccion",
    "estado",
    "modo_entrega",
    "nombre",
)
ORDER_FIELDS = ("pizza_id", "quantity", "unit_price", "total_price", *ORDER_TEXT_FIELDS)


def _parse_request_fields(
    requests: DataFrame, *fields_to_trim: str, **field_exprs: Column
) -> DataFrame:
    return with_parsed_body(requests).withColumns(
        {**{field: trim(body_field(field)) for field in fields_to_trim}, **field_exprs}
    )


def _is_valid_required_text(column: str, max_length: int) -> Column:
    return expr(f"length({column}) BETWEEN 1 AND {max_length}")


def _is_valid_optional_text(column: str, max_length: int) -> Column:
    return expr(f"{column} IS NULL OR length({column}) <= {max_length}")


def _is_positive(column: str) -> Column:
    return expr(f"{column} > 0")


def _parse_quantity(text: Column) -> Column:
    """Parse a quantity to 3 decimal places, returning null if it is malformed or too large to store."""
    quantity = to_number(text, "decimal(11,3)")
    return when(quantity <= schemas.MAX_AMOUNT, quantity)


def validate_ingredients(requests: DataFrame) -> DataFrame:
    """Validate ingredient create and update requests."""
    parsed = _parse_request_fields(
        requests,
        "nombre",
        "unidad_medida",
        "alergenos",
        "proveedor",
        costo_unitario=to_number(body_field("costo_unitario"), schemas.AMOUNT_TYPE),
        vida_util=to_exact_int(body_field("vida_util"), "int"),
    )
    return apply_validation_rules(
        parsed,
        nombre=_is_valid_required_text("nombre", 100),
        unidad_medida=_is_valid_required_text("unidad_medida", 20),
        costo_unitario=_is_positive("costo_unitario"),
        alergenos=_is_valid_optional_text("alergenos", 500),
        vida_util=_is_positive("vida_util"),
        proveedor=_is_valid_optional_text("proveedor", 100),
    )


def validate_stock(requests: DataFrame) -> DataFrame:
    """Validate stock upserts, which set a lot's quantity, minimum threshold and expiry date."""
    parsed = _parse_request_fields(
        requests,
        "lote",
        cantidad_disponible=_parse_quantity(body_field("cantidad_disponible")),
        min_threshold=_parse_quantity(body_field("min_threshold")),
        fecha_vencimiento=parse_iso_date(body_field("fecha_vencimiento")),
    )
    return apply_validation_rules(
        parsed,
        ingrediente_id=_is_positive("ingrediente_id"),
        cantidad_disponible=expr("cantidad_disponible >= 0"),
        min_threshold=expr("min_threshold >= 0"),
        lote=_is_valid_required_text("lote", 50),
        fecha_vencimiento=isnotnull("fecha_vencimiento"),
    )


def validate_movements(requests: DataFrame) -> DataFrame:
    """Validate stock receipts and issues. The operation, not ``tipo_movimiento``, determines the movement type."""
    parsed = _parse_request_fields(
        requests,
        "motivo",
        "referencia",
        "usuario",
        "lote",
        tipo_movimiento=body_field("tipo_movimiento"),
        cantidad=_parse_quantity(body_field("cantidad")),
    )
    return apply_validation_rules(
        parsed,
        ingrediente_id=_is_positive("ingrediente_id"),
        tipo_movimiento=col("tipo_movimiento").isin(schemas.RECEIPT, schemas.ISSUE),
        motivo=_is_valid_required_text("motivo", 100),
        cantidad=_is_positive("cantidad"),
        referencia=_is_valid_optional_text("referencia", 100),
        usuario=_is_valid_required_text("usuario", 50),
        lote=isnull("lote") | _is_valid_required_text("lote", 50),
    )


def validate_stock_requests(requests: DataFrame) -> DataFrame:
    """Validate stock upserts, receipts and issues against their respective rules and union the results."""
    upserts = validate_stock(filter_by_operation(requests, "stock.upsert"))
    movements = validate_movements(
        filter_by_operation(requests, "stock.receive", "stock.issue")
    )
    return upserts.unionByName(movements, allowMissingColumns=True)


def validate_recipes(requests: DataFrame) -> DataFrame:
    """Validate recipe create and update requests, including nested lines. ``bad_lines`` counts the invalid lines."""

    def parse_line(line: Column) -> Column:
        return struct(
            to_exact_int(line["ingrediente_id"]).alias("ingrediente_id"),
            _parse_quantity(line["cantidad_requerida"]).alias("cantidad_requerida"),
        )

    parsed = _parse_request_fields(
        requests,
        "nombre",
        "tipo_pizza",
        tamano=body_field("tamano"),
        precio_base=to_number(body_field("precio_base"), schemas.AMOUNT_TYPE),
        tolerancia_merma=to_number(
            coalesce(body_field("tolerancia_merma"), lit(str(DEFAULT_WASTE_PERCENT))),
            "decimal(5,2)",
        ),
        ingredientes=transform(body_object_array("ingredientes"), parse_line),
    )
    invalid_lines = expr(
        "filter(ingredientes, line -> (line.ingrediente_id > 0 AND line.cantidad_requerida > 0) IS NOT TRUE)"
    )
    return apply_validation_rules(
        parsed.withColumn("bad_lines", zeroifnull(array_size(invalid_lines))),
        nombre=_is_valid_required_text("nombre", 100),
        tipo_pizza=_is_valid_required_text("tipo_pizza", 50),
        tamano=col("tamano").isin(*schemas.RECIPE_SIZES),
        precio_base=_is_positive("precio_base"),
        tolerancia_merma=expr("tolerancia_merma BETWEEN 0 AND 100"),
        ingredientes=expr("array_size(ingredientes) > 0 AND bad_lines = 0"),
    )


def validate_stock_checks(requests: DataFrame) -> DataFrame:
    """Validate recipe stock check requests. The number of pizzas defaults to 1."""
    quantity = when(isnotnull("body"), coalesce(body_field("cantidad"), lit("1")))
    parsed = _parse_request_fields(requests, cantidad=to_exact_int(quantity))
    return apply_validation_rules(
        parsed, receta_id=_is_positive("receta_id"), cantidad=_is_positive("cantidad")
    )


def validate_preparations(requests: DataFrame) -> DataFrame:
    """Validate requests to prepare a batch of a recipe."""
    return apply_validation_rules(
        _parse_request_fields(
            requests, "usuario", "referencia", cantidad=to_count(body_field("cantidad"))
        ),
        receta_id=_is_positive("receta_id"),
        cantidad=_is_positive("cantidad"),
        usuario=_is_valid_required_text("usuario", 50),
        referencia=_is_valid_optional_text("referencia", 100),
    )


def validate_orders(requests: DataFrame) -> DataFrame:
    """Validate new order lines against the order form's rules. ``accepted`` flags those passing the service's looser rule."""

    def is_not_blank(field: str) -> Column:
        return trim(body_field(field)) != ""

    def parse_double(field: str) -> Column:
        return to_number(body_field(field), "double")

    has_total = isnotnull(parse_double("total_price"))
    return apply_validation_rules(
        _parse_request_fields(
            requests,
            accepted=isnotnull(null_if_empty(body_field("pizza_size"))) & has_total,
        ),
        nombre=is_not_blank("nombre"),
        pizza_name=is_not_blank("pizza_name"),
        pizza_size=is_not_blank("pizza_size"),
        quantity=parse_double("quantity") > 0,
        unit_price=parse_double("unit_price") > 0,
        total_price=has_total,
        modo_entrega=is_not_blank("modo_entrega"),
        orden_direccion=~body_field("modo_entrega").eqNullSafe("domicilio")
        | is_not_blank("orden_direccion"),
    )


def validate_order_edits(requests: DataFrame) -> DataFrame:
    """Validate full order line updates, whose raw values must satisfy the order table's column constraints."""
    fields = {field: body_field(field) for field in ORDER_FIELDS}
    return check_order_columns(
        _parse_request_fields(
            requests, line_no=to_exact_int(body_field("line_no"), "int"), **fields
        )
    )


def check_order_columns(order_lines: DataFrame) -> DataFrame:
    """Check the order table's column constraints, which file storage does not enforce, then apply types and defaults.

    The error codes are NULL, TYPE, DOMAIN and LENGTH.
    """

    def cast_to_string(column: str) -> Column:
        return col(column).cast("string")

    def parse_price(column: str) -> Column:
        amount = to_number(cast_to_string(column))
        return when(
            F.abs(amount) <= schemas.MAX_AMOUNT, amount.try_cast(schemas.AMOUNT_TYPE)
        )

    def check_domain(value: Column, allowed_values: tuple[str, ...]) -> Column:
        return when(isnull(value), "NULL").when(~value.isin(*allowed_values), "DOMAIN")

    def check_length(column: str, max_length: int) -> Column:
        return expr(f"IF(length({column}) > {max_length}, 'LENGTH', NULL)")

    numeric_columns = {
        "pizza_id": to_exact_int(cast_to_string("pizza_id")),
        "quantity": to_exact_int(cast_to_string("quantity"), "int"),
        "unit_price": parse_price("unit_price"),
        "total_price": parse_price("total_price"),
    }
    text_columns = {
        "estado": default_if_empty("estado", "pendiente"),
        "modo_entrega": default_if_empty("modo_entrega", "para_llevar"),
        "nombre": null_if_empty("nombre"),
        "orden_direccion": null_if_empty("orden_direccion"),
    }
    error_codes = {
        **{
            name: when(isnull(name), "NULL").when(isnull(value), "TYPE")
            for name, value in numeric_columns.items()
        },
        "pizza_size": check_domain(col("pizza_size"), schemas.ORDER_SIZES),
        "pizza_category": check_length("pizza_category", 100),
        "pizza_name": check_length("pizza_name", 100),
        "orden_direccion": check_length("orden_direccion", 255),
        "estado": check_domain(text_columns["estado"], schemas.ORDER_STATUSES),
        "modo_entrega": check_domain(
            text_columns["modo_entrega"], schemas.DELIVERY_MODES
        ),
        "nombre": check_length("nombre", 100),
    }
    return apply_error_codes(order_lines, error_codes).withColumns(
        {**numeric_columns, **text_columns, "receta_id": nullifzero("receta_id")}
    )


def validate_order_patches(requests: DataFrame) -> DataFrame:
    """Validate partial order updates and status changes. ``patch`` maps the submitted fields to their values."""
    status_patch = create_map(lit("estado"), body_field("estado"))
    patch = when(col("operacion") == "order.status", status_patch).otherwise(
        parse_json_fields("cuerpo")
    )

    def is_unset_or_allowed(field: str, allowed_values: tuple[str, ...]) -> Column:
        return expr(f"map_contains_key(patch, '{field}') IS NOT TRUE") | col("patch")[
            field
        ].isin(*allowed_values)

    return apply_validation_rules(
        _parse_request_fields(requests, patch=patch),
        cuerpo=isnotnull("body"),
        nombre=_is_valid_optional_text("patch['nombre']", 100),
        orden_direccion=_is_valid_optional_text("patch['orden_direccion']", 255),
        estado=is_unset_or_allowed("estado", schemas.ORDER_STATUSES),
        modo_entrega=is_unset_or_allowed("modo_entrega", schemas.DELIVERY_MODES),
    )


def validate_users(requests: DataFrame) -> DataFrame:
    """Validate staff create and update requests."""
    normalized_fields = {
        field: trim_lower(body_field(field)) for field in ("email", "rol", "estado")
    }
    return apply_validation_rules(
        _parse_request_fields(requests, "nombre", "telefono", **normalized_fields),
        nombre=_is_valid_required_text("nombre", 100),
        telefono=_is_valid_required_text("telefono", 20),
        email=_is_valid_required_text("email", 150) & col("email").rlike(EMAIL_PATTERN),
        rol=col("rol").isin(*schemas.USER_ROLES),
        estado=col("estado").isin(*schemas.USER_STATUSES),
    )


def validate_user_removals(requests: DataFrame) -> DataFrame:
    """Validate requests to remove staff by email. ``email_key`` is the normalized email used for matching."""
    return apply_validation_rules(
        _parse_request_fields(requests, email_key=normalize_key(body_field("email"))),
        email=col("email_key") != "",
    )


def validate_delivery_reports(requests: DataFrame) -> DataFrame:
    """Validate delivery reports from couriers. The new status must be a valid order status."""
    reports = _parse_request_fields(
        requests, estado=body_field("nuevoEstado"), **courier_contact_columns()
    )
    return apply_validation_rules(
        reports, nuevoEstado=col("estado").isin(*schemas.ORDER_STATUSES)
    )


def validate_courier_reports(requests: DataFrame) -> DataFrame:
    """Validate couriers' reports of their own status, which is free text."""
    return apply_validation_rules(
        _parse_request_fields(
            requests, estado=body_field("estado"), **courier_contact_columns()
        ),
        estado=_is_valid_required_text("estado", 20),
    )


def courier_contact_columns() -> dict[str, Column]:
    """Return the ``matched_by`` and ``contact`` columns that identify a report's sender by email, or else by phone."""
    email = null_if_empty(body_field("correo"))
    phone = null_if_empty(body_field("telefono"))
    matched_by = when(isnotnull(email), "correo").when(isnotnull(phone), "telefono")
    return {
        "matched_by": matched_by,
        "contact": fold_case_and_accents(coalesce(email, phone)),
    }


def validate_purchases(requests: DataFrame) -> DataFrame:
    """Validate new purchase orders. Any integer quantity is accepted, and the status defaults to pending."""
    return apply_validation_rules(
        _parse_request_fields(
            requests,
            cantidad=to_exact_int(body_field("cantidad"), "int"),
            estado=default_if_empty(body_field("estado"), "pendiente"),
        ),
        cantidad=isnotnull("cantidad"),
        estado=col("estado").isin(*schemas.PURCHASE_STATUSES),
    )


def validate_purchase_statuses(requests: DataFrame) -> DataFrame:
    """Validate purchase order status changes."""
    return apply_validation_rules(
        _parse_request_fields(requests, estado=body_field("estado")),
        estado=col("estado").isin(*schemas.PURCHASE_STATUSES),
    )


def validate_supplier_items(requests: DataFrame) -> DataFrame:
    """Validate new purchasing catalog items, which require a name, initial stock and supplier. Values are not trimmed."""
    initial_stock = to_exact_int(body_field("stock_actual"), "int")
    return apply_validation_rules(
        _parse_request_fields(
            requests,
            nombre=body_field("nombre"),
            stock_actual=initial_stock,
            proveedor=body_field("proveedor"),
        ),
        nombre=_is_valid_required_text("nombre", 100),
        stock_actual=isnotnull("stock_actual"),
        proveedor=_is_valid_required_text("proveedor", 100),
    )


def validate_supplier_receipts(requests: DataFrame) -> DataFrame:
    """Validate supplier receipts. The quantity must be a positive integer."""
    return apply_validation_rules(
        _parse_request_fields(
            requests, cantidad=to_exact_int(body_field("cantidad"), "int")
        ),
        cantidad=_is_positive("cantidad"),
    )
