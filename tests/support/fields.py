"""Pure-Python field validation for the sequential reference model. Failures raise :class:`RequestRejectedError`."""

import json
import re
from datetime import date, time
from decimal import ROUND_HALF_UP, Decimal

from ovenbird import schemas

MAX_AMOUNT = Decimal("99999999.99")


class RequestRejectedError(Exception):
    """Raised with the outcome code when a request is rejected."""


def ensure(condition, outcome: str = "INVALID") -> None:
    if not condition:
        raise RequestRejectedError(outcome)


def round_half_up(amount: Decimal, scale: int = 2) -> Decimal:
    return amount.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


class Body:
    """Parse and validate the fields of a request body or a nested line item."""

    def __init__(self, fields):
        self.readable = isinstance(fields, dict)
        self.fields = fields if self.readable else {}

    @classmethod
    def parse(cls, text: str | None) -> "Body":
        try:
            return cls(json.loads(text or "", parse_float=str, parse_int=str))
        except ValueError:
            return cls(None)

    def get(self, name: str):
        return self.fields.get(name)

    def raw(self, name: str, max_length: int) -> str | None:
        ensure(len(self.get(name) or "") <= max_length)
        return self.get(name)

    def optional(self, name: str, max_length: int) -> str | None:
        value = self.get(name) and self.get(name).strip()
        ensure(len(value or "") <= max_length)
        return value

    def text(self, name: str, max_length: int) -> str:
        ensure(self.optional(name, max_length))
        return self.get(name).strip()

    def choice(self, name: str, allowed, default: str | None = None) -> str:
        ensure((self.get(name) or default) in allowed)
        return self.get(name) or default

    def number(self, name: str) -> Decimal | None:
        value = self.get(name)
        return (
            Decimal(value)
            if re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", value or "")
            else None
        )

    def amount(self, name: str, scale: int, zero: bool = False) -> Decimal:
        ensure(self.number(name) is not None)
        value = round_half_up(self.number(name), scale)
        ensure((value >= 0 if zero else value > 0) and value <= MAX_AMOUNT)
        return round_half_up(value)

    def whole(self, name: str, bits: int = 64, positive: bool = True) -> int:
        value = self.number(name)
        ensure(
            value is not None
            and value % 1 == 0
            and (1 if positive else -(2 ** (bits - 1))) <= value < 2 ** (bits - 1)
        )
        return int(value)


def parse_ingredient(body: Body) -> dict:
    return {
        "nombre": body.text("nombre", 100),
        "unidad_medida": body.text("unidad_medida", 20),
        "costo_unitario": body.amount("costo_unitario", 2),
        "alergenos": body.optional("alergenos", 255),
        "vida_util": body.whole("vida_util", 32),
        "proveedor": body.optional("proveedor", 100),
    }


def parse_recipe(body: Body) -> tuple[dict, list[dict]]:
    waste_tolerance = (
        Decimal(5)
        if body.get("tolerancia_merma") is None
        else body.amount("tolerancia_merma", 2, zero=True)
    )
    ensure(
        waste_tolerance <= 100
        and isinstance(body.get("ingredientes"), list)
        and body.get("ingredientes")
    )
    ingredient_lines = [
        {
            "ingrediente_id": line.whole("ingrediente_id"),
            "cantidad_requerida": line.amount("cantidad_requerida", 3),
        }
        for line in map(Body, body.get("ingredientes"))
    ]
    name_fields = {
        "nombre": body.text("nombre", 100),
        "tipo_pizza": body.text("tipo_pizza", 50),
    }
    pricing_fields = {
        "tamano": body.choice("tamano", schemas.RECIPE_SIZES),
        "precio_base": body.amount("precio_base", 2),
    }
    return {
        **name_fields,
        **pricing_fields,
        "tolerancia_merma": waste_tolerance,
    }, ingredient_lines


def count(body: Body) -> dict:
    date_part, separator, time_part = (body.get("fecha_vencimiento") or "").partition(
        "T"
    )
    ensure(re.fullmatch(r"\d{4}-\d\d-\d\d", date_part))
    try:
        time.fromisoformat(time_part if separator else "00:00")
        expiry_date = date.fromisoformat(date_part)
    except ValueError:
        raise RequestRejectedError("INVALID") from None
    amounts = {
        name: body.amount(name, 3, zero=True)
        for name in ("cantidad_disponible", "min_threshold")
    }
    return {**amounts, "fecha_vencimiento": expiry_date}


def parse_movement(body: Body) -> dict:
    body.choice("tipo_movimiento", (schemas.RECEIPT, schemas.ISSUE))
    ensure(body.optional("lote", 50) != "")
    audit_fields = {
        "motivo": body.text("motivo", 100),
        "referencia": body.optional("referencia", 100),
    }
    return {
        **audit_fields,
        "cantidad": body.amount("cantidad", 3),
        "usuario": body.text("usuario", 50),
    }


def parse_order_columns(body: Body) -> dict:
    prices = {name: body.number(name) for name in ("unit_price", "total_price")}
    ensure(
        all(price is not None and abs(price) <= MAX_AMOUNT for price in prices.values())
    )
    return {
        "pizza_id": body.whole("pizza_id", positive=False),
        "quantity": body.whole("quantity", 32, positive=False),
        **{name: round_half_up(price) for name, price in prices.items()},
        "pizza_size": body.choice("pizza_size", schemas.ORDER_SIZES),
        "pizza_category": body.raw("pizza_category", 100),
        "pizza_name": body.raw("pizza_name", 100),
        "orden_direccion": body.raw("orden_direccion", 255) or None,
        "estado": body.choice("estado", schemas.ORDER_STATUSES, "pendiente"),
        "modo_entrega": body.choice(
            "modo_entrega", schemas.DELIVERY_MODES, "para_llevar"
        ),
        "nombre": body.raw("nombre", 100) or None,
    }


def parse_new_order_line(body: Body) -> dict:
    numeric_fields = {
        name: body.number(name) for name in ("quantity", "unit_price", "total_price")
    }
    numeric_fields = {
        name: value
        for name, value in numeric_fields.items()
        if value is not None and abs(value) < 10**8
    }
    ensure(body.get("pizza_size") and "total_price" in numeric_fields)
    size_aliases = {
        "S": "PEQUEÑA PEQUEÑO SMALL S",
        "L": "GRANDE LARGE L",
        "XL": "FAMILIAR FAMILY XL EXTRA_LARGE",
    }
    normalized_fields = {
        "pizza_size": next(
            (
                code
                for code, aliases in size_aliases.items()
                if body.get("pizza_size") in aliases.split()
            ),
            "M",
        ),
        "quantity": str(round_half_up(numeric_fields.get("quantity") or Decimal(1), 0)),
        "unit_price": str(round_half_up(numeric_fields.get("unit_price", Decimal(0)))),
        "total_price": str(round_half_up(numeric_fields["total_price"])),
        "estado": "pendiente",
        **{name: body.get(name) or None for name in ("pizza_name", "pizza_category")},
    }
    line = parse_order_columns(Body(body.fields | normalized_fields))
    ensure(line["quantity"] >= 0)
    return line


def order_patch(body: Body) -> dict:
    ensure(body.readable)
    validators = {
        "nombre": lambda: body.raw("nombre", 100),
        "orden_direccion": lambda: body.raw("orden_direccion", 255),
        "estado": lambda: body.choice("estado", schemas.ORDER_STATUSES),
        "modo_entrega": lambda: body.choice("modo_entrega", schemas.DELIVERY_MODES),
    }
    return {
        name: validate() for name, validate in validators.items() if name in body.fields
    }


def parse_user(body: Body) -> dict:
    normalized_fields = {
        name: body.text(name, 150).lower() for name in ("email", "rol", "estado")
    }
    ensure(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", normalized_fields["email"]))
    ensure(
        normalized_fields["rol"] in schemas.USER_ROLES
        and normalized_fields["estado"] in schemas.USER_STATUSES
    )
    return {
        **normalized_fields,
        "nombre": body.text("nombre", 100),
        "telefono": body.text("telefono", 20),
    }
