"""Generate a small test dataset with frequent edge-case values and key conflicts.

Names, addresses and malformed request bodies are all synthetic. Keys come from small pools, so requests conflict
with each other, exhaust the stock, and reference rows that earlier requests inserted or deleted.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from ovenbird.schemas import (
    LATER_REQUESTS,
    LEDGER,
    ORDER_STATUSES,
    PURCHASE_STATUSES,
    RECIPE_SIZES,
    REQUESTS,
    SUPPLIER_REQUESTS,
    USER_ROLES,
)
from tests.support.tables import (
    make_ledger_entry,
    make_ingredient,
    make_lot,
    make_order_line,
    make_recipe,
    make_recipe_line,
    make_request,
    make_user,
)

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

EDGE_CASE_TEXTS = [None, "", " \t", "2,5", "x", -1, 0, "2.0", "z" * 300]
EDGE_CASE_NUMBERS = [
    *EDGE_CASE_TEXTS,
    0.0004,
    1.005,
    99999999.99,
    99999999.995,
    2**31,
    "1e2",
]
INGREDIENT_NAMES = [
    "Jamón",
    "JAMON",
    " Piña",
    "piña",
    "Queso",
    "Ñame",
    "name",
    f"Jamo{ACUTE}n",
    "Ajo",
    "Sal 🍕",
    "Miel",
    "Té",
]
PERSON_NAMES = [
    "María",
    f"MARIA{NBSP}",
    "Marina",
    "Rita",
    f"{WIDE_SPACE}rita",
    "Ríña",
    "Leo",
    "Calle 1",
    "",
    None,
]
ADDRESSES = ["Calle 1", " calle 1", "Calle 2", "Calle 3", "Vía 4", "", " ", None]
EMAILS = [
    f"{name}@shop.example"
    for name in ("ana", "ANA", " ana", "aná", "bo", "cy", "di", "ed", "flo", "gus")
]
PHONES = ["5551", "5552", " 5552", "555-3", ""]
PIZZA_TYPES = [
    "Hawaiana",
    "HAWAIANA",
    "Napolitana",
    "Ñoña",
    "Cuatro quesos",
    "100%",
    "Marina",
]
LOT_CODES = ["A", "a", "Ñ-1", "n-1", "B", "C", "D"]
ORDER_IDS = [f"ORD-{number}" for number in range(14)]
# The first timestamp falls in the DST gap for time zones that start daylight saving time that night.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 12, 31),
    datetime(2025, 12, 4),
    datetime(2025, 6, 30, 22),
]


def generate_messy_tables(seed: int, num_requests: int = 1200) -> dict[str, list[dict]]:
    """Generate rows for all tables. The output is deterministic for a given seed."""
    rng = Random(seed)
    base_tables = {
        "ventas": _generate_sales(rng),
        **_generate_inventory_tables(rng),
        **_generate_service_tables(rng),
    }
    return {
        **base_tables,
        REQUESTS: _generate_requests(rng, num_requests),
        **_generate_other_logs(rng),
    }


def _generate_other_logs(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    ids = [None, -1, *range(30), 10**6]
    texts = [*INGREDIENT_NAMES, "", " ", None, "🍕" * 100, "🍕" * 101]
    return {
        LATER_REQUESTS: [
            make_request(
                seq,
                choice(["movement.get", "delivery.get"]),
                movimiento_id=choice(ids),
                domicilio_id=choice(ids),
            )
            for seq in range(100)
        ],
        SUPPLIER_REQUESTS: [
            make_request(
                seq,
                "item.create",
                {
                    "nombre": choice(texts),
                    "stock_actual": quantity,
                    "proveedor": choice(texts),
                },
            )
            for seq, quantity in enumerate(EDGE_CASE_NUMBERS * 5)
        ],
    }


def _random_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.1:
        return None
    return rng.choice(TIMESTAMPS) + timedelta(hours=rng.choice([0, 0, 1, 4, 5, 9]))


def _generate_sales(rng: Random) -> list[dict]:
    prices = [
        "12.5",
        "12,5",
        " 7 ",
        "-3,25",
        "0.005",
        "0.00005",
        "1,234.50",
        "NaN",
        "1e2",
        "99999999999999.99",
        "1e14",
    ]
    dates = [
        "2025-03-09",
        "9/3/2025",
        "1/13/2025",
        "09/03/2024",
        "2024-02-29",
        "31/2/2025",
        " 2025-03-09",
        "2025-3-9",
    ]
    values_by_column = {
        "order_details_id": [str(number) for number in range(150)],
        "order_id": [*(str(number) for number in range(12)), " 1"],
        "pizza_id": ["a_m", "b_l"],
        "quantity": [
            "1",
            "2",
            "2.7",
            "-2.7",
            " 3",
            "2,5",
            "2147483647",
            "2147483648",
            "x",
        ],
        "order_date": dates[:5] * 3 + dates,
        "order_time": [
            "02:30:00",
            "2:3:4",
            "23:59:59",
            "24:00:00",
            "12:00:60",
            "12:00",
            "7 pm",
        ],
        "unit_price": prices[:9],
        "total_price": prices[:5] * 2 + prices,
        "pizza_size": ["S", "M", "XXL", "m"],
        "pizza_category": ["Dulce", "dulce ", "Picante", " "],
        "pizza_ingredients": [
            "Queso, Jamón",
            f"jamon,{NBSP}JAMÓN ,, Piña",
            ",",
            'Ajo; "negro"',
        ],
        "pizza_name": ["Uno", "uno", 'Dos "x"', "Tres, más", "Cuatro; fin", "Cinco\\"]
        * 2,
        "archivo": [
            "2025-01_a.csv",
            "2025-07 b+%20.csv",
            "2025-11_[c].csv",
            "2025-12_ñ.csv",
            "2026-01_e.csv",
        ],
    }
    rows = [
        {
            column: rng.choice([*values, "", None])
            for column, values in values_by_column.items()
        }
        for _ in range(900)
    ]
    return [*rows, *rows[:20], {}]


def _generate_inventory_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    units = [
        "kg",
        "KG ",
        "kilogramo",
        "litro",
        "Unidad",
        "unidad ",
        "und",
        "ml",
        "taza",
        "",
    ]
    expiry_dates = [
        None,
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 1, 8),
        date(2026, 1, 31),
        date(2026, 2, 1),
    ]
    return {
        "ingredientes": [
            make_ingredient(
                row_id,
                nombre=INGREDIENT_NAMES[row_id - 1],
                unidad_medida=units[row_id - 1],
                costo_unitario=choice([0, 0.33, 8]),
                alergenos=choice(
                    [None, "", " , ", "Gluten, lácteos", f"LACTEOS{NBSP},soya"]
                ),
                proveedor=choice([None, " ", "Peña", "pena "]),
                activo=row_id != 5,
                stock_actual=choice([0, 2**31 - 1]),
            )
            for row_id in range(1, 11)
        ],
        "stock": [
            make_lot(
                index * 3,
                choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99]),
                choice([0, 0.5, 2.5, 5, 10, 25, -1]),
                min_threshold=choice([0, 0.4, 5, 10, 20.55]),
                lote=choice(LOT_CODES[:5]),
                fecha_vencimiento=choice(expiry_dates),
                fecha_creacion=choice([_random_timestamp(rng), datetime(2026, 1, 3)]),
            )
            for index in range(1, 41)
        ],
        "recetas": [
            make_recipe(
                row_id,
                nombre=choice(
                    [
                        f"Pizza {choice(PIZZA_TYPES)} grande",
                        f"Pizza {choice(PIZZA_TYPES)}",
                        "Sola",
                        "Pizza  doble",
                    ]
                ),
                tipo_pizza=choice([*PIZZA_TYPES, ""]),
                tamano=choice([*RECIPE_SIZES[:2], "pequeña", ""]),
                precio_base=choice([0, 3, 19.99]),
                tolerancia_merma=choice([None, 0, 7.5]),
                activa=row_id != 4,
            )
            for row_id in range(1, 13)
        ],
        "receta_ingredientes": [
            make_recipe_line(
                row_id,
                choice([*range(1, 11), 99]),
                choice([1, 1, 2, 3, 4, 5, 6, 99]),
                choice([0, 0.25, 0.5, 1, -0.25]),
            )
            for row_id in range(1, 31)
        ],
        LEDGER: [
            make_ledger_entry(
                row_id,
                choice([1, 1, 2, 5, 99]),
                choice([0, 0.25, 0.25, 0.5, 0.51, 30, -1]),
                tipo_movimiento=choice(["SALIDA", "SALIDA", "ENTRADA", "salida"]),
                motivo=choice([None, "Merma", "MERMA\t"]),
                referencia=choice([None, None, *ORDER_IDS[:2]]),
                fecha_movimiento=_random_timestamp(rng),
            )
            for row_id in range(1, 1500)
        ],
        "pedidos": [
            {
                "id": row_id,
                "ingrediente_id": choice([1, 2, 5, 99]),
                "cantidad": choice([-1, 0, 7]),
                "estado": status,
            }
            for row_id, status in enumerate(PURCHASE_STATUSES * 2, 1)
        ],
    }


def _generate_service_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    return {
        "ordenes": [
            make_order_line(
                order_id,
                line_no,
                quantity=choice([1, 2, -1]),
                total_price=choice([0, 9.99, -5]),
                pizza_size=choice(["S", "XL", "XXL"]),
                pizza_name=choice([*PIZZA_TYPES, None]),
                orden_direccion=choice(ADDRESSES),
                receta_id=choice([None, 99, *range(1, 13)]),
                estado=choice(ORDER_STATUSES),
                modo_entrega=choice(["domicilio", "para_llevar"]),
                nombre=choice(PERSON_NAMES),
                correo_cajero=choice(EMAILS[:3]),
                created_at=_random_timestamp(rng),
            )
            for order_id in ORDER_IDS[:10]
            for line_no in rng.sample(range(1, 12), rng.randint(1, 5))
        ],
        "domicilios": [
            {
                "domicilio_id": row_id,
                "order_id": choice(ORDER_IDS[5:12]),
                "fecha_asignacion": choice(
                    [date(2025, 3, 31), date(2025, 3, 31), date(2025, 4, 1), None]
                ),
                "hora_entrega": choice(
                    [
                        "00:30:00",
                        "01:59:59",
                        "02:00:00",
                        "02:30:00",
                        "03:59:59",
                        "24:00:00",
                        None,
                    ]
                ),
                "repartidor_id": choice([3, 3, 3, 99, None]),
                "estado": choice(["pendiente", " ENTREGADO", "Cancelado\t", None]),
            }
            for row_id in range(1, 13)
        ],
        "repartidores": [
            {
                "repartidor_id": row_id,
                "correo": choice([*EMAILS, "", None]),
                "telefono": choice(PHONES),
                "estado": status,
            }
            for row_id, status in enumerate(
                ["inactivo", "Activo", "activo", None, "INACTIVO", "ocupado"] * 4, 1
            )
        ],
        "usuarios": [
            make_user(
                row_id,
                email=email,
                telefono=choice(PHONES),
                rol=choice(["Admin", "cajero"]),
                estado=choice(["activo ", "inactivo"]),
            )
            for row_id, email in enumerate(EMAILS[:7], 1)
        ],
    }


def _generate_request_bodies(rng: Random) -> dict[str, dict | None]:
    """Generate a well-formed request body for each operation."""
    choice = rng.choice
    order_line = {
        "nombre": choice(PERSON_NAMES),
        "pizza_id": 1,
        "pizza_name": choice([*PIZZA_TYPES, "a", "pizza n", "nada"]),
        "quantity": choice([1, 1, 2, "3"]),
        "unit_price": 9.995,
        "total_price": choice([0, 19.990000000000002]),
        "modo_entrega": choice(["domicilio", "para_llevar", ""]),
        "orden_direccion": choice(ADDRESSES),
    }
    movement = {
        "tipo_movimiento": choice(["ENTRADA", "SALIDA"]),
        "motivo": " Ajuste",
        "usuario": "store",
        "referencia": None,
    }
    ingredient = {
        "nombre": choice(INGREDIENT_NAMES) + choice(["", " 2", " 3"]),
        "unidad_medida": "kg",
        "costo_unitario": choice([1.005, "2"]),
    }
    ingredient |= {
        "vida_util": 3,
        "alergenos": choice([None, " "]),
        "proveedor": "Peña",
    }
    recipe_lines = [
        {
            "ingrediente_id": rng.randint(1, 13),
            "cantidad_requerida": choice([0.004, 0.125, 1]),
        }
        for _ in range(2)
    ]
    recipe = {
        "nombre": f"Pizza {choice(PIZZA_TYPES)} ",
        "tipo_pizza": choice(PIZZA_TYPES),
        "tamano": choice(RECIPE_SIZES),
        "precio_base": 12,
    }
    recipe |= {
        "tolerancia_merma": choice([None, 0, 100.004]),
        "ingredientes": choice([recipe_lines] * 6 + [[], [*recipe_lines, 3, None, {}]]),
    }
    user = {
        "nombre": "Eva",
        "email": choice(EMAILS),
        "telefono": "5559",
        "rol": choice(USER_ROLES).title(),
        "estado": "activo",
    }
    courier_contact = {
        "correo": choice([*EMAILS, "", None]),
        "telefono": choice(PHONES),
    }
    patch = {**order_line, "estado": choice(ORDER_STATUSES)}
    expiry_date = choice(
        [
            "2026-01-08",
            "2025-01-01",
            "2026-03-01T23:00:00.5-05:00",
            "2026-01-31",
            "2026-02-30",
            "2026-01-08T",
        ]
    )
    return {
        "order.create": {
            **order_line,
            "pizza_size": choice(["PEQUEÑA", "MEDIANA", "grande", "FAMILY", " "]),
        },
        "order.update": {**patch, "pizza_size": "L", "line_no": rng.randint(1, 6)},
        "order.patch": {field: patch[field] for field in rng.sample(sorted(patch), 2)},
        "order.status": {"estado": choice(ORDER_STATUSES), "nombre": "ignored"},
        "order.by_cashier": {"correo": choice(EMAILS)},
        "stock.upsert": {
            "cantidad_disponible": choice([0, 0, 3.0049, 12]),
            "min_threshold": 2,
            "lote": choice(LOT_CODES) + choice(["", NBSP]),
            "fecha_vencimiento": expiry_date,
        },
        "stock.receive": {
            **movement,
            "cantidad": choice([0.001, 1.5, 4]),
            "lote": choice([None, None, *LOT_CODES]),
        },
        "stock.issue": {
            **movement,
            "cantidad": choice([0.001, 0.5, 1.0045, 2.5, 5, 12]),
        },
        "recipe.check": {"cantidad": choice([None, 1, 40, 10**15])},
        "recipe.prepare": {
            "cantidad": choice([1, 2, 9, 25, 10**18]),
            "usuario": "cook",
            "referencia": choice([None, " ", " R"]),
        },
        "recipe.search": {
            "nombre": choice(
                [
                    *PIZZA_TYPES,
                    "A",
                    "_",
                    "a g",
                    "nona",
                    "Pizza Cuatro quesos",
                    "pizza napolitana grandes",
                ]
            )
        },
        "recipe.by_type": {
            "tipo_pizza": choice(PIZZA_TYPES).upper(),
            "tamano": choice(["pequeña", "MEDIANA"]),
        },
        "purchase.create": {
            "cantidad": choice([-2, "5"]),
            "estado": choice([None, "", "entregado"]),
        },
        "purchase.receive": {"cantidad": choice([5, 2**31 - 1])},
        "purchase.status": {"estado": choice(PURCHASE_STATUSES)},
        "delivery.status": {**courier_contact, "nuevoEstado": choice(ORDER_STATUSES)},
        "courier.status": {
            **courier_contact,
            "estado": choice(["activo", "inactivo", "ACTIVO", " "]),
        },
        "user.delete": {"email": choice(EMAILS)},
        "user.find": {
            "email": choice([*EMAILS, None, None, " "]),
            "telefono": choice(PHONES),
        },
        **{
            f"{entity}.{action}": body
            for entity, body in (("ingredient", ingredient), ("recipe", recipe))
            for action in ("create", "update")
        },
        **dict.fromkeys(["user.create", "user.update"], user),
        **dict.fromkeys(
            f"{entity}.get" for entity in ("order", "ingredient", "recipe", "user")
        ),
        **dict.fromkeys(
            f"{entity}.delete"
            for entity in ("order", "ingredient", "recipe", "courier")
        ),
    }


def _generate_requests(rng: Random, num_requests: int) -> list[dict]:
    weights = {
        "order.create": 6,
        "stock.issue": 5,
        "stock.receive": 2,
        "stock.upsert": 2,
        "recipe.prepare": 3,
    }
    weights |= {
        "order.update": 3,
        "delivery.status": 2,
        "recipe.delete": 0.3,
        "user.delete": 0.15,
        "courier.delete": 0.5,
    }
    rows, seq = [], 0
    for _ in range(num_requests):
        bodies = _generate_request_bodies(rng)
        (operation,) = rng.choices(
            list(bodies), [weights.get(name, 1) for name in bodies]
        )
        body = bodies[operation]
        if body and rng.random() < 0.25:
            field = rng.choice(sorted(body))
            body[field] = rng.choice(
                EDGE_CASE_NUMBERS
                if isinstance(body[field], int | float)
                else EDGE_CASE_TEXTS
            )
        if rng.random() < 0.04:
            body = rng.choice(
                [None, "", "null", "[]", "{}", "no data", json.dumps(body)[:-1]]
            )
        ids = {
            "ingrediente_id": rng.choice([1, 1, 1, 2, 2, *range(-1, 14), 99, None]),
            "receta_id": rng.choice([None, None, None, *range(-1, 16)]),
            "domicilio_id": rng.choice([*range(24), None]),
            **{
                column: rng.choice([*range(12), None])
                for column in ("pedido_id", "repartidor_id", "usuario_id")
            },
        }
        seq += rng.randint(1, 3)
        request_ts = datetime(2026, 1, 2) + timedelta(
            minutes=rng.randrange(0, 3000, 50), microseconds=rng.choice([0, 999])
        )
        actor = rng.choice([*EMAILS[:2] * 5, EMAILS[2], EMAILS[9], None])
        order_id = rng.choice([*ORDER_IDS, "", None])
        rows.append(
            make_request(
                seq,
                operation,
                body,
                ts=request_ts,
                actor=actor,
                order_id=order_id,
                **ids,
            )
        )
    return rows
