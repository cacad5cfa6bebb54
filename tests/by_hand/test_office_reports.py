"""Tests for the order, delivery, staff, purchasing and audit reports on small hand-written inputs."""

from datetime import date, datetime, timedelta

import pytest

from ovenbird.plans import catalog, orders, purchasing, quality, staff
from ovenbird.schemas import LEDGER, SUPPLIER_REQUESTS
from ovenbird.sources.snapshots import Snapshot
from ovenbird.streaming import orders as order_streams
from tests.support.compare import collect_rows
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_ledger_entry,
    make_ingredient,
    make_lot,
    make_order_request,
    make_order_line,
    make_recipe,
    make_request,
    make_user,
)

pytestmark = pytest.mark.side_by_side

INGREDIENTS = [
    make_ingredient(1),
    make_ingredient(2),
    make_ingredient(7, nombre="Piña", activo=False),
]


def make_delivery(row_id: int, order_id: str = "A", **overrides) -> dict:
    return {"domicilio_id": row_id, "order_id": order_id, **overrides}


def make_purchase(row_id: int, ingredient_id: int, quantity: int = 1) -> dict:
    return {
        "id": row_id,
        "ingrediente_id": ingredient_id,
        "cantidad": quantity,
        "estado": "pendiente",
    }


def test_ticket_header_uses_lowest_line_number(spark, shop):
    lines = [
        make_order_line(
            "A",
            1000,
            nombre="Late",
            pizza_name="Uno",
            pizza_size="L",
            quantity=2,
            total_price=0.1,
        ),
        make_order_line(
            "A",
            10,
            nombre="Late",
            pizza_name="Uno",
            pizza_size="L",
            quantity=2,
            total_price=0.2,
        ),
        make_order_line(
            "A",
            -1,
            pizza_size="XXL",
            estado="cancelado",
            created_at=None,
            total_price=0,
        ),
        make_order_line("a", nombre="Leo", pizza_name="Dos", pizza_size="S"),
    ]
    assert collect_rows(orders.order_tickets(spark, shop(ordenes=lines))) == [
        (
            "A",
            None,
            "cancelado",
            "till@shop.example",
            None,
            3,
            0.3,
            "XXL x1, Uno Grande x2, Uno Grande x2",
        ),
        (
            "a",
            "Leo",
            "pendiente",
            "till@shop.example",
            DEFAULT_TIMESTAMP,
            1,
            10,
            "Dos Pequeña x1",
        ),
    ]


def test_cashier_match_ignores_case_and_accents_but_not_whitespace(spark, shop):
    lines = [
        make_order_line("A", correo_cajero="Aná@x"),
        make_order_line("B", correo_cajero=" ana@x"),
        make_order_line("C"),
    ]
    requests = [
        make_request(seq, "order.by_cashier", {"correo": email})
        for seq, email in enumerate(["ANA@X", "ana@x", None])
    ]
    report = orders.orders_by_cashier(spark, shop(ordenes=lines, solicitudes=requests))
    assert collect_rows(report) == [("A", 1, "Aná@x", 10, "pendiente", 2)]


def test_form_validation_is_stricter_than_service_validation(spark, shop):
    form_fields = {"nombre": "Leo", "pizza_name": "Uno", "modo_entrega": "Domicilio"}
    requests = [
        make_order_request(1, None, None, **form_fields, total_price="0"),
        make_order_request(
            2,
            None,
            None,
            **form_fields | {"modo_entrega": "domicilio"},
            pizza_size=" ",
            quantity=0,
        ),
        make_order_request(3, None, None, **form_fields, total_price="2,5"),
        make_request(4, "order.create", "{"),
    ]
    assert collect_rows(
        quality.validate_order_forms(spark, shop(solicitudes=requests))
    ) == [
        (1, True, True, ""),
        (2, True, False, "pizza_size,quantity,orden_direccion"),
        (3, False, False, "total_price"),
        (
            4,
            False,
            False,
            "nombre,pizza_name,pizza_size,quantity,unit_price,total_price,modo_entrega",
        ),
    ]


def test_ingredient_update_rejects_name_already_taken(spark, shop):
    renames = [
        (1, " Sal "),
        (2, "SAL"),
        (2, "pina"),
        (2, "item 1"),
        (7, "Miel"),
        (1, "sal"),
    ]
    body = {
        "unidad_medida": "g",
        "costo_unitario": 1.005,
        "vida_util": 3,
        "proveedor": " ",
    }
    requests = [
        make_request(
            seq, "ingredient.update", body | {"nombre": name}, ingrediente_id=row_id
        )
        for seq, (row_id, name) in enumerate(renames)
    ]
    assert collect_rows(
        catalog.update_ingredients(
            spark, shop(ingredientes=INGREDIENTS, solicitudes=requests)
        )
    ) == [
        (1, "sal", "g", 1.01, None, 3, "", True, 5),
        (2, "Item 2", "kg", 1, None, None, None, True, None),
        (7, "Piña", "kg", 1, None, None, None, False, None),
    ]


def test_unmatched_email_does_not_fall_back_to_phone(spark, shop):
    users = [
        make_user(1, email=" A@x.example", estado="inactivo"),
        make_user(2, email="a@x.example"),
        make_user(3, telefono=" 7"),
    ]
    lookups = [
        ("a@X.example\t", None),
        ("b@x.example", "5552"),
        (" ", " 5552 "),
        (None, " 7"),
        (None, " "),
    ]
    requests = [
        make_request(seq, "user.find", {"email": row[0], "telefono": row[1]})
        for seq, row in enumerate(lookups)
    ]
    assert collect_rows(
        staff.match_users(spark, shop(usuarios=users, solicitudes=requests))
    ) == [
        (0, "email", 1, "User 1", "cajero", "inactivo"),
        (1, "email", None, None, None, None),
        (2, "telefono", 2, "User 2", "cajero", "activo"),
        (3, "telefono", None, None, None, None),
        (4, None, None, None, None, None),
    ]


def test_purchase_order_detail_excludes_unknown_ingredients(spark, shop):
    data_dir = shop(
        ingredientes=INGREDIENTS,
        pedidos=[make_purchase(1, 7, -2), make_purchase(2, 99)],
    )
    assert collect_rows(purchasing.purchase_order_detail(spark, data_dir)) == [
        (1, 7, "Piña", -2, "pendiente")
    ]


def test_inserts_purchase_orders_and_updates_status_of_existing_ones_only(spark, shop):
    inserts = [
        (ingredient_id, {"cantidad": quantity, "estado": ""})
        for ingredient_id, quantity in ((7, "0"), (1, 2**31), (99, 1), (1, 2.0))
    ]
    status_updates = [
        (5, "cancelado"),
        (5, "pendiente"),
        (3, "Entregado"),
        (6, "entregado"),
    ]
    requests = [
        *(
            make_request(seq, "purchase.create", body, ingrediente_id=ingredient_id)
            for seq, (ingredient_id, body) in enumerate(inserts)
        ),
        *(
            make_request(9 + i, "purchase.status", {"estado": row[1]}, pedido_id=row[0])
            for i, row in enumerate(status_updates)
        ),
    ]
    data_dir = shop(
        ingredientes=INGREDIENTS,
        pedidos=[make_purchase(3, 1), make_purchase(5, 1)],
        solicitudes=requests,
    )
    assert collect_rows(purchasing.maintain_purchase_orders(spark, data_dir)) == [
        (3, 1, 1, "pendiente", "kept"),
        (5, 1, 1, "pendiente", "updated"),
        (6, 7, 0, "pendiente", "inserted"),
        (7, 1, 2, "pendiente", "inserted"),
    ]


def test_supplier_item_creation_is_idempotent_and_leaves_inventory_unchanged(
    spark, shop, tmp_path
):
    item = {"nombre": " ", "stock_actual": "-3", "proveedor": "🍕" * 100}
    bodies = [
        item,
        item | {"stock_actual": 2**31},
        {"nombre": "", "stock_actual": 0, "proveedor": "x" * 101},
        item,
    ]
    requests = [
        make_request(seq, "item.create", body) for seq, body in enumerate(bodies)
    ]
    data_dir = shop(ingredientes=INGREDIENTS, **{SUPPLIER_REQUESTS: requests})
    assert collect_rows(
        purchasing.create_supplier_items(spark, data_dir, str(tmp_path / "once"))
    ) == [
        (0, "OK", "", 8, " ", -3, "🍕" * 100),
        (1, "INVALID", "stock_actual", None, None, None, None),
        (2, "INVALID", "nombre,proveedor", None, None, None, None),
        (3, "OK", "", 9, " ", -3, "🍕" * 100),
    ]
    assert purchasing.create_supplier_items(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    ).isEmpty()
    snapshot = Snapshot.open(spark, str(tmp_path / "twice"))
    table_names = (
        purchasing.SUPPLIER_ITEMS,
        purchasing.SUPPLIER_QUARANTINE,
        "ingredientes",
    )
    assert [snapshot[name].count() for name in table_names] == [5, 2, 3]


def test_duplicate_key_audit_trims_keys_and_ignores_case_and_accents(spark, shop):
    emails = [None, None, " ", "", "a@x", " Á@X"]
    data_dir = shop(
        stock=[
            make_lot(3, 1, 0, lote="ñ"),
            make_lot(2, 1, 5, lote=" N"),
            make_lot(9, 1, 5, lote="n"),
            make_lot(4, 2, 5, lote="n"),
        ],
        recetas=[
            make_recipe(1, tipo_pizza="X", activa=False),
            make_recipe(2, tipo_pizza="X"),
        ],
        repartidores=[
            {"repartidor_id": courier_id, "correo": email}
            for courier_id, email in enumerate(emails)
        ],
        **{
            LEDGER: [
                make_ledger_entry(1, 1, 1, fecha_movimiento=None),
                make_ledger_entry(2, 1, 1, fecha_movimiento=None),
                make_ledger_entry(3, 1, 1),
            ]
        },
    )
    duplicates = collect_rows(quality.audit_duplicate_keys(spark, data_dir))
    assert duplicates == [
        (LEDGER, 2, 1, 2),
        ("repartidores", 5, 4, 2),
        ("stock", 3, 2, 3),
        ("stock", 9, 2, 3),
    ]


def test_reference_is_inactive_only_if_all_parent_rows_are_inactive(spark, shop):
    users = [
        make_user(1, email="a@x", estado="inactivo"),
        make_user(2, email=" A@x"),
        make_user(3, email="b@x", estado="Inactivo"),
    ]
    data_dir = shop(
        ingredientes=INGREDIENTS,
        stock=[make_lot(1, 1, 0), make_lot(2, 7, 0), make_lot(3, 99, 0)],
        usuarios=users,
        ordenes=[
            make_order_line("A", 1, correo_cajero="a@x"),
            make_order_line("A", 2, correo_cajero="B@x ", receta_id=1),
        ],
        domicilios=[make_delivery(1), make_delivery(2, "a")],
    )
    assert collect_rows(quality.audit_references(spark, data_dir)) == [
        ("domicilios.order_id", 2, 0, 1, 0),
        ("domicilios.repartidor_id", 2, 2, 0, 0),
        ("movimientos_inventario.ingrediente_id", 0, 0, 0, 0),
        ("ordenes.correo_cajero", 2, 0, 0, 1),
        ("ordenes.receta_id", 2, 1, 1, 0),
        ("pedidos.ingrediente_id", 0, 0, 0, 0),
        ("receta_ingredientes.ingrediente_id", 0, 0, 0, 0),
        ("stock.ingrediente_id", 3, 0, 1, 1),
    ]


def test_actor_audit_reports_first_violation_per_request(spark, shop):
    users = [
        make_user(1, email="boss@x", rol="ADMIN", estado="inactivo"),
        make_user(2, email="Boss@x"),
        make_user(3, email="a@x"),
    ]
    cases = [
        ("stock.issue", " BOSS@x"),
        ("stock.issue", None),
        ("order.delete", "Boss@x"),
        ("order.update", "A@x"),
    ]
    cases += [
        ("order.update", "a@x"),
        ("order.patch", "A@x"),
        ("user.delete", "nobody@x"),
    ]
    requests = [
        make_request(seq, operation, actor=actor, order_id="A")
        for seq, (operation, actor) in enumerate(cases)
    ]
    lines = [
        make_order_line("A", 1, correo_cajero="a@x"),
        make_order_line("A", 2, correo_cajero="A@x"),
    ]
    assert collect_rows(
        quality.audit_actors(
            spark, shop(usuarios=users, ordenes=lines, solicitudes=requests)
        )
    ) == [
        (1, "stock.issue", "UNKNOWN_ACTOR", None),
        (2, "order.delete", "WRONG_ROLE", 1),
        (3, "order.update", "NOT_OWNER", 3),
    ]


def test_kitchen_load_counts_each_line_in_three_sliding_windows(spark, shop, tmp_path):
    def timestamp_at(minutes: int) -> datetime:
        return DEFAULT_TIMESTAMP + timedelta(minutes=minutes)

    requests = [
        make_order_request(1, None, None),
        make_order_request(2, None, None, quantity=3) | {"ts": timestamp_at(20)},
    ]
    data_dir = shop(
        solicitudes=[*requests, make_order_request(3, None, None, total_price=None)]
    )
    assert collect_rows(
        order_streams.stream_kitchen_load(spark, data_dir, str(tmp_path))
    ) == [
        (timestamp_at(-20), False, 1, 1, 10),
        (timestamp_at(-10), False, 1, 1, 10),
        (timestamp_at(0), False, 2, 4, 20),
        (timestamp_at(10), False, 1, 3, 10),
        (timestamp_at(20), False, 1, 3, 10),
    ]


def test_delivery_reconciliation_reports_each_finding_type(spark, shop, tmp_path):
    lines = [make_order_line(order_id, modo_entrega="domicilio") for order_id in "ABCD"]
    lines += [
        make_order_line("E"),
        make_order_line("E", 2, modo_entrega="domicilio"),
        make_order_line("A", 2, estado="entregado"),
    ]
    deliveries = [
        make_delivery(1, estado=" PENDIENTE"),
        make_delivery(2, "B"),
        make_delivery(3, "C"),
        make_delivery(4, "C"),
        make_delivery(5, "a"),
    ]
    report = order_streams.stream_delivery_reconciliation(
        spark, shop(ordenes=lines, domicilios=deliveries), str(tmp_path)
    )
    assert collect_rows(report) == [
        ("A", 1, 1, "OK"),
        ("B", 1, 2, "STATUS_DIFFERS"),
        ("C", 2, 4, "DUPLICATE"),
        ("D", 0, None, "NO_DELIVERY"),
        ("a", 1, 5, "NO_ORDER"),
    ]
