"""Example-based tests for the back-office rules, focusing on the tables that jobs write alongside their reports."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from ovenbird.operators.validation import validate_supplier_items
from ovenbird.plans import catalog, inventory, orders, quality, recipes, staff
from ovenbird.plans.common import QUARANTINE
from ovenbird.schemas import LEDGER
from ovenbird.sources.snapshots import Snapshot
from tests.support.compare import collect_rows
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_ledger_entry,
    make_ingredient,
    make_lot,
    make_movement_request,
    make_order_request,
    make_order_line,
    make_recipe,
    make_recipe_line,
    make_request,
    make_user,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def run(spark, shop, new_path):
    """Provide a helper that runs a job on the given rows and returns its report and output snapshot."""

    def run_job(job, **tables):
        out_dir = str(new_path())
        return job(spark, shop(**tables), out_dir), Snapshot.open(spark, out_dir)

    return run_job


def test_alerts_are_written_in_urgency_order_with_summary(run):
    lots = [
        make_lot(lot_id, 1, qty, min_threshold=10)
        for lot_id, qty in enumerate([10.01, 10, 5, 4.99, 0])
    ]
    _, out = run(inventory.stock_alerts, ingredientes=[make_ingredient(1)], stock=lots)
    alerts = out["stock_alerts"].select("urgencia", "deficit").collect()
    assert alerts == [
        ("CRITICA", 10),
        ("ALTA", Decimal("5.01")),
        ("MEDIA", 0),
        ("MEDIA", 5),
    ]
    assert collect_rows(out["alert_summary"]) == [(4, 1, 1, 2)]


def test_movement_summary_requires_both_dates_and_history_filters_are_optional(
    spark, shop
):
    ledger = [
        make_ledger_entry(1, 1, 1),
        make_ledger_entry(2, 1, 1, tipo_movimiento="ENTRADA", fecha_movimiento=None),
        make_ledger_entry(3, 2, 1),
    ]
    data_dir = shop(
        ingredientes=[make_ingredient(1), make_ingredient(2)], **{LEDGER: ledger}
    )
    with pytest.raises(ValueError, match="both the start and the end"):
        inventory.movement_summary(spark, data_dir, end=None)
    assert inventory.movement_summary(
        spark, data_dir, DEFAULT_TIMESTAMP.date(), DEFAULT_TIMESTAMP.date()
    ).isEmpty()
    history_df = inventory.movement_history(
        spark, data_dir, ingredient_id=1, kind=None, start=None, end=None
    )
    assert collect_rows(history_df, "position", "id") == [(1, 1), (2, 2)]


def test_cost_history_has_no_gaps_or_overlaps(run):
    def make_cost_update(seq, cost, timestamp):
        body = {
            "nombre": "Sal",
            "unidad_medida": "kg",
            "costo_unitario": cost,
            "vida_util": 1,
        }
        return make_request(
            seq, "ingredient.update", body, ingrediente_id=1, ts=timestamp
        )

    earlier = DEFAULT_TIMESTAMP - timedelta(days=1)
    updates = [
        make_cost_update(1, 2, DEFAULT_TIMESTAMP),
        make_cost_update(2, 3, DEFAULT_TIMESTAMP),
        make_cost_update(3, 4, earlier),
    ]
    _, out = run(
        inventory.issue_costs_as_of,
        ingredientes=[make_ingredient(1)],
        solicitudes=updates,
    )
    periods = collect_rows(
        out["cost_history"], "valid_from", "valid_to", "costo_unitario"
    )
    assert periods == [
        (None, earlier, 1),
        (earlier, DEFAULT_TIMESTAMP, 4),
        (DEFAULT_TIMESTAMP, None, 3),
    ]


def test_recipe_documents_nest_their_lines_in_order(run):
    _, out = run(
        recipes.recipe_catalog,
        recetas=[make_recipe(1, tipo_pizza="Zeta"), make_recipe(2, tipo_pizza="Ágora")],
        ingredientes=[
            make_ingredient(1, nombre="Sal"),
            make_ingredient(2, nombre="Ñame", costo_unitario=8),
        ],
        receta_ingredientes=[
            make_recipe_line(1, 2, 1, 2),
            make_recipe_line(2, 2, 2, 0.25),
        ],
    )
    part_files = sorted(
        Path(out.folder.removeprefix("file:")).glob("recipe_documents/*/*.json")
    )
    first, second = (
        json.loads(line)
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    )
    expected_line = {
        "ingrediente_id": 2,
        "nombre": "Ñame",
        "cantidad_requerida": 0.25,
        "unidad_medida": "kg",
        "costo_unitario": 8,
    }
    assert (first["receta_id"], first["costo_estimado"], first["ingredientes"][0]) == (
        2,
        4,
        expected_line,
    )
    assert second["ingredientes"] == []


@pytest.mark.parametrize("courier_status", ["activo", "ocupado"])
def test_order_gets_one_delivery_and_is_saved_even_without_courier(run, courier_status):
    home_delivery = {"modo_entrega": "domicilio", "orden_direccion": "Calle 1"}
    requests = [
        make_order_request(seq, "A", None, **home_delivery)
        | {"ts": datetime(2024, 1, 2, 4, 30)}
        for seq in (1, 2)
    ]
    couriers = [{"repartidor_id": 7, "estado": courier_status}]
    _, out = run(
        orders.place_orders,
        solicitudes=requests,
        ordenes=[make_order_line("B", **home_delivery)],
        repartidores=couriers,
    )
    assert collect_rows(out["ordenes"], "order_id", "line_no") == [
        ("A", 1),
        ("A", 2),
        ("B", 1),
    ]
    deliveries = collect_rows(
        out["domicilios"],
        "order_id",
        "fecha_asignacion",
        "hora_entrega",
        "repartidor_id",
    )
    quarantined = collect_rows(out["delivery_quarantine"], "order_id")
    assert (deliveries, quarantined) == (
        ([("A", date(2024, 1, 1), "01:30:00", 7)], [])
        if courier_status == "activo"
        else ([], [("A",)])
    )


def test_patch_clears_optional_fields_but_not_required_fields(run):
    bodies = [{"nombre": None}, {}, {"orden_direccion": "New", "estado": None}]
    patches = [
        make_request(seq, "order.patch", body, order_id="A")
        for seq, body in enumerate(bodies)
    ]
    _, out = run(
        orders.patch_orders,
        ordenes=[make_order_line("A", nombre="Eva", orden_direccion="Old")],
        solicitudes=patches,
    )
    assert collect_rows(out["ordenes"], "nombre", "orden_direccion", "estado") == [
        (None, "Old", "pendiente")
    ]
    assert collect_rows(out[QUARANTINE], "seq", "errors") == [
        (2, [("estado", "INVALID")])
    ]


def test_order_can_only_be_deleted_by_its_cashier(run):
    requests = [
        make_request(1, "order.delete", order_id="B", actor="other@shop.example"),
        make_request(2, "order.delete", order_id="A"),
    ]
    _, out = run(
        orders.delete_orders,
        ordenes=[make_order_line("A"), make_order_line("A", 2), make_order_line("B")],
        solicitudes=requests,
    )
    assert collect_rows(out["ordenes"], "order_id") == [("B",)]
    assert collect_rows(out[QUARANTINE], "seq", "outcome") == [(1, "FORBIDDEN")]


@pytest.mark.parametrize(
    ("text", "found"), [("JOSE", "A"), ("j_s%", "A"), ("\\", "B"), ("", "AB")]
)
def test_search_ignores_case_and_accents(spark, shop, text, found):
    data_dir = shop(
        ordenes=[
            make_order_line("A", nombre="José"),
            make_order_line("B", nombre="a\\b"),
            make_order_line("C"),
        ]
    )
    assert collect_rows(
        orders.search_orders(spark, data_dir, text), "order_id"
    ) == list(zip(found))


def test_saving_recipe_replaces_lines_and_assigns_new_ids(run):
    def make_recipe_body(pizza_type, *ingredient_ids):
        lines = [
            {"ingrediente_id": ingredient_id, "cantidad_requerida": 1}
            for ingredient_id in ingredient_ids
        ]
        return {
            "nombre": pizza_type,
            "tipo_pizza": pizza_type,
            "tamano": "GRANDE",
            "precio_base": 9,
            "tolerancia_merma": 0,
            "ingredientes": lines,
        }

    _, out = run(
        catalog.save_recipes,
        ingredientes=[
            make_ingredient(1),
            make_ingredient(2),
            make_ingredient(3, activo=False),
        ],
        recetas=[make_recipe(1)],
        receta_ingredientes=[make_recipe_line(5, 1, 1, 3)],
        solicitudes=[
            make_request(
                1, "recipe.update", make_recipe_body("Edited", 2, 2), receta_id=1
            ),
            make_request(2, "recipe.create", make_recipe_body("New", 1, 3)),
            make_request(3, "recipe.create", make_recipe_body("New", 1)),
        ],
    )
    assert collect_rows(out["recetas"], "id", "nombre", "tolerancia_merma") == [
        (1, "Edited", 0),
        (2, "New", 5),
    ]
    assert collect_rows(
        out["receta_ingredientes"], "id", "receta_id", "ingrediente_id"
    ) == [(6, 1, 2), (7, 1, 2), (8, 2, 1)]
    assert collect_rows(out[QUARANTINE], "seq", "outcome") == [(2, "INVALID_REFERENCE")]


def test_soft_deleting_recipe_unblocks_later_ingredient_deletion(run):
    entities = ["ingredient", "recipe", "ingredient", "ingredient"]
    outcomes_df, out = run(
        catalog.retire_catalog_entries,
        ingredientes=[make_ingredient(1), make_ingredient(2)],
        recetas=[make_recipe(1)],
        receta_ingredientes=[make_recipe_line(1, 1, 1, 1)],
        solicitudes=[
            make_request(seq, f"{entity}.delete", ingrediente_id=1, receta_id=1)
            for seq, entity in enumerate(entities)
        ],
    )
    assert collect_rows(outcomes_df, "seq", "outcome") == list(
        enumerate(["IN_RECIPE", "OK", "OK", "NOT_FOUND"])
    )
    assert collect_rows(out["ingredientes"], "id", "activo") == [(1, False), (2, True)]
    assert collect_rows(out["recetas"], "id", "activa") == [(1, False)]


def test_purge_cascades_to_purchase_orders_but_is_blocked_by_lots(run):
    outcomes_df, out = run(
        catalog.purge_retired_ingredients,
        ingredientes=[
            make_ingredient(1, activo=False),
            make_ingredient(2, activo=False),
            make_ingredient(3),
        ],
        stock=[make_lot(1, 2, 0)],
        pedidos=[
            {"id": i, "ingrediente_id": i, "cantidad": 1, "estado": "pendiente"}
            for i in (1, 2, 3)
        ],
    )
    assert collect_rows(outcomes_df) == [(1, "DELETED", 1), (2, "REFERENCED_ROW", 0)]
    assert (
        collect_rows(out["ingredientes"], "id")
        == collect_rows(out["pedidos"], "id")
        == [(2,), (3,)]
    )


def test_passwords_are_preserved_and_do_not_leak_to_other_outputs(run):
    # These are dummy passwords.
    user = {
        "nombre": "Eva",
        "email": "eva@shop.example",
        "telefono": "1",
        "rol": "admin",
        "estado": "activo",
    }
    bodies = [
        user,
        {**user, "rol": "cook", "password": "made-up-secret"},
        '{"password": "made-up-secret", "nom',
    ]
    updates = [
        make_request(seq, "user.update", body, usuario_id=1)
        for seq, body in enumerate(bodies)
    ]
    report_df, out = run(
        staff.maintain_users, usuarios=[make_user(1)], solicitudes=updates
    )
    assert collect_rows(out["usuarios"], "nombre", "password") == [
        ("Eva", "made-up-hash")
    ]
    assert collect_rows(out[QUARANTINE], "seq") == [(1,), (2,)]
    assert "made-up" not in repr([report_df.collect(), out[QUARANTINE].collect()])


def test_validation_cleans_valid_requests_and_leaves_invalid_requests_unchanged(run):
    requests = [
        make_movement_request(1, "stock.issue", 1, "1.0005", motivo=" Merma\t"),
        make_movement_request(2, "stock.issue", 0, "2,5"),
    ]
    _, out = run(quality.validate_stock_requests, solicitudes=requests)
    assert collect_rows(out["passed_requests"], "seq", "motivo", "cantidad") == [
        (1, "Merma", Decimal("1.001"))
    ]
    expected_errors = [("ingrediente_id", "INVALID"), ("cantidad", "INVALID")]
    assert collect_rows(out["failed_requests"], "cuerpo", "errors") == [
        (requests[1]["cuerpo"], expected_errors)
    ]


def test_column_audit_reports_each_violated_rule(spark, shop):
    lines = [
        make_order_line("A", pizza_size="XXL", nombre="ñ" * 100),
        make_order_line("B", nombre="ñ" * 101, estado=None),
    ]
    violations_df = quality.audit_column_rules(
        spark, shop(ordenes=lines, stock=[make_lot(1, 1, 10**8)])
    ).filter("violations > 0")
    assert collect_rows(violations_df) == [
        ("ordenes", "estado", "NULL", 1),
        ("ordenes", "nombre", "LENGTH", 1),
        ("ordenes", "pizza_size", "DOMAIN", 1),
        ("stock", "cantidad_disponible", "RANGE", 1),
    ]


def test_supplier_item_requires_all_three_fields(spark):
    bodies = [
        {"nombre": " ", "stock_actual": 0, "proveedor": "Peña"},
        {"nombre": "", "stock_actual": "x"},
    ]
    requests_df = spark.createDataFrame(
        enumerate(map(json.dumps, bodies)), "seq long, cuerpo string"
    )
    invalid_fields = collect_rows(
        validate_supplier_items(requests_df), "seq", "errors.field"
    )
    assert invalid_fields == [(0, []), (1, ["nombre", "stock_actual", "proveedor"])]
