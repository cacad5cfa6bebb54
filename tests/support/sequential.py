"""Sequential pure-Python reference implementation of the back office. The batch jobs must match its results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from ovenbird import schemas
from ovenbird.schemas import ISSUE, LEDGER, PRIMARY_KEYS, RECEIPT, REQUESTS
from tests.support import fields
from tests.support.fields import Body, RequestRejectedError, ensure
from tests.support.tables import read_tables

_UNACCENT_MAP = str.maketrans("áéíóúüñ", "aeiouun")


def fold_case_and_accents(text: str | None) -> str | None:
    return text and text.lower().translate(_UNACCENT_MAP)


def _nulls_first_key(column: str):
    return lambda row: (row[column] is not None, row[column], row["id"])


def _to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _recipe_key(recipe: dict) -> tuple:
    return fold_case_and_accents(recipe["tipo_pizza"]), fold_case_and_accents(
        recipe["tamano"]
    )


class BackOfficeSimulator:
    """Replay the given operations from a dataset's request log, storing each request and its results in ``answers``."""

    def __init__(self, data_dir: str, *operations: str):
        self.tables = read_tables(data_dir)
        self.last_ids = {}
        for table, key in PRIMARY_KEYS.items():
            self.tables[table].sort(
                key=lambda row, key=key: [row[column] for column in key]
            )
        self.answers = [
            row for row in self.tables[REQUESTS] if row["operacion"] in operations
        ]
        for request in sorted(self.answers, key=lambda row: row["seq"]):
            try:
                getattr(self, request["operacion"].replace(".", "_"))(
                    request, Body.parse(request["cuerpo"])
                )
                request["outcome"] = "OK"
            except RequestRejectedError as rejection:
                request["outcome"] = str(rejection)

    def rows(self, table: str, column: str, value) -> list[dict]:
        return [row for row in self.tables[table] if row[column] == value]

    def find(
        self,
        table: str,
        row_id,
        flag_column: str | None = None,
        outcome: str = "NOT_FOUND",
    ) -> dict:
        matches = self.rows(table, PRIMARY_KEYS[table][0], row_id)
        ensure(matches and (flag_column is None or matches[0][flag_column]), outcome)
        return matches[0]

    def remove(self, table: str, rows_to_delete: list[dict]) -> None:
        self.last_id(table)
        self.tables[table] = [
            row
            for row in self.tables[table]
            if not any(row is other for other in rows_to_delete)
        ]

    def last_id(self, table: str):
        """Return the table's ID high-water mark. IDs are never reused, even if the highest one is deleted."""
        if table not in self.last_ids:
            self.last_ids[table] = max(
                (row[PRIMARY_KEYS[table][0]] for row in self.tables[table]), default=0
            )
        return self.last_ids[table]

    def insert(self, table: str, **row) -> dict:
        row[PRIMARY_KEYS[table][0]] = self.last_ids[table] = self.last_id(table) + 1
        self.tables[table].append(row)
        return row

    def ensure_free(
        self, rows: list[dict], key_fn, values: dict, target_row: dict | None
    ) -> None:
        ensure(
            not any(
                key_fn(row) == key_fn(values) and row is not target_row for row in rows
            ),
            "DUPLICATE_ENTRY",
        )

    def balance(self, ingredient_id: int):
        return sum(
            lot["cantidad_disponible"]
            for lot in self.rows("stock", "ingrediente_id", ingredient_id)
        )

    def take(self, request: dict, ingredient_id: int, **entry) -> list[int]:
        """Record a stock issue and deduct it from lots in expiry order, nulls first. Return the IDs of lots used."""
        self.insert(
            LEDGER,
            ingrediente_id=ingredient_id,
            tipo_movimiento=ISSUE,
            fecha_movimiento=request["ts"],
            **entry,
        )
        remaining, used_lot_ids = entry["cantidad"], []
        for lot in sorted(
            self.rows("stock", "ingrediente_id", ingredient_id),
            key=_nulls_first_key("fecha_vencimiento"),
        ):
            if (allocated := min(remaining, lot["cantidad_disponible"])) > 0:
                lot.update(
                    cantidad_disponible=lot["cantidad_disponible"] - allocated,
                    issued=lot.get("issued", 0) + allocated,
                )
                remaining -= allocated
                used_lot_ids.append(lot["id"])
        return used_lot_ids

    def make(
        self, request: dict, recipe: dict, num_pizzas: int, reference: str
    ) -> list[tuple[dict, dict]]:
        """Atomically issue all ingredients for a batch. Return the (recipe line, ingredient) pairs used."""
        lines = [
            (line, ingredient)
            for line in self.rows("receta_ingredientes", "receta_id", recipe["id"])
            for ingredient in self.rows("ingredientes", "id", line["ingrediente_id"])
            if ingredient["activo"] and line["cantidad_requerida"] > 0
        ]
        demand = Counter()
        for line, ingredient in lines:
            demand[ingredient["id"], ingredient["nombre"]] += (
                line["cantidad_requerida"] * num_pizzas
            )
        shortages = [
            name
            for (ingredient_id, name), required in sorted(demand.items())
            if required > self.balance(ingredient_id)
        ]
        request["faltantes"] = ", ".join(shortages) if shortages else None
        ensure(not shortages, "stock_insuficiente")
        entry = {
            "motivo": f"Preparación de receta: {recipe['nombre']} x{num_pizzas}",
            "usuario": request["actor"] or "Sistema",
        }
        for line, ingredient in lines:
            self.take(
                request,
                ingredient["id"],
                cantidad=line["cantidad_requerida"] * num_pizzas,
                referencia=reference,
                **entry,
            )
        return lines

    def lots_named(self, request: dict, lot_code: str) -> list[dict]:
        return [
            lot
            for lot in self.rows("stock", "ingrediente_id", request["ingrediente_id"])
            if fold_case_and_accents(lot["lote"]) == fold_case_and_accents(lot_code)
        ]

    def stock_ingredient(self, request: dict) -> int:
        ensure((request["ingrediente_id"] or 0) > 0)
        return self.find("ingredientes", request["ingrediente_id"], "activo")["id"]

    def stock_upsert(self, request: dict, body: Body) -> None:
        values = fields.count(body)
        lot_code = body.text("lote", 50)
        new_lot = {
            "ingrediente_id": self.stock_ingredient(request),
            "lote": lot_code,
            "fecha_creacion": request["ts"],
        }
        for lot in self.lots_named(request, lot_code) or [
            self.insert("stock", **new_lot)
        ]:
            lot.update(values)

    def stock_receive(self, request: dict, body: Body) -> None:
        entry = fields.parse_movement(body)
        lot_code = body.optional("lote", 50)
        ingredient_id = self.stock_ingredient(request)
        lots_by_age = sorted(
            self.rows("stock", "ingrediente_id", ingredient_id),
            key=_nulls_first_key("fecha_creacion"),
        )
        lots = self.lots_named(request, lot_code) if lot_code else lots_by_age
        ensure(lots, "NOT_FOUND")
        lots[0]["cantidad_disponible"] += entry["cantidad"]
        lots[0]["received"] = lots[0].get("received", 0) + entry["cantidad"]
        self.insert(
            LEDGER,
            ingrediente_id=ingredient_id,
            tipo_movimiento=RECEIPT,
            fecha_movimiento=request["ts"],
            **entry,
        )

    def stock_issue(self, request: dict, body: Body) -> None:
        request["lots_used"] = 0
        entry = fields.parse_movement(body)
        ingredient_id = self.stock_ingredient(request)
        request["balance"] = float(self.balance(ingredient_id))
        ensure(entry["cantidad"] <= self.balance(ingredient_id), "stock_insuficiente")
        used_lot_ids = self.take(request, ingredient_id, **entry)
        request.update(
            balance=float(self.balance(ingredient_id)),
            lots_used=len(used_lot_ids),
            last_lot_id=used_lot_ids[-1] if used_lot_ids else None,
        )

    def recipe_prepare(self, request: dict, body: Body) -> None:
        num_pizzas = body.whole("cantidad")
        reference = (
            body.optional("referencia", 100)
            or f"ORDEN-{_to_epoch_millis(request['ts'])}"
        )
        ensure(body.text("usuario", 50) and (request["receta_id"] or 0) > 0)
        lines = self.make(
            request,
            self.find("recetas", request["receta_id"], "activa"),
            num_pizzas,
            reference,
        )
        cost = (
            sum(
                line["cantidad_requerida"] * ingredient["costo_unitario"]
                for line, ingredient in lines
            )
            * num_pizzas
        )
        request.update(
            movimientos_generados=len(lines),
            costo_total=float(cost),
            referencia=reference,
        )

    def order_create(self, request: dict, body: Body) -> None:
        order_id = (
            request.pop("order_id")
            or f"ORD-{_to_epoch_millis(request['ts'])}-{request['seq']}"
        )
        recipe_id = request.pop("receta_id") or None
        line = fields.parse_new_order_line(body)
        ensure(request["actor"] is not None)
        if recipe_id is None and line["pizza_name"]:
            matching_recipes = [
                row
                for row in self.rows("recetas", "activa", True)
                if line["pizza_name"].lower() in row["nombre"].lower()
            ]
            recipe_id = (
                min(matching_recipes, key=_recipe_key)["id"]
                if matching_recipes
                else None
            )
        request.update(order_id=order_id, receta_id=recipe_id)
        if recipe_id is not None:
            self.make(
                request,
                self.find("recetas", recipe_id, "activa"),
                line["quantity"],
                order_id,
            )
        request["line_no"] = (
            max(
                (row["line_no"] for row in self.rows("ordenes", "order_id", order_id)),
                default=0,
            )
            + 1
        )
        line.update(order_id=order_id, line_no=request["line_no"], receta_id=recipe_id)
        self.tables["ordenes"].append(
            {**line, "correo_cajero": request["actor"], "created_at": request["ts"]}
        )
        if line["modo_entrega"] == "domicilio" and line["orden_direccion"]:
            self.open_delivery(line, request["ts"] - timedelta(hours=5))

    def open_delivery(self, line: dict, local_time: datetime) -> None:
        active_couriers = [
            row
            for row in self.tables["repartidores"]
            if (row["estado"] or "").lower() == "activo"
        ]
        if active_couriers and not self.rows(
            "domicilios", "order_id", line["order_id"]
        ):
            self.insert(
                "domicilios",
                order_id=line["order_id"],
                direccion_entrega=line["orden_direccion"],
                nombre=line["nombre"],
                fecha_asignacion=local_time.date(),
                hora_entrega=f"{local_time + timedelta(hours=2):%H:%M:%S}",
                repartidor_id=active_couriers[0]["repartidor_id"],
                estado="pendiente",
            )

    def order_lines(self, request: dict) -> list[dict]:
        self.find("ordenes", request["order_id"])
        return self.rows("ordenes", "order_id", request["order_id"])

    def order_update(self, request: dict, body: Body) -> None:
        values = fields.parse_order_columns(body)
        lines = [
            line
            for line in self.order_lines(request)
            if line["line_no"] == body.number("line_no")
        ]
        ensure(lines, "NOT_FOUND")
        ensure(lines[0]["correo_cajero"] == request["actor"], "FORBIDDEN")
        lines[0].update(values, receta_id=request["receta_id"] or None)

    def order_patch(self, request: dict, body: Body) -> None:
        values = fields.order_patch(body)
        for line in self.order_lines(request):
            line.update(values)

    def order_status(self, request: dict, body: Body) -> None:
        self.order_patch(request, Body({"estado": body.get("estado")}))

    def order_delete(self, request: dict, _: Body) -> None:
        lines = self.order_lines(request)
        ensure(lines[0]["correo_cajero"] == request["actor"], "FORBIDDEN")
        self.remove("ordenes", lines)

    def sender(self, body: Body) -> dict | None:
        column = "correo" if body.get("correo") else "telefono"
        matches = (
            row
            for row in self.tables["repartidores"]
            if fold_case_and_accents(row[column])
            == fold_case_and_accents(body.get(column))
        )
        return next(matches, None) if body.get(column) else None

    def delivery_status(self, request: dict, body: Body) -> None:
        status = body.choice("nuevoEstado", schemas.ORDER_STATUSES)
        courier = self.sender(body)
        ensure(courier and courier["estado"] != "inactivo", "FORBIDDEN")
        delivery = self.find("domicilios", request["domicilio_id"])
        for row in [delivery, *self.rows("ordenes", "order_id", delivery["order_id"])]:
            row["estado"] = status

    def courier_status(self, _: dict, body: Body) -> None:
        ensure(body.raw("estado", 20))
        ensure(self.sender(body), "NOT_FOUND")
        self.sender(body)["estado"] = body.get("estado")

    def courier_delete(self, request: dict, _: Body) -> None:
        courier = self.find("repartidores", request["repartidor_id"])
        ensure(
            not self.rows("domicilios", "repartidor_id", request["repartidor_id"]),
            "REFERENCED_ROW",
        )
        self.remove("repartidores", [courier])

    def ingredient_create(self, request: dict, body: Body) -> None:
        values = fields.parse_ingredient(body)
        self.ensure_free(
            self.tables["ingredientes"],
            lambda row: fold_case_and_accents(row["nombre"]),
            values,
            None,
        )
        self.insert(
            "ingredientes",
            **values,
            activo=True,
            stock_actual=0,
            fecha_creacion=request["ts"],
        )

    def ingredient_update(self, request: dict, body: Body) -> None:
        values = fields.parse_ingredient(body)
        ingredient = self.find("ingredientes", request["ingrediente_id"], "activo")
        self.ensure_free(
            self.tables["ingredientes"],
            lambda row: fold_case_and_accents(row["nombre"]),
            values,
            ingredient,
        )
        ingredient.update(values)

    def ingredient_delete(self, request: dict, _: Body) -> None:
        ingredient = self.find("ingredientes", request["ingrediente_id"], "activo")
        ensure(
            all(
                lot["cantidad_disponible"] <= 0
                for lot in self.rows("stock", "ingrediente_id", ingredient["id"])
            ),
            "HAS_STOCK",
        )
        referencing_recipe_ids = {
            line["receta_id"]
            for line in self.rows(
                "receta_ingredientes", "ingrediente_id", ingredient["id"]
            )
        }
        ensure(
            not any(
                recipe["id"] in referencing_recipe_ids
                for recipe in self.rows("recetas", "activa", True)
            ),
            "IN_RECIPE",
        )
        ingredient["activo"] = False

    def save_recipe(
        self, request: dict, values: dict, lines: list[dict], target_row: dict | None
    ) -> None:
        for line in lines:
            self.find(
                "ingredientes", line["ingrediente_id"], "activo", "INVALID_REFERENCE"
            )
        self.ensure_free(
            self.rows("recetas", "activa", True), _recipe_key, values, target_row
        )
        target_row = target_row or self.insert(
            "recetas", activa=True, fecha_creacion=request["ts"]
        )
        target_row.update(values)
        self.remove(
            "receta_ingredientes",
            self.rows("receta_ingredientes", "receta_id", target_row["id"]),
        )
        for line in lines:
            self.insert("receta_ingredientes", receta_id=target_row["id"], **line)

    def recipe_create(self, request: dict, body: Body) -> None:
        values, lines = fields.parse_recipe(body)
        self.save_recipe(
            request,
            {**values, "tolerancia_merma": values["tolerancia_merma"] or 5},
            lines,
            None,
        )

    def recipe_update(self, request: dict, body: Body) -> None:
        self.save_recipe(
            request,
            *fields.parse_recipe(body),
            self.find("recetas", request["receta_id"], "activa"),
        )

    def recipe_delete(self, request: dict, _: Body) -> None:
        self.find("recetas", request["receta_id"], "activa")["activa"] = False

    def purchase_create(self, request: dict, body: Body) -> None:
        quantity = body.whole("cantidad", 32, False)
        status = body.choice("estado", schemas.PURCHASE_STATUSES, "pendiente")
        ingredient = self.find(
            "ingredientes", request["ingrediente_id"], outcome="INVALID_REFERENCE"
        )
        self.insert(
            "pedidos", ingrediente_id=ingredient["id"], cantidad=quantity, estado=status
        )

    def purchase_status(self, request: dict, body: Body) -> None:
        status = body.choice("estado", schemas.PURCHASE_STATUSES)
        self.find("pedidos", request["pedido_id"])["estado"] = status

    def purchase_receive(self, request: dict, body: Body) -> None:
        quantity = body.whole("cantidad", 32)
        self.find("ingredientes", request["ingrediente_id"])["stock_actual"] += quantity

    def user_create(self, request: dict, body: Body) -> None:
        values = fields.parse_user(body)
        self.ensure_free(
            self.tables["usuarios"],
            lambda row: fold_case_and_accents(row["email"].strip()),
            values,
            None,
        )
        self.insert("usuarios", **values, password="", fecha_registro=request["ts"])

    def user_update(self, request: dict, body: Body) -> None:
        values = fields.parse_user(body)
        user = self.find("usuarios", request["usuario_id"])
        self.ensure_free(
            self.tables["usuarios"],
            lambda row: fold_case_and_accents(row["email"].strip()),
            values,
            user,
        )
        user.update(values)

    def user_delete(self, _: dict, body: Body) -> None:
        email = fold_case_and_accents((body.get("email") or "").strip())
        ensure(email)
        matching_users = [
            row
            for row in self.tables["usuarios"]
            if fold_case_and_accents(row["email"].strip()) == email
        ]
        ensure(matching_users, "NOT_FOUND")
        self.remove("usuarios", matching_users)


def expected_households(orders: list[dict]) -> list[tuple]:
    """Return (customer, household, member count, address count) rows using BFS over the customer-address graph."""
    neighbours = defaultdict(set)
    for line in orders:
        name, address = (
            fold_case_and_accents((line[column] or "").strip())
            for column in ("nombre", "orden_direccion")
        )
        if name:
            neighbours["customer", name].update(
                [("address", address)] if address else []
            )
        if name and address:
            neighbours["address", address].add(("customer", name))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        members = [name for node_type, name in component if node_type == "customer"]
        rows += [
            (name, min(members), len(members), len(component) - len(members))
            for name in members
        ]
    return rows
