"""Query customer orders, and apply defaults and prices to incoming order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode_outer,
    expr,
    floor,
    isnotnull,
    isnull,
    like,
    lit,
    min_by,
    nullifzero,
    sort_array,
    when,
    zeroifnull,
)

from ovenbird.functions.dates import to_epoch_millis
from ovenbird.functions.kitchen import size_code, size_label
from ovenbird.functions.numbers import to_number, to_truncated_int
from ovenbird.functions.text import (
    fold_case_and_accents,
    ordered_string_agg,
    parse_comma_list,
    null_if_empty,
    default_if_empty,
)
from ovenbird.operators.inventory import select_ingredient_columns
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.verdicts import body_field, with_parsed_body

LINES_PER_PAGE = 1000


def first_line_aggs(*columns: str) -> list[Column]:
    """Build aggregate expressions that take order-level values from the lowest ``line_no``, even if they are null."""
    return [min_by(column, "line_no").alias(column) for column in columns]


def get_order_headers(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order, with the given columns from its first line."""
    return orders.groupBy("order_id").agg(*first_line_aggs(*columns))


def build_order_tickets(orders: DataFrame) -> DataFrame:
    """Build one ticket per order, with its total and its items as text, such as "Hawaiana Grande x2".

    Lines are pre-aggregated by page, so the final task for a very large order only merges partial results.
    """

    def aggregate_lines(df: DataFrame, *extra_keys: Column) -> DataFrame:
        return df.groupBy("order_id", *extra_keys).agg(
            *first_line_aggs(
                "line_no", "nombre", "estado", "correo_cajero", "created_at"
            ),
            F.sum("lines").alias("lines"),
            F.sum("total").alias("total"),
            ordered_string_agg("pizzas", ", ", "line_no").alias("pizzas"),
        )

    item_label = concat_ws(
        " ", "pizza_name", size_label(col("pizza_size")), expr("concat('x', quantity)")
    )
    items = orders.withColumns(
        {"lines": lit(1), "total": col("total_price"), "pizzas": item_label}
    )
    return aggregate_lines(
        aggregate_lines(items, floor(col("line_no") / LINES_PER_PAGE))
    ).drop("line_no")


def search_orders(orders: DataFrame, text: str) -> DataFrame:
    """Find lines whose customer name contains ``text``, ignoring case and accents. ``_`` and ``%`` are wildcards."""
    pattern = "%" + text.replace("\\", "\\\\") + "%"
    return orders.filter(
        like(fold_case_and_accents("nombre"), fold_case_and_accents(lit(pattern)))
    )


def get_orders_by_cashier(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the order lines whose cashier email matches a request's ``correo``, with the matching request count."""
    request_counts = requests.groupBy(
        fold_case_and_accents("correo").alias("_cashier")
    ).agg(count("*").alias("requests"))
    return skew_safe_join(
        orders.withColumn("_cashier", fold_case_and_accents("correo_cajero")),
        request_counts,
        "_cashier",
        "inner",
    ).drop("_cashier")


def get_order_allergens(
    orders: DataFrame, recipe_lines: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return each order's allergens and its count of lines with no matching recipe. Inactive records are included."""
    allergens = select_ingredient_columns(ingredients, "alergenos").withColumn(
        "alergenos", parse_comma_list("alergenos")
    )
    recipe_allergens = (
        recipe_lines.join(allergens, "ingrediente_id", "left")
        .select("receta_id", explode_outer("alergenos").alias("allergen"))
        .groupBy("receta_id")
        .agg(collect_set("allergen").alias("allergens"))
    )
    return (
        skew_safe_join(
            orders.select("order_id", "receta_id"), recipe_allergens, "receta_id"
        )
        .select(
            "order_id",
            isnull("allergens").alias("untraced"),
            explode_outer("allergens").alias("allergen"),
        )
        .groupBy("order_id")
        .agg(
            array_join(sort_array(collect_set("allergen")), ", ").alias("alergenos"),
            count_if("untraced").alias("untraced_lines"),
        )
    )


def _parse_request_amount(field: str) -> Column:
    """Parse a numeric field of the request body, returning null if it is malformed or too large for an order."""
    number = to_number(body_field(field))
    return when(F.abs(number) < 10**8, number)


def apply_order_line_defaults(requests: DataFrame) -> DataFrame:
    """Fill in defaults and order ids for new order lines and normalize their size. The submitted total is trusted.

    ``complete`` indicates whether a line has the size and total required for it to be accepted.
    """
    total_price = F.round(_parse_request_amount("total_price"), 2)
    return with_parsed_body(requests).withColumns(
        {
            "order_id": default_if_empty(
                "order_id",
                concat_ws("-", lit("ORD"), to_epoch_millis(col("ts")), "seq"),
            ),
            "pizza_id": body_field("pizza_id"),
            "pizza_size": size_code(body_field("pizza_size")),
            "quantity": coalesce(
                F.round(nullifzero(_parse_request_amount("quantity"))).cast("int"),
                lit(1),
            ),
            "unit_price": zeroifnull(F.round(_parse_request_amount("unit_price"), 2)),
            "total_price": total_price,
            "modo_entrega": default_if_empty(body_field("modo_entrega"), "para_llevar"),
            "estado": lit("pendiente"),
            **{
                field: null_if_empty(body_field(field))
                for field in (
                    "pizza_name",
                    "pizza_category",
                    "nombre",
                    "orden_direccion",
                )
            },
            "complete": isnotnull(null_if_empty(body_field("pizza_size")))
            & isnotnull(total_price),
        }
    )


def normalize_order_lines(requests: DataFrame) -> DataFrame:
    """Return the complete lines from :func:`apply_order_line_defaults`, adding the size label printed on tickets."""
    lines = (
        apply_order_line_defaults(requests)
        .filter("complete")
        .drop("body", "cuerpo", "complete")
    )
    return lines.withColumn("size_label", size_label(col("pizza_size")))


def price_order_lines(requests: DataFrame, menu: DataFrame) -> DataFrame:
    """Price new order lines from the menu. ``difference`` is the submitted total minus the menu total."""
    requested_lines = with_parsed_body(requests).select(
        "seq",
        body_field("pizza_name").alias("tipo"),
        body_field("pizza_size").alias("tamano"),
        coalesce(nullifzero(to_truncated_int(body_field("quantity"))), lit(1)).alias(
            "quantity"
        ),
        F.round(_parse_request_amount("total_price"), 2).alias("sent_total"),
    )
    return skew_safe_join(requested_lines, menu, ["tipo", "tamano"]).selectExpr(
        "seq",
        "quantity",
        "receta_id",
        "precio_base AS unit_price",
        "precio_base * quantity AS total_price",
        "sent_total - precio_base * quantity AS difference",
    )
