"""Order cancellation prediction."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ovenbird.functions.dates import DateLike, timestamp_literal
from ovenbird.operators.orders import first_line_aggs
from ovenbird.sources.scratch import materialize

# Features available at order time. Each has low cardinality, which bounds the number of distinct feature vectors.
FEATURES = {
    "home_delivery": "modo_entrega = 'domicilio'",
    "no_address": "modo_entrega = 'domicilio' AND coalesce(trim(orden_direccion), '') = ''",
    "no_name": "coalesce(trim(nombre), '') = ''",
    "log_lines": "round(ln(lines), 1)",
    "log_total": "round(2 * log1p(abs(total))) / 2",
    **{f"hour_{hour}": f"hour(created_at) = {hour}" for hour in range(24)},
}

# L2 regularization strength, roughly equivalent to a prior of this many uninformative orders.
PRIOR_ORDERS = 20


def predict_cancellation(orders: DataFrame, cutoff: DateLike) -> DataFrame:
    """Fit a logistic regression on delivered or cancelled orders before ``cutoff`` and score those at or after it."""
    order_headers = orders.groupBy("order_id").agg(
        *first_line_aggs(
            "created_at", "estado", "modo_entrega", "orden_direccion", "nombre"
        ),
        count("*").alias("lines"),
        F.sum("total_price").alias("total"),
    )
    labeled_orders = materialize(
        order_headers.filter(
            "created_at IS NOT NULL AND estado IN ('entregado', 'cancelado')"
        )
        .withColumn("scored", col("created_at") >= timestamp_literal(cutoff))
        .selectExpr(
            "order_id",
            "scored",
            "estado = 'cancelado' AS cancelled",
            *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
        )
    )
    # Weighting distinct rows by their count gives the same fit as training on every order, at a bounded cost.
    train_df = (
        labeled_orders.filter("NOT scored")
        .groupBy(F.expr("double(cancelled) AS label"), *FEATURES)
        .count()
    )
    train_df = materialize(train_df.orderBy("label", *FEATURES))
    num_orders, num_cancelled = train_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()

    scoring_df = labeled_orders.filter("scored")
    if not 0 < num_cancelled < num_orders:
        return scoring_df.select(
            "order_id",
            "cancelled",
            lit((num_cancelled + 1) / (num_orders + 2)).alias("probability"),
        )
    regression = LogisticRegression(
        weightCol="count", regParam=PRIOR_ORDERS / num_orders, tol=1e-4
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    ).fit(train_df)
    return model.transform(scoring_df).select(
        "order_id", "cancelled", vector_to_array("probability")[1].alias("probability")
    )
