"""Tests that the models beat their baselines on held-out data, avoid data leakage, and handle messy or missing input."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from ovenbird.plans import models
from ovenbird.plans.sales_sql import build_cleaned_lines_ctes
from ovenbird.schemas import LEDGER
from tests.support.compare import collect_rows, run_sql
from tests.support.sequential import fold_case_and_accents
from tests.support.tables import (
    make_ledger_entry,
    make_ingredient,
    make_order_line,
    read_tables,
    make_sale,
)

pytestmark = pytest.mark.side_by_side

PREDICTION_COLUMNS = {
    models.forecast_category_sales: "forecast",
    models.forecast_ingredient_demand: "forecast",
    models.predict_order_cancellation: "probability",
    models.fill_pizza_categories: "role",
    models.recommend_pizzas: "pizza_name",
    models.segment_customers: "segment",
}


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sales_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    daily_pdf = models.forecast_category_sales(spark, data_dir).toPandas()
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() < (
        daily_pdf.baseline - daily_pdf.actual
    ).abs().sum()
    daily_sales_sql = f"""WITH {build_cleaned_lines_ctes()}
        SELECT lower(trim(pizza_category)), order_date_std, round(sum(amount), 2) FROM lines GROUP BY ALL"""
    daily_sales = {
        (category, day): float(amount)
        for category, day, amount in run_sql(daily_sales_sql, data_dir)[1]
    }
    last_week_sales = {
        (key[0], key[1].weekday()): amount
        for key, amount in daily_sales.items()
        if "2025-11-27" <= str(key[1]) < "2025-12-04"
    }
    assert len(daily_pdf) == 28 * len(
        {category for category, _ in daily_sales if category}
    )
    for row in daily_pdf.itertuples():
        assert row.actual == daily_sales.get((row.category, row.day), 0)
        assert row.baseline == last_week_sales.get((row.category, row.day.weekday()), 0)


def test_sales_forecast_captures_trend_and_seasonality_in_noise_free_data(spark, shop):
    def simulate_sales(day: date) -> float:
        years = day.toordinal() / 365.25 - 2023
        return (
            1000
            * (1 + 0.2 * years)
            * (1 + 0.15 * np.cos(2 * np.pi * (years - 0.1)))
            * (1 + day.weekday() / 5)
        )

    dates = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(731)]
    data_dir = shop(
        ventas=[
            make_sale(order_date=str(day), total_price=f"{simulate_sales(day):.2f}")
            for day in dates
        ]
    )
    daily_pdf = models.forecast_category_sales(spark, data_dir).toPandas()
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() < 0.5 * (
        daily_pdf.baseline - daily_pdf.actual
    ).abs().sum()


@pytest.mark.parametrize("history_days", [21, 731, 2000])
def test_sales_forecast_captures_weekly_seasonality_per_category(
    spark, shop, history_days
):
    rng = np.random.default_rng(1)
    dates = [
        date(2025, 12, 31) - timedelta(days=offset)
        for offset in range(history_days + 28)
    ]
    lines = [
        make_sale(
            order_date=str(day),
            pizza_category=("Lunch", "Party")[day.weekday() // 5],
            total_price=f"{price:.2f}",
        )
        for day in dates
        for price in rng.normal(10, 1, 30)
    ]
    daily_pdf = models.forecast_category_sales(
        spark, shop(ventas=[*lines, make_sale(order_date="0001-01-01")])
    ).toPandas()
    assert len(daily_pdf) == 3 * 28 and np.isfinite(daily_pdf.forecast).all()
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() <= 1.1 * (
        daily_pdf.baseline - daily_pdf.actual
    ).abs().sum()


def test_rare_topping_determines_category_in_large_vocabulary(spark, shop):
    many_toppings = ",".join(f"t{i}" for i in range(270_000))
    category_by_toppings = {
        many_toppings + ",,,": "Meat",
        many_toppings + ",,,,": "Meat",
        "mango,": "Fruit",
        "mango": None,
        "unheard of": None,
    }
    lines = [
        make_sale(
            pizza_name=str(i), pizza_ingredients=toppings, pizza_category=category
        )
        for i, (toppings, category) in enumerate(category_by_toppings.items())
    ]
    products = collect_rows(
        models.fill_pizza_categories(spark, shop(ventas=lines)),
        "pizza_name",
        "predicted",
    )
    assert [predicted for _, predicted in products] == [
        "meat",
        "meat",
        "fruit",
        "fruit",
        "meat",
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_naive_and_zero_baselines(spark, data_root, scale):
    weekly_pdf = models.forecast_ingredient_demand(
        spark, str(data_root / scale)
    ).toPandas()

    def squared_log_error(prediction):
        return ((np.log1p(prediction) - np.log1p(weekly_pdf.actual)) ** 2).sum()

    assert weekly_pdf.forecast.min() >= 0
    assert squared_log_error(weekly_pdf.forecast) < min(
        squared_log_error(weekly_pdf.baseline), squared_log_error(0)
    )


def test_demand_is_aggregated_by_week_starting_monday(spark, shop):
    quantity_by_date = {
        datetime(2025, 11, 23): 1,
        datetime(2025, 11, 30, 23): 2,
        datetime(2025, 12, 1): 4,
        datetime(2025, 12, 28): 8,
    }
    ledger = [
        make_ledger_entry(qty, 1, qty, fecha_movimiento=day)
        for day, qty in quantity_by_date.items()
    ]
    unseen_ingredient_entry = make_ledger_entry(
        9, 2, 1, fecha_movimiento=datetime(2025, 12, 2)
    )
    weekly_df = models.forecast_ingredient_demand(
        spark,
        shop(
            ingredientes=[make_ingredient(1), make_ingredient(2)],
            **{LEDGER: [*ledger, unseen_ingredient_entry]},
        ),
    )
    assert [
        (week.day, actual, baseline)
        for week, actual, baseline in collect_rows(
            weekly_df, "week", "actual", "baseline"
        )
    ] == [
        (1, 4, 2),
        (8, 0, 2),
        (15, 0, 2),
        (22, 8, 2),
    ]


def test_cancellation_model_meets_auc_and_log_loss_targets_on_held_out_orders(
    spark, large
):
    scored_pdf = models.predict_order_cancellation(spark, large).toPandas()
    num_positive = scored_pdf.cancelled.sum()
    num_negative = (~scored_pdf.cancelled).sum()
    roc_auc = (
        scored_pdf.probability.rank()[scored_pdf.cancelled].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)

    def log_loss(probability):
        return -np.log(
            np.where(scored_pdf.cancelled, probability, 1 - probability)
        ).mean()

    assert roc_auc >= 0.65
    assert log_loss(scored_pdf.probability) < log_loss(scored_pdf.cancelled.mean())


def test_category_classifier_meets_accuracy_target_on_held_out_products(spark, large):
    products_pdf = models.fill_pizza_categories(spark, large).toPandas()
    held_out_pdf = products_pdf[products_pdf.role == "test"]
    assert len(held_out_pdf) >= 100
    assert (held_out_pdf.predicted == held_out_pdf.label).mean() >= 0.8
    assert set(products_pdf.predicted) <= set(
        products_pdf[products_pdf.role == "train"].label
    )


def test_product_uses_most_frequent_label_and_ingredient_list(spark, shop):
    variants = [
        ("A", " Sweet", "Miel"),
        ("A", "sweet", "Miel"),
        ("A", "Hot", "Chile"),
        ("B", "Z", None),
        ("B", "Y", None),
    ]
    rows = [
        make_sale(pizza_name=name, pizza_category=label, pizza_ingredients=toppings)
        for name, label, toppings in variants
    ]
    products_df = models.fill_pizza_categories(
        spark, shop(ventas=[*rows, make_sale(pizza_name="C", pizza_category=" ")])
    )
    assert collect_rows(products_df) == [
        ("A", "train", "sweet", "sweet"),
        ("B", "test", "y", "sweet"),
        ("C", "unlabelled", None, "sweet"),
    ]


def test_recommendations_beat_popularity_baseline(spark, large):
    _, lines = run_sql(
        "SELECT nombre, pizza_name, created_at >= '2025-10-01' FROM ordenes WHERE estado <> 'cancelado'",
        large,
    )
    lines = [
        (fold_case_and_accents(line[0].strip()), *line[1:])
        for line in lines
        if None not in line and line[0].strip()
    ]
    train_customers = {customer for customer, _, is_test in lines if not is_test}
    test_purchases = {
        (customer, pizza)
        for customer, pizza, is_test in lines
        if is_test and customer in train_customers
    }
    best_sellers = dict(
        Counter(pizza for _, pizza, is_test in lines if not is_test).most_common(3)
    )

    recommendations = models.recommend_pizzas(spark, large).collect()
    assert sorted(row[:2] for row in recommendations) == [
        (customer, rank) for customer in sorted(train_customers) for rank in (1, 2, 3)
    ]
    assert len({(row.customer, row.pizza_name) for row in recommendations}) == len(
        recommendations
    )
    assert all(
        row.hit == ((row.customer, row.pizza_name) in test_purchases)
        for row in recommendations
    )
    assert sum(row.hit for row in recommendations) > sum(
        pizza in best_sellers for _, pizza in test_purchases
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, data_root, scale
):
    customers_pdf = models.segment_customers(spark, str(data_root / scale)).toPandas()
    log_rfm = np.log1p(
        customers_pdf[["recency_days", "orders", "spend"]].clip(lower=0).to_numpy()
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = customers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    squared_distances = np.stack(
        [
            ((points - points[segments == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == segments).mean() >= 0.95
    assert (
        squared_distances[segments, np.arange(len(points))].sum()
        <= 0.35 * (points**2).sum()
    )


def test_held_out_data_does_not_leak_into_predictions(spark, shop, data_sets):
    tables = read_tables(data_sets["sample"])
    tables["ventas"] += [
        make_sale(order_date="2025-12-04", pizza_category=name, total_price="5000")
        for name in ("Picante", "New")
    ]
    tables[LEDGER].append(
        make_ledger_entry(10**12, 1, 5000, fecha_movimiento=datetime(2025, 12, 1))
    )
    extra_order_dir = shop(
        **tables
        | {
            "ordenes": [
                *tables["ordenes"],
                make_order_line("new", nombre="Mostrador", pizza_name="New"),
            ]
        }
    )
    for line in tables["ordenes"]:
        if line["estado"] == "entregado" and (
            line["created_at"] or datetime.min
        ) >= datetime(2025, 7, 1):
            line["estado"] = "cancelado"
    modified_dir = shop(**tables)
    for job, data_dir, outcome_col in [
        (models.forecast_category_sales, modified_dir, "actual"),
        (models.forecast_ingredient_demand, modified_dir, "actual"),
        (models.predict_order_cancellation, modified_dir, "cancelled"),
        (models.recommend_pizzas, extra_order_dir, "hit"),
    ]:
        assert collect_rows(job(spark, data_dir).drop(outcome_col)) == collect_rows(
            job(spark, data_sets["sample"]).drop(outcome_col)
        )


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_models_predict_every_row_of_messy_data_and_handle_empty_input(
    spark, data_sets, job
):
    predictions = job(spark, data_sets["messy"]).toPandas()[PREDICTION_COLUMNS[job]]
    assert len(predictions) and predictions.notna().all()
    assert job(spark, data_sets["empty"]).isEmpty()


def test_identical_customers_share_a_segment(spark, shop):
    segments_df = models.segment_customers(
        spark, shop(ordenes=[make_order_line(name, nombre=name) for name in "AB"])
    )
    assert collect_rows(segments_df) == [("a", -1, 1, 10, 0), ("b", -1, 1, 10, 0)]
