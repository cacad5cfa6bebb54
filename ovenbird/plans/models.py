"""Machine learning jobs trained on historical data. Each reports predictions alongside actuals for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.functions.dates import DateLike
from ovenbird.models import cancellations, categories, customers, forecasts
from ovenbird.plans.common import DEFAULT_AS_OF, format_report, load_valid_sales
from ovenbird.schemas import LEDGER
from ovenbird.sources.snapshots import Snapshot


def forecast_category_sales(
    spark: SparkSession, data_dir: str, start: DateLike = "2025-12-04"
) -> DataFrame:
    """Forecast daily sales per category for the four weeks from ``start``."""
    return format_report(
        forecasts.forecast_category_sales(load_valid_sales(spark, data_dir), start)
    )


def forecast_ingredient_demand(
    spark: SparkSession, data_dir: str, start: DateLike = "2025-12-01"
) -> DataFrame:
    """Forecast the quantity issued per active ingredient for the four weeks from ``start``, which must be a Monday."""
    tables = Snapshot.open(spark, data_dir)
    return format_report(
        forecasts.forecast_ingredient_demand(
            tables[LEDGER], tables["ingredientes"], start
        )
    )


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2025-07-01"
) -> DataFrame:
    """Train a cancellation classifier on orders before ``cutoff`` and score the later orders."""
    return cancellations.predict_cancellation(
        Snapshot.open(spark, data_dir)["ordenes"], cutoff
    )


def fill_pizza_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories in the sales export using a classifier trained on topping lists."""
    return categories.impute_categories(Snapshot.open(spark, data_dir)["ventas"])


def recommend_pizzas(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2025-10-01", count: int = 3
) -> DataFrame:
    """Recommend pizzas to each customer using collaborative filtering on orders before ``cutoff``."""
    return customers.recommend_pizzas(
        Snapshot.open(spark, data_dir)["ordenes"], cutoff, count
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return format_report(
        customers.segment_customers(
            Snapshot.open(spark, data_dir)["ordenes"], as_of, segments
        )
    )
