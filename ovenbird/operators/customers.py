"""Customer keys, purchases and households. Customers are identified only by the name on their orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from ovenbird.functions.text import null_if_empty, normalize_key
from ovenbird.operators.components import connected_components
from ovenbird.operators.joins import skew_safe_join
from ovenbird.sources.scratch import materialize


def customer() -> Column:
    """Return an order line's customer key: the name normalized for case, accents and padding, or null if blank."""
    return null_if_empty(normalize_key("nombre")).alias("customer")


def purchases(orders: DataFrame) -> DataFrame:
    """Return the non-cancelled order lines that have a timestamp and a name, adding the ``customer`` key."""
    valid_lines = orders.filter("estado <> 'cancelado' AND created_at IS NOT NULL")
    return valid_lines.select("*", customer()).filter("customer IS NOT NULL")


def assign_households(orders: DataFrame) -> DataFrame:
    """Group customers transitively linked by shared addresses into households, keyed by their smallest customer key."""
    customer_addresses = orders.select(
        customer(), null_if_empty(normalize_key("orden_direccion")).alias("address")
    )
    customer_addresses = materialize(
        customer_addresses.filter("customer IS NOT NULL").distinct()
    )
    # Link customers to one representative per address, so the edge count stays linear in the customer-address pairs.
    representatives = (
        customer_addresses.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("customer").alias("host"))
    )
    roots = connected_components(
        skew_safe_join(customer_addresses, representatives, "address", "inner").select(
            "customer", "host"
        )
    )
    roots = roots.withColumnRenamed("node", "customer")

    address_counts = representatives.groupBy(col("host").alias("customer")).agg(
        count("*").alias("hosted")
    )
    members = (
        customer_addresses.select("customer")
        .distinct()
        .join(address_counts, "customer", "left")
        .join(roots, "customer", "left")
    )
    members = materialize(members.withColumn("household", coalesce("root", "customer")))
    household_sizes = members.groupBy("household").agg(
        count("*").alias("members"), zeroifnull(F.sum("hosted")).alias("addresses")
    )
    return skew_safe_join(
        members.select("customer", "household"), household_sizes, "household"
    )
