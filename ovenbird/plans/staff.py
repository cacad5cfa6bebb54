"""Jobs for staff records."""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import staff
from ovenbird.operators.verdicts import nullify_if_rejected
from ovenbird.plans.common import (
    commit,
    load_requests,
    load_pending_requests,
    format_report,
)
from ovenbird.sources.snapshots import Snapshot, append, replace


def register_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate new staff records and append those whose email is not already in use."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(snapshot, "user.create")
    outcomes, new_users = staff.register_users(requests, snapshot["usuarios"])
    commit(
        snapshot,
        out_dir,
        "register_users",
        staff.redact_requests(requests),
        outcomes,
        {"usuarios": append(new_users)},
    )
    user_columns = ("id", "email", "rol", "estado")
    return format_report(
        nullify_if_rejected(outcomes, *user_columns), "seq", "outcome", *user_columns
    )


def maintain_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply staff updates and deletes, and return the staff list with passwords redacted."""
    snapshot = Snapshot.open(spark, data_dir)
    requests = load_pending_requests(snapshot, "user.update", "user.delete")
    outcomes, users = staff.maintain_users(requests, snapshot["usuarios"])
    writes = {"usuarios": replace(users)}
    published = commit(
        snapshot,
        out_dir,
        "maintain_users",
        staff.redact_requests(requests),
        outcomes,
        writes,
    )
    return staff.redact_users(published["usuarios"])


def match_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested email or phone number to a staff record."""
    snapshot = Snapshot.open(spark, data_dir)
    return staff.match_users(load_requests(snapshot, "user.find"), snapshot["usuarios"])
