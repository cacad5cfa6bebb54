"""Check that the duplicate key audit avoids a full table shuffle when there are few duplicates."""

from ovenbird.operators import audits
from ovenbird.plans import quality
from ovenbird.schemas import LEDGER
from ovenbird.sources.scratch import materialize
from tests.support.compare import collect_rows
from tests.support.tables import make_ledger_entry


def test_broadcasts_duplicate_keys_when_ledger_exceeds_broadcast_threshold(
    spark, shop, settings, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    ledger = [
        *(make_ledger_entry(row_id, row_id, 1) for row_id in range(5000)),
        make_ledger_entry(5000, 7, 1),
    ]
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    monkeypatch.setattr(audits, "materialize", explain_and_materialize, raising=False)
    report_df = explain_and_materialize(
        quality.audit_duplicate_keys(spark, shop(**{LEDGER: ledger}))
    )
    assert collect_rows(report_df) == [(LEDGER, 5000, 7, 2)]
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans
