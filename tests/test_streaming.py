"""Delta-maintained aggregates: corrections retract, replays change nothing."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests import oracle
from wagerwise.operators.aggregates import bet_aggregates
from wagerwise.operators.ledger import current_ledger
from wagerwise.operators.reports import monthly_activity
from wagerwise.sources.tables import read_table
from wagerwise.streaming import deltas as D
from wagerwise.workspace import output_path


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    wagers = read_table(spark, sf0001, "wagers")
    cuts = ["2026-03-01", "2026-05-01"]
    parts = [
        wagers.where(F.col("loaded_at") < F.lit(cuts[0]).cast("timestamp_ntz")),
        wagers.where(F.col("loaded_at").between(F.lit(cuts[0]).cast("timestamp_ntz"), F.lit(cuts[1]).cast("timestamp_ntz"))),
        wagers.where(F.col("loaded_at") > F.lit(cuts[1]).cast("timestamp_ntz")),
    ]
    return wagers, parts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customer_state_survives_a_replayed_batch(spark, batches):
    wagers, parts = batches
    root = output_path(spark, "test-stream", uuid.uuid4().hex[:8])
    for epoch, part in enumerate(parts):
        D.apply_customer_batch(spark, f"{root}/ledger", f"{root}/state", f"{root}/sports", part, epoch)
        if epoch == 1:  # replay the same micro-batch, as after a failure
            D.apply_customer_batch(spark, f"{root}/ledger", f"{root}/state", f"{root}/sports", part, epoch)
    got = D.read_customer_state(spark, f"{root}/state")
    expected = bet_aggregates(current_ledger(wagers))
    assert not oracle.compare(_rows(got), _rows(expected), rel=1e-9)


def test_month_state_survives_a_replayed_batch(spark, batches):
    wagers, parts = batches
    root = output_path(spark, "test-stream", uuid.uuid4().hex[:8])
    for epoch, part in enumerate(parts):
        D.apply_month_batch(spark, f"{root}/ledger", f"{root}/state", f"{root}/members", part, epoch)
        if epoch == 2:
            D.apply_month_batch(spark, f"{root}/ledger", f"{root}/state", f"{root}/members", part, epoch)
    got = D.read_month_state(spark, f"{root}/state")
    expected = monthly_activity(current_ledger(wagers))
    assert not oracle.compare(_rows(got), _rows(expected), rel=1e-9)


def test_a_batch_logs_only_what_it_changes(spark, batches):
    wagers, parts = batches
    root = output_path(spark, "test-stream", uuid.uuid4().hex[:8])
    logged = []
    for epoch, part in enumerate([*parts, parts[0]]):
        effective, replaced = D.logged_changes(spark, f"{root}/ledger", part, epoch)
        logged.append((effective.count(), replaced.count()))
    expected = current_ledger(wagers)
    assert _rows(D.logged_ledger(spark, f"{root}/ledger", 3)) == _rows(expected)
    # Nothing stored is written again, and deliveries that are known add nothing.
    assert logged[3] == (0, 0)
    assert sum(new - old for new, old in logged) == expected.count()
    assert all(new <= part.select("transaction_id").distinct().count() for (new, _), part in zip(logged, parts))
