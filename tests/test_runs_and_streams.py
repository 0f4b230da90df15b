"""Laws of the incremental runs and streams: same state as a full rebuild, whatever the batching."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paisaline.plans import events, runs
from paisaline.sources.tables import read_table
from tests.builders import envelope, envelopes_df, loan_state

NOW = dt.datetime(2026, 6, 30, 20, 30)
KEY_COLUMNS = ["loan_id", "sequence", "status", "last_event_id", "last_loaded_at", "outstanding_principal_paise"]


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_refresh_equals_full_rebuild_and_reruns_add_nothing(spark, sf001):
    bronze = read_table(spark, sf001, "lending_events")
    root = tempfile.mkdtemp(prefix="refresh-test-")
    ends = [NOW - dt.timedelta(days=30), NOW - dt.timedelta(days=2), NOW - dt.timedelta(hours=3), NOW]
    runs.lending_refresh(spark, bronze, root, ends[:2])
    # A restart continues after the last committed run; a rerun of committed runs does nothing.
    last = runs.lending_refresh(spark, bronze, root, ends)
    again = runs.lending_refresh(spark, bronze, root, ends)
    assert last["run_id"] == again["run_id"] == len(ends) - 1
    assert all(last[k] == 0 for k in ["history_unique", "movement_amount", "loan_status", "current_vs_history"])
    full = events.loans_current(bronze.filter(F.col("_loaded_at") <= F.lit(NOW)))
    assert rows(runs.current_table(spark, root, "loans"), KEY_COLUMNS) == rows(full, KEY_COLUMNS)
    inst = runs.current_table(spark, root, "installments")
    assert rows(inst, ["loan_id", "installment_no", "paid_paise"]) == rows(
        events.explode_installments(full), ["loan_id", "installment_no", "paid_paise"])


def test_refresh_stores_nothing_twice_after_a_pause_or_a_late_copy(spark):
    # Made-up repayments: "paid" is loaded right before a ten-day pause, "old" is delivered again a month later.
    start = dt.datetime(2026, 3, 1, 6, 0)
    pay = lambda event, loaded: envelope(event, "L-" + event, 1, loan_state("L-" + event, []), loaded,
                                         data={"amount_paise": 500, "payment_ref": event},
                                         occurred_at="2026-02-27T08:00:00.000Z")
    bronze = envelopes_df(spark, [
        pay("paid", start), pay("old", start), pay("new", start + dt.timedelta(days=10)),
        pay("old", start + dt.timedelta(days=30))])
    root = tempfile.mkdtemp(prefix="refresh-pause-")
    last = runs.lending_refresh(spark, bronze, root, [start + dt.timedelta(days=d, minutes=5) for d in (0, 10, 30)])
    assert last["history_unique"] == last["movement_unique"] == 0
    stored = runs.current_table(spark, root, "movements")
    assert sorted(r.payment_ref for r in stored.collect()) == ["new", "old", "paid"]


def split_files(spark, folder, cuts):
    """lending_events written as one file per load-time slice, so a stream sees several batches."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    bronze = read_table(spark, folder, "lending_events")
    bounds = [dt.datetime(2000, 1, 1)] + cuts + [dt.datetime(2100, 1, 1)]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = bronze.filter((F.col("_loaded_at") >= F.lit(lo)) & (F.col("_loaded_at") < F.lit(hi)))
        path = os.path.join(out, f"slice{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return out, paths
