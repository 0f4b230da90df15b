"""Scheduled runs: each reads new raw loads, updates its tables, checks them and commits.

A run is safe to repeat: every table it writes is a new version (or a
partition keyed by the run), and the commit record that makes them visible
is written last. A restart resumes after the last committed run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.operators import checks
from paisaline.operators.incremental import replace_by_key, upsert_by_key
from paisaline.operators.ordering import guard_against_current, latest_by_sequence
from paisaline.plans import events, lending, periods
from paisaline.sources.store import TableStore

LOAN_STATUSES = ["ACTIVE", "CLOSED", "FORECLOSED", "CANCELLED", "WRITTEN_OFF"]


def _guarded(staged: DataFrame, topic: str, stored: DataFrame | None) -> DataFrame:
    rows = staged.filter(F.col("topic") == topic)
    winners = latest_by_sequence(rows, "aggregate_id", "sequence", "loaded_at", "event_id")
    if stored is None:
        return winners
    key = "loan_id" if topic == events.LOAN_TOPIC else "application_id"
    current = stored.select(F.col(key).alias("aggregate_id"), "sequence", "last_loaded_at", "last_event_id")
    return guard_against_current(winners, current, "aggregate_id", "sequence", "loaded_at", "event_id",
                                 stored_loaded="last_loaded_at", stored_tie="last_event_id")


def lending_refresh(spark: SparkSession, bronze: DataFrame, root: str, run_ends: Iterable[dt.datetime],
                    overlap_minutes: int = 30, horizon_days: int = 8) -> dict:
    """Runs the 15-minute lending refresh once per entry of ``run_ends`` not yet committed.

    Each run takes raw loads up to its end and after the last mark minus the
    overlap, stages them, appends first copies to history (skipping IDs stored
    within the horizon), merges current loans and applications with the
    ordering guard, replaces the installments of touched loans, merges money
    movements by item, runs the checks, and commits.
    Returns the last commit record.
    """
    store = TableStore(spark, root)
    for run_end in run_ends:
        done = store.commits()
        state = done[-1] if done else None
        if state is not None and dt.datetime.fromisoformat(str(state["run_end"])) >= run_end:
            continue
        run_id = 0 if state is None else state["run_id"] + 1
        mark = dt.datetime.fromisoformat(str(state["mark"])) if state and state.get("mark") else None
        batch = bronze.filter(F.col("_loaded_at") <= F.lit(run_end))
        if mark is not None:
            batch = batch.filter(F.col("_loaded_at") > F.lit(mark - dt.timedelta(minutes=overlap_minutes)))
        staged = store.write(events.stage_events(batch), "staged", run_id)

        # A run's history rows were all loaded before its end, so only runs that ended within the
        # horizon can hold IDs the dedup must skip: older runs are never read.
        # After a long pause the batch's overlap reaches back further than the horizon, and history with it.
        lower = run_end - dt.timedelta(days=horizon_days)
        if mark is not None:
            lower = min(lower, mark - dt.timedelta(minutes=overlap_minutes))
        recent_runs = [c for c in done if dt.datetime.fromisoformat(str(c["run_end"])) >= lower]
        history = store.read_all("history", recent_runs)
        fresh = events.dedup_event_history(staged, history, lower + dt.timedelta(days=horizon_days), horizon_days)
        fresh = store.write(fresh.drop("topic"), "history", run_id)

        loans_prev = store.read("loans", state)
        won = _guarded(staged, events.LOAN_TOPIC, loans_prev)
        changed_loans = events.loans_from_winners(won)
        loans = changed_loans if loans_prev is None else upsert_by_key(loans_prev, changed_loans, ["loan_id"])
        loans = store.write(loans, "loans", run_id)

        touched = staged.filter(F.col("topic") == events.LOAN_TOPIC).select(
            F.col("aggregate_id").alias("loan_id")).distinct()
        inst_batch = events.explode_installments(loans.join(touched, "loan_id", "left_semi"))
        inst_prev = store.read("installments", state)
        inst = inst_batch if inst_prev is None else replace_by_key(inst_prev, inst_batch, ["loan_id"], touched)
        store.write(inst, "installments", run_id)

        apps_prev = store.read("applications", state)
        apps_won = _guarded(staged, events.APPLICATION_TOPIC, apps_prev)
        changed_apps = events.applications_from_winners(apps_won)
        apps = changed_apps if apps_prev is None else upsert_by_key(apps_prev, changed_apps, ["application_id"])
        store.write(apps, "applications", run_id)

        mv_batch = events.money_movements(fresh.withColumn("topic", F.lit(events.LOAN_TOPIC)))
        mv_prev = store.read("movements", state)
        # An event can be delivered again at any age, so its movement is looked up among all stored ones.
        mv = mv_batch if mv_prev is None else upsert_by_key(mv_prev, mv_batch, ["item_id"])
        mv = store.write(mv, "movements", run_id)

        # Checks cover what this run touched: its events within the dedup horizon, its loans and movements.
        # The stored state passed the same checks when it was committed, so the highest sequence in history
        # of a touched loan is the larger of its stored sequence and this run's rows.
        # A full-table pass would rescan all history every 15 minutes.
        recent = fresh.select("event_id", "loaded_at")
        if history is not None:
            recent = recent.unionByName(history.select("event_id", "loaded_at").filter(F.col("loaded_at") >= F.lit(lower)))
        recent = recent.join(fresh.select("event_id").distinct(), "event_id", "left_semi")
        touched_loans = loans.join(touched, "loan_id", "left_semi")
        touched_history = fresh.select("loan_id", "sequence").join(touched, "loan_id", "left_semi")
        if loans_prev is not None:
            touched_history = touched_history.unionByName(
                loans_prev.join(touched, "loan_id", "left_semi").select("loan_id", "sequence"))
        results = {
            "history_unique": checks.check_unique(recent, ["event_id"]),
            "movement_unique": checks.check_unique(mv.join(mv_batch.select("item_id").distinct(), "item_id",
                                                           "left_semi"), ["item_id"]),
            "movement_amount": checks.check_not_null(mv.join(mv_batch.select("item_id"), "item_id", "left_semi"),
                                                     "amount_paise", "item_id", "movement_amount"),
            "active_customer": checks.check_not_null(touched_loans, "customer_id", "loan_id", "active_loan_customer",
                                                     F.col("status") == "ACTIVE"),
            "loan_status": checks.check_accepted_values(touched_loans, "status", LOAN_STATUSES, "loan_id",
                                                        "loan_status"),
            "current_vs_history": checks.check_current_matches_history(touched_loans, touched_history),
        }
        failures = count_violations(results)
        new_mark = staged.agg(F.max("loaded_at")).first()[0] or mark
        store.commit({"run_id": run_id, "run_end": run_end.isoformat(),
                      "mark": new_mark.isoformat() if new_mark else None, **failures})
    return store.last_commit()


def count_violations(results: dict[str, DataFrame]) -> dict[str, int]:
    """Violation counts of several checks in one job: each result is tagged and all are counted together."""
    tagged = None
    for name, df in results.items():
        part = df.select(F.lit(name).alias("check"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = {r["check"]: r["n"] for r in tagged.groupBy("check").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: int(counts.get(name, 0)) for name in results}


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The committed contents of one table of a refresh folder."""
    store = TableStore(spark, root)
    return store.read(name, store.last_commit())


def customer_app_refresh(spark: SparkSession, loans: DataFrame, root: str, run_id: int,
                         touched_customers: DataFrame | None, data_as_of) -> tuple[DataFrame, DataFrame]:
    """Rebuilds the app summary for touched customers, merges it, and exports only rows that changed.

    Returns (summary, export). A rerun with the same loans exports nothing new:
    the export compares with the summary committed before.
    """
    store = TableStore(spark, root)
    prev = store.read("summary", store.last_commit())
    scope = loans if touched_customers is None else loans.join(touched_customers, "customer_id", "left_semi")
    fresh = lending.customer_summary(scope)
    summary = fresh if prev is None else upsert_by_key(prev, fresh, ["customer_id"])
    summary = store.write(summary, "summary", run_id)
    export = periods.changed_profiles(fresh, prev, data_as_of)
    export = store.write(export, "exports", run_id)
    store.commit({"run_id": run_id, "data_as_of": str(data_as_of)})
    return summary, export
