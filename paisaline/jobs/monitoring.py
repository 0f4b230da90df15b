"""Monitoring, checks and other-unit entry points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.functions import business_date
from paisaline.jobs.common import BATCH_CUT, NOW, RUN_DATE, loans, raw, staged
from paisaline.jobs.partners import PartnerBook, items
from paisaline.operators import checks
from paisaline.plans import events, lending, monitoring, periods, profiles, reconcile, summaries, units
from paisaline.plans.external import gateway_settlements, settlements_as_partner_records
from paisaline.plans.runs import LOAN_STATUSES
from paisaline.session import new_work_dir

RAW_TABLES = ["lending_events", "unit_events", "partner_lines", "partner_controls", "settlement_pages"]


def all_events(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder, "lending_events").unionByName(raw(spark, folder, "unit_events"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.offset_gaps(all_events(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.arrival_lateness(all_events(spark, folder))


def hourly_distinct_events_approx(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.hourly_distinct_events_approx(all_events(spark, folder))


def loan_history(spark: SparkSession, folder: str) -> DataFrame:
    """The loan event history as the streaming job keeps it, computed in one batch over the whole table."""
    return events.event_history(staged(spark, folder))


def hop_counts(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    return monitoring.hop_counts(raw(spark, folder, "outbox_rows"), raw(spark, folder, "lending_events"),
                                 loan_history(spark, folder), day)


def loaded_file_names(spark: SparkSession, folder: str) -> DataFrame:
    parts = [raw(spark, folder, t).select("_file_name") for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_ledger(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    return monitoring.file_ledger(raw(spark, folder, "landed_files"), loaded_file_names(spark, folder), now)


def split_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    _, bad = monitoring.split_dead_letters(all_events(spark, folder))
    return bad


def check_source_freshness(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    tables = {t: raw(spark, folder, t) for t in ["lending_events", "unit_events"]}
    return checks.freshness(tables, now)


def completeness_gate(spark: SparkSession, folder: str, run_date=RUN_DATE, now=NOW) -> DataFrame:
    recs = all_events(spark, folder)
    book = PartnerBook(spark, folder, run_date)
    # A lender with loans owes a daily file, even if it has never sent one.
    lenders = loans(spark, folder).filter("status = 'ACTIVE' and lender_id is not null").select(F.col("lender_id").alias("vendor"))
    vendors = book.records.select("vendor").unionByName(lenders).distinct()
    return monitoring.completeness_gate(recs, monitoring.offset_gaps(recs), file_ledger(spark, folder, now),
                                        book.approval, vendors, run_date, expected_topics=[
                                            events.LOAN_TOPIC, events.APPLICATION_TOPIC, *units.UNIT_TOPICS])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(loan_history(spark, folder), ["event_id"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    mv = events.money_movements(staged(spark, folder))
    ln = loans(spark, folder)
    return checks.check_not_null(mv, "amount_paise", "item_id", "movement_amount").unionByName(
        checks.check_not_null(ln, "customer_id", "loan_id", "active_loan_customer", F.col("status") == "ACTIVE"))


def check_accepted_values(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    ln = loans(spark, folder)
    it = items(spark, folder, run_date)
    return checks.check_accepted_values(ln, "status", LOAN_STATUSES, "loan_id", "loan_status").unionByName(
        checks.check_accepted_values(it, "result", reconcile.RESULTS, "item_key", "recon_result"))


def check_current_matches_history(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_current_matches_history(loans(spark, folder), loan_history(spark, folder))


def check_portfolio_ties(spark: SparkSession, folder: str, run_date=RUN_DATE, days: int = 8) -> DataFrame:
    start = run_date - dt.timedelta(days=days - 1)
    fact = lending.loan_daily_range(loans(spark, folder), start, run_date)
    agg = lending.portfolio_daily(fact)
    out = checks.check_ties(fact, agg, ["as_of_date", "lender_id", "product_code"],
                            {"loans": "loans", "pos_paise": "pos_paise", "overdue_paise": "overdue_paise"})
    return out.select("as_of_date", "lender_id", "product_code", "fact_loans", "agg_loans", "fact_pos_paise",
                      "agg_pos_paise")


def check_vintage_monotonic(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return checks.check_vintage_monotonic(lending.vintage_curves(lending.loan_milestones(loans(spark, folder)),
                                                                 run_date))


def cdc_current(spark: SparkSession, folder: str) -> DataFrame:
    return units.cdc_current(raw(spark, folder, "legacy_changes"))


def unit_staged(spark: SparkSession, folder: str) -> DataFrame:
    return events.stage_events(raw(spark, folder, "unit_events"))


def unit_state_and_movements(spark: SparkSession, folder: str) -> DataFrame:
    lending_mv = events.money_movements(staged(spark, folder))
    unit_mv = units.unit_movements(unit_staged(spark, folder))
    cols = ["item_id", "business_unit", "vendor", "business_date", "movement_type", "direction", "amount_paise",
            "payment_ref", "customer_id", "entity_id"]
    return unit_mv.select(*cols).unionByName(lending_mv.select(*cols))


def unit_state(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_state(unit_staged(spark, folder))


def customer_profile_current(spark: SparkSession, folder: str) -> DataFrame:
    return units.customer_profiles(unit_staged(spark, folder))


def gateway_reconciliation(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    ust = unit_staged(spark, folder)
    completed = events.unique_events(ust, "recharge.order.events").filter(
        F.col("event_type") == "RechargeCompleted")
    internal = completed.select(
        F.col("event_id").alias("item_id"), F.lit("recharge").alias("business_unit"),
        F.get_json_object("data_json", "$.gateway").alias("vendor"), "customer_id",
        business_date("event_time_utc").alias("business_date"), "payment_ref", "amount_paise",
        "event_time_utc")
    partner = settlements_as_partner_records(gateway_settlements(raw(spark, folder, "settlement_pages")))
    window = reconcile.read_window_dates(spark, run_date, None)
    i = reconcile.rank_match_candidates(reconcile.internal_side(internal), window)
    p = reconcile.rank_match_candidates(reconcile.partner_side(partner), window)
    return reconcile.reconcile_items(i, p, run_date, None)


def apply_retention(spark: SparkSession, folder: str, run_date=RUN_DATE, keep_days: int = 90) -> DataFrame:
    return periods.apply_retention(raw(spark, folder, "lending_events"), run_date, keep_days).select(
        "event_id", "_file_name", "_file_row", "_loaded_at")


def period_adjustments(spark: SparkSession, folder: str, period_date=dt.date(2026, 5, 31),
                       close_utc=dt.datetime(2026, 5, 31, 18, 30)) -> DataFrame:
    bronze = raw(spark, folder, "lending_events")
    published = lending.portfolio_daily(lending.loan_daily(
        events.loans_current(bronze.filter(F.col("_loaded_at") < F.lit(close_utc))), period_date))
    recomputed = lending.portfolio_daily(lending.loan_daily(events.loans_current(bronze), period_date))
    posted = dt.date(period_date.year + period_date.month // 12, period_date.month % 12 + 1, 1)
    return periods.period_adjustments(
        published, recomputed, ["lender_id", "product_code", "dpd_bucket"],
        {"loans": "delta_loans", "pos_paise": "delta_pos_paise", "overdue_paise": "delta_overdue_paise"},
        period_date, posted).select("period_date", "posted_month", "lender_id", "product_code", "dpd_bucket",
                                    "delta_loans", "delta_pos_paise", "delta_overdue_paise")


def changed_profiles(spark: SparkSession, folder: str, exported_before=dt.datetime(2026, 6, 30),
                     root: str | None = None) -> DataFrame:
    """Exports customer summaries as of an earlier load time and then of all loads; returns the second export."""
    root = root or new_work_dir(spark, "summary-exports")
    bronze = raw(spark, folder, "lending_events")
    for loads in (bronze.filter(F.col("_loaded_at") < F.lit(exported_before)), bronze):
        data_as_of = loads.agg(F.max("_loaded_at")).first()[0]
        export = profiles.export_changed(spark, lending.customer_summary(events.loans_current(loads)), root, data_as_of,
                                         fields=periods.SUMMARY_FIELDS)
    return export


def app_customer_profile(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Brings the app's profiles under ``root`` (a new folder by default) up to date and exports changes."""
    data_as_of = all_events(spark, folder).agg(F.max("_loaded_at")).first()[0]
    current, _ = profiles.refresh_profiles(spark, loans(spark, folder), unit_staged(spark, folder),
                                           root or new_work_dir(spark, "app-profiles"), data_as_of)
    return current


def event_monitoring_by_period(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Events and lateness per topic and India week, from hourly summaries that two runs bring up to date."""
    root = root or new_work_dir(spark, "event-summaries")
    for run_end in (BATCH_CUT, NOW):
        summaries.refresh_summaries(spark, all_events(spark, folder), root, run_end)
    week = F.to_date(F.date_trunc("week", business_date("arrival_hour")))
    return summaries.event_periods(summaries.stored_hours(spark, root), week, "week")
