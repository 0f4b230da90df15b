"""Scheduled-run entry points: each executes the run into a fresh folder of the shared storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.jobs import partners as partner_jobs
from paisaline.jobs.common import NOW, RUN_DATE, lending_events, raw
from paisaline.jobs.common import loans as current_loans
from paisaline.plans import daily, events, external, lending, partners, reconcile, runs
from paisaline.session import new_work_dir
from paisaline.sources.store import TableStore

# The refresh runs as a sequence of scheduled runs; these offsets before NOW
# split the extract's loads into runs of very different sizes.
RUN_OFFSETS = [dt.timedelta(days=60), dt.timedelta(days=7), dt.timedelta(days=1), dt.timedelta(hours=2),
               dt.timedelta(0)]


def refresh_folder(spark: SparkSession, folder: str, now=NOW) -> str:
    root = new_work_dir(spark, "lending-refresh")
    runs.lending_refresh(spark, lending_events(spark, folder), root, [now - o for o in RUN_OFFSETS])
    return root


def lending_silver_refresh(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    root = refresh_folder(spark, folder, now)
    loans = runs.current_table(spark, root, "loans")
    return loans.select("loan_id", "sequence", "customer_id", "lender_id", "product_code", "status",
                        "principal_paise", "outstanding_principal_paise", "tenure_months", "disbursal_date",
                        "closed_date", "written_off_date", "last_event_type", "as_of_event_time", "last_loaded_at")


def customer_app_refresh(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    root = refresh_folder(spark, folder, now)
    loans = runs.current_table(spark, root, "loans")
    app_root = new_work_dir(spark, "customer-app")
    data_as_of = loans.agg(F.max("last_loaded_at")).first()[0]
    summary, _ = runs.customer_app_refresh(spark, loans, app_root, 0, None, data_as_of)
    # A second pass over the same loans exports nothing: only changed rows leave.
    runs.customer_app_refresh(spark, loans, app_root, 1, None, data_as_of)
    return summary.select(*lending.CUSTOMER_SUMMARY_COLUMNS)


def lending_daily_risk(spark: SparkSession, folder: str, run_date=RUN_DATE, root: str | None = None) -> DataFrame:
    """Runs the daily risk job into the tables under ``root`` (new ones by default); returns the day's loan facts."""
    root = root or new_work_dir(spark, "daily-risk")
    loans = current_loans(spark, folder).persist()
    applications = events.applications_current(lending_events(spark, folder))
    daily.lending_risk(spark, loans, applications, events.explode_installments(loans), root, run_date)
    loans.unpersist()
    return daily.risk_table(spark, root, "loan_day").filter(F.col("as_of_date") == F.lit(run_date)).select(
        "as_of_date", "loan_id", "customer_id", "lender_id", "product_code", "pos_paise", "overdue_paise",
        "installments_overdue", "oldest_overdue_due_date", "dpd", "dpd_bucket", "is_npa", "npa_since_date",
        "cohort_month", "mob")


def partner_daily_reconciliation(spark: SparkSession, folder: str, run_date=RUN_DATE,
                                 root: str | None = None) -> DataFrame:
    """Approves, versions and reconciles into the tables under ``root`` (new ones by default), then prunes raw files.

    Items of the last days and of restated dates replace those of earlier runs; items of other dates stay.
    """
    store = TableStore(spark, root or new_work_dir(spark, "partner-daily"))
    run = daily.next_run(store)
    book = partner_jobs.PartnerBook(spark, folder, run_date)
    store.write(book.approval, "approval", run)
    versions = store.write(book.versions, "versions", run)
    store.write(partners.partner_record_changes(versions), "changes", run)
    items = partner_jobs.items(spark, folder, run_date, book)
    restated = [row["business_date"] for row in book.restated.collect()]  # calendar days, so few
    days = daily.days_until(run_date, reconcile.OUTPUT_DAYS) + restated
    items = store.replace_days(items, "items", run, "business_date", days)
    store.write(reconcile.reconciliation_breaks(items, run_date), "breaks", run)
    store.write(reconcile.reconciliation_daily(items), "daily", run)
    sources = reconcile.source_totals(partner_jobs.movements(spark, folder), book.current, run_date, book.restated)
    unbalanced = reconcile.check_reconciliation_balances(items, sources).count()
    store.write(partners.prune_snapshots(raw(spark, folder, "partner_lines"), run_date), "raw_partner_lines", run,
                partition_by=["vendor", "snapshot_date"])
    store.commit({"run_id": run, "run_date": str(run_date), "unbalanced": unbalanced})
    return items.select("item_key", "side", "item_id", "match_pair_id", "vendor", "business_date", "payment_ref",
                        "amount_paise", "result")


def external_daily_load(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """Parses every landed page once, keeps the newest copy per settlement, serves the newest valid fee sheet."""
    root = new_work_dir(spark, "external-daily")
    store = TableStore(spark, root)
    pages = external.settlement_pages_up_to(raw(spark, folder, "settlement_pages"), run_date)
    settlements = store.write(external.gateway_settlements(pages), "settlements", 0)
    snapshots = external.read_sheet_snapshots(raw(spark, folder, "fee_sheets"))
    served = store.write(external.fee_rules(snapshots), "fee_rules", 0)
    stale = external.check_fee_rules_latest_valid(snapshots, served).count()
    store.commit({"run_id": 0, "run_date": str(run_date), "newest_sheet_not_served": stale})
    return settlements.select("partner_line_id", "vendor", "business_date", "payment_ref", "amount_paise",
                              "vendor_status")
