"""Partner snapshot, reconciliation and external-feed entry points for one run date."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.jobs.common import RUN_DATE, raw, staged
from paisaline.operators.scd2 import open_versions, versions_as_of
from paisaline.plans import events, external, partners, reconcile
from paisaline.plans.partners import RECORD_COLUMNS
from paisaline.session import storage_root

# Each daily partner run applies the newest approved file on or before its date;
# the extract holds the last three runs.
SNAPSHOT_RUNS = 3


def snapshot_run_dates(run_date=RUN_DATE) -> list[dt.date]:
    return [run_date - dt.timedelta(days=k) for k in range(SNAPSHOT_RUNS - 1, -1, -1)]


def records(spark: SparkSession, folder: str) -> DataFrame:
    return partners.normalize_partner_records(raw(spark, folder, "partner_lines"))


def approval(spark: SparkSession, folder: str) -> DataFrame:
    return partners.approve_snapshots(records(spark, folder), raw(spark, folder, "partner_controls"))


class PartnerBook:
    """The partner side of one run: records, approval, versions (built once), current records and changes."""

    def __init__(self, spark: SparkSession, folder: str, run_date=RUN_DATE):
        self.spark, self.folder, self.run_date = spark, folder, run_date
        self.records = records(spark, folder)
        # One row per delivered file: tiny, and read once per snapshot run.
        self.approval = partners.approve_snapshots(self.records, raw(spark, folder, "partner_controls")).persist()
        # All runs replayed in one pass, then checkpointed once: current records, changes and restated
        # dates all read the versions, and the cut keeps their plans small.
        storage_root(spark)
        self.versions = partners.scd2_replay(self.records, self.approval, snapshot_run_dates(run_date)).checkpoint()
        self.settlements = external.gateway_settlements(raw(spark, folder, "settlement_pages"))
        self.current = open_versions(self.versions).select(*RECORD_COLUMNS).unionByName(self.settlements)
        self.changes = partners.partner_record_changes(self.versions)
        self.restated = reconcile.restated_dates(self.changes, run_date)

    def candidates(self, movements: DataFrame):
        """Both ranked sides, kept (memory, then disk) because exact, secondary and classification all read them."""
        window = reconcile.read_window_dates(self.spark, self.run_date, self.restated)
        internal = reconcile.rank_match_candidates(reconcile.internal_side(movements), window)
        partner = reconcile.rank_match_candidates(reconcile.partner_side(self.current), window)
        level = StorageLevel.MEMORY_AND_DISK
        return internal.persist(level), partner.persist(level)


def versions(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return PartnerBook(spark, folder, run_date).versions


def settlements(spark: SparkSession, folder: str) -> DataFrame:
    return external.gateway_settlements(raw(spark, folder, "settlement_pages"))


def current_records(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return PartnerBook(spark, folder, run_date).current


def changes(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return PartnerBook(spark, folder, run_date).changes


def normalize_partner_records(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).select(*RECORD_COLUMNS)


def with_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).select("partner_line_id", "snapshot_date", "_file_name", "row_hash")


def approve_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return approval(spark, folder).select("vendor", "snapshot_date", "row_count", "previous_rows", "trailer_rows",
                                          "is_approved")


def check_snapshot_not_truncated(spark: SparkSession, folder: str) -> DataFrame:
    a = approval(spark, folder)
    newest = a.groupBy("vendor").agg(F.max("snapshot_date").alias("snapshot_date"))
    return a.join(newest, ["vendor", "snapshot_date"], "inner").filter(~F.col("is_approved")).select(
        "vendor", "snapshot_date", "row_count", "trailer_rows")


def latest_approved_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    recs = records(spark, folder)
    appr = partners.approve_snapshots(recs, raw(spark, folder, "partner_controls"))
    return partners.latest_approved_snapshot(recs, appr).select(*RECORD_COLUMNS)


def scd2_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return versions(spark, folder).select("partner_line_id", "valid_from", "valid_to", "vendor", "business_date",
                                          "amount_paise", "vendor_status", "row_hash")


def partner_records_current(spark: SparkSession, folder: str) -> DataFrame:
    return current_records(spark, folder)


def partner_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes(spark, folder)


def snapshot_as_of(spark: SparkSession, folder: str, day=RUN_DATE - dt.timedelta(days=1)) -> DataFrame:
    return versions_as_of(versions(spark, folder), day).select(
        "partner_line_id", "vendor", "business_date", "amount_paise", "vendor_status", "row_hash")


def validate_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return partners.validate_control_totals(raw(spark, folder, "partner_lines"), raw(spark, folder, "partner_controls"))


def prune_snapshots(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return partners.prune_snapshots(raw(spark, folder, "partner_lines"), run_date).select(
        "vendor_txn_id", "snapshot_date", "_file_name", "_file_row")


def read_partner_control(spark: SparkSession, folder: str) -> DataFrame:
    c = partners._typed_controls(raw(spark, folder, "partner_controls"))
    return c.select("vendor", "snapshot_date", "trailer_rows", "trailer_paise", "_file_name")


# Reconciliation -----------------------------------------------------------

def movements(spark: SparkSession, folder: str) -> DataFrame:
    return events.money_movements(staged(spark, folder))


def restated_dates(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return PartnerBook(spark, folder, run_date).restated


def _candidates(spark: SparkSession, folder: str, run_date=RUN_DATE):
    book = PartnerBook(spark, folder, run_date)
    internal, partner = book.candidates(movements(spark, folder))
    return internal, partner, book


def rank_match_candidates(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    internal, partner, _ = _candidates(spark, folder, run_date)
    cols = ["side", "item_id", "vendor", "customer_id", "business_date", "payment_ref", "amount_paise",
            F.col("dup_rank").cast("int").alias("dup_rank")]
    return internal.select(*cols).unionByName(partner.select(*cols))


def match_exact(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    internal, partner, _ = _candidates(spark, folder, run_date)
    return reconcile.match_exact(internal, partner)


def match_secondary(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    internal, partner, _ = _candidates(spark, folder, run_date)
    return reconcile.match_secondary(internal, partner, reconcile.match_exact(internal, partner))


def items(spark: SparkSession, folder: str, run_date=RUN_DATE, book: PartnerBook | None = None) -> DataFrame:
    book = book or PartnerBook(spark, folder, run_date)
    internal, partner = book.candidates(movements(spark, folder))
    return reconcile.reconcile_items(internal, partner, run_date, book.restated)


def reconcile_items(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return items(spark, folder, run_date)


def reconciliation_breaks(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return reconcile.reconciliation_breaks(items(spark, folder, run_date), run_date)


def reconciliation_daily(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return reconcile.reconciliation_daily(items(spark, folder, run_date))


def reconciliation_match_rate(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return reconcile.reconciliation_match_rate(reconciliation_daily(spark, folder, run_date))


def check_reconciliation_balances(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    book = PartnerBook(spark, folder, run_date)
    sources = reconcile.source_totals(movements(spark, folder), book.current, run_date, book.restated)
    return reconcile.check_reconciliation_balances(items(spark, folder, run_date, book), sources)


# External feeds -----------------------------------------------------------

def gateway_settlements(spark: SparkSession, folder: str) -> DataFrame:
    return settlements(spark, folder)


def read_sheet_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return external.read_sheet_snapshots(raw(spark, folder, "fee_sheets"))


def fee_rules(spark: SparkSession, folder: str) -> DataFrame:
    return external.fee_rules(read_sheet_snapshots(spark, folder))


def check_fee_rules_latest_valid(spark: SparkSession, folder: str) -> DataFrame:
    snaps = read_sheet_snapshots(spark, folder)
    return external.check_fee_rules_latest_valid(snaps, external.fee_rules(snaps))


def read_api_pages(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return external.settlement_pages_up_to(raw(spark, folder, "settlement_pages"), run_date).select(
        "raw", "_file_name", "_loaded_at")
