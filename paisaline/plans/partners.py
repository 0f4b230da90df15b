"""Partner snapshot files: normalization, truncation guard, SCD2 versions and change log.

Each partner delivers its whole book every day. A file is trusted only after
the truncation guard approves it; only then is it diffed into versions, so a
short file never closes records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paisaline.functions import md5_key, md5_row_hash, rupees_to_paise, strict_integer
from paisaline.operators.joins import bounded_broadcast
from paisaline.operators.scd2 import scd2_apply, unique_keys_only
from paisaline.session import storage_root

RECORD_COLUMNS = ["partner_line_id", "business_unit", "vendor", "business_date", "line_type", "payment_ref",
                  "vendor_ref", "customer_id", "entity_id", "amount_paise", "vendor_status", "snapshot_date",
                  "row_hash"]
HASHED_COLUMNS = ["vendor_ref", "line_type", "payment_ref", "customer_id", "entity_id", "business_date",
                  "amount_paise", "vendor_status"]


def row_hash(df: DataFrame) -> DataFrame:
    """Adds ``row_hash``: MD5 of the business columns, NULL as '', file metadata excluded."""
    return df.withColumn("row_hash", md5_row_hash(*[F.col(c).cast("string") for c in HASHED_COLUMNS]))


def normalize_partner_records(lines: DataFrame, business_unit: str = "lending") -> DataFrame:
    """Partner lines in the standard record shape, exact paise and a stable line ID.

    Type and status are upper-cased (not trimmed); amounts that are not plain
    rupees with at most two decimals become NULL. File metadata is kept for the
    snapshot steps.
    """
    line_type = F.upper("line_type")
    out = lines.select(
        md5_key("vendor", "vendor_txn_id", line_type).alias("partner_line_id"),
        F.lit(business_unit).alias("business_unit"),
        "vendor",
        F.col("txn_date").try_cast("date").alias("business_date"),
        line_type.alias("line_type"),
        F.col("our_payment_ref").alias("payment_ref"),
        F.col("vendor_txn_id").alias("vendor_ref"),
        F.col("our_customer_id").alias("customer_id"),
        F.col("our_loan_id").alias("entity_id"),
        rupees_to_paise("amount_inr").alias("amount_paise"),
        F.upper("txn_status").alias("vendor_status"),
        F.col("snapshot_date").cast("string").try_cast("date").alias("snapshot_date"),
        "_file_name", "_file_row", "_loaded_at",
    )
    return row_hash(out)


def _typed_controls(controls: DataFrame) -> DataFrame:
    return controls.select("vendor", F.col("snapshot_date").cast("string").try_cast("date").alias("snapshot_date"),
                           strict_integer("trailer_rows").alias("trailer_rows"),
                           strict_integer("trailer_paise").alias("trailer_paise"), "_file_name", "_loaded_at")


def latest_controls(controls: DataFrame) -> DataFrame:
    """The latest-loaded control trailer per vendor and snapshot date."""
    c = _typed_controls(controls)
    w = Window.partitionBy("vendor", "snapshot_date").orderBy(F.col("_loaded_at").desc(), F.col("_file_name").desc())
    return c.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def file_loads(records: DataFrame) -> DataFrame:
    """One row per delivered file: vendor, snapshot date, rows, load time, and whether it is the day's latest load."""
    files = records.groupBy("vendor", "snapshot_date", "_file_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("_loaded_at").alias("_loaded_at"))
    w = Window.partitionBy("vendor", "snapshot_date").orderBy(F.col("_loaded_at").desc(), F.col("_file_name").desc())
    return files.withColumn("is_latest_load", F.row_number().over(w) == 1)


def approve_snapshots(records: DataFrame, controls: DataFrame, low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Truncation guard per vendor day, counting only the day's latest load.

    Approved when the trailer is present, the rows equal it, and the rows lie
    within [low, high] of the vendor's previous file (held or not). Grouping
    is per file before any window, so the windows see one row per file.
    """
    days = file_loads(records).filter("is_latest_load").drop("is_latest_load")
    w = Window.partitionBy("vendor").orderBy("snapshot_date")
    days = days.withColumn("previous_rows", F.lag("row_count").over(w))
    trailers = latest_controls(controls).select("vendor", "snapshot_date", "trailer_rows")
    j = days.join(trailers, ["vendor", "snapshot_date"], "left")
    rc, prev = F.col("row_count"), F.col("previous_rows")
    # Integer form of low * previous <= rows <= high * previous.
    lo_num, hi_num = int(round(low * 100)), int(round(high * 100))
    in_band = prev.isNull() | ((rc * 100 >= prev * lo_num) & (rc * 100 <= prev * hi_num))
    approved = F.coalesce(F.col("trailer_rows").isNotNull() & (F.col("trailer_rows") == rc) & in_band, F.lit(False))
    return j.select("vendor", "snapshot_date", "row_count", "previous_rows", "trailer_rows",
                    approved.alias("is_approved"), "_file_name")


def newest_approved(approval: DataFrame, as_of=None) -> DataFrame:
    """Per vendor, the newest approved day (on or before ``as_of``) and its latest file."""
    a = approval.filter("is_approved")
    if as_of is not None:
        a = a.filter(F.col("snapshot_date") <= F.lit(as_of).cast("date"))
    w = Window.partitionBy("vendor").orderBy(F.col("snapshot_date").desc())
    return a.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").select("vendor", "snapshot_date",
                                                                                   "_file_name")


def latest_approved_snapshot(records: DataFrame, approval: DataFrame, as_of=None) -> DataFrame:
    """Records of each vendor's newest approved day, from its latest load.

    The chosen files are one per vendor, a set bounded by the number of
    partners, so it is broadcast to the scan.
    """
    chosen = bounded_broadcast(newest_approved(approval, as_of).select("_file_name"))
    return records.join(chosen, "_file_name", "left_semi")


VERSION_COLUMNS = RECORD_COLUMNS


def scd2_snapshot(records: DataFrame, approval: DataFrame, run_dates: Iterable, checkpoint: bool = True
                  ) -> DataFrame:
    """Type-2 versions after applying, for each run date in order, every vendor's newest approved file.

    Rows with a NULL or repeated line ID within a file are set aside. Keys
    close only for vendors present in that run's files. ``checkpoint`` cuts the
    lineage after each run into the shared checkpoint folder, as a daily job
    writing its versions table would; without it the plan grows with every run.
    """
    if checkpoint:
        storage_root(records.sparkSession)
    versions = None
    for as_of in run_dates:
        snap = latest_approved_snapshot(records, approval, as_of)
        snap = unique_keys_only(snap, "partner_line_id", ["_file_name"]).select(*VERSION_COLUMNS)
        versions = scd2_apply(versions, snap, "partner_line_id", "row_hash", as_of, scope="vendor")
        if checkpoint:
            versions = versions.checkpoint()
    return versions


def partner_record_changes(versions: DataFrame) -> DataFrame:
    """Change log per partner line: NEW, CHANGED with the prior business date, REMOVED.

    ``lag`` and ``lead`` over each key's versions replace a self anti-join: a
    closed version is REMOVED when no version of its key starts where it ends.
    """
    w = Window.partitionBy("partner_line_id").orderBy("valid_from")
    v = versions.withColumn("__prev_bd", F.lag("business_date").over(w)).withColumn(
        "__n", F.row_number().over(w)).withColumn("__next_from", F.lead("valid_from").over(w))
    cols = ["vendor", "business_date", "amount_paise", "vendor_status", "row_hash"]
    opened = v.select("partner_line_id", F.col("valid_from").alias("change_date"),
                      F.when(F.col("__n") == 1, "NEW").otherwise("CHANGED").alias("change_type"),
                      *cols[:2], F.when(F.col("__n") > 1, F.col("__prev_bd")).alias("prior_business_date"),
                      *cols[2:])
    removed = v.filter(F.col("valid_to").isNotNull()
                       & ~F.coalesce(F.col("__next_from") == F.col("valid_to"), F.lit(False))).select(
        "partner_line_id", F.col("valid_to").alias("change_date"), F.lit("REMOVED").alias("change_type"),
        *cols[:2], F.lit(None).cast("date").alias("prior_business_date"), *cols[2:])
    return opened.unionByName(removed)


def validate_control_totals(lines: DataFrame, controls: DataFrame, max_reject_percent: int = 1) -> DataFrame:
    """Per delivered file: HELD on a row or paise mismatch with its trailer, QUARANTINED above 1% rejects."""
    rec = lines.select("_file_name", "vendor", F.col("snapshot_date").cast("string").try_cast("date").alias("snapshot_date"),
                       rupees_to_paise("amount_inr").alias("paise"),
                       F.col("txn_date").try_cast("date").alias("bd"))
    files = rec.groupBy("_file_name", "vendor", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("paise").isNull() | F.col("bd").isNull()).alias("rejected"),
        F.coalesce(F.sum("paise"), F.lit(0)).cast("bigint").alias("loaded_paise"))
    t = latest_controls(controls).select("vendor", "snapshot_date", "trailer_rows", "trailer_paise")
    j = files.join(t, ["vendor", "snapshot_date"], "left")
    held = (F.col("trailer_rows").isNull() | ~F.col("rows").eqNullSafe(F.col("trailer_rows"))
            | ~F.col("loaded_paise").eqNullSafe(F.col("trailer_paise")))
    status = (F.when(held, "HELD")
              .when(F.col("rejected") * 100 > F.col("rows") * max_reject_percent, "QUARANTINED")
              .otherwise("OK"))
    return j.select("_file_name", "vendor", "snapshot_date", "rows", "rejected", "loaded_paise", "trailer_rows",
                    "trailer_paise", status.alias("status"))


def prune_snapshots(lines: DataFrame, run_date, keep_days: int = 1) -> DataFrame:
    """Partner raw rows dated ``run_date - keep_days`` or later; older files leave raw storage."""
    cutoff = F.date_sub(F.lit(run_date).cast("date"), keep_days)
    return lines.filter(F.col("snapshot_date").cast("string").try_cast("date") >= cutoff)


def scd2_replay(records: DataFrame, approval: DataFrame, run_dates: Iterable) -> DataFrame:
    """The versions ``scd2_snapshot`` builds run by run, computed in one pass over all runs.

    Each run applies, per vendor, the newest approved file on or before it. A
    key's observations (one per run whose file holds it) form islands: an
    island continues while the hash stays the same and the key appears in the
    vendor's very next run; otherwise a new version starts. A version ends at
    its vendor's next run after the island's last observation (changed or
    missing there), or stays open. One shuffle by key replaces a join and a
    checkpoint per run; the run and file tables are bounded by vendors x runs.
    """
    runs = sorted(set(run_dates))
    run_array = F.array(*[F.lit(d).cast("date") for d in runs])
    serves = approval.filter("is_approved").select(
        "vendor", "snapshot_date", "_file_name",
        F.explode(F.filter(run_array, lambda r: r >= F.col("snapshot_date"))).alias("run"))
    w_file = Window.partitionBy("vendor", "run").orderBy(F.col("snapshot_date").desc())
    chosen = serves.withColumn("__rn", F.row_number().over(w_file)).filter("__rn = 1").select("vendor", "run",
                                                                                              "_file_name")
    kept = unique_keys_only(records.join(bounded_broadcast(chosen.select("_file_name").distinct()), "_file_name",
                                         "left_semi"), "partner_line_id", ["_file_name"])
    obs = kept.join(bounded_broadcast(chosen.drop("vendor")), "_file_name", "inner")
    in_scope = obs.select("vendor", "run").distinct()
    next_run = in_scope.withColumn("next_run", F.lead("run").over(Window.partitionBy("vendor").orderBy("run")))
    obs = obs.join(bounded_broadcast(next_run), ["vendor", "run"], "inner")
    w = Window.partitionBy("partner_line_id").orderBy("run")
    starts = (F.lag("row_hash").over(w).isNull() | (F.lag("row_hash").over(w) != F.col("row_hash"))
              | (F.lag("next_run").over(w) != F.col("run")))
    obs = obs.withColumn("__start", starts.cast("int"))
    obs = obs.withColumn("__island", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    values = F.struct(*[c for c in VERSION_COLUMNS if c != "partner_line_id"])
    versions = obs.groupBy("partner_line_id", "__island").agg(
        F.min("run").alias("valid_from"), F.max_by("next_run", "run").alias("valid_to"),
        F.min_by(values, "run").alias("__v"))
    return versions.select("partner_line_id", *[F.col(f"__v.{c}").alias(c) for c in VERSION_COLUMNS
                                                 if c != "partner_line_id"], "valid_from", "valid_to")
