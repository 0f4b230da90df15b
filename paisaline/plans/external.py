"""Gateway settlement pages and fee-rule sheet pulls.

Settlements bypass the partner snapshot diff: each API copy carries an
``updated_at`` and the newest copy wins. Fee-rule pulls are validated as a
whole; a bad pull is reported and never replaces the rules being served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paisaline.functions import business_date, instant_from_text, rupees_to_paise
from paisaline.plans.partners import RECORD_COLUMNS, row_hash
from paisaline.schemas import SETTLEMENT_PAGE

SNAPSHOT_TS_PATTERN = r"snapshot_ts=(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})"
SETTLEMENT_DATE_PATTERN = r"settlement_date=(\d{4}-\d{2}-\d{2})"
# Gateway settlement status -> partner record status used by reconciliation.
SETTLEMENT_STATUS = {"SETTLED": "SUCCESS", "FAILED": "FAILED", "REFUNDED": "REVERSED"}


def settlement_copies(pages: DataFrame) -> DataFrame:
    """Every settlement element of every page row, with its page's load metadata; each page is parsed once."""
    parsed = pages.select(F.from_json("raw", SETTLEMENT_PAGE).alias("p"), "_file_name", "_loaded_at")
    return parsed.select(F.inline("p.data"), "_file_name", "_loaded_at") \
        .withColumn("amount", F.col("amount").cast("string"))


def gateway_settlements(pages: DataFrame, business_unit: str = "recharge") -> DataFrame:
    """One record per settlement in exact paise, newest copy winning, in the partner-record shape.

    The newest copy has the latest ``updated_at`` instant, then the later load,
    then the greater file name.
    """
    copies = settlement_copies(pages).withColumn("__updated", instant_from_text("updated_at"))
    w = Window.partitionBy("settlement_id").orderBy(F.col("__updated").desc_nulls_last(),
                                                   F.col("_loaded_at").desc_nulls_last(),
                                                   F.col("_file_name").desc_nulls_last())
    newest = copies.filter(F.col("settlement_id").isNotNull()).withColumn("__rn", F.row_number().over(w)).filter(
        "__rn = 1")
    out = newest.select(
        F.col("settlement_id").alias("partner_line_id"), F.lit(business_unit).alias("business_unit"),
        F.col("gateway").alias("vendor"), business_date(instant_from_text("settled_at")).alias("business_date"),
        F.lit("TRANSACTION").alias("line_type"), "payment_ref", F.col("utr").alias("vendor_ref"),
        F.lit(None).cast("string").alias("customer_id"), F.col("order_id").alias("entity_id"),
        rupees_to_paise("amount").alias("amount_paise"), F.col("status").alias("vendor_status"),
        business_date("_loaded_at").alias("snapshot_date"))
    return row_hash(out).select(*RECORD_COLUMNS)


def read_sheet_snapshots(sheets: DataFrame) -> DataFrame:
    """Every fee-sheet pull as six text columns, '' as NULL, with the pull time (UTC) from the path."""
    cols = ["product_code", "fee_type", "fee_bps", "flat_fee_inr", "effective_from", "effective_to"]
    m = [F.regexp_extract("_file_name", SNAPSHOT_TS_PATTERN, i) for i in range(1, 5)]
    ts = F.concat(m[0], F.lit(" "), m[1], F.lit(":"), m[2], F.lit(":"), m[3])
    return sheets.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols],
                         F.when(m[0] != "", ts).try_cast("timestamp_ntz").alias("snapshot_ts"))


def fee_rules(snapshots: DataFrame) -> DataFrame:
    """Rules of the newest pull in which every row is valid; no valid pull serves nothing.

    A row is valid with a product code unique in its pull (after trim and
    upper case), an integer fee of 0-10,000 bps, a flat fee of NULL or rupees
    with at most two decimals, a start date, and an end date NULL or not
    before the start.
    """
    code = F.upper(F.trim("product_code"))
    bps = F.when(F.col("fee_bps").rlike(r"^[0-9]+$"), F.col("fee_bps").try_cast("int"))
    start = F.col("effective_from").try_cast("date")
    end = F.col("effective_to").try_cast("date")
    flat = rupees_to_paise("flat_fee_inr")
    rows = snapshots.select(code.alias("product_code"), "fee_type", bps.alias("fee_bps"), flat.alias("flat_fee_paise"),
                            start.alias("effective_from"), end.alias("effective_to"), "snapshot_ts",
                            F.col("flat_fee_inr").alias("__flat_text"), F.col("effective_to").alias("__end_text"))
    per_pull = Window.partitionBy("snapshot_ts", "product_code")
    valid = (F.col("product_code").isNotNull() & (F.col("product_code") != "")
             & (F.count(F.lit(1)).over(per_pull) == 1)
             & F.col("fee_bps").between(0, 10000)
             & (F.col("__flat_text").isNull() | F.col("flat_fee_paise").isNotNull())
             & F.col("effective_from").isNotNull()
             & (F.col("__end_text").isNull() | (F.col("effective_to").isNotNull()
                                                & (F.col("effective_to") >= F.col("effective_from")))))
    checked = rows.withColumn("__valid", F.coalesce(valid, F.lit(False)))
    pulls = checked.groupBy("snapshot_ts").agg(F.bool_and("__valid").alias("ok"))
    served = pulls.filter("ok").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return checked.join(served, "snapshot_ts", "left_semi").select(
        "product_code", "fee_type", "fee_bps", "flat_fee_paise", "effective_from", "effective_to", "snapshot_ts")


def check_fee_rules_latest_valid(snapshots: DataFrame, served: DataFrame) -> DataFrame:
    """One row when the newest pull is not the one served (also when nothing is served)."""
    none = F.lit(None).cast("timestamp_ntz")
    both = snapshots.select(F.col("snapshot_ts").alias("latest_snapshot_ts"), none.alias("served_snapshot_ts")) \
        .unionByName(served.select(none.alias("latest_snapshot_ts"), F.col("snapshot_ts").alias("served_snapshot_ts")))
    summary = both.agg(F.max("latest_snapshot_ts").alias("latest_snapshot_ts"),
                       F.max("served_snapshot_ts").alias("served_snapshot_ts"))
    return summary.filter(F.col("served_snapshot_ts").isNull()
                          | (F.col("served_snapshot_ts") != F.col("latest_snapshot_ts")))


def settlement_pages_up_to(pages: DataFrame, run_date) -> DataFrame:
    """Landed pages whose settlement date (from the path) is on or before ``run_date``."""
    day = F.regexp_extract("_file_name", SETTLEMENT_DATE_PATTERN, 1)
    return pages.filter(F.when(day != "", day).try_cast("date") <= F.lit(run_date).cast("date"))


def settlements_as_partner_records(settlements: DataFrame) -> DataFrame:
    """Settlement records with gateway statuses mapped to the partner vocabulary for reconciliation."""
    status = F.col("vendor_status")
    mapped = None
    for src, dst in SETTLEMENT_STATUS.items():
        mapped = F.when(status == src, dst) if mapped is None else mapped.when(status == src, dst)
    return settlements.withColumn("vendor_status", mapped.otherwise(status))
