import datetime as dt

from pyspark.sql import functions as F

from paisaline.operators.scd2 import scd2_apply
from paisaline.plans import external, partners

LINE = "vendor_txn_id string, our_payment_ref string, our_customer_id string, our_loan_id string, txn_date string, amount_inr string, line_type string, txn_status string, vendor string, snapshot_date string, _file_name string, _file_row long, _loaded_at timestamp_ntz"


def lines_for(vendor, day, n, file_suffix="01", loaded=None):
    # Made-up partner lines.
    loaded = loaded or dt.datetime.fromisoformat(f"{day}T20:00:00")
    name = f"landing/{vendor}/snapshot_date={day}/data_{file_suffix}.csv.gz"
    return [(f"T{k}", f"R{k}", "C", "L", day, "1.00", "transaction", "success", vendor, day, name, k + 1, loaded)
            for k in range(n)]


def controls(rows):
    return [(v, d, str(n), "0", f"landing/{v}/snapshot_date={d}/{v}_control.csv", dt.datetime.fromisoformat(f"{d}T20:00:00"))
            for v, d, n in rows]


def approval_for(spark, files, trailers):
    lines = spark.createDataFrame([r for f in files for r in lines_for(*f)], LINE)
    ctl = spark.createDataFrame(controls(trailers), "vendor string, snapshot_date string, trailer_rows string, trailer_paise string, _file_name string, _loaded_at timestamp_ntz")
    return {str(r.snapshot_date): r.is_approved for r in
            partners.approve_snapshots(partners.normalize_partner_records(lines), ctl).collect()}


def test_truncation_guard_band(spark):
    days = ["2026-06-01", "2026-06-02", "2026-06-03", "2026-06-04", "2026-06-05"]
    sizes = [100, 89, 90, 99, 109 - 1]
    got = approval_for(spark, [("V", d, n) for d, n in zip(days, sizes)], [("V", d, n) for d, n in zip(days, sizes)])
    # 89 < 90% of 100 is held; 90 vs 89 is in band; 99 vs 90 is in band; 108 vs 99 is in band (109 would not be).
    assert got == {"2026-06-01": True, "2026-06-02": False, "2026-06-03": True, "2026-06-04": True,
                   "2026-06-05": True}
    got = approval_for(spark, [("V", "2026-06-01", 10), ("V", "2026-06-02", 10)], [("V", "2026-06-01", 10)])
    assert got == {"2026-06-01": True, "2026-06-02": False}


def test_resent_day_counts_latest_load_only(spark):
    files = [("V", "2026-06-01", 100, "01"), ("V", "2026-06-01", 101, "02", dt.datetime(2026, 6, 2, 1, 0))]
    got = approval_for(spark, files, [("V", "2026-06-01", 101)])
    assert got == {"2026-06-01": True}


SNAP = "partner_line_id string, vendor string, row_hash string"


def test_scd2_and_change_log(spark):
    day1, day2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    s1 = spark.createDataFrame([("a", "V", "1"), ("b", "V", "2"), ("c", "V", "3"), ("z", "W", "9")], SNAP)
    s2 = spark.createDataFrame([("a", "V", "1"), ("b", "V", "9"), ("d", "V", "4")], SNAP)
    v1 = scd2_apply(None, s1, "partner_line_id", "row_hash", day1, scope="vendor")
    v2 = scd2_apply(v1, s2, "partner_line_id", "row_hash", day2, scope="vendor").cache()
    again = scd2_apply(v2, s2, "partner_line_id", "row_hash", day2, scope="vendor")
    assert sorted(again.collect()) == sorted(v2.collect()), "re-applying a snapshot adds no version"
    rows = {(r.partner_line_id, r.valid_from, r.valid_to) for r in v2.collect()}
    assert rows == {("a", day1, None), ("b", day1, day2), ("b", day2, None), ("c", day1, day2), ("d", day2, None),
                    ("z", day1, None)}
    changes = partners.partner_record_changes(
        v2.withColumn("business_date", F.lit(None).cast("date")).withColumn("amount_paise", F.lit(None).cast("long"))
        .withColumn("vendor_status", F.lit(None).cast("string")))
    got = sorted((r.partner_line_id, str(r.change_date), r.change_type) for r in changes.collect())
    assert got == [("a", "2026-06-01", "NEW"), ("b", "2026-06-01", "NEW"), ("b", "2026-06-02", "CHANGED"),
                   ("c", "2026-06-01", "NEW"), ("c", "2026-06-02", "REMOVED"), ("d", "2026-06-02", "NEW"),
                   ("z", "2026-06-01", "NEW")]


SHEET = "product_code string, fee_type string, fee_bps string, flat_fee_inr string, effective_from string, effective_to string, _file_name string"


def test_bad_fee_sheet_is_never_served(spark):
    good = [("PL", "PROCESSING", "200", "", "2026-01-01", ""), ("BNPL", "PROCESSING", "100", "10.50", "2026-01-01", "2026-12-31")]
    repeated = good + [(" pl", "CONVENIENCE", "50", "", "2026-01-01", "")]
    too_high = [("PL", "PROCESSING", "10001", "", "2026-01-01", "")]
    rows = ([r + ("sheets/snapshot_ts=2026-06-01T10-00-00/fee_rules.csv",) for r in good]
            + [r + ("sheets/snapshot_ts=2026-06-02T10-00-00/fee_rules.csv",) for r in repeated]
            + [r + ("sheets/snapshot_ts=2026-06-03T10-00-00/fee_rules.csv",) for r in too_high])
    snaps = external.read_sheet_snapshots(spark.createDataFrame(rows, SHEET))
    served = external.fee_rules(snaps)
    got = sorted((r.product_code, r.fee_bps, r.flat_fee_paise, str(r.snapshot_ts)) for r in served.collect())
    assert got == [("BNPL", 100, 1050, "2026-06-01 10:00:00"), ("PL", 200, None, "2026-06-01 10:00:00")]
    report = external.check_fee_rules_latest_valid(snaps, served).collect()
    assert len(report) == 1 and str(report[0].latest_snapshot_ts) == "2026-06-03 10:00:00"
