import gzip
import hashlib
import os
import tempfile

from paisaline.operators.ratios import ratio_metrics
from paisaline.sources.files import list_landed_files, read_partner_files


def test_ratio_of_sums_not_average_of_ratios(spark):
    df = spark.createDataFrame([("A", "x", 1, 10), ("A", "y", 9, 10), ("B", "x", 0, 0)],
                               "lender string, product string, n long, d long")
    got = {r.lender: r.rate for r in ratio_metrics(df, ["lender"], {"rate": ("n", "d")}).collect()}
    assert got == {"A": 0.5, "B": None}
    rolled = ratio_metrics(df, ["lender"], {"rate": ("n", "d")}, totals=True).collect()
    assert {r.lender: r.rate for r in rolled}[None] == 0.5


def test_partner_files_and_listing_round_trip(spark):
    # Made-up partner file with an empty amount and a missing ref.
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "V1", "snapshot_date=2026-06-30")
    os.makedirs(folder)
    body = ('"vendor_txn_id","our_payment_ref","our_customer_id","our_loan_id","txn_date","amount_inr","line_type","txn_status"\n'
            '"T1","R1","C1","L1","2026-06-29","1,200.00","transaction","Success"\n'
            '"T2",,"C1","L1","2026-06-29","","FEE","SUCCESS"\n')
    path = os.path.join(folder, "data_20260630_01.csv.gz")
    with gzip.open(path, "wt") as fh:
        fh.write(body)
    rows = read_partner_files(spark, root, "s3://landing/lending").orderBy("vendor_txn_id").collect()
    assert [(r.vendor_txn_id, r.our_payment_ref, r.amount_inr, r.line_type) for r in rows] == [
        ("T1", "R1", "1,200.00", "transaction"), ("T2", None, "", "FEE")]
    assert rows[0].vendor == "V1" and str(rows[0].snapshot_date) == "2026-06-30"
    assert rows[0]._file_name == "s3://landing/lending/V1/snapshot_date=2026-06-30/data_20260630_01.csv.gz"
    listing = list_landed_files(spark, root).collect()
    with open(path, "rb") as fh:
        assert listing[0].checksum == hashlib.sha256(fh.read()).hexdigest()


def test_loan_day_retention_keeps_recent_days_and_old_month_ends(spark):
    import datetime as dt

    from paisaline.plans.periods import loan_day_retention
    # Thirteen months before 2026-06-30 is 2025-05-30 (kept); five years of month-ends reach 2021-06-30.
    days = [dt.date(2026, 6, 30), dt.date(2025, 5, 30), dt.date(2025, 5, 29), dt.date(2025, 4, 30),
            dt.date(2021, 7, 31), dt.date(2021, 5, 31)]
    df = spark.createDataFrame([(d,) for d in days], "as_of_date date")
    kept = sorted(r.as_of_date for r in loan_day_retention(df, dt.date(2026, 6, 30)).collect())
    assert kept == [dt.date(2021, 7, 31), dt.date(2025, 4, 30), dt.date(2025, 5, 30), dt.date(2026, 6, 30)]


def test_api_pages_and_sheet_files(spark):
    # Made-up landed page and fee sheet.
    import datetime as dt

    from paisaline.plans.external import read_sheet_snapshots
    from paisaline.sources.files import read_api_page_files, read_sheet_files
    root = tempfile.mkdtemp(prefix="api-")
    for day in ["2026-06-30", "2026-07-01"]:
        folder = os.path.join(root, "GW01", f"settlement_date={day}")
        os.makedirs(folder)
        with open(os.path.join(folder, "page_0001.json"), "w") as fh:
            fh.write('{"data": [],\n "next_cursor": null}')
    pages = read_api_page_files(spark, root, dt.date(2026, 6, 30)).collect()
    assert len(pages) == 1 and pages[0].raw == '{"data": [],\n "next_cursor": null}'
    sheets = tempfile.mkdtemp(prefix="sheets-")
    folder = os.path.join(sheets, "snapshot_ts=2026-06-30T20-25-00")
    os.makedirs(folder)
    with open(os.path.join(folder, "fee_rules.csv"), "w") as fh:
        fh.write('product_code,fee_type,fee_bps,flat_fee_inr,effective_from,effective_to\n'
                 '"PL","PROCESSING","200","","2026-01-01",""\n')
    snap = read_sheet_snapshots(read_sheet_files(spark, sheets)).collect()
    assert snap[0].flat_fee_inr is None and str(snap[0].snapshot_ts) == "2026-06-30 20:25:00"
