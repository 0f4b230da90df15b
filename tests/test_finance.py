"""Month close and fee reconciliation against their rules in plain Python. All movements, loans and fees are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paisaline.plans import finance, monitoring

INDIA = dt.timedelta(hours=5, minutes=30)
MOVEMENT = ("business_unit string, vendor string, business_date date, movement_type string, direction string, "
            "amount_paise bigint, loaded_at timestamp_ntz")
MAY_CLOSES = dt.datetime(2026, 6, 2, 18, 30)  # 3 June, midnight in India


@pytest.fixture(scope="module")
def movements():
    chance, rows = random.Random(6), []
    for _ in range(400):
        day = dt.date(2026, 3, 1) + dt.timedelta(days=chance.randint(0, 110))
        loaded = dt.datetime(day.year, day.month, day.day, 12) + dt.timedelta(hours=chance.choice([0, 1, 30, 200, 900]))
        rows.append(("lending", chance.choice(["A", "B", None]), day, "EMI_REPAYMENT", "IN", chance.randint(-5, 500), loaded))
    edge = dt.date(2026, 5, 31)
    return [*rows, ("lending", "edge", edge, "FEE", "IN", 1, MAY_CLOSES - dt.timedelta(microseconds=1)),
            ("lending", "edge", edge, "FEE", "IN", 2, MAY_CLOSES)]


def second_working_day(month):
    day, left = (month + dt.timedelta(days=32)).replace(day=1), 2
    while True:
        left -= day.weekday() < 5
        if not left:
            return day
        day += dt.timedelta(days=1)


def plain_months(rows):
    found = Counter()
    for unit, vendor, day, kind, way, paise, loaded in rows:
        own, load_day = day.replace(day=1), (loaded + INDIA).date()
        posted = own if load_day <= second_working_day(own) else load_day.replace(day=1)
        found[posted, own, unit, vendor, kind, way, "movements"] += 1
        found[posted, own, unit, vendor, kind, way, "paise"] += paise
    keys = {key[:-1] for key in found}
    return {(*key, found[*key, "movements"], found[*key, "paise"], key[0] != key[1]) for key in keys}


def test_working_days(spark):
    months = [dt.date(2025 + at // 12, at % 12 + 1, 1) for at in range(24)]
    rows = spark.createDataFrame([(month,) for month in months], "month date")
    assert [row[0] for row in rows.select(finance.closing_day(F.col("month"))).collect()] == list(map(second_working_day, months))


RULES = [("p1 ", 150, 100, dt.date(2026, 1, 10), dt.date(2026, 1, 20)), ("P2", 1, None, dt.date(2026, 1, 1), None)]
#: Loan, product, disbursal date, principal, fee lines, expected fee and result.
FEES = [
    ("first", "P1", dt.date(2026, 1, 10), 10000, [250], 250, "MATCHED"),
    ("last", " p1", dt.date(2026, 1, 20), 10000, [200, 50], 250, "MATCHED"),
    ("early", "P1", dt.date(2026, 1, 9), 10000, [250], None, "NO_RULE"),
    ("late", "P1", dt.date(2026, 1, 21), 10000, [], None, "NO_RULE"),
    ("open", "P2", dt.date(2030, 1, 1), 5000, [2], 1, "AMOUNT_DIFFERS"),  # half a paisa rounds up
    ("free", "P2", dt.date(2026, 2, 1), 4999, [], 0, "MATCHED"),
    ("unpaid", "P2", dt.date(2026, 2, 1), 20000, [], 2, "MISSING_AT_PARTNER"),
    ("other", "P9", dt.date(2026, 2, 1), 20000, [None], None, "NO_RULE"),
]


def test_fees_by_validity(spark):
    loans = spark.createDataFrame([("V", loan, product, day, paise) for loan, product, day, paise, *_ in FEES] + [
        ("V", "undated", "P2", None, 1)], "lender_id string, loan_id string, product_code string, disbursal_date date, principal_paise bigint")
    line = lambda loan, paise, unit="lending", kind="FEE", status="SUCCESS": ("V", loan, paise, unit, kind, status)
    records = [line(loan, paise) for loan, *_, lines, _, _ in FEES for paise in lines]
    records += [line(None, 5), line(None, 6), line("gone", 7, status=None), line("first", 9, status="FAILED"),
                line("first", 9, status="REVERSED"), line("first", 9, kind="TAX"), line("first", 9, unit="recharge")]
    records = spark.createDataFrame(records, "vendor string, entity_id string, amount_paise bigint, business_unit string, "
                                             "line_type string, vendor_status string")
    rules = spark.createDataFrame(RULES, "product_code string, fee_bps int, flat_fee_paise bigint, effective_from date, effective_to date")
    found = {row.loan_id: row for row in finance.fee_line_reconciliation(records, loans, rules).collect()}
    assert {loan: (row.fee_lines, row.charged_fee_paise, row.expected_fee_paise, row.result) for loan, row in found.items()} == {
        **{loan: (len(lines), sum(paise or 0 for paise in lines), expected, result) for loan, _, _, _, lines, expected, result in FEES},
        None: (2, 11, None, "NO_RULE"), "gone": (1, 7, None, "NO_RULE")}
    assert found["last"].product_code == " p1" and found["gone"].product_code is None


def test_an_event_kept_twice_counts_once(spark):
    hour = "2026-06-30T10:10:00.000Z"
    outbox = spark.createDataFrame([("e", "loan", f'{{"occurred_at": "{hour}"}}')], "id string, aggregatetype string, payload string")
    raw = spark.createDataFrame([("lending.loan.events", "e", hour)] * 2, "topic string, event_id string, occurred_at string")
    history = spark.createDataFrame([("e", dt.datetime(2026, 6, 30, 10, 10))] * 2, "event_id string, event_time_utc timestamp_ntz")
    assert [tuple(row) for row in monitoring.hop_counts(outbox, raw, history, dt.date(2026, 6, 30)).collect()] == [
        (dt.datetime(2026, 6, 30, 9, 30), 1, 1, 1, True)]
