"""Each data-quality check names the violations planted for it and nothing else. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from paisaline.operators import checks
from paisaline.plans import reconcile

DAY = dt.date(2026, 6, 30)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_repeated_keys(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None), ("b", None), (None, 1), (None, 1)], "k string, part int")
    assert rows(checks.check_unique(table, ["k"])) == [("a", 3), ("b", 2)]
    assert rows(checks.check_unique(table, ["k", "part"])) == [("a", 1, 2)]


def test_missing_and_unknown_values(spark):
    table = spark.createDataFrame([(1, None, "ACTIVE"), (2, None, "CLOSED"), (3, "c", "active"), (4, None, None)],
                                  "id int, customer string, status string")
    assert rows(checks.check_not_null(table, "customer", "id", "c")) == [("c", "1"), ("c", "2"), ("c", "4")]
    assert rows(checks.check_not_null(table, "customer", "id", "c", F.col("status") == "ACTIVE")) == [("c", "1")]
    assert rows(checks.check_accepted_values(table, "status", ["ACTIVE", "CLOSED"], "id", "s")) == [("s", "3", "active")]


def test_current_state_against_history(spark):
    schema = "loan_id string, sequence bigint"
    current = spark.createDataFrame([("same", 2), ("behind", 1), ("no history", 1), ("unnumbered", None)], schema)
    history = spark.createDataFrame([("same", 1), ("same", 2), ("behind", 1), ("behind", 2), ("lost", 1), ("unnumbered", None)], schema)
    assert rows(checks.check_current_matches_history(current, history)) == [
        ("behind", 2, 1), ("lost", 1, None), ("no history", None, 1)]


def test_totals_that_differ_from_their_rows(spark):
    fact = spark.createDataFrame([("a", 5), ("a", 6), (None, 1), ("only fact", 0)], "lender string, paise bigint")
    totals = spark.createDataFrame([("a", 2, 12), (None, 1, 1), ("only total", 1, 3)], "lender string, loans bigint, paise bigint")
    assert rows(checks.check_ties(fact, totals, ["lender"], {"loans": "loans", "paise": "paise"})) == [
        ("a", 2, 11, 2, 12), ("only fact", 1, 0, 0, 0), ("only total", 0, 0, 1, 3)]


def test_vintage_rows_that_cannot_be(spark):
    table = spark.createDataFrame([(DAY, lender, "P", mob, cohort, at31, at91) for lender, mob, cohort, at31, at91 in [
        ("right", 1, 9, 1, 0), ("right", 2, 9, 9, 9), ("falls", 1, 9, 3, 0), ("falls", 2, 9, 2, 0),
        ("more at 91", 1, 9, 1, 2), ("more than the cohort", 1, 9, 10, 0)]],
        "cohort_month date, lender_id string, product_code string, mob int, cohort_loans bigint, loans_ever_dpd31 bigint, "
        "loans_ever_dpd91 bigint")
    assert rows(checks.check_vintage_monotonic(table)) == [
        (DAY, "falls", "P", 2), (DAY, "more at 91", "P", 1), (DAY, "more than the cohort", "P", 1)]


def test_reconciliation_that_lost_items_or_paise(spark):
    items = spark.createDataFrame([("lending", vendor, DAY, "INTERNAL", paise, "MATCHED") for vendor, paise in [
        ("right", 5), ("lost item", 5), ("lost paise", 4), (None, None)]],
        "business_unit string, vendor string, business_date date, side string, amount_paise bigint, result string")
    sources = spark.createDataFrame([(vendor, DAY, "INTERNAL", number, paise) for vendor, number, paise in [
        ("right", 1, 5), ("lost item", 2, 5), ("lost paise", 1, 5), (None, 1, 0), ("never reconciled", 1, 0)]],
        "vendor string, business_date date, side string, source_items bigint, source_paise bigint")
    assert rows(reconcile.check_reconciliation_balances(items, sources)) == [
        ("lost item", DAY, "INTERNAL", 2, 5, 1, 5), ("lost paise", DAY, "INTERNAL", 1, 5, 1, 4),
        ("never reconciled", DAY, "INTERNAL", 1, 0, 0, 0)]
