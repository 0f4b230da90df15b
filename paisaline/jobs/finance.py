"""Finance entry points: month close over all units, and fees per loan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paisaline.jobs.common import NOW, RUN_DATE, loans, raw, staged
from paisaline.jobs.monitoring import unit_staged
from paisaline.jobs.partners import PartnerBook
from paisaline.plans import events, external, finance, insurance, units
from paisaline.session import new_work_dir

MOVEMENT_COLUMNS = ["business_unit", "vendor", "business_date", "movement_type", "direction", "amount_paise", "loaded_at"]
#: The close runs on the morning after May closed, and again when the extract was taken.
CLOSE_RUNS = (dt.datetime(2026, 6, 2, 20, 30), NOW)


def finance_month_close(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Closes months run by run into the tables under ``root`` (new ones by default); returns all months' postings."""
    root = root or new_work_dir(spark, "month-close")
    movements = events.money_movements(staged(spark, folder)).select(*MOVEMENT_COLUMNS).unionByName(
        units.unit_movements(unit_staged(spark, folder)).select(*MOVEMENT_COLUMNS)).persist()
    for as_of in CLOSE_RUNS:
        finance.close_months(spark, movements, root, as_of)
    movements.unpersist()
    return finance.posted_months(spark, root).select(*finance.POSTING_KEYS, *finance.MEASURES, "is_adjustment")


def fee_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Fees reported per loan against the served fee rules."""
    rules = external.fee_rules(external.read_sheet_snapshots(raw(spark, folder, "fee_sheets")))
    return finance.fee_line_reconciliation(PartnerBook(spark, folder).current, loans(spark, folder), rules).select(
        "vendor", "loan_id", "product_code", "fee_lines", "charged_fee_paise", "expected_fee_paise", "result")


def loan_book_rollforward(spark: SparkSession, folder: str, last_month=RUN_DATE.replace(day=1)) -> DataFrame:
    """The loan book's monthly statement up to the month of the extract."""
    return finance.loan_book_rollforward(loans(spark, folder), last_month)


def insurance_book_monthly(spark: SparkSession, folder: str, last_month=RUN_DATE.replace(day=1)) -> DataFrame:
    """Policies, premiums and claims per insurer and month up to the month of the extract."""
    return insurance.insurance_book(unit_staged(spark, folder), last_month)
