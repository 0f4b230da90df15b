"""Month close of money movements, and the fees that lenders report against the fee rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from paisaline.functions import business_date
from paisaline.operators.joins import bounded_broadcast
from paisaline.plans.daily import next_run
from paisaline.sources.store import TableStore

#: A month stays open up to the end of this working day of the next one.
CLOSING_WORKING_DAY = 2

POSTING_KEYS = ["posted_month", "business_month", "business_unit", "vendor", "movement_type", "direction"]
DAY_KEYS = ["posted_month", "business_date", "business_unit", "movement_type", "direction"]
MEASURES = ["movements", "amount_paise"]
BOOK_KEYS = ["lender_id", "product_code"]
#: Why principal leaves the loan book.
BOOK_EXITS = ["repaid_paise", "closed_early_paise", "cancelled_paise", "written_off_paise"]


def working_day(month: Column, number: int) -> Column:
    """The ``number``-th day of a month, given by its first day, that is no Saturday or Sunday."""
    days = F.sequence(month, F.date_add(month, 2 * number + 2))
    return F.element_at(F.filter(days, lambda day: F.weekday(day) < 5), number)


def closing_day(month: Column) -> Column:
    """The India day at whose end a month, given by its first day, closes."""
    return working_day(F.add_months(month, 1), CLOSING_WORKING_DAY)


def month_postings(movements: DataFrame) -> DataFrame:
    """Movements with the month they are posted to: their own if loaded before it closed, else that of their load."""
    own, loaded = F.trunc("business_date", "month"), business_date("loaded_at")
    posted = F.when(loaded <= closing_day(own), own).otherwise(F.trunc(loaded, "month"))
    return movements.withColumns({"business_month": own, "posted_month": posted})


def month_totals(postings: DataFrame) -> DataFrame:
    """Number and sum of the movements of each posting group; a NULL vendor is a group of its own."""
    return postings.groupBy(*POSTING_KEYS).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("amount_paise").alias("amount_paise")).withColumn(
        "is_adjustment", F.col("posted_month") != F.col("business_month"))


def log_differences(store: TableStore, name: str, totals: DataFrame, keys: Sequence[str], months: list[dt.date],
                    run: int) -> DataFrame:
    """Appends to log ``name`` how ``totals`` posted to ``months`` differ from what the log adds up to.

    ``restated`` marks keys that were logged before.
    """
    rows = totals.select(*keys, *MEASURES, F.lit(False).alias("restated"))
    logged = store.read_all(name, store.commits())
    if logged is not None:
        rows = rows.unionByName(logged.select(*keys, *[(-F.col(m)).alias(m) for m in MEASURES], F.lit(True).alias("restated")))
    changes = rows.filter(F.col("posted_month").isin(months)).groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
                                      F.max("restated").alias("restated"))
    return store.write(changes.filter(" or ".join(f"{m} != 0" for m in MEASURES)), name, run)


def close_months(spark: SparkSession, movements: DataFrame, root: str, as_of: dt.datetime) -> dict:
    """Writes the postings known at ``as_of`` (UTC): open months again, months closed since the last run for good.

    A month that was closed when an earlier run wrote it is never written again. The log ``adjustments`` gets what
    was posted to a later month than its own, the log ``open_days`` how days changed until their month was closed.
    """
    store = TableStore(spark, root)
    last, run = store.last_commit(), next_run(store)
    known = month_postings(movements.filter(F.col("loaded_at") <= F.lit(as_of)))
    totals = store.write(month_totals(known), "totals", run)
    closing = {row[0]: row[1] for row in totals.select(
        "posted_month", closing_day(F.col("posted_month"))).distinct().collect()}  # one row per calendar month
    writable = list(closing)
    if last is not None:
        before = spark.range(1).select(business_date(F.lit(last["as_of"]).cast("timestamp_ntz"))).first()[0]
        writable = [month for month, day in closing.items() if day >= before]
    store.replace_days(totals, "months", run, "posted_month", writable)
    log_differences(store, "adjustments", totals.filter("is_adjustment"), POSTING_KEYS, writable, run)
    days = known.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("movements"), F.sum("amount_paise").alias("amount_paise"))
    log_differences(store, "open_days", days, DAY_KEYS, writable, run)
    store.commit({"run_id": run, "as_of": as_of.isoformat()})
    return store.last_commit()


def posted_months(spark: SparkSession, root: str) -> DataFrame | None:
    """Every month's postings as last written: closed months as frozen, open ones as of the last run."""
    return TableStore(spark, root).read_days("months", "posted_month")


def expected_fees(loans: DataFrame, rules: DataFrame) -> DataFrame:
    """``(vendor, loan_id, product_code, expected_fee_paise)`` of each disbursed loan.

    The rule is the one of the loan's product whose validity holds the disbursal date, both ends included; an open end
    is NULL. Shares of the principal are rounded half away from zero. Without a rule the fee is NULL.
    """
    rule = rules.select(F.upper(F.trim("product_code")).alias("rule_product"), "fee_bps", "flat_fee_paise",
                        "effective_from", "effective_to")
    valid = ((F.upper(F.trim(F.col("product_code"))) == F.col("rule_product"))
             & (F.col("disbursal_date") >= F.col("effective_from"))
             & F.coalesce(F.col("disbursal_date") <= F.col("effective_to"), F.lit(True)))
    share = F.round(F.col("principal_paise").cast("decimal(19,0)") * F.col("fee_bps").cast("decimal(5,0)")
                    * F.lit(Decimal("0.0001")), 0).cast("bigint")
    return loans.filter(F.col("disbursal_date").isNotNull()).join(bounded_broadcast(rule), valid, "left").select(
        F.col("lender_id").alias("vendor"), "loan_id", "product_code",
        (share + F.coalesce("flat_fee_paise", F.lit(0))).alias("expected_fee_paise"))


def fee_line_reconciliation(records: DataFrame, loans: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per vendor and loan that was charged a fee or should have been, with the result of the comparison.

    Failed and reversed lines don't count. A vendor's lines without a loan share one row.
    """
    charged = records.filter((F.col("business_unit") == "lending") & (F.col("line_type") == "FEE")
                             & ~F.coalesce(F.col("vendor_status").isin("FAILED", "REVERSED"), F.lit(False)))
    no_loan = {"product_code": F.lit(None).cast("string"), "expected_fee_paise": F.lit(None).cast("bigint")}
    lines = charged.select("vendor", F.col("entity_id").alias("loan_id"), F.coalesce("amount_paise", F.lit(0)).alias("paise"),
                           F.lit(1).alias("line")).withColumns(no_loan)
    loan_rows = expected_fees(loans, rules).withColumns({"paise": F.lit(0).cast("bigint"), "line": F.lit(0)})
    # Grouping puts both sides together, NULL keys included, after adding up lines where they are read.
    both = lines.unionByName(loan_rows).groupBy("vendor", "loan_id").agg(
        F.max("product_code").alias("product_code"), F.sum("line").alias("fee_lines"),
        F.sum("paise").alias("charged_fee_paise"), F.max("expected_fee_paise").alias("expected_fee_paise"))
    expected = F.col("expected_fee_paise")
    return both.withColumn("result", F.when(expected.isNull(), "NO_RULE")
                           .when(expected == F.col("charged_fee_paise"), "MATCHED")
                           .when(F.col("fee_lines") == 0, "MISSING_AT_PARTNER").otherwise("AMOUNT_DIFFERS"))


def months_so_far(keys: Sequence[str]) -> WindowSpec:
    """A group's months up to the row's own."""
    return Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill_months(totals: DataFrame, keys: Sequence[str], measures: Sequence[str], last: Column) -> DataFrame:
    """Monthly ``totals`` with all months of each group from its first to ``last``; added ones have zeros."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    spans = totals.withColumn("until", F.coalesce(F.add_months(following, -1), last)).select(
        *keys, F.col("month").alias("moved_in"), *measures,
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))
    own = F.col("month") == F.col("moved_in")
    return spans.select(*keys, "month", *[F.when(own, F.col(name)).otherwise(0).alias(name) for name in measures])


def loan_book_rollforward(loans: DataFrame, last_month: dt.date) -> DataFrame:
    """Monthly principal per lender and product: what was in the book, joined and left it, and what remained.

    An installment's principal joins on the disbursal and leaves when it is paid or its loan ends, whichever comes
    first, but never before it joined. Each group has all months from its first disbursal to ``last_month``.
    """
    ended = F.least("closed_date", "written_off_date")
    paid = business_date("fully_paid_at")
    # least and greatest skip NULL: principal that was neither paid nor ended stays.
    left = F.when(F.coalesce(paid, ended).isNotNull(), F.greatest(F.least(paid, ended), F.col("disbursal_date")))
    reason = (F.when(paid <= F.coalesce(ended, paid), "repaid_paise").when(ended == F.col("written_off_date"), "written_off_paise")
              .when(F.col("status") == "CANCELLED", "cancelled_paise").otherwise("closed_early_paise"))
    parts = loans.filter(F.col("disbursal_date").isNotNull()).select(
        *BOOK_KEYS, "status", "disbursal_date", "closed_date", "written_off_date", F.inline_outer("installments"))
    moved = parts.select(*BOOK_KEYS, F.coalesce("principal_due_paise", F.lit(0)).alias("paise"), F.inline(F.array(
        F.struct(F.trunc("disbursal_date", "month").alias("month"), F.lit("disbursed_paise").alias("kind")),
        F.struct(F.trunc(left, "month").alias("month"), reason.alias("kind")))))
    last = F.lit(last_month).cast("date")
    kinds = ["disbursed_paise", *BOOK_EXITS]
    totals = moved.filter(F.col("month") <= last).groupBy(*BOOK_KEYS, "month").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("paise"))), F.lit(0)).alias(kind) for kind in kinds])
    months = fill_months(totals, BOOK_KEYS, kinds, last)
    change = F.col("disbursed_paise") - sum(F.col(kind) for kind in BOOK_EXITS)
    return months.withColumn("closing_paise", F.sum(change).over(months_so_far(BOOK_KEYS))).select(
        "month", *BOOK_KEYS, (F.col("closing_paise") - change).alias("opening_paise"), *kinds, "closing_paise")
