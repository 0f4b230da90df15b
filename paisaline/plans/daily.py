"""Daily runs over lasting tables: each run replaces the days that it computes and leaves all others alone.

Running a day again gives the same tables, and a failed run changes nothing: its rows count from its commit on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.operators import checks
from paisaline.plans import lending
from paisaline.sources.store import TableStore

#: Days before the run date that the tables by disbursal, submission and due day still change for.
DISBURSAL_DAYS, FUNNEL_DAYS, COLLECTION_DAYS = 8, 31, 36

#: The column that holds each table's day.
DAY_COLUMNS = {"loan_day": "as_of_date", "portfolio": "as_of_date", "disbursals": "disbursal_date",
               "funnel": "submitted_date", "collections": "due_date", "roll_rates": "as_of_month"}


def days_until(day: dt.date, count: int) -> list[dt.date]:
    return [day - dt.timedelta(days=back) for back in range(count)]


def next_run(store: TableStore) -> int:
    last = store.last_commit()
    return 0 if last is None else last["run_id"] + 1


def risk_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The committed contents of one of the daily tables in ``DAY_COLUMNS``."""
    return TableStore(spark, root).read_days(name, DAY_COLUMNS[name])


def lending_risk(spark: SparkSession, loans: DataFrame, applications: DataFrame, installments: DataFrame, root: str,
                 run_date: dt.date) -> dict:
    """Writes the risk tables of ``run_date`` under ``root``, checks that they tie, and returns the commit record.

    NPA is judged over each loan's whole life, in the loan-day fact, the portfolio and the roll rates alike. Roll
    rates appear on month ends; milestones and vintage curves are rebuilt whole.
    """
    store = TableStore(spark, root)
    run = next_run(store)
    replace = lambda df, name, days: store.replace_days(df, name, run, DAY_COLUMNS[name], days)
    fact = replace(lending.loan_daily(loans, run_date, chain_days=None), "loan_day", [run_date])
    portfolio = replace(lending.portfolio_daily(fact), "portfolio", [run_date])
    replace(lending.disbursals_daily(loans, applications, run_date, DISBURSAL_DAYS), "disbursals",
            days_until(run_date, DISBURSAL_DAYS))
    replace(lending.funnel_daily(applications, run_date, FUNNEL_DAYS), "funnel", days_until(run_date, FUNNEL_DAYS))
    replace(lending.collections_daily(installments, run_date, COLLECTION_DAYS), "collections",
            days_until(run_date, COLLECTION_DAYS))
    if (run_date + dt.timedelta(days=1)).day == 1:
        replace(lending.roll_rates(loans, run_date, chain_days=None), "roll_rates", [run_date.replace(day=1)])
    milestones = store.write(lending.loan_milestones(loans), "milestones", run)
    vintage = store.write(lending.vintage_curves(milestones, run_date), "vintage", run)
    measures = ("loans", "pos_paise", "overdue_paise")
    ties = checks.check_ties(fact, portfolio, ["as_of_date", "lender_id", "product_code"], dict(zip(measures, measures, strict=True)))
    store.commit({"run_id": run, "run_date": run_date.isoformat(), "portfolio_ties": ties.count(),
                  "vintage_falls": checks.check_vintage_monotonic(vintage).count()})
    return store.last_commit()
