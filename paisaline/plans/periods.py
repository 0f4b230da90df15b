"""Month close, retention and change-only exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paisaline.functions import business_date


def period_adjustments(published: DataFrame, recomputed: DataFrame, keys: Sequence[str],
                       measures: dict[str, str], period_date, posted_month) -> DataFrame:
    """Differences between a closed period's frozen figures and a recomputation, posted to the current month.

    One row per key where any measure differs (a missing side counts as zero);
    the frozen published rows themselves are never changed. NULL keys compare
    as values.
    """
    zero = F.lit(0).cast("bigint")
    j = recomputed.alias("r").join(published.alias("p"), [F.col(f"r.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys],
                                   "full_outer")
    deltas = [(F.coalesce(F.col(f"r.{m}"), zero) - F.coalesce(F.col(f"p.{m}"), zero)).cast("bigint").alias(out)
              for m, out in measures.items()]
    out = j.select(F.lit(period_date).cast("date").alias("period_date"),
                   F.lit(posted_month).cast("date").alias("posted_month"),
                   *[F.coalesce(F.col(f"r.{k}"), F.col(f"p.{k}")).alias(k) for k in keys], *deltas)
    differs = None
    for out_name in measures.values():
        d = F.col(out_name) != 0
        differs = d if differs is None else differs | d
    return out.filter(differs)


def apply_retention(df: DataFrame, run_date, keep_days: int, ts_col: str = "_loaded_at") -> DataFrame:
    """Rows whose India date of ``ts_col`` is within the last ``keep_days`` days of ``run_date``."""
    cutoff = F.date_sub(F.lit(run_date).cast("date"), keep_days - 1)
    return df.filter(business_date(ts_col) >= cutoff)


SUMMARY_FIELDS = ["active_loans", "total_outstanding_principal_paise", "earliest_unpaid_due_date",
                  "amount_due_on_earliest_paise"]


def changed_profiles(current: DataFrame, last_exported: DataFrame | None, data_as_of, key: str = "customer_id",
                     fields: Sequence[str] = SUMMARY_FIELDS) -> DataFrame:
    """Current rows that are new or differ in any field since the last export (NULL equals NULL).

    Rows that vanished are not exported. Each row is stamped ``data_as_of``.
    """
    cur = current.select(key, *fields)
    if last_exported is not None:
        prev = last_exported.select(key, *fields)
        same = cur.alias("c").join(prev.alias("p"), [F.col(f"c.{key}") == F.col(f"p.{key}")]
                                   + [F.col(f"c.{f}").eqNullSafe(F.col(f"p.{f}")) for f in fields], "left_semi")
        cur = cur.join(same.select(key), key, "left_anti")
    return cur.withColumn("data_as_of", F.lit(data_as_of).cast("timestamp_ntz"))


def loan_day_retention(loan_day: DataFrame, run_date, keep_months: int = 13, month_end_years: int = 5,
                       date_col: str = "as_of_date") -> DataFrame:
    """Loan-day rows kept by the retention policy: every day of the last ``keep_months`` months, and
    month-end rows for ``month_end_years`` years (the snapshots month-on-month analytics read)."""
    d = F.lit(run_date).cast("date")
    day = F.col(date_col)
    recent = day >= F.add_months(d, -keep_months)
    month_end = (day == F.last_day(day)) & (day >= F.add_months(d, -12 * month_end_years))
    return loan_day.filter(recent | month_end)
