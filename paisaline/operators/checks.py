"""Data-quality checks. Each returns the violating rows; an empty result means pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur more than once, with their count (partial aggregation, skew-safe)."""
    present = df.filter(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) if len(cols) > 1 \
        else df.filter(F.col(cols[0]).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def check_not_null(df: DataFrame, col: str, key: str, check: str, where: Column | None = None) -> DataFrame:
    """Rows where ``col`` is NULL (optionally only under ``where``), as (check, row_key)."""
    cond = F.col(col).isNull() if where is None else (F.col(col).isNull() & where)
    return df.filter(F.coalesce(cond, F.lit(False))).select(F.lit(check).alias("check"),
                                                            F.col(key).cast("string").alias("row_key"))


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str], key: str, check: str) -> DataFrame:
    """Rows whose ``col`` is outside ``values`` (exact, case-sensitive); NULL passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).select(
        F.lit(check).alias("check"), F.col(key).cast("string").alias("row_key"),
        F.col(col).cast("string").alias("value"))


def check_current_matches_history(current: DataFrame, history: DataFrame, key: str = "loan_id",
                                  seq: str = "sequence") -> DataFrame:
    """Keys whose current sequence differs from the highest non-NULL one in history, either side missing."""
    h = history.groupBy(key).agg(F.max(seq).alias("history_max"))
    c = current.select(F.col(key), F.col(seq).alias("current_seq"), F.lit(True).alias("__in_current"))
    h = h.withColumn("__in_history", F.lit(True))
    j = h.join(c, key, "full_outer")
    differs = (~F.col("history_max").eqNullSafe(F.col("current_seq"))
               | F.col("__in_current").isNull() | F.col("__in_history").isNull())
    return j.filter(differs).select(key, "history_max", "current_seq")


def check_ties(fact: DataFrame, agg: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Keys where totals of an aggregate differ from the same totals summed from its fact.

    ``measures`` maps a fact column to the aggregate column holding its total;
    ``loans`` counts fact rows. NULL keys compare as values; a missing side is zero.
    """
    fa = fact.groupBy(*keys).agg(*[(F.count(F.lit(1)) if f == "loans" else F.sum(f)).cast("bigint").alias(f"fact_{f}")
                                   for f in measures])
    ag = agg.groupBy(*keys).agg(*[F.sum(a).cast("bigint").alias(f"agg_{f}") for f, a in measures.items()])
    j = fa.alias("f").join(ag.alias("a"), [F.col(f"f.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys], "full_outer")
    zero = F.lit(0).cast("bigint")
    out = j.select(*[F.coalesce(F.col(f"f.{k}"), F.col(f"a.{k}")).alias(k) for k in keys],
                   *[F.coalesce(F.col(f"f.fact_{f}"), zero).alias(f"fact_{f}") for f in measures],
                   *[F.coalesce(F.col(f"a.agg_{f}"), zero).alias(f"agg_{f}") for f in measures])
    differs = None
    for f in measures:
        d = F.col(f"fact_{f}") != F.col(f"agg_{f}")
        differs = d if differs is None else differs | d
    return out.filter(differs)


def check_vintage_monotonic(vintage: DataFrame) -> DataFrame:
    """Vintage rows where ever-91 exceeds ever-31, ever-31 exceeds the cohort, or ever-31 falls."""
    keys = ["cohort_month", "lender_id", "product_code"]
    w = Window.partitionBy(*keys).orderBy("mob")
    prev = F.lag("loans_ever_dpd31").over(w)
    prev_mob = F.lag("mob").over(w)
    v = vintage.withColumn("__prev", F.when(prev_mob == F.col("mob") - 1, prev))
    bad = ((F.col("loans_ever_dpd91") > F.col("loans_ever_dpd31"))
           | (F.col("loans_ever_dpd31") > F.col("cohort_loans"))
           | F.coalesce(F.col("loans_ever_dpd31") < F.col("__prev"), F.lit(False)))
    return v.filter(bad).select(*keys, "mob")


def freshness(tables: dict[str, DataFrame], now, column: str = "_loaded_at", warn_minutes: int = 30,
              error_minutes: int = 60) -> DataFrame:
    """Per table: newest load, its age in whole minutes, and 'ok', 'warn' (over 30) or 'error' (over 60)."""
    parts = [df.agg(F.max(column).alias("newest")).select(F.lit(name).alias("table_name"), "newest")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.floor(F.timestamp_diff("SECOND", F.col("newest"), F.lit(now).cast("timestamp_ntz")) / 60).cast("bigint")
    return out.withColumn("age_minutes", age).withColumn(
        "level", F.when(F.col("age_minutes") > error_minutes, "error")
        .when(F.col("age_minutes") > warn_minutes, "warn").otherwise("ok"))
