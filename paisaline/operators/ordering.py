"""Ordering guard and deduplication: the newest version of each key wins.

All of these are a window ``row_number() == 1`` or a small per-key fold. Spark
inserts a partial top-1 (WindowGroupLimit) before the shuffle, so only one row
per key and input partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc() if isinstance(o, str) else o for o in order]


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key under ``order`` (a total order is the caller's duty)."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def sequence_order(seq: str = "sequence", loaded: str = "loaded_at", tie: str = "event_id") -> list[Column]:
    """Winner order of the ordering guard.

    Highest sequence first, a NULL sequence last; equal sequences go to the
    later load, then to the smaller event ID, so every batch picks the same row.
    """
    return [F.col(seq).desc_nulls_last(), F.col(loaded).desc_nulls_last(), F.col(tie).asc_nulls_last()]


def latest_by_sequence(df: DataFrame, key: str, seq: str = "sequence", loaded: str = "loaded_at",
                       tie: str = "event_id") -> DataFrame:
    """One row per ``key``: the highest sequence, ties to the later load, then the smaller ID."""
    return top_one(df, [key], sequence_order(seq, loaded, tie))


def guard_against_current(winners: DataFrame, current: DataFrame | None, key: str,
                          seq: str = "sequence", loaded: str | None = None, tie: str | None = None,
                          stored_loaded: str | None = None, stored_tie: str | None = None) -> DataFrame:
    """Winners that may replace the stored row: a new key or a strictly higher sequence.

    Plain form: a winner replaces a stored row only when both sequences are
    known and its own is higher. With ``loaded`` and ``tie`` the whole winner
    order applies instead (a NULL sequence loses to any number, equal sequences
    go to the later load, then to the smaller ID), which makes the stored state
    independent of how loads were split into batches.
    """
    if current is None:
        return winners
    cols = [F.col(key).alias("__k"), F.col(seq).alias("__s")]
    if loaded:
        cols += [F.col(stored_loaded or loaded).alias("__l"), F.col(stored_tie or tie).alias("__t")]
    stored = current.select(*cols)
    joined = winners.join(stored, winners[key] == stored["__k"], "left")
    s, cur = F.col(seq), F.col("__s")
    higher = s > cur
    if loaded:
        higher = s.isNotNull() & (cur.isNull() | (s > cur))
        same = s.eqNullSafe(cur)
        later = F.col(loaded) > F.col("__l")
        smaller = (F.col(loaded) == F.col("__l")) & (F.col(tie) < F.col("__t"))
        higher = higher | (same & (later | smaller))
    keep = F.col("__k").isNull() | F.coalesce(higher, F.lit(False))
    return joined.filter(keep).drop(*[c for c in ["__k", "__s", "__l", "__t"] if c in joined.columns])


def first_copy(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the first copy under ``order``."""
    return top_one(df, [key], order)


def keep_outside_horizon(df: DataFrame, key: str, ts: str, order: Sequence[str],
                         horizon_hours: int = 192) -> DataFrame:
    """Keep a copy unless an already kept copy of its key lies at most ``horizon_hours`` earlier.

    Copies of one key are few (re-deliveries), so each key's copies are folded
    in ``order`` in a single pass: the first is kept, and each later copy is
    kept when it comes more than the horizon after the last kept one.
    """
    fields = list(dict.fromkeys([ts, *order, *[c for c in df.columns if c != key]]))
    packed = F.struct(*[F.col(c) for c in fields])
    grouped = df.groupBy(key).agg(F.array_sort(F.collect_list(packed)).alias("__copies"))
    horizon = F.expr(f"INTERVAL {int(horizon_hours)} HOURS")
    empty = F.array().cast(grouped.schema["__copies"].dataType)

    def step(acc, x):
        last = F.element_at(acc, -1)
        take = (F.size(acc) == 0) | (x[ts] > last[ts] + horizon)
        return F.when(take, F.concat(acc, F.array(x))).otherwise(acc)

    kept = grouped.select(key, F.explode(F.aggregate("__copies", empty, step)).alias("__c"))
    return kept.select(key, *[F.col(f"__c.{c}").alias(c) for c in df.columns if c != key]).select(df.columns)
