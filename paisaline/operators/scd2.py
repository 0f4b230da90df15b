"""Type-2 versioning of keyed snapshots: one join of open versions with the new snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paisaline.operators.joins import bounded_broadcast


def scd2_apply(versions: DataFrame | None, snapshot: DataFrame, key: str, hash_col: str, as_of,
               scope: str | None = None) -> DataFrame:
    """Versions after applying one full snapshot taken at ``as_of``.

    A new key opens a version (valid_from = as_of); a changed hash closes the
    open version (valid_to = as_of) and opens one; a key missing from the
    snapshot closes; the same hash changes nothing, so re-applying a snapshot
    adds no version. With ``scope`` (e.g. the vendor), only open versions whose
    scope appears in the snapshot can close: a source that delivered nothing
    keeps its records.

    Only the open versions and the snapshot are joined (on key, comparing the
    hash alone); closed history passes through untouched.
    """
    as_of = F.lit(as_of).cast("date")
    cols = [c for c in snapshot.columns]
    snap = snapshot.select(*cols)
    if versions is None:
        return snap.select(*cols, as_of.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    closed = versions.filter(F.col("valid_to").isNotNull())
    open_ = versions.filter(F.col("valid_to").isNull())
    if scope is not None:
        # The scope set (vendors of today's files) is bounded by the number of sources.
        scopes = bounded_broadcast(snap.select(F.col(scope).alias("__scope")).distinct())
        affected = open_.join(scopes, open_[scope] == scopes["__scope"], "left_semi")
        untouched = open_.join(scopes, open_[scope] == scopes["__scope"], "left_anti")
    else:
        affected, untouched = open_, None
    o = affected.alias("o")
    n = snap.alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    o_hash, n_hash = F.col(f"o.{hash_col}"), F.col(f"n.{hash_col}")
    o_present, n_present = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    same = o_present & n_present & o_hash.eqNullSafe(n_hash)
    keep_open = j.filter(same).select(*[F.col(f"o.{c}") for c in versions.columns])
    to_close = j.filter(o_present & ~same).select(
        *[F.col(f"o.{c}") for c in versions.columns if c != "valid_to"], as_of.alias("valid_to"))
    to_open = j.filter(n_present & ~same).select(
        *[F.col(f"n.{c}") for c in cols], as_of.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    out = closed.unionByName(keep_open).unionByName(to_close.select(versions.columns)).unionByName(
        to_open.select(versions.columns))
    if untouched is not None:
        out = out.unionByName(untouched)
    return out


def open_versions(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("valid_to").isNull())


def versions_as_of(versions: DataFrame, day) -> DataFrame:
    """The versions valid on ``day``: started by then and not yet ended."""
    d = F.lit(day).cast("date")
    return versions.filter((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))


def unique_keys_only(df: DataFrame, key: str, partition: Sequence[str] = ()) -> DataFrame:
    """Rows whose key is non-NULL and appears once (within ``partition``); the rest are set aside."""
    from pyspark.sql import Window
    w = Window.partitionBy(*partition, key)
    return (df.filter(F.col(key).isNotNull()).withColumn("__n", F.count(F.lit(1)).over(w))
            .filter("__n = 1").drop("__n"))
