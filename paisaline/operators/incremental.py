"""Incremental table updates as pure functions returning the next table contents.

Plain Parquet has no atomic merge, so each operator returns the new contents
and the caller writes them to a new path (or a dynamic partition overwrite for
date-keyed tables); a path the plan is still reading is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaDriftError(ValueError):
    """A batch whose columns do not match the target table."""


def high_water_mark(target: DataFrame, column: str):
    """Largest value of ``column`` in ``target`` (None when empty), one small aggregate."""
    return target.agg(F.max(column).alias("m")).first()["m"]


def new_since_watermark(source: DataFrame, target: DataFrame | None, source_col: str,
                        target_col: str | None = None, overlap_minutes: int = 30) -> DataFrame:
    """Source rows loaded strictly after the target's mark minus an overlap.

    An empty or missing target (no mark) selects everything, so a fresh table
    fills instead of staying empty forever.
    """
    if target is None:
        return source
    mark = high_water_mark(target, target_col or source_col)
    if mark is None:
        return source
    lower = F.lit(mark).cast(source.schema[source_col].dataType) - F.expr(
        f"INTERVAL {int(overlap_minutes)} MINUTES")
    return source.filter(F.col(source_col) > lower)


def check_same_schema(target: DataFrame, batch: DataFrame) -> None:
    """Raise when the batch has a column the target lacks, misses one, or types one differently."""
    # Types compare without nullability, which Parquet round trips do not keep.
    t = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    b = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    extra = sorted(set(b) - set(t))
    missing = sorted(set(t) - set(b))
    changed = sorted(n for n in set(t) & set(b) if t[n] != b[n])
    if extra or missing or changed:
        raise SchemaDriftError(
            f"schema drift: new columns {extra}, missing columns {missing}, retyped {changed}")


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows then batch rows, columns by name; fails on drift before anything is written."""
    check_same_schema(target, batch)
    return target.unionByName(batch)


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  target_filter: Column | None = None) -> DataFrame:
    """Whole-row merge: batch rows replace target rows of the same key, others stay.

    ``target_filter`` limits which target rows may be matched (the merge window);
    rows outside it are kept as they are.
    """
    check_same_schema(target, batch)
    batch_keys = batch.select(*keys).distinct()
    if target_filter is None:
        kept = target.join(batch_keys, list(keys), "left_anti")
    else:
        inside = target.filter(target_filter)
        outside = target.filter(~target_filter | target_filter.isNull())
        kept = inside.join(batch_keys, list(keys), "left_anti").unionByName(outside)
    return kept.select(target.columns).unionByName(batch.select(target.columns))


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str] | None = None,
                   touched: DataFrame | None = None) -> DataFrame:
    """Delete and insert: every target row of a touched key is replaced by the batch's rows.

    ``touched`` lists the keys to clear; it defaults to the keys present in the
    batch, but passing it lets a key whose new rows are empty lose its stale
    rows. With no keys at all this is a full rebuild.
    """
    if not keys:
        return batch
    clear = (touched if touched is not None else batch).select(*keys).distinct()
    kept = target.join(clear, list(keys), "left_anti").select(target.columns)
    return kept.unionByName(batch.select(target.columns))
