"""Reproducible shuffle into shards: a Feistel permutation over global row numbers.

Rows are numbered by their key. The permutation sends row number ``n`` of ``N`` to a new place below ``N``; the
place modulo the shard count is the shard and the quotient the slot, so shard sizes differ by one row at most and
slots have no gaps. Shard and slot of any row follow from its number, ``N`` and the seed alone.

Rows with equal keys (and null keys, which come first) are numbered by the other columns; equal rows are
interchangeable. An empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaline.llm.tables import written

ROUNDS = 6


def feistel_sides(count: int) -> tuple[int, int]:
    """Two near-equal sides whose product is ``count`` or little more, so that few places lie beyond it."""
    root = max(1, math.isqrt(max(count - 1, 0)))
    return min(((a, -(-count // a)) for a in range(root, root + 64)), key=lambda s: s[0] * s[1]) if count else (1, 1)


def _once(number: Column, sides: tuple[int, int], seed: int) -> Column:
    """One application of the permutation of ``0 .. a * b - 1``; rounds change the two halves in turn."""
    a, b = sides
    whole = F.call_function("div", number, F.lit(a))
    state = F.struct((number % a).alias("left"), whole.alias("right"))
    step = lambda s, i: F.when(i % 2 == 0, F.struct(
        F.pmod(s["left"] + F.pmod(F.xxhash64(F.lit(seed), i, s["right"]), F.lit(a)), F.lit(a)).alias("left"),
        s["right"].alias("right"))).otherwise(F.struct(
            s["left"].alias("left"),
            F.pmod(s["right"] + F.pmod(F.xxhash64(F.lit(seed), i, s["left"]), F.lit(b)), F.lit(b)).alias("right")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, step, lambda s: s["right"] * a + s["left"])


def permute(number: Column, count: int, seed: int = 0) -> Column:
    """The new place of row ``number`` of ``count``: the permutation is walked until it leads below ``count``.

    At most ``a * b - count`` places lie beyond, so a walk ends after as many further steps; only rows whose first
    step leads beyond take any.
    """
    sides = feistel_sides(count)
    beyond = sides[0] * sides[1] - count
    first = _once(number, sides, seed)
    if not beyond:
        return first
    walk = lambda place: F.when(place < count, place).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.lit(beyond)), place,
        lambda at, _: F.when(at < count, at).otherwise(_once(at, sides, seed))))
    return F.transform(F.array(first), walk)[0]


def number_rows(rows: DataFrame, key: str, output: str = "row_number") -> DataFrame:
    """``rows`` with global numbers from 0 in the order of ``key``, then of the other columns."""
    others = [name for name in rows.columns if name != key]
    # The last key only spreads repeated rows over several partitions.
    order = [F.col(name) for name in (key, *others)] + [F.col("_spread")]
    spread = rows.withColumn("_spread", F.monotonically_increasing_id())
    ordered = written(spread.repartitionByRange(*order).sortWithinPartitions(*order).drop("_spread")
                      .withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each partition of the sort.
    sizes = ordered.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    starts, total = [], 0
    for row in sizes:
        starts.append((row["_part"], total))
        total += row["count"]
    offsets = rows.sparkSession.createDataFrame(starts or [(0, 0)], "_part bigint, _start bigint")
    return ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part") \
        .withColumn(output, F.col("_start") + within).select(*rows.columns, output)


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, which replace columns of those names."""
    numbered = written(number_rows(rows, key, "_number"), "numbered-rows")
    place = permute(F.col("_number"), numbered.count(), seed)
    return numbered.withColumn("_place", place) \
        .withColumn("shard", (F.col("_place") % shards).cast("int")) \
        .withColumn("slot", F.expr(f"_place div {shards}")) \
        .drop("_number", "_place")
