"""Near-duplicate documents by a grouped prefix join on the Jaccard similarity of their word shingles.

Shingles get one global order, rare ones in the whole corpus first. Two sets whose similarity reaches the threshold
``t`` must share a shingle among the first ``n - ceil(t * n) + 1`` of the larger one (its prefix) and the first
``n - ceil(2 * t / (1 + t) * n) + 1`` of the smaller one.

1. Documents with equal shingle sets are one *set*; sets with the same prefix and size are one *group*.
2. Groups that share a prefix shingle are candidates; groups are then expanded to their sets.
3. Candidates are verified on the full shingle sets.

A shingle shared by very many sets would give a number of pairs that grows with the square of their count. Links
are therefore searched in steps: a set is first verified against a few hubs of each shingle's largest component;
after that only the sets still outside of that component are verified against everything that shares the shingle.
Skipped pairs lie within one component, so components are exact. All links are then counted within the components:
their sets are cut into blocks, and each task compares two blocks at once, so no pair of sets is ever a row.

Null texts and texts without words have an empty set, which links with nothing; texts shorter than a shingle are
one shingle. Rows with a null id take part and never name a component that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paisaline.llm.components import components
from paisaline.llm.exchange import from_planes, planes
from paisaline.llm.tables import written
from paisaline.llm.words import grams, hash_words, mix, run_hash, slices, text_of_words
from paisaline.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
#: Counters for the frequency of shingles, whatever the size of the corpus, and the parts in which they are added up.
COUNTERS, COUNTER_PARTS = 2**22, 64
#: Tables of counters are added in groups of tasks by these remainders.
COUNT_GROUPS = (1024, 1)
#: Broadcast limit for single numbers.
MAX_BROADCAST_KEYS = 1_000_000
#: Broadcast limit for pairs of set keys.
MAX_BROADCAST_PAIRS = 200_000
#: Bytes kept of each shingle's hash when two sets are compared.
SHINGLE_BYTES = 6
#: A set's outline counts its shingles in this many slots, up to FULL_SLOT each.
SLOTS, FULL_SLOT = 256, 65535
#: Hubs per set in each step before the exhaustive one.
HUBS = (1, 4, 8, 8)
#: When fewer than one in so many pairs with hubs link, more hubs would find little, and the exhaustive step is next.
PAIRS_PER_LINK = 10
#: So many of its first shared shingles go with each candidate, to tell whether a pair has met before.
FIRST_SHARED = 16
#: Shingles per block of sets whose links are counted together; a set weighs SET_WEIGHT besides its shingles.
BLOCK_SHINGLES, SET_WEIGHT = 1_000_000, 500
#: Distinct shingles that are compared at once.
COMPARED = 4096


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as sorted hashes and the start of each text's range."""
    words = hash_words(texts)
    hashes, at = grams(words, length)
    text = text_of_words(words)[at]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < length))
    whole = np.array([run_hash(words.hashes[words.first[t]: words.first[t + 1]]) for t in short], dtype=np.uint64)
    text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(COUNTERS)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str) -> np.ndarray:
    """In how many documents the shingles of each counter occur, over the whole corpus.

    Shingles that share a counter are counted together. The table has a fixed size; it only says which shingles are rare.
    """
    names = ["part", "counts"]

    def packed(total: np.ndarray, first: int = 0) -> pa.RecordBatch:
        parts = total.reshape(-1, COUNTERS // COUNTER_PARTS)
        return pa.RecordBatch.from_arrays([pa.array(range(first, first + len(parts)), pa.int32()),
                                           pa.array([planes(part) for part in parts], pa.binary())], names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for start, end in slices(batch.column(0)):
                np.add.at(total, _counter(shingle_sets(batch.column(0).slice(start, end - start))[0]), 1)
        yield packed(total)

    def added(rows: pa.Table) -> pa.Table:
        total = sum(from_planes(value, np.int64) for value in rows["counts"])
        return pa.Table.from_batches([packed(total, rows["part"][0].as_py())]).append_column("task", rows["task"].slice(0, 1))

    tables = docs.select(text).mapInArrow(counted, "part int, counts binary").withColumn("task", F.spark_partition_id())
    for groups in COUNT_GROUPS:
        tables = tables.withColumn("task", F.col("task") % groups).groupBy("part", "task").applyInArrow(
            added, "part int, counts binary, task int")
    parts = tables.orderBy("part").toArrow()["counts"]
    return np.concatenate([from_planes(value, np.int64) for value in parts] or [np.zeros(COUNTERS, dtype=np.int64)])


def set_keys(hashes: np.ndarray, text: np.ndarray, count: int) -> pa.Array:
    """A 128-bit key of each text's set, the same for equal sets."""
    halves = np.stack([_sums(mix(hashes ^ np.uint64(seed)), text, count) for seed in (1, 2)], axis=1).tobytes()
    return pa.array([halves[at: at + 16] for at in range(0, len(halves), 16)], pa.binary())


def _sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums modulo 2**64 of the values of each row, which do not depend on their order."""
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values)])
    edges = np.searchsorted(rows, np.arange(count + 1))
    return total[edges[1:]] - total[edges[:-1]]


def set_records(docs: DataFrame, doc_id: str, text: str, counts: np.ndarray, min_percent: int) -> DataFrame:
    """Per document: key of its text, size and key of its shingle set, the key of its group, and its prefix."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def recorded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                hashes, first = shingle_sets(batch.column(1).slice(start, end - start))
                size = np.diff(first)
                text = np.repeat(np.arange(end - start), size)
                order = np.lexsort((hashes, counts[_counter(hashes)], text))
                length = np.where(size > 0, size - -(-min_percent * size // 100) + 1, 0)
                inside = np.arange(len(hashes)) - first[text] < length[text]
                prefix, of = hashes[order][inside], text[inside]
                group = mix(_sums(mix(prefix), of, end - start) + size.astype(np.uint64))
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), batch.column(2).slice(start, end - start), pa.array(size),
                     set_keys(hashes, text, end - start), pa.array(group.view(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(prefix.view(np.int64)))],
                    ["id", "text_key", "size", "set_key", "group_key", "prefix"])

    return docs.select(doc_id, text, F.xxhash64(text)).mapInArrow(
        recorded, f"id {kind}, text_key bigint, size bigint, set_key binary, group_key bigint, prefix array<bigint>")


def _packed(hashes: np.ndarray) -> bytes:
    """48 bits of each shingle, bytes of the same weight together, which compresses better."""
    return (hashes >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes("F")


def _unpacked(value: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(SHINGLE_BYTES, -1)
    hashes = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    hashes[:, :SHINGLE_BYTES] = planes.T
    return hashes.view(np.uint64)[:, 0]


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch.column(0)):
            hashes, first = shingle_sets(batch.column(0).slice(start, end - start))
            keys = set_keys(hashes, np.repeat(np.arange(end - start), np.diff(first)), end - start)
            packed = [_packed(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            slot = np.repeat(np.arange(end - start), np.diff(first)) * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64)
            counts = np.bincount(slot, minlength=(end - start) * SLOTS).reshape(-1, SLOTS)
            outline = [row.tobytes() for row in np.minimum(counts, FULL_SLOT).astype("<u2")]
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(np.diff(first)), pa.array(outline, pa.binary()), pa.array(packed, pa.binary())],
                ["set_key", "n", "outline", "shingles"])


@F.arrow_udf(LongType())
def _most_common(left: pa.Array, right: pa.Array) -> pa.Array:
    """An upper bound of the shingles that two sets share: no slot can share more than the smaller count."""
    one, other = (np.frombuffer(b"".join(side.to_pylist()), dtype="<u2").reshape(-1, SLOTS) for side in (left, right))
    smaller = np.minimum(one, other)
    bound = smaller.sum(axis=1, dtype=np.int64)
    return pa.array(np.where((smaller == FULL_SLOT).any(axis=1), np.iinfo(np.int32).max, bound))


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles that both packed sets have."""
    return pa.array([len(np.intersect1d(_unpacked(a), _unpacked(b), assume_unique=True))
                     for a, b in zip(left, right, strict=True)], pa.int64())


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs of set keys ``(one, other)`` whose sets link, with all their columns.

    The sets' outlines, a tenth of their size, rule out most pairs first.
    """
    def joined(pairs: DataFrame, column: str) -> DataFrame:
        left = sets.select(F.col("set_key").alias("one"), F.col("n").alias("left_n"), F.col(column).alias("left"))
        right = sets.select(F.col("set_key").alias("other"), F.col("n").alias("right_n"), F.col(column).alias("right"))
        # Where the pairs are few enough, the left sets stay in place and only right sets that have a pair move.
        paired = bounded_broadcast(pairs.select("other").distinct(), MAX_BROADCAST_PAIRS)
        return left.join(bounded_broadcast(pairs, MAX_BROADCAST_PAIRS), "one") \
            .join(right.join(paired, "other", "left_semi"), "other")

    enough = F.expr(f"100 * common >= {min_percent} * (left_n + right_n - common)")
    possible = joined(pairs, "outline").withColumn("common", _most_common("left", "right")).where(enough)
    possible = written(possible.select(*pairs.columns), "possible-pairs")
    return joined(possible, "shingles").withColumn("common", _common("left", "right")).where(enough) \
        .select(*pairs.columns)


def _candidates(records: DataFrame, min_percent: int) -> DataFrame:
    """Rows ``(token, set_key, size, at, short)`` of the sets that share a prefix shingle, or their group, with others.

    ``at`` is the place in the prefix; ``short`` marks shingles in the part of the prefix that counts where the set is the smaller one of a pair.
    """
    filled = records.where("size > 0")
    tokens = filled.select("group_key", "size", F.posexplode("prefix").alias("at", "token")).withColumn(
        "short", F.expr(f"at <= size - ceil({2 * min_percent} * size / {100 + min_percent})")).drop("size")
    shared = tokens.groupBy("token").agg(F.min("group_key").alias("low"), F.max("group_key").alias("high"),
                                         F.bool_or("short").alias("any_short")) \
        .where("low != high and any_short").select("token")
    shared = bounded_broadcast(written(shared, "shared-shingles"), MAX_BROADCAST_KEYS)
    tokens = tokens.join(shared, "token", "left_semi").distinct()
    sets = written(filled.select("group_key", "set_key", "size").distinct(), "sets")
    within = sets.groupBy("group_key").count().where("count > 1") \
        .select("group_key", F.xxhash64("group_key", F.lit("group")).alias("token"), F.lit(-1).alias("at"), F.lit(True).alias("short"))
    return written(tokens.select("group_key", "token", "at", "short").union(within).join(sets, "group_key")
                   .select("token", "set_key", "size", "at", "short"), "candidates")


def _sizes_fit(min_percent: int) -> Column:
    return F.expr(f"100 * least(one_size, size) >= {min_percent} * greatest(one_size, size)")


def every_pair(rows: DataFrame, outside: Column, min_percent: int) -> DataFrame:
    """Pairs of the sets ``outside`` with all sets of other components that have the same token and may link.

    Near copies share many shingles. A pair counts at the first one that both have; only where that one is not among
    the first shared ones of either set, further ones can count too.
    """
    early = rows.groupBy("set_key").agg(F.slice(F.array_sort(F.collect_set(F.struct("at", "token"))), 1, FIRST_SHARED).alias(
        "early")).select("set_key", F.col("early.token").alias("early"))
    rows = rows.join(early, "set_key")
    one = rows.where(outside).select(
        "token", F.col("set_key").alias("one"), F.col("size").alias("one_size"), F.col("component").alias("one_component"),
        F.col("short").alias("one_short"), F.col("early").alias("one_early"), (F.col("size") - F.col("at")).alias("one_left"))
    other = rows.select("token", F.col("set_key").alias("other"), "size", "short", "early",
                        F.col("component").alias("other_component"), (F.col("size") - F.col("at")).alias("left"))
    may_link = F.expr("one_component != other_component and (one_short and one_size <= size or short and size <= one_size)")
    first = F.expr("coalesce(get(array_intersect(one_early, early), 0), token) = token")
    # Nothing before the first common shingle is shared, which bounds what can be.
    enough = F.expr(f"100 * least(one_left, left) >= {min_percent} * (one_size + size - least(one_left, left))")
    # The filters become part of the join, so other pairs are never rows.
    return one.join(other, "token").where(_sizes_fit(min_percent) & may_link & enough & first)


def _pairs(rows: DataFrame, hubs: int | None, step: int, min_percent: int) -> DataFrame:
    """Pairs to verify among ``rows`` (token, set_key, size, at, short, component), and the components they would join.

    Sets outside of a token's largest component meet a hub of that component, at most ``hubs`` hubs each and others in
    each ``step``, or, without a number, every set of another component that has the token.
    """
    drawn = F.xxhash64("set_key", F.lit(step)).alias("drawn")
    parts = rows.groupBy("token", "component").agg(
        F.count("*").alias("n"), F.min(F.struct(drawn, "size", "set_key")).alias("hub"))
    largest = parts.groupBy("token").agg(F.max(F.struct("n", "component", "hub")).alias("main"), F.count("*").alias(
        "parts")).where("parts > 1").select("token", "main")
    rows = rows.join(largest, "token")
    outside = F.col("component") != F.col("main.component")
    columns = ["one", "other", "one_component", "other_component"]
    if hubs is None:
        return every_pair(rows, outside, min_percent).select(*columns).distinct()
    met = rows.where(outside).select(
        F.col("set_key").alias("one"), F.col("main.hub.set_key").alias("other"), F.col("component").alias("one_component"),
        F.col("main.component").alias("other_component"), F.col("size").alias("one_size"), F.col("main.hub.size")) \
        .where(_sizes_fit(min_percent)).groupBy(*columns).count()
    order = Window.partitionBy("one").orderBy(F.desc("count"), "other")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hubs).select(*columns)


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each set of ``right``."""
    sides = [np.concatenate(side) for side in (left, right)]
    of = [np.repeat(np.arange(len(side)), [len(one) for one in side]) for side in (left, right)]
    shared = np.intersect1d(*sides)
    result = np.zeros((len(left), len(right)), dtype=np.int64)
    if not len(shared):
        return result
    places = []
    for values, sets in zip(sides, of, strict=True):
        place = np.minimum(np.searchsorted(shared, values), len(shared) - 1)
        known = np.flatnonzero(shared[place] == values)
        known = known[np.argsort(place[known], kind="stable")]
        places.append((place[known], sets[known]))
    for start in range(0, len(shared), COMPARED):
        held = []
        for (place, sets), size in zip(places, result.shape, strict=True):
            low, high = np.searchsorted(place, [start, start + COMPARED])
            table = np.zeros((size, min(COMPARED, len(shared) - start)), dtype=np.float32)
            table[sets[low:high], place[low:high] - start] = 1
            held.append(table)
        result += (held[0] @ held[1].T).astype(np.int64)
    return result


def count_links(labels: DataFrame, records: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """``(set_key, linked)``: documents with another set that links with this one, where there are any.

    Sizes of linked sets differ by a bounded factor. Large components are cut into levels by size, and levels into
    blocks; only blocks of the same or of neighbouring levels meet.
    """
    copies = records.where("size > 0").groupBy("set_key").agg(F.count("*").alias("n_docs"), F.first("size").alias("size"))
    members = labels.join(copies, "set_key").withColumn("weight", F.col("size") + SET_WEIGHT)
    parts = members.groupBy("component").agg(F.count("*").alias("n_sets"), F.sum("weight").alias("total")) \
        .where("n_sets > 1").select("component", "total")
    members = written(members.join(parts, "component"), "members")
    bundles = -(-(members.where(F.col("total") <= BLOCK_SHINGLES).agg(F.sum("weight")).first()[0] or 0)
                // BLOCK_SHINGLES) or 1
    small = members.where(F.col("total") <= BLOCK_SHINGLES).select(
        "set_key", "n_docs", "component", F.pmod(F.xxhash64("component"), F.lit(bundles)).alias("task"),
        F.lit(0).alias("side"))
    # A little more than the factor, so that rounding never puts linked sets two levels apart.
    level = F.floor(F.log("size") / F.lit(float(np.log(101 / min_percent))))
    large = members.where(F.col("total") > BLOCK_SHINGLES).withColumn("level", level)
    cells = large.groupBy("component", "level").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"))
    others = cells.select("component", F.col("level").alias("other_level"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other_block"))
    mine, other = F.struct("level", "block"), F.struct(F.col("other_level").alias("level"), F.col("other_block").alias("block"))
    spread = large.join(cells, ["component", "level"]).withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks")) \
        .join(others, "component").where("abs(level - other_level) <= 1").select(
            "set_key", "n_docs", "component", F.xxhash64("component", F.least(mine, other), F.greatest(mine, other)).alias("task"),
            F.when(mine == other, 0).when(mine < other, 1).otherwise(2).alias("side"))

    def linked(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("component", "ascending"), ("side", "ascending")])
        shingles = [_unpacked(value) for value in rows["shingles"]]
        size, copies = np.array([len(one) for one in shingles]), rows["n_docs"].to_numpy()
        side, names = rows["side"].to_numpy(), rows["component"].to_pylist()
        total = np.zeros(len(rows), dtype=np.int64)
        edges = [at for at in range(len(names) + 1) if at in (0, len(names)) or names[at] != names[at - 1]]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            inside = side[start] == 0
            middle = start if inside else start + int((side[start:end] == 1).sum())
            one, two = slice(start, end if inside else middle), slice(middle, end)
            if not shingles[one] or not shingles[two]:
                continue
            common = common_shingles(shingles[one], shingles[two])
            links = 100 * common >= min_percent * (size[one, None] + size[two] - common)
            if inside:
                np.fill_diagonal(links, False)
            else:
                total[two] += copies[one] @ links
            total[one] += links @ copies[two]
        return pa.table([rows["set_key"], pa.array(total)], ["set_key", "linked"])

    return sets.select("set_key", "shingles").join(small.union(spread), "set_key").groupBy("task").applyInArrow(
        linked, "set_key binary, linked bigint").groupBy("set_key").agg(F.sum("linked").alias("linked"))


def link_sets(docs: DataFrame, records: DataFrame, doc_id: str, text: str,
              min_percent: int) -> tuple[DataFrame, DataFrame]:
    """``(set_key, component)`` of every set that may link with another, and these sets with their shingles.

    A component is named by one of its keys.
    """
    candidates = _candidates(records, min_percent)
    live = candidates.select("set_key").distinct()
    chosen = written(records.join(live, "set_key", "left_semi").groupBy("set_key").agg(F.min("id").alias("id"))
                     .select(F.col("id").alias("_match_id")).distinct(), "live-documents")
    texts = docs.join(bounded_broadcast(chosen, MAX_BROADCAST_KEYS), F.col(doc_id).eqNullSafe(F.col("_match_id")),
                      "left_semi").select(text)
    sets = written(texts.mapInArrow(_packed_sets, "set_key binary, n bigint, outline binary, shingles binary"), "live-sets")
    # Only documents under repeated ids bring a set twice; the others need no shuffle.
    twice = bounded_broadcast(sets.groupBy("set_key").count().where("count > 1").select("set_key"))
    sets = sets.join(twice, "set_key", "left_anti").union(
        sets.join(twice, "set_key", "left_semi").dropDuplicates(["set_key"]))
    labels = live.withColumn("component", F.col("set_key"))
    useful = True
    for step, hubs in enumerate((*HUBS, None)):
        if hubs is not None and not useful:
            continue
        pairs = written(_pairs(candidates.join(labels, "set_key"), hubs, step, min_percent), "pairs")
        tried = pairs.count()
        if not tried:
            useful = False
            continue
        links = _verified(pairs, sets, min_percent)
        joined = components(links.select(F.col("one_component").alias("a"), F.col("other_component").alias("b")))
        useful = joined.count() * PAIRS_PER_LINK >= tried
        labels = written(labels.join(joined, F.col("component") == F.col("a"), "left")
                         .select("set_key", F.coalesce("b", "component").alias("component")), "labels")
    return labels, sets


def _records(docs: DataFrame, doc_id: str, text: str, min_percent: int) -> DataFrame:
    return written(set_records(docs, doc_id, text, shingle_counts(docs, text), min_percent), "shingle-sets")


def _grouped(records: DataFrame, labels: DataFrame) -> DataFrame:
    """``(set_key, id, text_key, size, component)`` for each record; empty sets have no component."""
    return records.select("id", "text_key", "size", "set_key").join(labels, "set_key", "left").select(
        "set_key", "id", "text_key", "size",
        F.when(F.col("size") > 0, F.coalesce("component", "set_key")).alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id, n_links)`` for each row of ``docs``.

    The component is named by its smallest id; ``n_links`` is the number of other rows that the row links with.
    """
    records = _records(docs, doc_id, text, min_percent)
    labels, sets = link_sets(docs, records, doc_id, text, min_percent)
    rows = _grouped(records, labels)
    smallest = rows.where("size > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    equal = rows.where("size > 0").groupBy("set_key").agg((F.count("*") - 1).alias("equal")).where("equal > 0")
    links = equal.join(count_links(labels, records, sets, min_percent), "set_key", "full").select(
        "set_key", (F.coalesce("equal", F.lit(0)) + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return rows.join(smallest, "component", "left").join(links, "set_key", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"),
        F.when(F.col("size") > 0, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, null ids last.

    Of rows that repeat an id and a text one stays. Different texts under one id, or without one, are different
    documents.
    """
    records = _records(docs, doc_id, text, min_percent)
    labels, _ = link_sets(docs, records, doc_id, text, min_percent)
    texts = written(_grouped(records, labels).groupBy("id", "text_key").agg(
        F.min("component").alias("component"), F.count("*").alias("n")), "near-duplicates")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key", "n")).alias("first")
    kept = texts.where("component is not null").groupBy("component").agg(first).select("first.id", "first.text_key", "first.n") \
        .union(texts.where("component is null").select("id", "text_key", "n")) \
        .select(F.col("id").alias("_match_id"), F.col("text_key").alias("_match_key"), "n")
    same = F.col(doc_id).eqNullSafe(F.col("_match_id")) & (F.xxhash64(text) == F.col("_match_key"))
    repeated = bounded_broadcast(kept.where("n > 1").drop("n"))
    stay = docs.join(kept.drop("n"), same, "left_semi")
    return stay.join(repeated, same, "left_anti").union(
        stay.join(repeated, same, "left_semi").dropDuplicates([doc_id, text]))
