"""Secrets in texts: passwords, access keys and tokens, found by rules behind an inverted index of trigrams.

Every rule is a regular expression. What trigrams a match needs is derived from it (see ``trigrams``), the posting
lists of these trigrams are intersected and united as the rule demands, and only the texts that remain are searched
with the expression. Rules that need no trigram search every text.

The index holds blocks of texts, each with its own posting lists. Blocks are bounded, so a trigram that occurs nearly
everywhere makes many short lists. An index of all trigrams answers any later rule; a single scan needs only those
of its rules.

Positions count characters and ends are exclusive. Matches of one rule don't overlap, those of different rules may.
Null and empty texts hold nothing. Every row gets its own result, also where ids are null or repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaline.llm.tables import written
from paisaline.llm.trigrams import ANYTHING, demand
from paisaline.llm.words import slices, text_buffers
from paisaline.operators.joins import bounded_broadcast


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: A match counts if its last group, or all of it without groups, has so many characters.
    min_chars: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)

INDEX = "block bigint, trigram int, postings binary"
SPANS = "array<struct<start:int,kind:int,end:int>>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def _text_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def _occurrences(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a wanted trigram and the number of a text that has it, by trigram."""
    data, offsets = text_buffers(texts)
    data = _LOWER[data[offsets[0]: offsets[-1]]].astype(np.int32)
    offsets = offsets - offsets[0]
    found = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    place = np.flatnonzero(wanted[found])
    text = np.searchsorted(offsets, place, side="right") - 1
    inside = place + 3 <= offsets[text + 1]
    pairs = np.unique(found[place[inside]].astype(np.int64) * len(texts) + text[inside])
    return pairs // len(texts), pairs % len(texts)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                trigrams: frozenset[int] | None = None) -> DataFrame:
    """``(block, trigram, postings)`` for ``trigrams``, or for all; postings are keys of id and text, 8 bytes each."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.full(2**24, trigrams is None)
        wanted[list(trigrams or ())] = True
        for batch in batches:
            texts, keys = batch.column("text"), batch.column("key").to_numpy()
            for start, end in slices(texts):
                found, text = _occurrences(texts.slice(start, end - start), wanted)
                values, first = np.unique(found, return_index=True)
                lists = [part.tobytes() for part in np.split(keys[start + text], first[1:])] if len(values) else []
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(values), keys[start])), pa.array(values.astype(np.int32)),
                    pa.array(lists, pa.binary())], ["block", "trigram", "postings"])

    named = docs.select(_text_key(doc_id, text).alias("key"), F.col(text).alias("text")).where("length(text) > 2")
    return named.mapInArrow(indexed, INDEX)


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(key, rules)``: the texts that have the trigrams of a rule, and the numbers of these rules."""
    demands = {at: demand(rule.pattern) for at, rule in enumerate(rules)}
    demands = {at: alternatives for at, alternatives in demands.items() if alternatives != ANYTHING}
    nothing = np.zeros(0, dtype=np.int64)

    def matched(rows: pa.Table) -> pa.Table:
        postings: dict[int, np.ndarray] = {}
        for trigram, found in zip(rows["trigram"].to_pylist(), rows["postings"].to_pylist(), strict=True):
            postings[trigram] = np.union1d(postings.get(trigram, nothing), np.frombuffer(found, np.int64))
        hits: dict[int, list[int]] = {}
        for at, alternatives in demands.items():
            found = [reduce(partial(np.intersect1d, assume_unique=True), sorted(
                (postings.get(trigram, nothing) for trigram in needed), key=len)) for needed in alternatives]
            for key in reduce(np.union1d, found).tolist():
                hits.setdefault(key, []).append(at)
        return pa.table([pa.array(list(hits), pa.int64()), pa.array(list(hits.values()), pa.list_(pa.int32()))],
                        ["key", "rules"])

    asked = [trigram for alternatives in demands.values() for needed in alternatives for trigram in needed]
    return index.where(F.col("trigram").isin(asked)).groupBy("block").applyInArrow(matched, "key bigint, rules array<int>") \
        .dropDuplicates(["key"])


def _spans(text: str, found: list[int], searches: list[tuple[re.Pattern, int]]) -> list[tuple[int, int, int]]:
    spans = []
    for at in found:
        pattern, min_chars = searches[at]
        spans += [(match.start(), at, match.end()) for match in pattern.finditer(text)
                  if len(match[pattern.groups]) >= min_chars]
    return sorted(spans)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES,
                 index: DataFrame | None = None) -> DataFrame:
    """``(id, secrets)`` for each row: all spans as (start, number of the rule, end), sorted.

    An ``index`` that holds all trigrams can be given; otherwise the one that ``rules`` need is built.
    """
    demands = [demand(rule.pattern) for rule in rules]
    if index is None:
        index = build_index(docs, doc_id, text, frozenset(t for found in demands for needed in found for t in needed))
    everywhere = [at for at, found in enumerate(demands) if found == ANYTHING]

    @F.arrow_udf(SPANS)
    def search(texts: pa.Array, likely: pa.Array) -> pa.Array:
        searches = [(re.compile(rule.pattern, re.ASCII), rule.min_chars) for rule in rules]
        rows = [_spans(value.as_py() or "", everywhere + (chosen.as_py() or []), searches)
                for value, chosen in zip(texts, likely, strict=True)]
        return pa.array([[dict(zip(("start", "kind", "end"), span, strict=True)) for span in spans] for spans in rows],
                        pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end")])))

    likely = written(candidates(index, rules), "secret-candidates")
    named = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), _text_key(doc_id, text).alias("key"))
    return named.join(bounded_broadcast(likely), "key", "left").select("id", search("text", "rules").alias("secrets"))
