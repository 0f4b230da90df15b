"""Quality rules as a short-circuit cascade, ordered by how much each rule rejects for its cost.

Measures of a text are plain column expressions: no row leaves the JVM and nothing is shuffled. Each rule is a
condition that rejects. A bounded sample tells its cost (seconds per row) and selectivity (share rejected); rules
with the most rejections per second come first, and a text that one rule rejects never meets the later ones. The
order changes the time, never the verdict.

Null and empty texts have no words, lines or symbols.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return end a word.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Rows on which costs and selectivities are measured.
SAMPLE_ROWS = 1_000


class Rule(NamedTuple):
    """Rejects a text when ``condition`` holds; a null condition does not reject."""

    name: str
    condition: Column


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def count_characters(text: Column, characters: str) -> Column:
    """Characters of a text that are in the regular expression's class ``characters``."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, characters, "")), F.lit(0)).cast("bigint")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint")


def repeated_words(text_words: Column, window: int = 5) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the text.

    Most texts repeat no run: their run hashes are all distinct and nothing else is computed. Otherwise runs are
    sorted by hash, those equal to a neighbour are repeated, and each covers the words up to the next one's start.
    """
    def covered(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("at"))))
        repeated = let(runs, lambda ordered: F.sort_array(F.transform(F.filter(
            F.transform(ordered, lambda run, k: F.struct(
                run["at"].alias("at"),
                (F.coalesce(F.get(ordered, k - 1)["hash"] == run["hash"], F.lit(False))
                 | F.coalesce(F.get(ordered, k + 1)["hash"] == run["hash"], F.lit(False))).alias("again"))),
            lambda run: run["again"]), lambda run: run["at"])))
        return let(repeated, lambda starts: F.aggregate(
            F.transform(starts, lambda at, k: F.least(F.lit(window), F.coalesce(
                F.get(starts, k + 1) - at, F.lit(window)))), F.lit(0), lambda total, step: total + step))

    def count(all_words: Column) -> Column:
        from_each = F.transform(all_words, lambda word, at: F.xxhash64(
            word, *[F.get(all_words, at + step) for step in range(1, window)]))
        hashes = F.slice(from_each, 1, F.size(all_words) - window + 1)
        return F.when(F.size(all_words) <= window, 0).otherwise(let(hashes, lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))

    return let(text_words, count).cast("bigint")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    value = F.col(text)
    both = let(words(value), lambda found: F.struct(
        F.size(found).cast("bigint").alias("n"), F.length(F.array_join(found, "")).cast("bigint").alias("chars"),
        repeated_words(found).alias("again")))
    return docs.withColumn("_words", both).withColumns({
        "n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"),
        "n_symbols": count_characters(value, SYMBOLS), "n_dup_lines": duplicate_lines(value),
        "n_repeat_words": F.col("_words.again")}).drop("_words")


def measured_rules(text: str = "text") -> list[Rule]:
    """Rules for running text, on the measures of ``with_measures`` and on the text itself."""
    value = F.col(text)
    capitals = count_characters(value, "[A-Z]+")
    return [
        Rule("symbols", F.expr("5 * n_symbols > word_chars")),
        Rule("duplicate_lines", F.expr("n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_words")),
        Rule("long_words", F.expr("word_chars > 30 * n_words")),
        Rule("capitals", (F.col("n_words") >= 20) & (2 * capitals > F.col("word_chars"))),
        Rule("repeated_word", let(words(value), lambda found: F.size(F.array_distinct(found)) * 10 < F.size(found))
             & F.col("n_words").between(20, 2000)),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on a sample, most first."""
    # Taking rows stops at the first partitions that have enough; a limited table would read and gather from all.
    sample = docs.sparkSession.createDataFrame(docs.take(sample_rows), docs.schema).persist()
    try:
        sample.count()
        worth = {}
        for rule in rules:
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.condition)).first()[0]
            worth[rule.name] = rejected / (time.perf_counter() - start)
        return sorted(rules, key=lambda rule: -worth[rule.name])
    finally:
        sample.unpersist()


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects, null if none does; later rules are not evaluated."""
    verdict = F.when(rules[0].condition, rules[0].name)
    for rule in rules[1:]:
        verdict = verdict.when(rule.condition, rule.name)
    return verdict


def judge(docs: DataFrame, rules: list[Rule], output: str = "rejected_by") -> DataFrame:
    """``docs`` with the name of the rule that rejects each row, in the order that the sample suggests."""
    return docs.withColumn(output, first_rejection(order_rules(docs, rules)))
