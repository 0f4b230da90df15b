"""Periodic runs against a plain search of every period."""

import hashlib
import random

import pytest

from paisaline.llm import jobs, periodic
from tests.llm import reference


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at = max(at, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_rest(words: list[str]) -> str:
    gone = {at for start, length, period in plain_runs(words) for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


@pytest.fixture(scope="module")
def repetitive_texts() -> list[str]:
    """Made-up texts of few words, with nested, adjoining and nearly qualifying runs."""
    chance = random.Random(8)
    texts = ["a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "x " + "a a b " * 9 + "y", "a " * 9 + "b " * 9, "A a " * 9,
             " ".join(str(at.bit_count() % 2) for at in range(1500))]
    for _ in range(600):
        words = []
        while len(words) < chance.randint(1, 90):
            words += [chance.choice("abcdef") for _ in range(chance.randint(1, 6))] * chance.randint(1, 8)
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_plain_search(spark, repetitive_texts, odd_docs):
    # The plain search takes minutes on the longest text.
    odd_texts = odd_docs.select("text").where("text is null or length(text) < 100000")
    docs = spark.createDataFrame([(text,) for text in repetitive_texts], "text string").union(odd_texts)
    rows = docs.select("text", periodic.periodic_runs("text").alias("found")).collect()
    assert len(rows) == len(repetitive_texts) + odd_texts.count()
    for text, result in rows:
        words = reference.words(text)
        assert result["n_words"] == len(words) and result["text"] == plain_rest(words)
        assert [tuple(run) for run in result["runs"]] == plain_runs(words)


def test_long_texts(spark):
    rows = spark.createDataFrame([("word " * 300_000,), (" ".join(map(str, range(40_000))) + " 7" * 6,)], "text string")
    once, numbers = rows.select(periodic.periodic_runs("text").alias("found")).select("found.*").collect()
    assert [tuple(run) for run in once["runs"]] == [(0, 300_000, 1)] and once["text"] == "word"
    assert [tuple(run) for run in numbers["runs"]] == [(40_000, 6, 1)]


def test_digests(spark, repetitive_texts, odd_docs, no_docs):
    docs = spark.createDataFrame(list(enumerate(repetitive_texts)), "doc_id bigint, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in jobs.run_digests(docs.union(odd_docs.where("text is null").select("doc_id", "text"))).collect():
        words = reference.words(repetitive_texts[row["doc_id"]] if row["n_runs"] else None)
        if not row["n_runs"]:
            assert row["runs_sha256"] == digest("") and row["start"] is row["exponent_milli"] is None
            continue
        runs = plain_runs(words)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == 1000 * best[1] // best[2]
        assert row["runs_sha256"] == digest("".join("{},{},{}\n".format(*run) for run in runs))
        assert row["collapsed_sha256"] == digest(plain_rest(words))
    assert jobs.run_digests(no_docs).count() == 0
