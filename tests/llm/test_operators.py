"""Each operator against its plain definition, on rows with nulls, repeats, long texts and clashing column names."""

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from paisaline.llm import (
    byte_bpe,
    chat,
    decontaminate,
    exchange,
    jaccard_join,
    ngram_model,
    pii,
    quality_model,
    quality_rules,
    repeats,
    sharding,
)
from paisaline.llm.words import ALPHANUMERIC, hash_words
from tests.llm import reference
from tests.llm.conftest import prose

# Made-up personal data and near misses.
PERSONAL = [
    "write to a.b+c@mail.example.com. or x@y or q@w.e_r@t.y", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.003.004",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111 and 5500000000000004!", "+1 (555) 010-9999 +12 3",
    "é🙂 +44 20 7946 0958 1.1.1.1", "+1.2.3.4.5.6.7.8.9", "9" * 5000, "a" * 30000 + "@", "1 " * 3000, None, "",
]


def by_text(rows, *columns):
    return sorted((tuple(row[c] for c in columns) for row in rows), key=str)


def test_fixed_entities(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id int, text string")
    found = docs.select("doc_id", pii.fixed_entities(F.col("text")).alias("e")).collect()
    for row in found:
        assert [tuple(e) for e in row["e"] if e["kind"] < 4] == reference.fixed_entities(PERSONAL[row["doc_id"]])


def test_contexts_reveal_identifiers(spark):
    # Made-up access tokens: known ones teach the context, the last has another form.
    texts = [f'set api token = "{n:032x}" here' for n in range(20)] + ['set api token = "QX-99-ZZ" here', "page no 7"]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id int, text string, entities string")
    found = {row["id"]: row["entities"] for row in pii.find_entities(docs).collect()}
    assert [texts[20][e["start"]: e["end"]] for e in found[20]] == ["QX-99-ZZ"] and found[21] == []
    masked = {row["doc_id"]: row["text"] for row in pii.mask_entities(docs).collect()}
    assert masked[0] == 'set api token = "<SECRET>" here' and masked[20] == 'set api token = "<CONTEXT>" here'
    assert masked[21] == texts[21]


def test_long_chains_of_contexts(spark):
    """Each context is only good once the identifiers of the one before are known."""
    # Made-up access tokens and identifiers.
    known = [f"{n:032x}" for n in range(60)]
    links = [[f"id-{step}-{n}" for n in range(10)] for step in range(7)]
    words = [(f"step{chr(97 + step)} is {value}", value) for step in range(7)
             for value in [*known, *(links[step - 1] if step else []), *links[step]]]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(words)], "doc_id int, text string")
    found = {row["id"]: row["entities"] for row in pii.find_entities(docs).collect()}
    assert all(len(found[n]) == 1 for n in range(len(words)))


def test_masking_covers_overlapping_entities(spark):
    # Made-up numbers, address and token: the phone number runs on into what follows it.
    token = "7" + "ab" * 16
    texts = ["call +49 30 1234567 7up@example.com now", f"call +49 30 1234567 {token} now",
             "from 1.2.3.4@example.com to +1.2.3.4.5.6.7.8.9!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [row["text"] for row in pii.mask_entities(docs).orderBy("doc_id").collect()] == [
        "call <PHONE> now", "call <PHONE> now", "from <EMAIL> to <PHONE>!"]


def test_masking_keeps_rows(odd_docs, no_docs):
    assert by_text(pii.mask_entities(odd_docs).collect(), *odd_docs.columns) == by_text(
        odd_docs.collect(), *odd_docs.columns)
    assert pii.mask_entities(no_docs).count() == 0


@pytest.mark.parametrize("block_chars", [10**6, 300])
@pytest.mark.parametrize("extra", [[], [("w", "one"), ("two", "a b"), ("n", None), ("e", "")]])
def test_benchmark_matches(spark, odd_docs, odd_rows, no_docs, extra, block_chars):
    passage = prose(2, 60)
    items = [("long", " ".join(passage)), ("copy", " ".join(passage).upper()), ("part", " ".join(passage[5:20])),
             ("none", " ".join(prose(9, 40))), *extra]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_contamination(odd_docs, benchmark, output="score", block_chars=block_chars).collect()
    expected = reference.benchmark_matches([row[1] for row in odd_rows], items)
    assert sorted((row["tokens"], row["score"]["n_words"], row["score"]["n_hit"], sorted(row["score"]["items"]))
                  for row in found) == sorted((row[6], *e) for row, e in zip(odd_rows, expected, strict=True))
    assert decontaminate.find_contamination(no_docs, benchmark).count() == 0
    kept = decontaminate.remove_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(hit == 0 or 20 * hit < size for size, hit, _ in expected)


def test_benchmark_words_outside_of_passages():
    """Copies of passages in which one word is another benchmark word, next to exact copies."""
    chance = np.random.default_rng(5)
    items = [(str(n), " ".join(f"w{word}" for word in chance.integers(0, 6000, 30))) for n in range(300)]
    texts = []
    for _, passage in items:
        for at in chance.integers(0, 30, 3):
            altered = passage.split()
            altered[at] = f"w{chance.integers(0, 6000)}"
            texts.append(" ".join(altered))
        texts.append(f"before {passage} after")
    suffixes = decontaminate.item_suffixes(*map(list, zip(*items, strict=True)), 13)
    found = decontaminate.match_shard(hash_words(pa.array(texts), ALPHANUMERIC), suffixes)
    assert [(row["n_words"], row["n_hit"], sorted(row["items"])) for row in found] \
        == reference.benchmark_matches(texts, items)


def test_no_benchmark(spark, odd_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.remove_contaminated(odd_docs, none).count() == odd_docs.count()


def test_text_measures(odd_docs, odd_rows, no_docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_rules.with_measures(odd_docs).select("tokens", *names).collect()
    assert sorted(map(tuple, found)) == sorted((row[6], *reference.text_measures(row[1])) for row in odd_rows)
    judged = quality_rules.judge(quality_rules.with_measures(odd_docs), quality_rules.measured_rules())
    rejected = {row["tokens"]: row["rejected_by"] for row in judged.collect()}
    assert rejected[20] == "symbols" and rejected[19] == "repeated_word" and rejected[8] is None
    assert quality_rules.judge(quality_rules.with_measures(no_docs), quality_rules.measured_rules()).count() == 0


def test_rule_order_does_not_change_the_verdict(odd_docs):
    measured, rules = quality_rules.with_measures(odd_docs), quality_rules.measured_rules()
    count = lambda order: measured.where(quality_rules.first_rejection(order).isNull()).count()
    assert count(rules) == count(rules[::-1])


def test_near_duplicates(odd_docs, odd_rows, no_docs):
    found = jaccard_join.near_duplicates(odd_docs).collect()
    assert sorted(map(tuple, found)) == sorted(reference.near_duplicate_groups([row[:2] for row in odd_rows]))
    assert jaccard_join.near_duplicates(no_docs).count() == 0
    kept = jaccard_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len({row[2] for row in map(tuple, found)})


def test_near_copies_without_own_ids(spark):
    """Of each group one row stays, also where ids are missing or repeated."""
    rows = []
    for doc_id, seed in ((None, 21), (None, 22), (4, 23), (4, 24)):
        base = prose(seed, 120)
        rows += [(doc_id, " ".join([*base[:60], f"x{n}", *base[61:]])) for n in range(3)]
    docs = spark.createDataFrame([*rows, rows[0], (None, ""), (None, " ")], "doc_id int, text string")
    kept = jaccard_join.drop_near_duplicates(docs).collect()
    assert sorted((row["text"] or "").split(" ")[0] for row in kept) == sorted(
        ["", "", *[prose(seed, 1)[0] for seed in (21, 22, 23, 24)]])


@pytest.mark.parametrize("block_shingles", [jaccard_join.BLOCK_SHINGLES, 5000])
def test_near_duplicate_chains(spark, monkeypatch, block_shingles):
    """Copies that differ from each other more than from their original still form one group."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    base, rows = prose(11, 120), []
    for n in range(60):
        copy = list(base)
        copy[(7 * n) % 120] = f"x{n}"
        copy[(11 * n + 50) % 120] = f"y{n}"
        copy[(29 * n + 80) % 120] = f"z{n}"
        rows.append((100 - n, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == sorted(
        reference.near_duplicate_groups(rows))


@pytest.mark.parametrize("count", [1, 2, 3, 7, 97, 1000, 4099])
def test_permutation(spark, count):
    places = [row[0] for row in spark.range(count).select(sharding.permute(F.col("id"), count, seed=3)).collect()]
    assert sorted(places) == list(range(count))


def test_shards(odd_docs, no_docs):
    first, again = (sharding.assign_shards(rows, "doc_id", 4).collect() for rows in (odd_docs, odd_docs.repartition(5)))
    assert by_text(first, *odd_docs.columns, "shard", "slot") == by_text(again, *odd_docs.columns, "shard", "slot")
    slots = [sorted(row["slot"] for row in first if row["shard"] == shard) for shard in range(4)]
    assert all(found == list(range(len(found))) for found in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and sum(map(len, slots)) == odd_docs.count()
    assert sharding.assign_shards(no_docs, "doc_id", 4).count() == 0


def test_byte_bpe_round_trip(odd_docs, no_docs):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = byte_bpe.build_model(ranks)
    encoded = byte_bpe.tokenize(odd_docs, model, token_ids="tokens")
    for row in encoded.withColumn("back", byte_bpe.decode(F.col("tokens"), model)).collect():
        text = row["text"] or ""
        assert np.frombuffer(row["tokens"], dtype="<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row["back"]).decode() == text
    assert byte_bpe.tokenize(no_docs, model).count() == 0


def test_maximal_conversations(spark):
    # Made-up chat turns.
    log = {1: ["hi", "hello", "bye"], 2: ["hi", "hello"], 3: ["hi"], 4: ["hi", "hello", "bye"], 5: ["hi", "what?"],
           6: [None, "<|im_end|>"], None: ["lost"]}
    rows = [(conv, turn, "user" if turn % 2 == 0 else None, text, "x") for conv, texts in log.items()
            for turn, text in enumerate(texts)]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id int, turn int, role string, text string, turns string")
    chats = {row["conv_id"]: row["chat"] for row in chat.format_chats(turns).collect()}
    assert sorted(chats) == [1, 5, 6]
    assert chats[5] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>\nwhat?<|im_end|>"
    assert chats[6].count(chat.MESSAGE_END) == 2
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_quality_model(spark, odd_docs, no_docs):
    good = [(n, " ".join(prose(n, 60)), n % 3, 1) for n in range(300)]
    bad = [(n, " ".join(f"{w}%%" for w in prose(n, 60)), n % 3, 0) for n in range(300, 500)]
    docs = spark.createDataFrame(good + bad, "doc_id int, text string, n_chars int, truth int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.col("truth").alias("quality"))
    model = quality_model.fit(docs, labels, "quality", metadata=("n_chars",))
    found = quality_model.with_quality(docs, model, metadata=("n_chars",), output="n_chars").where("doc_id % 2 = 1")
    assert np.mean([(row["n_chars"] >= 0.5) == row["truth"] for row in found.collect()]) > 0.97
    scores = quality_model.with_quality(odd_docs, model, metadata=("n_chars",), output="score").collect()
    assert all(0 <= row["score"] <= 1 for row in scores) and len(scores) == odd_docs.count()
    assert quality_model.with_quality(no_docs, model, metadata=("n_chars",)).count() == 0


def test_quality_model_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality_model.fit(odd_docs, none, "quality")
    assert {row["q"] for row in quality_model.with_quality(odd_docs, model, output="q").collect()} == {0.5}


def test_pairs_are_the_sum_of_all_feature_pairs():
    chance = np.random.default_rng(0)
    model = quality_model.Model(0.3, chance.normal(size=9), chance.normal(size=(9, 4)))
    x = quality_model.Features(np.array([1, 4, 7, 2]), np.array([0.5, 1.0, 2.0, 1.0]), np.array([0, 3, 4]))
    pairs = sum(model.factors[i] @ model.factors[j] * a * b for i, j, a, b in
                [(1, 4, 0.5, 1.0), (1, 7, 0.5, 2.0), (4, 7, 1.0, 2.0)])
    linear = 0.3 + model.weights[[1, 4, 7]] @ [0.5, 1.0, 2.0]
    assert np.allclose(quality_model.raw_scores(model, x)[0], [linear + pairs, 0.3 + model.weights[2]])




def test_chunks_are_bounded_by_characters(spark):
    """Long texts with neighbouring ids, many rows without an id, and one frequent id."""
    rows = [(n, "short") for n in range(2000)] + [(5000 + n, f"{n} " + "long " * 200) for n in range(100)]
    rows += [(None, f"{n} " + "none " * 100) for n in range(200)] + [(700, f"{n} " + "same " * 100) for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    chunks = exchange.chunk_documents(docs, "doc_id", "text", chunk_chars=10_000)
    found = chunks.docs.groupBy("chunk").agg(F.sum(F.length("text")).alias("chars"), F.count("*").alias("n")).collect()
    assert max(row["chars"] for row in found) < 20_000 and sum(row["n"] for row in found) == len(rows)


@pytest.mark.parametrize("chunk_chars", [8_000_000, 3000])
def test_repeated_passages(spark, odd_docs, odd_rows, no_docs, chunk_chars):
    found = repeats.remove_repeats(odd_docs, chunk_chars=chunk_chars).collect()
    assert sorted((row["id"], row["n_words"], row["n_removed"], reference.sha256(row["text"])) for row in found) \
        == sorted(reference.without_repeats([row[:2] for row in odd_rows]))
    assert repeats.remove_repeats(no_docs).count() == 0


def test_repeats_under_one_frequent_id(spark):
    passage = " ".join(prose(3, 30))
    rows = [(5, f"{n} {passage}") for n in range(60)] + [(n, f"{passage} {n}") for n in (1, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = repeats.remove_repeats(docs, chunk_chars=500).collect()
    assert sorted((row["id"], row["n_words"], row["n_removed"], reference.sha256(row["text"])) for row in found) \
        == sorted(reference.without_repeats(rows))


@pytest.mark.parametrize("chunk_chars", [8_000_000, 3000])
@pytest.mark.parametrize("training", ["tokens % 3 != 0", "tokens < 0"])
def test_language_model(spark, odd_docs, odd_rows, no_docs, training, chunk_chars):
    found = ngram_model.score_texts(odd_docs, F.expr(training), chunk_chars=chunk_chars).collect()
    expected = reference.trigram_scores([(row[1], row[6] % 3 != 0 and training != "tokens < 0") for row in odd_rows])
    got = sorted((row["id"], row["n_tokens"], row["n_known"], row["base_score"], row["score"]) for row in found)
    assert np.allclose(got, sorted((row[0], *e) for row, e in zip(odd_rows, expected, strict=True)))
    assert ngram_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_probabilities_sum_to_one():
    """Over all known words and one unknown word, after a known and after an unknown context."""
    counts = np.array([[3, 1, 0], [0, 2, 4], [1, 0, 0]])  # made-up pair counts, contexts by row
    kept = np.zeros((3, ngram_model.FIELDS), dtype=np.int64)
    kept[:, ngram_model.BEFORE] = (counts > 0).sum(axis=0)
    for k, field in ((1, ngram_model.ONCE), (2, ngram_model.TWICE)):
        kept[:, field] = (counts == k).sum(axis=1)
    kept[:, ngram_model.MORE] = (counts > 2).sum(axis=1)
    kept[:, ngram_model.FOLLOWED] = counts.sum(axis=1)
    totals = np.array([counts.sum(), (counts > 0).sum(), *[(counts == k).sum() for k in (1, 2, 3, 4)]])
    before = kept[:, ngram_model.BEFORE]
    known = np.array([3, *[(before == k).sum() for k in (1, 2, 3, 4)]])
    words = np.vstack([kept, np.zeros(ngram_model.FIELDS, dtype=np.int64)])
    for v in range(4):
        pairs = np.append(counts[v], 0) if v < 3 else np.zeros(4, dtype=np.int64)
        assert np.isclose(ngram_model.probabilities(pairs, words[[v] * 4], words, totals, known).sum(), 1)
