"""Secrets found through the trigram index against searching every text with every rule. All secrets are made up."""

import hashlib
import random
import re

import pytest

from paisaline.llm import jobs, secret_scan, trigrams
from paisaline.llm.secret_scan import RULES, Rule

TEXTS = [
    'set Token = "abcdef" here', "token=abc", "token=token: abcdefgh", "PASSWORD:hunter22 passwd = 'x' api_key=ABC/123+=",
    "apikey abcdefgh", "AKIA" + "Q7" * 8, "AKIA" + "Q" * 15, "xAKIAKIA" + "Z" * 14 + "akia", "0" * 23, "é🙂 " + "0a" * 12 + "G",
    "-----BEGIN RSA PRIVATE KEY-----\nMIIB+/=\n-----END", "ghp_" + "a1B2" * 9, "xoxb-1234567890-abc", "eyJhbGciOi.eyJzdWIi.sig",
    "postgres://admin:s3cret@db/x", "https://host:80/", "ſecret=longvalue", "secret\n=longvalue", "to" + "ken=abcdefgh " * 3000,
]


#: The same rules as whole runs of characters, of which short ones are dropped.
WHOLE_RUNS = {"access": Rule("access", "AKIA[A-Z0-9]+", 20), "hex": Rule("hex", "[0-9a-f]+", 24)}


def plain(text):
    found = []
    for at, rule in enumerate(RULES):
        rule = WHOLE_RUNS.get(rule.kind, rule)
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[match.re.groups]) >= rule.min_chars:
                found.append((match.start(), at, match.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    chance = random.Random(4)
    pieces = ["token", "=", ": ", "abcdef12", "AKIA", "QQ77QQ77QQ77QQ77", "0123456789abcdef", "pass", "word", " ", "\n", "ß", "secret"]
    mixed = ["".join(chance.choices(pieces, k=chance.randint(1, 20))) for _ in range(300)]
    rows = [(None if n % 7 == 0 else n % 50, text, "", n) for n, text in enumerate([*TEXTS, *mixed, *mixed[:9]])]
    rows += [(row[0], row[1], "", 0) for row in odd_rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string, rules string, key int").repartition(3)


def test_index_misses_nothing(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    expected = sorted((str(row["doc_id"]), plain(row["text"])) for row in rows)
    for index in (None, secret_scan.build_index(docs)):
        found = secret_scan.find_secrets(docs, index=index).collect()
        assert sorted((str(row["id"]), [tuple(span) for span in row["secrets"]]) for row in found) == expected
    assert {at for _, spans in expected for _, at, _ in spans} == set(range(len(RULES)))


def test_other_texts_are_not_searched(spark):
    """Only texts with the trigrams of a rule are its candidates."""
    texts = ["a token here", "to ken", "AKI kia aki", "AKIA", "nothing", "the secretary"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    likely = secret_scan.candidates(secret_scan.build_index(docs), (*RULES[:3], Rule("staff", "secretar(y|ies)")))
    assert sorted(row["rules"] for row in likely.collect()) == [[0], [0, 3], [1], [1]]


@pytest.mark.parametrize(("pattern", "alternatives"), [
    ("abcd", [{"abc", "bcd"}]), ("(?i)ABC|xyz", [{"abc"}, {"xyz"}]), ("ab[cd]", [{"abc"}, {"abd"}]), ("abc?", [set()]),
    ("abc(def)*", [{"abc"}]), ("(abcx+)+", [{"abc"}]), ("[^a]bc", [set()]), ("ab.cd", [set()]), ("a(b|c)?def", [{"def"}]),
    ("(?:abc|d)e", [set()]), ("é!", [{"é!"}])])
def test_demands(pattern, alternatives):
    found = {frozenset(t.to_bytes(3, "big").decode() for t in needed) for needed in trigrams.demand(pattern)}
    expected = {frozenset(needed) for needed in alternatives}
    if pattern == "a(b|c)?def":  # what precedes the literal only adds to it
        assert all({"def"} <= needed for needed in found)
    else:
        assert found == expected


def test_digests(spark, tmp_path, docs):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    named = lambda spans: ",".join(f"{RULES[at].kind}:{start}:{end}" for start, at, end in spans)
    expected = []
    for row in docs.collect():
        spans = plain(row["text"])
        basic = [span for span in spans if span[1] < 3]
        expected.append((row["doc_id"], *[sum(at == kind for _, at, _ in spans) for kind in range(3)],
                         hashlib.sha256(named(basic).encode()).hexdigest(), named(spans)))
    found = jobs.secrets(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_rows(no_docs):
    assert secret_scan.find_secrets(no_docs).count() == 0
