"""Places of matches and of the words before identifiers, against plain Python. All numbers and texts are made up."""

import re

from pyspark.sql import functions as F

from paisaline.llm import pii

SPACE = "[\\x20\\x09-\\x0D]"


def test_positions_across_blocks(spark):
    texts = ["", "no digit", "7", " 7", *(" ".join(f"é{at}x" + "-" * (at % 5) for at in range(n)) for n in (
        pii.BLOCK - 1, pii.BLOCK, pii.BLOCK + 1, 3 * pii.BLOCK + 7))]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select("text", pii.find_all(F.col("text"), pii.CANDIDATE).alias("found")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(match) for match in row.found] == [
            (match.start(), match.end(), match[0]) for match in re.finditer(r"[^ 0-9]*[0-9][^ ]*", row.text)]


def test_patterns_hold_both_words_before_however_long(spark):
    long = "w" * 500
    text = f"1 2 {long} is a1 b2 c3  {long}: {long} d4"
    row = spark.createDataFrame([(text,)], "text string").select(
        pii.candidates(F.col("text"), pii.fixed_entities(F.col("text"))).alias("found")).first()
    assert [(word.value, word.pattern) for word in row.found] == [
        ("a1", f"{long} is"), ("b2", "is a0"), ("c3", "a0 b0"), ("d4", f"{long}: {long}")]
