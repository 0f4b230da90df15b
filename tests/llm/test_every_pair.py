"""The exhaustive step of the near-duplicate join makes few rows for near copies."""

from pyspark.sql import functions as F

from paisaline.llm import jaccard_join


def test_near_copies_meet_once(spark):
    """Three made-up sets that share the same ten shingles make three pairs, not thirty."""
    rows = [(token, bytes([key]), 40, token, True, bytes([key])) for token in range(10) for key in range(3)]
    rows = spark.createDataFrame(rows, "token long, set_key binary, size long, at int, short boolean, component binary")
    met = jaccard_join.every_pair(rows, F.lit(True), 75).where("one < other")
    assert met.count() == 3
