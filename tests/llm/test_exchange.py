"""Hashes and intermediate tables take little disk on their way through the cluster."""

import time

import numpy as np
from pyspark.sql import functions as F

from paisaline.llm import exchange, ngram_model
from paisaline.llm.tables import written

HASHES = np.random.default_rng(5).integers(0, 2**64, 100_000, dtype=np.uint64)


def test_hashes_in_order_take_less_than_their_bytes():
    short = np.sort(HASHES) >> np.uint64(16)
    assert len(exchange.pack(0, 0, short)[2]) < 4.5 * len(short)


def test_sort_order_is_stable():
    near = np.repeat(HASHES[:500], 40) + np.tile(np.arange(40, dtype=np.uint64), 500)
    for hashes in (HASHES, np.tile(HASHES[:1000], 9), near, near[:8000], HASHES[:0], HASHES.astype(np.uint32), HASHES % np.uint64(5)):
        assert np.array_equal(exchange.sort_order(hashes), np.argsort(hashes, kind="stable"))


def test_marks_stay_apart_without_low_bits():
    marks = np.array([ngram_model.START, ngram_model.END, ngram_model.TOTALS])
    assert len(np.unique(marks >> ngram_model.DROPPED_BITS)) == 3


def test_written_tables_leave_no_shuffle_files(spark):
    files = lambda: str(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
                        .getAllFiles().mkString(" ")).count("shuffle_")
    before = files()
    table = written(spark.range(1000).withColumn("half", F.col("id") % 500).groupBy("half").count(), "halves")
    until = time.monotonic() + 20
    while files() > before and time.monotonic() < until:
        time.sleep(0.1)
    assert files() <= before
    assert table.count() == 500
