import datetime as dt

from pyspark.sql import functions as F

from paisaline.functions import (business_date, business_hour_start, instant_from_text, json_integer,
                                 md5_key, md5_row_hash, minutes_between_boundaries, months_between_calendar,
                                 rupees_to_paise)


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_rupees_to_exact_paise(spark):
    df = spark.createDataFrame([("12500.00",), ("0.29",), ("1,200.00",), ("",), (None,), ("7.5",), ("1.234",)], "a string")
    got = [r["p"] for r in df.select(rupees_to_paise("a").alias("p")).collect()]
    assert got == [1250000, 29, None, None, None, 750, None]


def test_json_integer_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("12.5",), ("-12.5",), ("12,345.00",), ("379641",), ("abc",), ("1.0E7",)], "a string")
    got = [r["p"] for r in df.select(json_integer("a").alias("p")).collect()]
    assert got == [13, -13, None, 379641, None, 10000000]


def test_offset_text_to_utc_and_india_day(spark):
    ist = instant_from_text(F.lit("2026-06-30T00:10:00.000+05:30"))
    utc = instant_from_text(F.lit("2026-06-29T18:40:00.000Z"))
    assert one(spark, ist) == one(spark, utc) == dt.datetime(2026, 6, 29, 18, 40)
    assert one(spark, business_date(utc)) == dt.date(2026, 6, 30)
    assert one(spark, instant_from_text(F.lit("not a time"))) is None
    assert one(spark, business_hour_start(utc)) == dt.datetime(2026, 6, 29, 18, 30)


def test_calendar_month_and_minute_boundaries(spark):
    assert one(spark, months_between_calendar(F.lit(dt.date(2026, 2, 1)), F.lit(dt.date(2026, 1, 31)))) == 1
    a = F.lit(dt.datetime(2026, 1, 1, 10, 0, 59)).cast("timestamp_ntz")
    b = F.lit(dt.datetime(2026, 1, 1, 10, 1, 0)).cast("timestamp_ntz")
    assert one(spark, minutes_between_boundaries(a, b)) == 1


def test_hashes_treat_null_as_empty_only_in_row_hash(spark):
    assert one(spark, md5_key(F.lit("a"), F.lit(None).cast("string"))) is None
    assert one(spark, md5_row_hash(F.lit("a"), F.lit(None).cast("string"))) == one(
        spark, md5_row_hash(F.lit("a"), F.lit("")))
    assert one(spark, md5_row_hash(F.lit("a"), F.lit("b"))) == one(spark, F.md5(F.lit("a|b")))
