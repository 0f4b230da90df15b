"""Amounts, counts and record types at the edges where a shortcut would give another value."""

import datetime as dt
import json

from pyspark.sql import functions as F

from paisaline.functions import json_integer
from paisaline.plans import external, monitoring
from tests.builders import envelope, envelopes_df

LOADED = dt.datetime(2026, 6, 29, 20, 0)


def test_numbers_are_rounded_once(spark):
    texts = {"12.4999999": 12, "12.5": 13, "-12.5": -13, "0.49999999": 0, "12,345.00": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_integer(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == texts


def test_settlement_amounts_as_text_or_number(spark):
    # Made-up settlements.
    amounts = {"a": "12345678.90", "b": 12345678.90, "c": 5, "d": "1,200.00", "e": None}
    page = {"data": [{"settlement_id": k, "amount": v, "status": "SETTLED"} for k, v in amounts.items()]}
    pages = spark.createDataFrame([(json.dumps(page), "page.json", LOADED)],
                                  "raw string, _file_name string, _loaded_at timestamp_ntz")
    found = {r.partner_line_id: r.amount_paise for r in external.gateway_settlements(pages).collect()}
    assert found == {"a": 1234567890, "b": 1234567890, "c": 500, "d": None, "e": None}


def test_state_must_be_an_object(spark):
    # Made-up payloads.
    payloads = {"good": '{"state": {"x": 1}}', "text": '{"state": "{not an object"}', "none": '{"data": {}}',
                "null": '{"state": null}', "bad": '{"state": '}
    rows = [(*row[:9], payloads[row[4]], *row[10:])
            for row in (envelope(name, "L", 1, {}, LOADED) for name in payloads)]
    good, bad = monitoring.split_dead_letters(envelopes_df(spark, rows).withColumn("kafka_offset", F.hash("event_id")
                                                                                  .cast("bigint")))
    assert [r.event_id for r in good.collect()] == ["good"]
    assert sorted(r.reason for r in bad.collect()) == ["bad_json", "no_state", "no_state", "no_state"]
