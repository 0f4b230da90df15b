"""Loads of landed files, stopped and started again, and sources that never delivered. All events are made up."""

import datetime as dt

from paisaline.plans import monitoring
from tests.builders import envelope, envelopes_df

LOADED = dt.datetime(2026, 6, 30, 6, 0)


def land(spark, folder, name, count):
    rows = [(*envelope(f"{name}{at}", "a", at, {}, LOADED, offset=at)[:10], name, at, LOADED) for at in range(count)]
    envelopes_df(spark, rows + rows[:1]).coalesce(1).write.mode("append").parquet(f"{folder}/ingest_date=2026-06-30")


def test_sources_that_never_delivered_are_named(spark):
    records = envelopes_df(spark, [envelope("e", "a", 1, {}, LOADED + dt.timedelta(days=9))])
    empty = lambda schema: spark.createDataFrame([], schema)
    gate = monitoring.completeness_gate(
        records, monitoring.offset_gaps(records), empty("path string, status string"),
        empty("vendor string, snapshot_date date, is_approved boolean"), spark.createDataFrame([("V",)], "vendor string"),
        "2026-06-30", expected_topics=["lending.loan.events", "silent.events"]).collect()
    assert {(row.source, row.status, row.reason) for row in gate if row.source != "*"} == {
        ("lending.loan.events", "final", None), ("silent.events", "provisional", "no arrivals"), ("V", "provisional", "no file")}
    assert {row.gate: row.missing_sources for row in gate if row.source == "*"} == {
        "internal": ["silent.events"], "partner": ["V"]}
