"""Stored hourly summaries of arrived events, from which any period is answered without reading events again.

An hour's summary holds the exact number of records and two mergeable sketches: distinct event IDs and arrival lateness.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.functions import business_date, business_hour_start, instant_from_text, micros_since_epoch
from paisaline.operators.joins import bounded_broadcast
from paisaline.plans.daily import next_run
from paisaline.sources.store import TableStore

RECORD = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "event_id", "occurred_at"]
HOUR = ["topic", "arrival_hour"]
#: 2^16 registers: distinct counts have a standard error of 0.4%.
DISTINCT_SIZE = 16
#: Ranks of quantiles are off by less than 0.04% of all records, with a confidence of 99%.
LATENESS_SIZE = 16384


def summarize_hours(records: DataFrame) -> DataFrame:
    """One row per topic and India arrival hour. Records that were loaded again count once."""
    lateness = (micros_since_epoch("kafka_ts") - micros_since_epoch(instant_from_text("occurred_at"))) / F.lit(1e6)
    rows = records.select(*RECORD).distinct().withColumn("arrival_hour", business_hour_start("kafka_ts"))
    return rows.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("event_id", DISTINCT_SIZE).alias("events"),
        F.kll_sketch_agg_double(lateness, LATENESS_SIZE).alias("lateness")) \
        .withColumn("arrival_date", business_date("arrival_hour"))


def refresh_summaries(spark: SparkSession, records: DataFrame, root: str, run_end: dt.datetime,
                      overlap_minutes: int = 30) -> dict:
    """Brings the summaries under ``root`` up to the loads until ``run_end``; returns the last commit record.

    Only hours that received loads since the last run, less an overlap, are summed up again, each from all of its
    records. A run that was already committed does nothing.
    """
    store = TableStore(spark, root)
    state = store.last_commit()
    if state is not None and dt.datetime.fromisoformat(state["run_end"]) >= run_end:
        return state
    run = next_run(store)
    loaded = records.filter(F.col("_loaded_at") <= F.lit(run_end)).withColumn(
        "arrival_hour", business_hour_start("kafka_ts"))
    fresh = loaded
    if state is not None:
        since = dt.datetime.fromisoformat(state["run_end"]) - dt.timedelta(minutes=overlap_minutes)
        fresh = loaded.filter(F.col("_loaded_at") > F.lit(since))
    touched = store.write(fresh.select(*HOUR).distinct(), "touched", run)
    first, last = touched.agg(F.min("arrival_hour"), F.max("arrival_hour")).first()
    if first is not None:
        # The bounds reach the scan; the join then leaves the touched hours.
        near = loaded.filter(F.col("kafka_ts").between(F.lit(first), F.lit(last + dt.timedelta(hours=1))))
        hours = summarize_hours(near.join(bounded_broadcast(touched), HOUR, "left_semi"))
        days = [row[0] for row in touched.select(business_date("arrival_hour")).distinct().collect()]  # calendar days
        stored = stored_hours(spark, root)
        if stored is not None:
            same_days = stored.filter(F.col("arrival_date").isin(days))
            hours = hours.unionByName(same_days.join(bounded_broadcast(touched), HOUR, "left_anti"))
        store.replace_days(hours, "hours", run, "arrival_date", days)
    store.commit({"run_id": run, "run_end": run_end.isoformat()})
    return store.last_commit()


def stored_hours(spark: SparkSession, root: str) -> DataFrame | None:
    """The hourly summaries as of the last commit (None before the first)."""
    return TableStore(spark, root).read_days("hours", "arrival_date")


def event_periods(hours: DataFrame, period: Column, name: str = "period",
                  quantiles: Sequence[tuple[str, float]] = (("p50", 0.5), ("p99", 0.99), ("p999", 0.999))) -> DataFrame:
    """Records, distinct events and lateness quantiles per topic and ``period``, an expression over ``arrival_hour``.

    Lateness leaves out event times that can't be read, and is NULL where none can.
    """
    merged = hours.groupBy(period.alias(name), "topic").agg(
        F.sum("records").alias("records"), F.hll_union_agg("events").alias("events"),
        F.kll_merge_agg_double("lateness", LATENESS_SIZE).alias("lateness"))
    late = lambda share: F.when(F.kll_sketch_get_n_double("lateness") > 0,
                                F.kll_sketch_get_quantile_double("lateness", F.lit(share)))
    return merged.select(name, "topic", "records", F.hll_sketch_estimate("events").alias("approx_events"),
                         *[late(share).alias(f"{label}_seconds") for label, share in quantiles])
