"""Pipeline monitoring: offset gaps, hop counts, lateness, file ledger, dead letters, completeness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paisaline.functions import BUSINESS_TZ, business_date, business_hour_start, instant_from_text, micros_since_epoch

# Offsets are split into buckets of this size so that one broker partition's
# offsets are spread over many tasks; gaps that cross a bucket edge are
# stitched from per-bucket minima and maxima.
OFFSET_BUCKET = 1 << 20


def offset_gaps(records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets per topic and partition, between the smallest and largest present."""
    offs = records.select("topic", "kafka_partition", "kafka_offset").filter(
        F.col("kafka_offset").isNotNull()).distinct().withColumn("__b", F.floor(F.col("kafka_offset") / bucket))
    part = ["topic", "kafka_partition"]
    inner_w = Window.partitionBy(*part, "__b").orderBy("kafka_offset")
    inner = offs.withColumn("__next", F.lead("kafka_offset").over(inner_w)).filter(
        F.col("__next") - F.col("kafka_offset") > 1).select(
        *part, (F.col("kafka_offset") + 1).alias("gap_start"), (F.col("__next") - 1).alias("gap_end"))
    edges = offs.groupBy(*part, "__b").agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
    edge_w = Window.partitionBy(*part).orderBy("__b")
    across = edges.withColumn("__next_lo", F.lead("lo").over(edge_w)).filter(
        F.col("__next_lo") - F.col("hi") > 1).select(
        *part, (F.col("hi") + 1).alias("gap_start"), (F.col("__next_lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def arrival_lateness(records: DataFrame, quantiles=(0.5, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Per topic: count and high quantiles of arrival minus event time, in seconds, over distinct records."""
    recs = records.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select(
        "topic", ((micros_since_epoch("kafka_ts") - micros_since_epoch(instant_from_text("occurred_at")))
                  / F.lit(1e6)).alias("lateness"))
    q = F.percentile_approx("lateness", list(quantiles), accuracy)
    agg = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("topic", "n", F.col("__q")[0].cast("double").alias("p50_seconds"),
                      F.col("__q")[1].cast("double").alias("p99_seconds"),
                      F.col("__q")[2].cast("double").alias("p999_seconds"))


def hourly_distinct_events_approx(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct events per topic and India arrival hour (HyperLogLog++), with exact row counts."""
    rows = records.select("topic", business_hour_start("kafka_ts").alias("arrival_hour"), "event_id")
    return rows.groupBy("topic", "arrival_hour").agg(
        F.approx_count_distinct("event_id", rsd).cast("bigint").alias("approx_events"),
        F.count(F.lit(1)).alias("rows"))


def hop_counts(outbox: DataFrame, raw: DataFrame, history: DataFrame, day, topic: str = "lending.loan.events",
               aggregate_type: str = "loan") -> DataFrame:
    """Distinct loan events per India event hour at each hop (outbox, raw, history) for one business day."""
    d = F.lit(day).cast("date")
    ob = outbox.filter(F.col("aggregatetype") == aggregate_type).select(
        F.col("id").alias("event_id"),
        instant_from_text(F.get_json_object("payload", "$.occurred_at")).alias("t"))
    rw = raw.filter(F.col("topic") == topic).select("event_id", instant_from_text("occurred_at").alias("t"))
    hs = history.select("event_id", F.col("event_time_utc").alias("t"))

    def per_hour(df: DataFrame, name: str) -> DataFrame:
        rows = df.filter(business_date("t") == d).select(business_hour_start("t").alias("event_hour"), "event_id")
        return rows.groupBy("event_hour").agg(F.countDistinct("event_id").cast("bigint").alias(name))

    j = per_hour(ob, "outbox_events").join(per_hour(rw, "raw_events"), "event_hour", "full_outer").join(
        per_hour(hs, "history_events"), "event_hour", "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select("event_hour", *[F.coalesce(c, zero).alias(c) for c in
                                    ["outbox_events", "raw_events", "history_events"]]).withColumn(
        "agrees", F.col("raw_events") == F.col("history_events"))


def file_ledger(listing: DataFrame, loaded_names: DataFrame, now, late_minutes: int = 30) -> DataFrame:
    """Status of every landed file: LOADED, SKIPPED_DUPLICATE (same checksum loaded or earlier), LATE or PENDING.

    Duplicates are found with one partial aggregate per checksum joined back,
    so a checksum shared by many files (say, empty files) never gathers its
    files into one window partition.
    """
    loaded = loaded_names.select(F.col("_file_name").alias("path")).distinct().withColumn("__loaded", F.lit(True))
    files = listing.join(loaded, "path", "left").withColumn("__loaded", F.coalesce("__loaded", F.lit(False)))
    per_sum = files.groupBy("checksum").agg(
        F.count_if("__loaded").alias("__n_loaded"),
        F.min(F.struct("last_modified", "path")).alias("__first"))
    j = files.join(per_sum, "checksum", "left")
    other_loaded = (F.col("__n_loaded") - F.col("__loaded").cast("int")) > 0
    not_first = F.struct("last_modified", "path") != F.col("__first")
    cutoff = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(late_minutes)} MINUTES")
    status = (F.when(F.col("__loaded"), "LOADED")
              .when(other_loaded | not_first, "SKIPPED_DUPLICATE")
              .when(F.col("last_modified") <= cutoff, "LATE")
              .otherwise("PENDING"))
    return j.select("path", "checksum", "last_modified", status.alias("status"))


def dead_letter_reason(payload: str = "payload") -> F.Column:
    """Why a record cannot be processed, or NULL when it is good."""
    parsed = F.try_parse_json(F.col(payload))
    # The type comes from the parsed value: text that merely looks like an object is no object.
    state_type = F.schema_of_variant(F.try_variant_get(parsed, "$.state", "variant"))
    return (F.when(parsed.isNull(), "bad_json")
            .when(~F.coalesce(state_type.startswith("OBJECT"), F.lit(False)), "no_state")
            .when(F.col("event_id").isNull() | (F.col("event_id") == ""), "no_event_id")
            .when(F.col("sequence").isNull(), "no_sequence"))


def split_dead_letters(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad records carry broker coordinates, file position and the reason; good pass unchanged."""
    tagged = records.withColumn("__reason", dead_letter_reason())
    good = tagged.filter(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.filter(F.col("__reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "_file_name", "_file_row", F.col("__reason").alias("reason"))
    return good, bad


def completeness_gate(records: DataFrame, gaps: DataFrame, ledger: DataFrame, approval: DataFrame,
                      expected_vendors: DataFrame, run_date, cutoff_hours: int = 25,
                      tz: str = BUSINESS_TZ, expected_topics: Sequence[str] = ()) -> DataFrame:
    """Daily completeness gates for ``run_date``.

    Internal gate, per topic: arrivals must reach the cutoff (D+1 01:00 India
    time), no offset gap may sit among the day's records, and no landed file of
    the topic may be waiting to load. Partner gate, per vendor: an approved
    file for the day. Expected topics and vendors that never delivered are named too. Each source is 'final' or 'provisional' with its reason;
    the gate row of each kind lists the missing sources (a set bounded by the
    number of sources).
    """
    d = dt.date.fromisoformat(str(run_date))
    cutoff_local = dt.datetime.combine(d, dt.time()) + dt.timedelta(hours=cutoff_hours)
    cutoff = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.lit(cutoff_local).cast("timestamp_ntz"))
    day = F.lit(d)
    recs = records.select("topic", "kafka_partition", "kafka_offset", "kafka_ts")
    arrival = recs.groupBy("topic").agg(F.max("kafka_ts").alias("newest"))
    day_recs = recs.filter(business_date("kafka_ts") == day)
    bounds = day_recs.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("lo"),
                                                              F.max("kafka_offset").alias("hi"))
    day_gaps = gaps.join(bounds, ["topic", "kafka_partition"], "inner").filter(
        (F.col("gap_start") > F.col("lo")) & (F.col("gap_end") < F.col("hi"))).groupBy("topic").agg(
        F.sum("missing").alias("missing_offsets"))
    waiting = ledger.filter(F.col("status").isin("LATE", "PENDING")).select(
        F.regexp_extract("path", r"/([a-z_]+\.[a-z_.]+\.events)/", 1).alias("topic")).filter(
        F.col("topic") != "").groupBy("topic").agg(F.count(F.lit(1)).alias("files_waiting"))
    expected = records.sparkSession.createDataFrame([(topic,) for topic in expected_topics], "topic string")
    internal = arrival.join(expected, "topic", "full_outer").join(day_gaps, "topic", "left").join(waiting, "topic", "left")
    reason = (F.when(F.col("newest").isNull(), F.lit("no arrivals"))
              .when(F.col("newest") < cutoff, F.lit("arrivals before cutoff"))
              .when(F.col("missing_offsets") > 0, F.lit("offset gaps"))
              .when(F.col("files_waiting") > 0, F.lit("files not loaded")))
    internal = internal.select(F.lit("internal").alias("gate"), F.col("topic").alias("source"),
                               reason.alias("reason"))
    approved_today = approval.filter((F.col("snapshot_date") == day) & F.col("is_approved")).select(
        "vendor", F.lit(True).alias("__ok"))
    held_today = approval.filter((F.col("snapshot_date") == day) & ~F.col("is_approved")).select(
        "vendor", F.lit(True).alias("__held"))
    partner = expected_vendors.select("vendor").distinct().join(approved_today, "vendor", "left").join(
        held_today, "vendor", "left").select(
        F.lit("partner").alias("gate"), F.col("vendor").alias("source"),
        F.when(F.col("__ok"), F.lit(None).cast("string")).when(F.col("__held"), F.lit("file held"))
        .otherwise(F.lit("no file")).alias("reason"))
    sources = internal.unionByName(partner).withColumn(
        "status", F.when(F.col("reason").isNull(), "final").otherwise("provisional"))
    gates = sources.groupBy("gate").agg(
        F.array_sort(F.collect_set(F.when(F.col("reason").isNotNull(), F.col("source")))).alias("missing_sources"))
    gates = gates.select("gate", F.lit("*").alias("source"),
                         F.when(F.size("missing_sources") == 0, "final").otherwise("provisional").alias("status"),
                         F.lit(None).cast("string").alias("reason"), "missing_sources")
    return sources.withColumn("missing_sources", F.lit(None).cast("array<string>")).unionByName(gates).withColumn(
        "run_date", day)
