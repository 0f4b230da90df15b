"""Incremental-update entry points: stored tables from earlier loads, a batch from later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.jobs.common import BATCH_CUT, NOW, lending_events, staged
from paisaline.operators import incremental
from paisaline.operators.ordering import guard_against_current, latest_by_sequence
from paisaline.plans import events


def _before(df: DataFrame, col: str = "_loaded_at", cut=BATCH_CUT) -> DataFrame:
    return df.filter(F.col(col) < F.lit(cut))


def _since(df: DataFrame, col: str = "_loaded_at", cut=BATCH_CUT) -> DataFrame:
    return df.filter(F.col(col) >= F.lit(cut))


def new_since_watermark(spark: SparkSession, folder: str) -> DataFrame:
    src = lending_events(spark, folder)
    out = incremental.new_since_watermark(src, _before(src), "_loaded_at")
    return out.select("event_id", "_file_name", "_file_row", "_loaded_at")


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    st = staged(spark, folder).filter(F.col("topic") == events.LOAN_TOPIC)
    return incremental.append_rows(_before(st, "loaded_at"), _since(st, "loaded_at")).select("event_id", "loaded_at")


def _loan_winners(df: DataFrame) -> DataFrame:
    rows = df.filter(F.col("topic") == events.LOAN_TOPIC)
    return latest_by_sequence(rows, "aggregate_id", "sequence", "loaded_at", "event_id").select(
        F.col("aggregate_id").alias("loan_id"), "sequence", "event_id", "loaded_at")


def latest_by_sequence_batch(spark: SparkSession, folder: str) -> DataFrame:
    st = staged(spark, folder)
    current = _loan_winners(_before(st, "loaded_at"))
    batch = _loan_winners(_since(st, "loaded_at"))
    return guard_against_current(batch, current, "loan_id", "sequence")


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    st = staged(spark, folder)
    target = _loan_winners(_before(st, "loaded_at"))
    batch = guard_against_current(_loan_winners(_since(st, "loaded_at")), target, "loan_id", "sequence")
    return incremental.upsert_by_key(target, batch, ["loan_id"]).select("loan_id", "sequence", "event_id")


def replace_by_key(spark: SparkSession, folder: str) -> DataFrame:
    bronze = lending_events(spark, folder)
    target = events.explode_installments(events.loans_current(_before(bronze)))
    touched = _since(bronze).filter(F.col("topic") == events.LOAN_TOPIC).select(
        F.col("aggregate_id").alias("loan_id")).distinct()
    now_loans = events.loans_current(bronze).join(touched, "loan_id", "left_semi")
    batch = events.explode_installments(now_loans)
    return incremental.replace_by_key(target, batch, ["loan_id"], touched).select("loan_id", "installment_no",
                                                                                 "paid_paise")


def dedup_event_history(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    st = staged(spark, folder)
    history = events.unique_events(_before(st, "loaded_at"))
    out = events.dedup_event_history(_since(st, "loaded_at"), history, now)
    return out.select("event_id", "event_type", "loan_id", "sequence", "event_time_utc", "loaded_at", "kafka_offset",
                      "amount_paise", "payment_ref")
