"""The app's customer profile across all business units, and exports that remember what they sent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.functions import json_integer
from paisaline.operators.ordering import sequence_order, top_one
from paisaline.plans import lending, units
from paisaline.plans.daily import next_run
from paisaline.plans.periods import SUMMARY_FIELDS
from paisaline.sources.store import TableStore

PROFILE_TOPIC, POLICY_TOPIC, RECHARGE_TOPIC = "customer.profile.events", "insurance.policy.events", "recharge.order.events"
PROFILE_FIELDS = ["kyc_status", "marketing_consent", *SUMMARY_FIELDS, "active_policies", "next_premium_date",
                  "recharges_completed", "recharge_paise"]


def unit_totals(staged: DataFrame) -> DataFrame:
    """Per customer with a profile, policy or recharge order: active policies and completed recharges."""
    rows = staged.filter(F.col("topic").isin(PROFILE_TOPIC, POLICY_TOPIC, RECHARGE_TOPIC))
    current = top_one(rows, ["topic", "aggregate_id"], sequence_order()).filter(F.col("customer_id").isNotNull())
    status = F.get_json_object("state_json", "$.status")
    active = (F.col("topic") == POLICY_TOPIC) & (status == "ACTIVE")
    completed = (F.col("topic") == RECHARGE_TOPIC) & (status == "COMPLETED")
    return current.groupBy("customer_id").agg(
        F.count_if(active).alias("active_policies"),
        F.min(F.when(active, F.get_json_object("state_json", "$.next_premium_date").try_cast("date"))).alias("next_premium_date"),
        F.count_if(completed).alias("recharges_completed"),
        F.sum(F.when(completed, json_integer(F.get_json_object("data_json", "$.amount_paise")))).alias("recharge_paise"))


def app_profiles(loans: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per customer with a loan, profile, policy or recharge order.

    Counts and sums are 0 where a customer has nothing of a kind; all else is NULL then.
    """
    known = units.customer_profiles(staged).select("customer_id", "kyc_status", "marketing_consent")
    merged = lending.customer_summary(loans).join(unit_totals(staged), "customer_id", "full_outer") \
        .join(known, "customer_id", "left")
    totals = ["active_loans", "total_outstanding_principal_paise", "active_policies", "recharges_completed", "recharge_paise"]
    return merged.select("customer_id", *PROFILE_FIELDS).fillna(0, totals)


def export_changed(spark: SparkSession, rows: DataFrame, root: str, data_as_of, key: str = "customer_id",
                   fields: Sequence[str] = PROFILE_FIELDS) -> DataFrame:
    """Exports the rows that are new or differ in any field from their last export under ``root``; returns them.

    The exports themselves are the memory: each row carries a fingerprint of its fields (NULL equals NULL), and only
    keys and fingerprints are read back. Rows that vanished are not exported. An export that failed before its commit
    counts as not sent.
    """
    store = TableStore(spark, root)
    run = next_run(store)
    # Named values keep a NULL in one field apart from a NULL in the next.
    marked = rows.select(key, *fields, F.md5(F.to_json(F.struct(*fields))).alias("fingerprint"))
    sent = store.read_all("exports", store.commits())
    if sent is not None:
        last = sent.groupBy(key).agg(F.max_by("fingerprint", "export_run").alias("fingerprint"))
        marked = marked.join(last, [key, "fingerprint"], "left_anti")
    stamped = marked.withColumns({"data_as_of": F.lit(data_as_of).cast("timestamp_ntz"), "export_run": F.lit(run)})
    written = store.write(stamped, "exports", run)
    store.commit({"run_id": run, "data_as_of": str(data_as_of)})
    return written.select(key, *fields, "data_as_of")


def refresh_profiles(spark: SparkSession, loans: DataFrame, staged: DataFrame, root: str, data_as_of) -> tuple[DataFrame, DataFrame]:
    """Writes the current profiles under ``root`` and exports those that changed; returns (profiles, export).

    A run without new loads exports nothing. One that stopped between both steps exports its changes the next time.
    """
    store = TableStore(spark, f"{root}/current")
    run = next_run(store)
    current = store.write(app_profiles(loans, staged), "profiles", run)
    store.commit({"run_id": run, "data_as_of": str(data_as_of)})
    return (current.withColumn("data_as_of", F.lit(data_as_of).cast("timestamp_ntz")),
            export_changed(spark, current, f"{root}/exported", data_as_of))
