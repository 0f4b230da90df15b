"""Monthly insurance book per insurer: policies, premiums and claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paisaline.functions import business_date, json_integer
from paisaline.operators.ordering import latest_by_sequence
from paisaline.plans.events import unique_events
from paisaline.plans.finance import fill_months, months_so_far

POLICY_TOPIC, CLAIM_TOPIC = "insurance.policy.events", "insurance.claim.events"
EVENT_COUNTS = {"issued": "PolicyIssued", "lapsed": "PolicyLapsed", "claims_filed": "ClaimFiled", "claims_settled": "ClaimSettled"}
MEASURES = ["issued", "lapsed", "premium_paise", "claims_filed", "claims_settled", "claims_paid_paise"]


def insurance_book(staged: DataFrame, last_month: dt.date) -> DataFrame:
    """One row per insurer and month, from the insurer's first event to ``last_month``.

    A policy's newest event names its insurer and end date; a claim belongs to the insurer of its policy, which is NULL
    if unknown. A policy is in force at a month's end if it was issued by then and has neither lapsed nor ended.
    """
    insured = staged.filter(F.col("topic").isin(POLICY_TOPIC, CLAIM_TOPIC))
    policies = latest_by_sequence(insured.filter(F.col("topic") == POLICY_TOPIC), "aggregate_id").select(
        F.col("aggregate_id").alias("policy_id"), F.get_json_object("data_json", "$.insurer_id").alias("insurer_id"),
        F.get_json_object("state_json", "$.end_date").try_cast("date").alias("end_date"))
    paise = lambda column, field: F.coalesce(json_integer(F.get_json_object(column, f"$.{field}")), F.lit(0))
    events = unique_events(insured, None).select(
        F.when(F.col("topic") == POLICY_TOPIC, F.col("aggregate_id")).otherwise(
            F.get_json_object("data_json", "$.policy_id")).alias("policy_id"),
        F.trunc(business_date("event_time_utc"), "month").alias("month"),
        *[(F.col("event_type") == name).cast("bigint").alias(count) for count, name in EVENT_COUNTS.items()],
        F.when(F.col("event_type").isin("PolicyIssued", "PremiumPaid"), paise("data_json", "premium_paise")).otherwise(0)
        .alias("premium_paise"),
        F.when(F.col("event_type") == "ClaimSettled", paise("state_json", "approved_amount_paise")).otherwise(0)
        .alias("claims_paid_paise"))
    # One row per policy and month first, so that a policy's months in force follow from few rows.
    by_policy = events.filter(F.col("month").isNotNull()).groupBy("policy_id", "month").agg(
        *[F.sum(name).alias(name) for name in MEASURES]).join(policies, "policy_id", "left")
    spans = by_policy.groupBy("policy_id", "insurer_id", "end_date").agg(
        F.min(F.when(F.col("issued") > 0, F.col("month"))).alias("start"),
        F.min(F.when(F.col("lapsed") > 0, F.col("month"))).alias("lapse")).filter(F.col("start").isNotNull())
    # The first month whose last day lies after the end date. least skips NULL.
    ended = F.least("lapse", F.trunc(F.date_add("end_date", 1), "month"))
    stop = F.when(ended.isNotNull(), F.greatest(ended, F.col("start")))
    changes = spans.select("insurer_id", F.inline(F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).cast("bigint").alias("change")),
        F.struct(stop.alias("month"), F.lit(-1).cast("bigint").alias("change")))))
    rows = by_policy.select("insurer_id", "month", *MEASURES).unionByName(changes, allowMissingColumns=True)
    last = F.lit(last_month).cast("date")
    totals = rows.filter(F.col("month") <= last).groupBy("insurer_id", "month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in [*MEASURES, "change"]])
    months = fill_months(totals, ["insurer_id"], [*MEASURES, "change"], last)
    return months.withColumn("in_force", F.sum("change").over(months_so_far(["insurer_id"]))).select(
        "month", "insurer_id", "issued", "lapsed", "in_force", "premium_paise", "claims_filed", "claims_settled",
        "claims_paid_paise")
