"""The service-side outbox envelope: a change plus the entity's whole state after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paisaline.plans.events import INSTALLMENT_COLUMNS

LOAN_STATE_FIELDS = ["loan_id", "application_id", "customer_id", "lender_id", "product_code", "status",
                     "principal_paise", "processing_fee_paise", "net_disbursed_paise", "interest_rate_bps",
                     "apr_bps", "tenure_months", "emi_paise", "outstanding_principal_paise"]


def build_event_envelope(changes: DataFrame, loans: DataFrame, installments: DataFrame,
                         event_type: str = "EmiPaid") -> DataFrame:
    """Outbox rows for repayment changes: envelope JSON with the change, the loan state and its schedule.

    The schedule is nested per loan with ``array_sort(collect_list(struct))``
    (a loan's schedule is bounded by its tenure), then joined to the changes.
    Event IDs come from the caller so that a retried write produces the same
    envelope.
    """
    schedule = installments.groupBy("loan_id").agg(
        F.array_sort(F.collect_list(F.struct(*INSTALLMENT_COLUMNS))).alias("installments"))
    state = loans.select(*LOAN_STATE_FIELDS).join(schedule, "loan_id", "left")
    state = state.select("loan_id", "customer_id", F.struct(*LOAN_STATE_FIELDS, "installments").alias("state"))
    rows = changes.join(state, "loan_id", "inner")
    data = F.struct("amount_paise", "payment_ref", "installment_no")
    inner = F.struct(F.col("customer_id"), data.alias("data"), F.col("state"))
    envelope = F.struct(F.col("event_id"), F.lit(event_type).alias("event_type"),
                        F.col("loan_id").alias("aggregate_id"), "sequence",
                        F.date_format("event_time_utc", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("occurred_at"),
                        inner.alias("payload"))
    return rows.select(F.col("event_id").alias("id"), F.lit("loan").alias("aggregatetype"),
                       F.col("loan_id").alias("aggregateid"), F.lit(event_type).alias("type"),
                       F.to_json(envelope).alias("payload"), F.col("event_time_utc").alias("created_at"))
