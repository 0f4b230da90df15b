"""Events to history and current state: staging, dedup, ordering guard, typed state.

Raw envelopes carry the whole entity state after each change. The ordering
guard picks each entity's winning event on envelope columns alone, and only
the winners' payloads are parsed, so the JSON work shrinks to one document per
entity instead of one per event.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaline.functions import business_date, instant_from_text, json_integer
from paisaline.operators.ordering import first_copy, keep_outside_horizon, latest_by_sequence
from paisaline.schemas import APPLICATION_STATE, EVENT_DATA, LOAN_STATE, PAYLOAD

LOAN_TOPIC = "lending.loan.events"
APPLICATION_TOPIC = "lending.loan_application.events"

# Order of the copies of one event: first load, then broker offset, then file position.
COPY_ORDER = ["loaded_at", "kafka_offset", "_file_name", "_file_row"]

# Loan event type -> (movement type, direction) of the money it moves.
LOAN_MOVEMENTS = {
    "LoanDisbursed": ("DISBURSAL", "OUT"),
    "EmiPaid": ("EMI_REPAYMENT", "IN"),
    "LoanForeclosed": ("FORECLOSURE", "IN"),
}


def _payload() -> Column:
    return F.from_json("payload", PAYLOAD)


def stage_events(bronze: DataFrame) -> DataFrame:
    """Typed envelope: UTC event time, extracted customer, lender, amount, ref and installment.

    ``data`` and ``state`` stay JSON text. Numbers given as numeric text are
    accepted; text that is no number becomes NULL.
    """
    p = _payload()
    staged = bronze.select(
        "topic", "event_id", "event_type", "aggregate_id", "sequence",
        instant_from_text("occurred_at").alias("event_time_utc"),
        F.col("_loaded_at").alias("loaded_at"),
        "kafka_partition", "kafka_offset", "kafka_ts",
        p.alias("__p"), "_file_name", "_file_row",
    )
    data = F.from_json("__p.data", EVENT_DATA)
    return staged.select(
        "topic", "event_id", "event_type", "aggregate_id", "sequence", "event_time_utc", "loaded_at",
        "kafka_partition", "kafka_offset", "kafka_ts",
        F.col("__p.customer_id").alias("customer_id"),
        F.get_json_object("__p.state", "$.lender_id").alias("lender_id"),
        json_integer(data.amount_paise).alias("amount_paise"),
        data.payment_ref.alias("payment_ref"),
        json_integer(data.installment_no).cast("int").alias("installment_no"),
        F.col("__p.data").alias("data_json"),
        F.col("__p.state").alias("state_json"),
        "_file_name", "_file_row",
    )


def event_history(staged: DataFrame, topic: str = LOAN_TOPIC, horizon_hours: int = 192) -> DataFrame:
    """History of one topic: each event kept once, again only if re-delivered after the horizon."""
    rows = staged.filter(F.col("topic") == topic).withColumn("loan_id", F.col("aggregate_id"))
    return keep_outside_horizon(rows, "event_id", "loaded_at", COPY_ORDER, horizon_hours)


def unique_events(staged: DataFrame, topic: str | None = LOAN_TOPIC) -> DataFrame:
    """One row per event_id: the first copy by load, offset and file position."""
    rows = staged if topic is None else staged.filter(F.col("topic") == topic)
    return first_copy(rows, "event_id", COPY_ORDER)


def dedup_event_history(batch: DataFrame, history: DataFrame | None, now: datetime,
                        horizon_days: int = 8, topic: str = LOAN_TOPIC) -> DataFrame:
    """Rows to append to history: first copy per event of the batch, minus IDs stored within the horizon.

    Only the horizon of history is read (a filter on its load time), which is
    what keeps the anti-join bounded as history grows.
    """
    fresh = unique_events(batch, topic).withColumn("loan_id", F.col("aggregate_id"))
    if history is None:
        return fresh
    lower = F.lit(now) - F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    recent = history.filter(F.col("loaded_at") >= lower)
    return fresh.join(recent.select("event_id").distinct(), "event_id", "left_anti")


def winning_events(envelopes: DataFrame, topic: str) -> DataFrame:
    """Per aggregate of ``topic``: the guarded winner, chosen before any payload is parsed."""
    rows = envelopes.filter(F.col("topic") == topic)
    if "loaded_at" not in rows.columns:
        rows = rows.withColumn("loaded_at", F.col("_loaded_at"))
    return latest_by_sequence(rows, "aggregate_id", "sequence", "loaded_at", "event_id")


def _typed_installments(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.struct(
        json_integer(x.installment_no).cast("int").alias("installment_no"),
        x.due_date.try_cast("date").alias("due_date"),
        json_integer(x.principal_due_paise).alias("principal_due_paise"),
        json_integer(x.interest_due_paise).alias("interest_due_paise"),
        json_integer(x.emi_due_paise).alias("emi_due_paise"),
        json_integer(x.paid_paise).alias("paid_paise"),
        instant_from_text(x.fully_paid_at).alias("fully_paid_at"),
        business_date(instant_from_text(x.fully_paid_at)).alias("fully_paid_date"),
        json_integer(x.bounce_count).cast("int").alias("bounce_count"),
        x.last_bounce_reason.alias("last_bounce_reason"),
    ))


def _state_and_customer(rows: DataFrame):
    """State JSON and customer of envelope rows, raw (``payload``) or staged (``state_json``)."""
    if "state_json" in rows.columns:
        return F.col("state_json"), F.col("customer_id")
    p = _payload()
    return p.state, p.customer_id


def _event_time(rows: DataFrame):
    return F.col("event_time_utc") if "event_time_utc" in rows.columns else instant_from_text("occurred_at")


def loans_from_winners(winners: DataFrame) -> DataFrame:
    """Typed loan state of winning envelope rows (raw or staged)."""
    state, customer = _state_and_customer(winners)
    s = F.from_json(state, LOAN_STATE)
    w = winners.select("aggregate_id", "sequence", "event_id", "event_type", _event_time(winners).alias("__t"),
                       "loaded_at", customer.alias("__customer"), s.alias("s"))
    disbursed_at = instant_from_text("s.disbursed_at")
    closed_at = instant_from_text("s.closed_at")
    written_off_at = instant_from_text("s.written_off_at")
    return w.select(
        F.col("aggregate_id").alias("loan_id"),
        "sequence",
        F.col("__customer").alias("customer_id"),
        F.col("s.application_id").alias("application_id"),
        F.col("s.lender_id").alias("lender_id"),
        F.col("s.product_code").alias("product_code"),
        F.col("s.status").alias("status"),
        json_integer("s.principal_paise").alias("principal_paise"),
        json_integer("s.processing_fee_paise").alias("processing_fee_paise"),
        json_integer("s.net_disbursed_paise").alias("net_disbursed_paise"),
        json_integer("s.interest_rate_bps").alias("interest_rate_bps"),
        json_integer("s.apr_bps").alias("apr_bps"),
        json_integer("s.tenure_months").cast("int").alias("tenure_months"),
        json_integer("s.emi_paise").alias("emi_paise"),
        json_integer("s.outstanding_principal_paise").alias("outstanding_principal_paise"),
        disbursed_at.alias("disbursed_at"),
        closed_at.alias("closed_at"),
        written_off_at.alias("written_off_at"),
        business_date(disbursed_at).alias("disbursal_date"),
        business_date(closed_at).alias("closed_date"),
        business_date(written_off_at).alias("written_off_date"),
        F.col("s.first_emi_date").try_cast("date").alias("first_emi_date"),
        F.col("s.maturity_date").try_cast("date").alias("maturity_date"),
        _typed_installments(F.col("s.installments")).alias("installments"),
        F.col("event_id").alias("last_event_id"),
        F.col("event_type").alias("last_event_type"),
        F.col("__t").alias("as_of_event_time"),
        F.col("loaded_at").alias("last_loaded_at"),
    )


def loans_current(envelopes: DataFrame) -> DataFrame:
    """Current loans: the guarded latest state as typed columns with UTC instants and India dates.

    DPD is never read from the source; it is derived from the schedule.
    """
    return loans_from_winners(winning_events(envelopes, LOAN_TOPIC))


def applications_from_winners(winners: DataFrame) -> DataFrame:
    """Typed application state of winning envelope rows (raw or staged)."""
    state, customer = _state_and_customer(winners)
    s = F.from_json(state, APPLICATION_STATE)
    w = winners.select("aggregate_id", "sequence", "event_id", "event_type", "loaded_at",
                       customer.alias("__customer"), s.alias("s"))
    submitted_at = instant_from_text("s.submitted_at")
    return w.select(
        F.col("aggregate_id").alias("application_id"),
        "sequence",
        F.col("__customer").alias("customer_id"),
        F.col("s.product_code").alias("product_code"),
        F.col("s.channel").alias("channel"),
        F.col("s.lender_id").alias("lender_id"),
        F.col("s.status").alias("status"),
        json_integer("s.requested_amount_paise").alias("requested_amount_paise"),
        json_integer("s.requested_tenure_months").cast("int").alias("requested_tenure_months"),
        json_integer("s.approved_amount_paise").alias("approved_amount_paise"),
        json_integer("s.approved_tenure_months").cast("int").alias("approved_tenure_months"),
        json_integer("s.approved_rate_bps").alias("approved_rate_bps"),
        F.col("s.rejection_reason").alias("rejection_reason"),
        submitted_at.alias("submitted_at"),
        instant_from_text("s.decided_at").alias("decided_at"),
        instant_from_text("s.accepted_at").alias("accepted_at"),
        instant_from_text("s.disbursed_at").alias("disbursed_at"),
        instant_from_text("s.closed_at").alias("closed_at"),
        business_date(submitted_at).alias("submitted_date"),
        F.col("s.loan_id").alias("loan_id"),
        F.col("event_id").alias("last_event_id"),
        F.col("event_type").alias("last_event_type"),
        F.col("loaded_at").alias("last_loaded_at"),
    )


def applications_current(envelopes: DataFrame) -> DataFrame:
    """Current loan applications by the ordering guard, with the India submission date."""
    return applications_from_winners(winning_events(envelopes, APPLICATION_TOPIC))


INSTALLMENT_COLUMNS = ["installment_no", "due_date", "principal_due_paise", "interest_due_paise",
                       "emi_due_paise", "paid_paise", "fully_paid_at", "bounce_count", "last_bounce_reason"]


def explode_installments(loans: DataFrame) -> DataFrame:
    """One row per loan and installment; NULL paid and bounce counts become zero."""
    rows = loans.select("loan_id", "customer_id", "lender_id", "product_code",
                        F.col("status").alias("loan_status"), "disbursal_date",
                        F.col("sequence").alias("loan_sequence"),
                        F.col("last_loaded_at").alias("loan_loaded_at"),
                        F.inline("installments"))
    return rows.select(
        "loan_id", "installment_no", "customer_id", "lender_id", "product_code", "loan_status",
        "disbursal_date", "due_date", "principal_due_paise", "interest_due_paise", "emi_due_paise",
        F.coalesce("paid_paise", F.lit(0).cast("bigint")).alias("paid_paise"),
        "fully_paid_at",
        F.coalesce("bounce_count", F.lit(0)).alias("bounce_count"),
        "last_bounce_reason", "loan_sequence", "loan_loaded_at",
    )


def _movement_case(mapping: dict[str, tuple[str, str]], part: int) -> Column:
    expr = None
    for event_type, values in mapping.items():
        cond = F.col("event_type") == event_type
        expr = F.when(cond, values[part]) if expr is None else expr.when(cond, values[part])
    return expr


def money_events(staged: DataFrame) -> DataFrame:
    """The first copy of every loan event that moves money."""
    # Copies of one event share type and amount, so filtering before the dedup shuffles fewer rows.
    moving = staged.filter(F.col("event_type").isin(list(LOAN_MOVEMENTS)) & F.col("amount_paise").isNotNull())
    return unique_events(moving, LOAN_TOPIC)


def money_movements(staged: DataFrame) -> DataFrame:
    """Money movements from loan history by India business date.

    Disbursals go out, EMI repayments and foreclosures come in; other event
    types move no money. Rows without an amount are dropped.
    """
    return money_events(staged).select(
        F.col("event_id").alias("item_id"),
        "event_id",
        F.lit("lending").alias("business_unit"),
        F.col("lender_id").alias("vendor"),
        business_date("event_time_utc").alias("business_date"),
        _movement_case(LOAN_MOVEMENTS, 0).alias("movement_type"),
        _movement_case(LOAN_MOVEMENTS, 1).alias("direction"),
        "amount_paise", "payment_ref", "customer_id",
        F.col("aggregate_id").alias("entity_id"),
        "event_time_utc", "loaded_at",
    )
