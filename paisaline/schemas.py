"""Explicit schemas: raw tables are read without inference, payloads parsed with string leaves.

Payload numbers arrive both as JSON numbers and as quoted text, so numeric
leaves are parsed as strings and typed afterwards (``from_json`` would give NULL
for a quoted number in a long field).
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


EVENT_ENVELOPE = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampNTZType()),
    StructField("event_id", StringType()),
    StructField("event_type", StringType()),
    StructField("aggregate_id", StringType()),
    StructField("sequence", LongType()),
    StructField("occurred_at", StringType()),
    StructField("payload", StringType()),
    StructField("_file_name", StringType()),
    StructField("_file_row", LongType()),
    StructField("_loaded_at", TimestampNTZType()),
])

PARTNER_LINES = StructType(
    _strings("vendor_txn_id", "our_payment_ref", "our_customer_id", "our_loan_id", "txn_date",
             "amount_inr", "line_type", "txn_status", "vendor", "snapshot_date", "_file_name").fields
    + [StructField("_file_row", LongType()), StructField("_loaded_at", TimestampNTZType())]
)

PARTNER_CONTROLS = StructType(
    _strings("vendor", "snapshot_date", "trailer_rows", "trailer_paise", "_file_name").fields
    + [StructField("_loaded_at", TimestampNTZType())]
)

SETTLEMENT_PAGES = StructType([
    StructField("raw", StringType()),
    StructField("_file_name", StringType()),
    StructField("_loaded_at", TimestampNTZType()),
])

FEE_SHEETS = _strings("product_code", "fee_type", "fee_bps", "flat_fee_inr", "effective_from",
                      "effective_to", "_file_name")

LEGACY_CHANGES = StructType([
    StructField("source_table", StringType()),
    StructField("op", StringType()),
    StructField("lsn", LongType()),
    StructField("tx_id", LongType()),
    StructField("commit_ts", TimestampType()),
    StructField("row_key", StringType()),
    StructField("before", StringType()),
    StructField("after", StringType()),
])

LANDED_FILES = StructType([
    StructField("path", StringType()),
    StructField("size_bytes", LongType()),
    StructField("checksum", StringType()),
    StructField("last_modified", TimestampType()),
])

OUTBOX_ROWS = StructType(
    _strings("id", "aggregatetype", "aggregateid", "type", "payload").fields
    + [StructField("created_at", TimestampType())]
)

RAW_SCHEMAS = {
    "lending_events": EVENT_ENVELOPE,
    "unit_events": EVENT_ENVELOPE,
    "partner_lines": PARTNER_LINES,
    "partner_controls": PARTNER_CONTROLS,
    "settlement_pages": SETTLEMENT_PAGES,
    "fee_sheets": FEE_SHEETS,
    "legacy_changes": LEGACY_CHANGES,
    "landed_files": LANDED_FILES,
    "outbox_rows": OUTBOX_ROWS,
}

# Event payload: objects kept as JSON text, parsed further where needed.
PAYLOAD = _strings("customer_id", "data", "state")

# The `data` member of lending and unit events.
EVENT_DATA = _strings("amount_paise", "payment_ref", "installment_no", "lender_id", "gateway",
                      "insurer_id")

INSTALLMENT = _strings("installment_no", "due_date", "principal_due_paise", "interest_due_paise",
                       "emi_due_paise", "paid_paise", "fully_paid_at", "bounce_count",
                       "last_bounce_reason")

LOAN_STATE = StructType(
    _strings("loan_id", "application_id", "customer_id", "lender_id", "product_code", "status",
             "principal_paise", "processing_fee_paise", "net_disbursed_paise", "interest_rate_bps",
             "apr_bps", "tenure_months", "emi_paise", "disbursed_at", "first_emi_date",
             "maturity_date", "closed_at", "written_off_at", "outstanding_principal_paise",
             "next_emi_date", "next_emi_paise", "schedule_version").fields
    + [StructField("installments", ArrayType(INSTALLMENT))]
)

APPLICATION_STATE = _strings(
    "application_id", "product_code", "channel", "lender_id", "status", "requested_amount_paise",
    "requested_tenure_months", "approved_amount_paise", "approved_tenure_months",
    "approved_rate_bps", "rejection_reason", "submitted_at", "decided_at", "accepted_at",
    "disbursed_at", "closed_at", "loan_id")

# Outbox payload: the whole envelope as JSON, inner payload kept as text.
OUTBOX_ENVELOPE = _strings("event_id", "event_type", "aggregate_id", "sequence", "occurred_at",
                           "payload")

# One element of a gateway settlement page.
# An amount is text or a JSON number; read as text, a large number would turn into exponent form.
SETTLEMENT = StructType([
    *_strings("settlement_id", "order_id", "payment_ref", "gateway"), StructField("amount", VariantType()),
    *_strings("fee", "tax", "currency", "status", "settled_at", "updated_at", "utr"),
])
SETTLEMENT_PAGE = StructType([
    StructField("data", ArrayType(SETTLEMENT)),
    StructField("next_cursor", StringType()),
])

# After image of a legacy collection case.
COLLECTION_CASE = _strings("case_id", "loan_id", "agency_code", "stage", "promise_to_pay_date",
                           "notes")
