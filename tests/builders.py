"""Small hand-built inputs for the tests. Every ID, amount and payload here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from paisaline.schemas import EVENT_ENVELOPE


def loan_state(loan_id: str, installments: list[dict], status: str = "ACTIVE", disbursed_at: str =
               "2026-01-15T10:00:00.000+05:30", principal: int = 100000, lender: str = "L1",
               product: str = "P1", closed_at: str | None = None, written_off_at: str | None = None) -> dict:
    return {"loan_id": loan_id, "application_id": "A" + loan_id, "customer_id": "C" + loan_id,
            "lender_id": lender, "product_code": product, "status": status, "principal_paise": principal,
            "processing_fee_paise": 0, "net_disbursed_paise": principal, "interest_rate_bps": 1200,
            "apr_bps": 1300, "tenure_months": len(installments), "emi_paise": 12000, "disbursed_at": disbursed_at,
            "closed_at": closed_at, "written_off_at": written_off_at, "outstanding_principal_paise": principal,
            "installments": installments}


def installment(no: int, due: str, paid_at: str | None = None, principal: int = 10000, emi: int = 12000,
                paid: int | None = None, bounces: int | None = 0) -> dict:
    return {"installment_no": no, "due_date": due, "principal_due_paise": principal, "interest_due_paise": emi - principal,
            "emi_due_paise": emi, "paid_paise": (emi if paid_at else 0) if paid is None else paid,
            "fully_paid_at": paid_at, "bounce_count": bounces, "last_bounce_reason": None}


def envelope(event_id: str, aggregate_id: str, sequence: int | None, state: dict, loaded_at: dt.datetime,
             event_type: str = "EmiPaid", topic: str = "lending.loan.events", offset: int = 0,
             customer: str | None = None, data: dict | None = None,
             occurred_at: str = "2026-06-01T10:00:00.000Z") -> tuple:
    payload = json.dumps({"customer_id": customer or state.get("customer_id"), "data": data or {}, "state": state})
    return (topic, 0, offset, loaded_at, event_id, event_type, aggregate_id, sequence, occurred_at, payload,
            f"file-{loaded_at:%Y%m%d%H%M}", offset, loaded_at)


def envelopes_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_ENVELOPE)
