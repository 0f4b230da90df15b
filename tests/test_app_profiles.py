"""The app's profile across units, and exports that remember what they sent. All customers are made up."""

import datetime as dt
import random

from paisaline.plans import events, profiles
from tests.builders import envelope, envelopes_df, installment, loan_state

LOADED = dt.datetime(2026, 6, 1, 6, 0)


def made_up_rows():
    def unit(event, topic, aggregate, sequence, customer, state, data=None):
        return envelope(event, aggregate, sequence, state, LOADED, "X", topic, customer=customer, data=data)
    policy = lambda event, aggregate, sequence, customer, status, due: unit(
        event, profiles.POLICY_TOPIC, aggregate, sequence, customer, {"status": status, "next_premium_date": due})
    order = lambda event, aggregate, sequence, customer, status, paise: unit(
        event, profiles.RECHARGE_TOPIC, aggregate, sequence, customer, {"status": status}, {"amount_paise": paise})
    loan = loan_state("1", [installment(1, "2026-02-01", "2026-02-01T10:00:00Z"), installment(2, "2026-03-01", paid=2000)])
    return [
        envelope("l", "1", 1, loan, LOADED),
        unit("p1", profiles.PROFILE_TOPIC, "C1", 1, "C1", {"kyc_status": "VERIFIED", "marketing_consent": True}),
        unit("p4", profiles.PROFILE_TOPIC, "C4", 1, "C4", {"city": "x"}),
        policy("i1", "P1", 1, "C2", "ACTIVE", "2026-07-01"), policy("i2", "P2", 1, "C2", "ACTIVE", "2026-06-15"),
        policy("i3", "P3", 1, "C2", "ACTIVE", "2026-01-01"), policy("i4", "P3", 2, "C2", "LAPSED", "2026-01-01"),
        order("r1", "R1", 1, "C2", "INITIATED", 500), order("r2", "R1", 2, "C2", "COMPLETED", 500),
        order("r3", "R2", 1, "C2", "COMPLETED", None), order("r4", "R3", 1, "C3", "REFUNDED", 700),
        unit("c", "insurance.claim.events", "M1", 1, "C9", {"status": "OPEN"}), order("r5", "R5", 1, None, "COMPLETED", 1),
    ]


def profile_rows(spark, rows):
    bronze = envelopes_df(spark, rows)
    return profiles.app_profiles(events.loans_current(bronze), events.stage_events(bronze))


def test_one_row_per_customer_of_any_unit(spark):
    rows = made_up_rows()
    expected = {
        ("C1", "VERIFIED", True, 1, 100000, dt.date(2026, 3, 1), 10000, 0, None, 0, 0),
        ("C2", None, None, 0, 0, None, None, 2, dt.date(2026, 6, 15), 2, 500),
        ("C3", None, None, 0, 0, None, None, 0, None, 0, 0), ("C4", None, None, 0, 0, None, None, 0, None, 0, 0)}
    for given in (rows, random.Random(1).sample(rows + rows[3:9], len(rows) + 6)):
        found = profile_rows(spark, given).collect()
        assert len(found) == 4 and {tuple(row) for row in found} == expected


def test_only_changes_are_exported(spark, tmp_path):
    fields = ["a", "b"]
    def export(*rows):
        given = spark.createDataFrame(rows, "customer_id string, a int, b int")
        sent = profiles.export_changed(spark, given, str(tmp_path), LOADED, fields=fields)
        assert all(row.data_as_of == LOADED for row in sent.collect())
        return {tuple(row)[:3] for row in sent.collect()}
    first = [("x", 1, None), ("y", None, None), ("z", 3, 3)]
    assert export(*first) == set(first)
    assert export(*first) == set()
    # A value that moves to the next field is a change, and so is the return to an earlier state.
    assert export(("x", None, 1), ("y", None, None)) == {("x", None, 1)}
    assert export(("x", 1, None), ("z", 3, 3), ("new", 0, 0)) == {("x", 1, None), ("new", 0, 0)}
