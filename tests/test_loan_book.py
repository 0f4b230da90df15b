"""The loan book's monthly statement against the loan-day figures and hand-made cases. All loans are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from paisaline.plans import events, finance, lending
from tests.builders import envelope, envelopes_df, installment, loan_state

LOADED = dt.datetime(2026, 6, 29, 20, 0)
JUNE = dt.date(2026, 6, 1)


def current(spark, states):
    return events.loans_current(envelopes_df(spark, [
        envelope(f"e{at}", state["loan_id"], 1, state, LOADED, offset=at) for at, state in enumerate(states)]))


def statement(spark, states):
    rows = finance.loan_book_rollforward(current(spark, states), JUNE).collect()
    return {(row.lender_id, row.product_code, row.month): row for row in rows}


def test_why_principal_leaves(spark):
    paid = lambda no, day: installment(no, "2026-03-01", f"{day}T06:00:00Z", principal=no)
    open_ = installment(9, "2026-08-01", principal=100)
    late = lambda state: state | {"disbursed_at": "2026-02-10T06:00:00Z"}
    rows = statement(spark, [late(state) for state in [
        loan_state("1", [paid(1, "2026-04-05"), paid(2, "2026-04-06"), open_], "CLOSED", closed_at="2026-04-05T06:00:00Z", lender="closed"),
        loan_state("2", [open_], "CANCELLED", closed_at="2026-01-01T06:00:00Z", lender="cancelled"),
        loan_state("3", [open_], "WRITTEN_OFF", closed_at="2026-05-01T06:00:00Z", written_off_at="2026-05-01T06:00:00Z", lender="lost"),
        loan_state("4", [], lender="empty"), loan_state("5", [open_ | {"principal_due_paise": None}, open_], lender=None)]])
    figures = lambda lender, month: tuple(rows[lender, "P1", dt.date(2026, month, 1)])[3:]
    assert len(rows) == 5 * 5
    assert figures("closed", 2) == (0, 103, 0, 0, 0, 0, 103)
    assert figures("closed", 3) == (103, 0, 0, 0, 0, 0, 103)
    assert figures("closed", 4) == (103, 0, 1, 102, 0, 0, 0)
    assert figures("cancelled", 2) == (0, 100, 0, 0, 100, 0, 0)
    assert figures("lost", 5) == (100, 0, 0, 0, 0, 100, 0)
    assert figures("empty", 6) == (0, 0, 0, 0, 0, 0, 0)
    assert figures(None, 6) == (100, 0, 0, 0, 0, 0, 100)


def test_closing_equals_the_loan_day_figures(spark):
    chance = random.Random(8)
    day = lambda low, high: str(dt.date(2026, 1, 1) + dt.timedelta(days=chance.randint(low, high)))
    maybe = lambda share, low, high: f"{day(low, high)}T20:00:00Z" if chance.random() < share else None
    states = [loan_state(str(at), [installment(no, day(0, 300), maybe(0.5, 0, 200), principal=chance.randint(0, 99))
                                   for no in range(chance.randint(1, 4))], disbursed_at=f"{day(0, 150)}T20:00:00Z",
                         lender=chance.choice(["A", "B"]), product=chance.choice(["P", "Q"]),
                         closed_at=maybe(0.3, 20, 200), written_off_at=maybe(0.2, 20, 200)) for at in range(150)]
    rows, loans = statement(spark, states), current(spark, states).cache()
    for month in range(1, 7):
        end = dt.date(2026, month + 1, 1) - dt.timedelta(days=1)
        totals = {(row.lender_id, row.product_code): row.paise for row in lending.loan_daily(loans, end).groupBy(
            "lender_id", "product_code").agg(F.sum("pos_paise").alias("paise")).collect()}
        closing = {key[:2]: row.closing_paise for key, row in rows.items() if key[2] == end.replace(day=1)}
        assert {key: value for key, value in closing.items() if value} == {key: value for key, value in totals.items() if value}
        for key, row in rows.items():
            following = rows.get((*key[:2], (key[2] + dt.timedelta(days=31)).replace(day=1)))
            assert following is None or following.opening_paise == row.closing_paise
