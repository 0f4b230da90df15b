"""Daily runs: NPA over a loan's whole life, and lasting tables that each run changes for its own days only."""

import datetime as dt
import random

import pytest

from paisaline.plans import daily, events, lending
from tests.builders import envelope, envelopes_df, installment, loan_state

LOADED = dt.datetime(2026, 6, 29, 20, 0)
D = dt.date(2026, 6, 30)


def day(text):
    return None if text is None else dt.date.fromisoformat(text[:10])


@pytest.fixture(scope="module")
def states():
    """Made-up schedules: paid early, late or never, in part, without an amount or a due date."""
    chance = random.Random(21)
    found = []
    for at in range(120):
        start = dt.date(2025, 9, 1) + dt.timedelta(days=chance.randint(0, 90))
        plan = []
        for number in range(chance.randint(1, 9)):
            due = start + dt.timedelta(days=chance.choice([7, 30]) * (number + 1) - 20 * (chance.random() < 0.1))
            paid = None if chance.random() < 0.3 else f"{due + dt.timedelta(days=chance.randint(-3, 180))}T06:00:00.000Z"
            plan.append(installment(number + 1, str(due), paid, emi=chance.choice([0, 12000, 12000]),
                                    paid=chance.choice([None, 0, 6000, 12000])))
        closed = f"{start + dt.timedelta(days=chance.randint(150, 330))}T06:00:00.000Z" if chance.random() < 0.2 else None
        found.append(loan_state(f"N{at:03d}", plan, disbursed_at=f"{start}T06:00:00.000Z", closed_at=closed))
    return found


@pytest.fixture(scope="module")
def loans(spark, states):
    rows = [envelope(f"e{at}", state["loan_id"], 1, state, LOADED, offset=at) for at, state in enumerate(states)]
    return events.loans_current(envelopes_df(spark, rows)).cache()


def npa_by_recurrence(state, until):
    """Day by day from the disbursal: NPA above 90 days past due, or as the day before while anything is overdue."""
    since, today = None, day(state["disbursed_at"])
    while today <= until:
        due = [x for x in state["installments"] if day(x["due_date"]) <= today and not (
            x["fully_paid_at"] and day(x["fully_paid_at"]) <= today)]
        owed = sum(x["emi_due_paise"] if x["fully_paid_at"] else max(x["emi_due_paise"] - x["paid_paise"], 0) for x in due)
        old = any((today - day(x["due_date"])).days + 1 > 90 for x in due)
        since = (since or today) if old or since and owed > 0 else None
        today += dt.timedelta(days=1)
    return since


@pytest.mark.parametrize("back", [0, 1, 17, 90])
def test_npa_since_the_disbursal(loans, states, back):
    until = D - dt.timedelta(days=back)
    found = {row.loan_id: row for row in lending.loan_daily(loans, until, chain_days=None).collect()}
    expected = {state["loan_id"]: npa_by_recurrence(state, until) for state in states if state["loan_id"] in found}
    assert {loan: row.npa_since_date for loan, row in found.items()} == expected
    assert all((row.dpd_bucket == "NPA") == row.is_npa == (expected[loan] is not None) for loan, row in found.items())
    assert sum(row.is_npa and row.dpd <= 90 for row in found.values()) > 0


def test_whole_life_equals_the_backfill(loans):
    ranged = lending.loan_daily_range(loans, dt.date(2025, 9, 1), D).where("as_of_date = date'2026-06-30'")
    columns = ["loan_id", "is_npa", "npa_since_date", "dpd_bucket", "overdue_paise"]
    assert sorted(map(tuple, ranged.select(columns).collect())) == sorted(
        map(tuple, lending.loan_daily(loans, D, chain_days=None).select(columns).collect()))


def test_runs_replace_their_own_days(spark, loans, tmp_path):
    applications = events.applications_current(envelopes_df(spark, []))
    run = lambda date, book: daily.lending_risk(spark, book, applications, events.explode_installments(book), str(tmp_path), date)
    table = lambda name: sorted(map(str, daily.risk_table(spark, str(tmp_path), name).collect()))
    names = [name for name in daily.DAY_COLUMNS if name not in ("disbursals", "funnel")]
    first = run(D, loans)
    assert first["portfolio_ties"] == first["vintage_falls"] == 0
    before = {name: table(name) for name in names}
    run(D, loans)
    assert {name: table(name) for name in names} == before
    # Later data for the next day: fewer loans. The day before stays as it was published.
    fewer = loans.where("loan_id < 'N060'")
    run(D + dt.timedelta(days=1), fewer)
    assert set(before["loan_day"]) < set(table("loan_day")) and before["roll_rates"] == table("roll_rates")
    # A day that has no rows any more loses those of the run before.
    run(D, loans.where("false"))
    assert {row.as_of_date for row in daily.risk_table(spark, str(tmp_path), "loan_day").collect()} == {D + dt.timedelta(days=1)}
