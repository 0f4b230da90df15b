import datetime as dt
import random

from pyspark.sql import functions as F

from paisaline.plans import events, lending
from tests.builders import envelope, envelopes_df, installment, loan_state

LOADED = dt.datetime(2026, 6, 29, 20, 0)
D = dt.date(2026, 6, 29)

# The last day count of each bucket; more days are NPA.
BUCKET_ENDS = {"CURRENT": 0, "SMA_0": 30, "SMA_1": 60, "SMA_2": 90}


def one_installment_loans(spark, days_due: dict[str, int], paid_at: dict[str, str]):
    """Loans whose only installment has been due for the given number of days on D, the due day included."""
    rows = []
    for at, (loan, days) in enumerate(days_due.items()):
        due = D - dt.timedelta(days=days - 1)
        state = loan_state(loan, [installment(1, str(due), paid_at.get(loan))], disbursed_at="2025-12-01T08:00:00.000Z")
        rows.append(envelope(f"due{at}", loan, 1, state, LOADED, offset=at))
    return events.loans_current(envelopes_df(spark, rows))


def test_buckets_change_right_after_their_last_day(spark):
    expected = {}
    for bucket, following in zip(BUCKET_ENDS, [*list(BUCKET_ENDS)[1:], "NPA"], strict=True):
        expected[BUCKET_ENDS[bucket]], expected[BUCKET_ENDS[bucket] + 1] = bucket, following
    loans = one_installment_loans(spark, {f"days-{days}": days for days in expected}, {})
    found = {r.dpd: r.dpd_bucket for r in lending.loan_daily(loans, D).collect()}
    assert found == expected


def test_npa_stays_until_nothing_is_overdue(spark):
    since = D - dt.timedelta(days=20)
    loans = one_installment_loans(spark, {"owes": 45, "paid": 45}, {"paid": f"{D}T06:00:00.000Z"})
    previous = spark.createDataFrame([("owes", True, since), ("paid", True, since)],
                                     "loan_id string, is_npa boolean, npa_since_date date")
    found = {r.loan_id: r for r in lending.loan_daily(loans, D, previous=previous).collect()}
    assert (found["owes"].dpd, found["owes"].dpd_bucket, found["owes"].npa_since_date) == (45, "NPA", since)
    assert (found["paid"].dpd, found["paid"].dpd_bucket, found["paid"].is_npa) == (0, "CURRENT", False)


def test_loan_without_disbursal_date_is_on_no_day(spark):
    state = loan_state("undated", [installment(1, str(D))], disbursed_at=None)
    loans = events.loans_current(envelopes_df(spark, [envelope("u", "undated", 1, state, LOADED)]))
    assert lending.loan_daily(loans, D).count() == 0
    assert lending.loan_daily_range(loans, D - dt.timedelta(days=2), D).count() == 0


def random_loans(spark, n=25, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        inst = []
        for k in range(rnd.randint(0, 6)):
            due = start + dt.timedelta(days=30 * (k + 1))
            r = rnd.random()
            paid_at = None if r < 0.4 else f"{due + dt.timedelta(days=rnd.randint(-3, 120))}T{rnd.randint(0, 23):02d}:15:00.000Z"
            inst.append(installment(k + 1, str(due), paid_at, paid=rnd.choice([None, 0, 6000, 12000])))
        closed = f"{start + dt.timedelta(days=rnd.randint(100, 200))}T12:00:00.000Z" if rnd.random() < 0.2 else None
        rows.append(envelope(f"r{i}", f"R{i:02d}", 1, loan_state(f"R{i:02d}", inst, disbursed_at=f"{start}T08:00:00.000Z",
                                                                  closed_at=closed), LOADED, offset=i))
    return events.loans_current(envelopes_df(spark, rows)).cache()


def test_range_backfill_equals_day_by_day(spark):
    loans = random_loans(spark)
    start, end = dt.date(2026, 4, 20), dt.date(2026, 7, 10)
    ranged = {(r.as_of_date, r.loan_id): (r.pos_paise, r.overdue_paise, r.dpd, r.dpd_bucket, r.is_npa, r.npa_since_date)
              for r in lending.loan_daily_range(loans, start, end).collect()}
    daily = {}
    # The first day has no earlier row, as in the backfill; later days read the day before.
    prev = spark.createDataFrame([], "loan_id string, is_npa boolean, npa_since_date date")
    day = start
    while day <= end:
        collected = lending.loan_daily(loans, day, previous=prev).collect()
        for r in collected:
            daily[(r.as_of_date, r.loan_id)] = (r.pos_paise, r.overdue_paise, r.dpd, r.dpd_bucket, r.is_npa,
                                                r.npa_since_date)
        prev = spark.createDataFrame([(r.loan_id, r.is_npa, r.npa_since_date) for r in collected],
                                     "loan_id string, is_npa boolean, npa_since_date date")
        day += dt.timedelta(days=1)
    assert ranged == daily
    assert any(v[4] for v in ranged.values()), "the sample should hold NPA days"


def test_milestones_from_schedule(spark):
    rows = [envelope("m1", "M1", 1, loan_state("M1", [
        installment(1, "2026-02-01", "2026-03-15T10:00:00.000Z"),
        installment(2, "2026-03-01", None)]), LOADED)]
    m = lending.loan_milestones(events.loans_current(envelopes_df(spark, rows))).first()
    assert m.first_dpd1_date == dt.date(2026, 2, 1)
    assert m.first_dpd31_date == dt.date(2026, 3, 3)
    assert m.first_dpd61_date == dt.date(2026, 4, 30)
    assert m.fpd30_date == dt.date(2026, 3, 3)


def test_customer_summary_hot_customer_is_one_row(spark, sf001):
    from paisaline.jobs import lending as jobs
    out = jobs.customer_summary(spark, sf001)
    assert out.groupBy("customer_id").count().filter("count > 1").count() == 0
    assert out.filter(F.col("customer_id") == "CU5000048213").count() == 1
