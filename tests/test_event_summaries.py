"""Answers from stored hourly summaries against exact figures in plain Python. All events are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paisaline.plans import summaries
from paisaline.schemas import EVENT_ENVELOPE

START = dt.datetime(2026, 6, 1)
INDIA = dt.timedelta(hours=5, minutes=30)


def made_up_events(count):
    chance, rows = random.Random(4), []
    for at in range(count):
        arrival = START + dt.timedelta(seconds=chance.randint(0, 20 * 86400))
        late = chance.choice([1, 2, 3]) if chance.random() < 0.98 else chance.randint(100, 9000)
        occurred = "not a time" if at % 50 == 0 else (arrival - dt.timedelta(seconds=late)).isoformat() + "Z"
        loaded = arrival + dt.timedelta(minutes=chance.choice([5, 10, 4000]))
        topic = "lending.loan.events" if at % 3 else "recharge.order.events"
        # Every tenth event is sent again under an offset of its own.
        rows.append((topic, at % 4, at, arrival, f"e{at - at % 10 if at % 10 == 3 else at}", "X", "a", 1, occurred, "{}",
                     f"f{at}", 0, loaded))
    again = [(*row[:10], "again", number, row[12] + dt.timedelta(days=2)) for number, row in enumerate(rows[:500])]
    return rows + again


@pytest.fixture(scope="module")
def made_up():
    return made_up_events(30_000)


def exact(rows, period):
    groups = {}
    for row in {(row[0], row[1], row[2], row[3], row[4], row[8]) for row in rows}:
        groups.setdefault((period(row[3] + INDIA), row[0]), []).append(row)
    for key, records in groups.items():
        late = sorted((row[3] - dt.datetime.fromisoformat(row[5][:-1])).total_seconds() for row in records if row[5][0] == "2")
        yield key, len(records), len({row[4] for row in records}), late


def test_any_period_keeps_the_bounds(spark, made_up, tmp_path):
    records = spark.createDataFrame(made_up, EVENT_ENVELOPE).cache()
    for day in (8, 15, 15, 40):
        last = summaries.refresh_summaries(spark, records, str(tmp_path), START + dt.timedelta(days=day))
    assert last["run_id"] == 2  # the repeated run did nothing
    hours = summaries.stored_hours(spark, str(tmp_path)).cache()
    assert hours.count() == hours.select("topic", "arrival_hour").distinct().count()
    local = F.convert_timezone(F.lit("UTC"), F.lit("Asia/Kolkata"), F.col("arrival_hour"))
    for period, of_instant in ((F.to_date(F.date_trunc("week", local)), lambda t: t.date() - dt.timedelta(days=t.weekday())),
                               (F.hour(local), lambda t: t.hour), (F.lit(1), lambda t: 1)):
        found = {(row.period, row.topic): row for row in summaries.event_periods(hours, period).collect()}
        wanted = list(exact(made_up, of_instant))
        assert len(found) == len(wanted)
        for key, number, events, late in wanted:
            row = found[key]
            assert row.records == number
            assert abs(row.approx_events - events) <= max(1, 0.02 * events)
            for value, share in ((row.p50_seconds, 0.5), (row.p99_seconds, 0.99), (row.p999_seconds, 0.999)):
                slack = max(1, 0.001 * number) + 1
                below, upto = sum(v < value for v in late), sum(v <= value for v in late)
                assert below - slack <= share * len(late) <= upto + slack


def test_only_hours_with_new_loads_are_read_again(spark, tmp_path):
    rows = made_up_events(300)
    records = spark.createDataFrame(rows, EVENT_ENVELOPE)
    summaries.refresh_summaries(spark, records, str(tmp_path), START + dt.timedelta(days=40))
    before = {(row.topic, row.arrival_hour): row.records for row in summaries.stored_hours(spark, str(tmp_path)).collect()}
    new = (*rows[7][:2], 10**6, *rows[7][3:12], START + dt.timedelta(days=41))
    # Only the touched hour's records are at hand now: the others must come from the stored summaries.
    hour = lambda row: (row[3] + INDIA).replace(minute=0, second=0, microsecond=0)
    kept = [row for row in rows if (row[0], hour(row)) == (new[0], hour(new))]
    summaries.refresh_summaries(spark, spark.createDataFrame([*kept, new], EVENT_ENVELOPE), str(tmp_path),
                                START + dt.timedelta(days=42))
    after = {(row.topic, row.arrival_hour): row.records for row in summaries.stored_hours(spark, str(tmp_path)).collect()}
    assert after == {**before, (new[0], hour(new) - INDIA): before[new[0], hour(new) - INDIA] + 1}


def test_no_events_and_no_readable_times(spark, tmp_path):
    none = spark.createDataFrame([], EVENT_ENVELOPE)
    summaries.refresh_summaries(spark, none, str(tmp_path / "none"), START)
    assert summaries.stored_hours(spark, str(tmp_path / "none")) is None
    row = ("t", 0, 0, START, "e", "X", "a", 1, "soon", "{}", "f", 0, START)
    hours = summaries.summarize_hours(spark.createDataFrame([row], EVENT_ENVELOPE))
    answer = summaries.event_periods(hours, F.lit(1)).first()
    assert (answer.records, answer.approx_events, answer.p50_seconds) == (1, 1, None)
