import datetime as dt
import random

from pyspark.sql import functions as F

from paisaline.operators.ordering import guard_against_current, keep_outside_horizon, latest_by_sequence
from paisaline.plans import events
from tests.builders import envelope, envelopes_df, loan_state

STORED_AT = dt.datetime(2026, 2, 1, 6, 0)
BATCH_AT = dt.datetime(2026, 2, 1, 6, 15)
KEYED = "loan_id string, sequence long, event_id string, loaded_at timestamp_ntz"


def test_guard_agrees_with_plain_winner_on_random_batches(spark):
    """A key's winner is emitted when the key is new or its sequence beats the stored one."""
    chance = random.Random(41)
    keys = [f"key-{n}" for n in range(40)]
    stored = {key: chance.randint(1, 9) for key in keys if chance.random() < 0.6}
    batch = [(chance.choice(keys), chance.randint(1, 12), f"event-{n}", BATCH_AT) for n in range(120)]
    batch += batch[:5]  # delivered twice
    expected = {}
    for key, sequence, event, _ in batch:
        best = expected.get(key)
        if sequence > stored.get(key, 0) and (best is None or (-sequence, event) < (-best[0], best[1])):
            expected[key] = (sequence, event)
    current = spark.createDataFrame([(k, s, "stored", STORED_AT) for k, s in stored.items()], KEYED)
    winners = latest_by_sequence(spark.createDataFrame(batch, KEYED), "loan_id")
    found = guard_against_current(winners, current, "loan_id").collect()
    assert {r.loan_id: (r.sequence, r.event_id) for r in found} == expected and len(found) == len(expected)


def test_null_sequence_loses_and_ties_go_to_later_load_then_smaller_id(spark):
    rows = [("L1", None, "a", BATCH_AT), ("L1", 3, "z", STORED_AT), ("L1", 3, "y", BATCH_AT),
            ("L1", 3, "x", BATCH_AT), ("L2", None, "b", STORED_AT), ("L2", None, "c", BATCH_AT)]
    df = spark.createDataFrame(rows, "loan_id string, sequence long, event_id string, loaded_at timestamp_ntz")
    got = {r.loan_id: r.event_id for r in latest_by_sequence(df, "loan_id").collect()}
    assert got == {"L1": "x", "L2": "c"}


def test_keep_outside_horizon_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for e in range(30):
        for k in range(rnd.randint(1, 5)):
            rows.append((f"e{e}", base + dt.timedelta(hours=rnd.randint(0, 24 * 30)), k))
    df = spark.createDataFrame(rows, "event_id string, loaded_at timestamp_ntz, kafka_offset long")
    got = sorted((r.event_id, r.loaded_at) for r in keep_outside_horizon(
        df, "event_id", "loaded_at", ["loaded_at", "kafka_offset"], 192).collect())
    expected = []
    for e in sorted({r[0] for r in rows}):
        kept = []
        for _, ts, _ in sorted((r for r in rows if r[0] == e), key=lambda r: (r[1], r[2])):
            if not kept or ts > kept[-1] + dt.timedelta(hours=192):
                kept.append(ts)
        expected += [(e, ts) for ts in kept]
    assert got == sorted(expected)


def test_full_order_guard_is_independent_of_batching(spark):
    """Applying loads in batches gives the whole-table winner, including ties re-published later."""
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(60):
        loan = f"L{rnd.randint(1, 6)}"
        seq = rnd.choice([None, 1, 2, 3, 3, 4])
        rows.append(envelope(f"e{rnd.randint(0, 40):02d}", loan, seq, loan_state(loan, []),
                             base + dt.timedelta(hours=rnd.randint(0, 100)), offset=i))
    df = envelopes_df(spark, rows)
    whole = {r.loan_id: (r.sequence, r.last_event_id, r.last_loaded_at) for r in events.loans_current(df).collect()}
    stored = None
    for lo, hi in [(0, 30), (30, 60), (60, 101)]:
        batch = df.filter((F.col("_loaded_at") >= F.lit(base + dt.timedelta(hours=lo)))
                          & (F.col("_loaded_at") < F.lit(base + dt.timedelta(hours=hi))))
        st = events.stage_events(batch).filter(F.col("topic") == events.LOAN_TOPIC)
        winners = latest_by_sequence(st, "aggregate_id", "sequence", "loaded_at", "event_id")
        if stored is not None:
            cur = stored.select(F.col("loan_id").alias("aggregate_id"), "sequence", "last_loaded_at", "last_event_id")
            winners = guard_against_current(winners, cur, "aggregate_id", "sequence", "loaded_at", "event_id",
                                            stored_loaded="last_loaded_at", stored_tie="last_event_id")
        changed = events.loans_from_winners(winners)
        stored = changed if stored is None else stored.join(changed.select("loan_id"), "loan_id", "left_anti").unionByName(changed)
        stored = stored.cache()
    incremental = {r.loan_id: (r.sequence, r.last_event_id, r.last_loaded_at) for r in stored.collect()}
    assert incremental == whole
