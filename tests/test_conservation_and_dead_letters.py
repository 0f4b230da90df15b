import datetime as dt
import json
import random

from paisaline.plans import reconcile

D = dt.date(2026, 6, 30)
MV = "item_id string, business_unit string, vendor string, customer_id string, business_date date, payment_ref string, amount_paise long, event_time_utc timestamp_ntz"
PR = "partner_line_id string, business_unit string, vendor string, customer_id string, business_date date, payment_ref string, amount_paise long, vendor_status string, line_type string"


def test_every_item_once_and_balances_hold(spark):
    rnd = random.Random(17)
    refs = [f"r{k}" for k in range(25)] + [None] * 10
    movements, records = [], []
    for k in range(120):
        day = D - dt.timedelta(days=rnd.randint(0, 12))
        movements.append((f"i{k:03d}", "lending", rnd.choice("VW"), rnd.choice(["c1", "c2", None]), day, rnd.choice(refs),
                          rnd.choice([100, 200, 300]), dt.datetime.combine(day, dt.time(rnd.randint(0, 23)))))
    for k in range(120):
        day = D - dt.timedelta(days=rnd.randint(0, 12))
        records.append((f"p{k:03d}", "lending", rnd.choice("VW"), rnd.choice(["c1", "c2", None]), day, rnd.choice(refs),
                        rnd.choice([100, 200, 300, None]), rnd.choice(["SUCCESS", "FAILED", "REVERSED"]),
                        rnd.choice(["TRANSACTION", "TRANSACTION", "FEE"])))
    m = spark.createDataFrame(movements, MV)
    r = spark.createDataFrame(records, PR)
    items = reconcile.reconcile(m, r, D).cache()
    out = items.collect()
    window = {D - dt.timedelta(days=k) for k in range(8)}
    expected = {f"internal:{x[0]}" for x in movements if x[4] in window} | {
        f"partner:{x[0]}" for x in records if x[4] in window and x[8] == "TRANSACTION"}
    assert sorted(o.item_key for o in out) == sorted(expected)
    pairs = {}
    for o in out:
        if o.match_pair_id is not None:
            pairs.setdefault(o.match_pair_id, []).append(o.side)
    assert all(sorted(v) in (["internal", "partner"], ["internal"], ["partner"]) for v in pairs.values())
    assert {o.result for o in out} <= set(reconcile.RESULTS)
    sources = reconcile.source_totals(m, r, D)
    assert reconcile.check_reconciliation_balances(items, sources).count() == 0
