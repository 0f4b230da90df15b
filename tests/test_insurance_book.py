"""The monthly insurance book against plain Python, month by month. All policies and claims are made up."""

import datetime as dt
import json
import random

from paisaline.plans import events, insurance
from tests.builders import envelope, envelopes_df

LOADED = dt.datetime(2026, 6, 29, 20, 0)
JUNE = dt.date(2026, 6, 1)


def made_up_rows():
    chance, rows = random.Random(5), []

    def add(topic, kind, aggregate, sequence, day, data, state):
        rows.append(envelope(f"e{len(rows)}", aggregate, sequence, state, LOADED, kind, topic, len(rows), "C", data,
                             f"{day}T20:00:00Z"))
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(days=chance.randint(0, 170))
    for at in range(60):
        insurer, end = chance.choice(["A", "B", None]), chance.choice([None, "2026-03-31", "2026-04-01", "2026-05-15"])
        kinds = ["PolicyIssued"] * (at % 9 > 0) + ["PremiumPaid"] * chance.randint(0, 3) + ["PolicyLapsed"] * (at % 4 == 0)
        for number, kind in enumerate(kinds):
            add(insurance.POLICY_TOPIC, kind, f"P{at}", number, day(), {"insurer_id": insurer, "premium_paise": chance.choice([5, None, 70])},
                {"end_date": end})
    for at in range(40):
        add(insurance.CLAIM_TOPIC, chance.choice(["ClaimFiled", "ClaimSettled", "ClaimApproved"]), f"M{at}", 1, day(),
            {"policy_id": f"P{at * 2}"}, {"approved_amount_paise": chance.choice([None, 900])})
    return rows


def plain_book(rows):
    found, policies = [], {}
    for row in rows:
        payload = json.loads(row[9])
        month = (dt.date.fromisoformat(row[8][:10]) + dt.timedelta(days=1)).replace(day=1)  # 20:00 UTC is the next day in India
        policy = row[6] if row[0] == insurance.POLICY_TOPIC else payload["data"]["policy_id"]
        found.append((policy, month, row[5], payload))
        if row[0] == insurance.POLICY_TOPIC:
            policies[row[6]] = payload["data"]["insurer_id"], payload["state"]["end_date"]
    book = set()
    for insurer in {policies.get(policy, (None,))[0] for policy, *_ in found}:
        own = [event for event in found if policies.get(event[0], (None,))[0] == insurer]
        month = min(event[1] for event in own)
        while month <= JUNE:
            now = [event for event in own if event[1] == month]
            count = lambda kind: sum(event[2] == kind for event in now)
            following = (month + dt.timedelta(days=31)).replace(day=1)
            last_day = str(following - dt.timedelta(days=1))
            by_now = lambda kind: {event[0] for event in own if event[2] == kind and event[1] <= month}
            force = sum(not policies[policy][1] or policies[policy][1] >= last_day
                        for policy in by_now("PolicyIssued") - by_now("PolicyLapsed"))
            premium = sum(event[3]["data"]["premium_paise"] or 0 for event in now if event[2] in ("PolicyIssued", "PremiumPaid"))
            paid = sum(event[3]["state"]["approved_amount_paise"] or 0 for event in now if event[2] == "ClaimSettled")
            book.add((month, insurer, count("PolicyIssued"), count("PolicyLapsed"), force, premium, count("ClaimFiled"),
                      count("ClaimSettled"), paid))
            month = following
    return book


def test_the_book_of_every_month(spark):
    rows = made_up_rows()
    found = insurance.insurance_book(events.stage_events(envelopes_df(spark, rows + rows[::3])), JUNE).collect()
    expected = plain_book(rows)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
