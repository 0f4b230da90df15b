import datetime as dt
import random

from paisaline.plans import reconcile

D = dt.date(2026, 6, 30)
D4 = D - dt.timedelta(days=4)
MV = "item_id string, business_unit string, vendor string, customer_id string, business_date date, payment_ref string, amount_paise long, event_time_utc timestamp_ntz"
PR = "partner_line_id string, business_unit string, vendor string, customer_id string, business_date date, payment_ref string, amount_paise long, vendor_status string, line_type string"


def mv(item, cust, ref, day=D4, amount=500):
    return (item, "lending", "V", cust, day, ref, amount, dt.datetime.combine(day, dt.time(6)))


def pr(item, cust, ref, day=D4, amount=500, status="SUCCESS", line_type="TRANSACTION"):
    return (item, "lending", "V", cust, day, ref, amount, status, line_type)


def run(spark, movements, records):
    m = spark.createDataFrame(movements, MV)
    r = spark.createDataFrame(records, PR)
    return {row.item_key: row for row in reconcile.reconcile(m, r, D).collect()}


def test_every_result_class(spark):
    # Made-up movements and partner lines: one case per customer.
    movements = [mv("ia", "ca", "a"), mv("ib", "cb", "b"), mv("ic", "cc", "c"), mv("id", "cd", "d"),
                 mv("ie", "ce", "e"), mv("if", "cf", "f", D - dt.timedelta(days=1)), mv("ig", "cg", "g"),
                 mv("ih", "cg", "h", amount=700), mv("ii1", "ci", "i"), mv("ii2", "ci", "i"),
                 mv("in1", "cn", None), mv("in2", "cn", None), mv("ij", "cj", "j")]
    records = [pr("pa", "ca", "a"), pr("pb", "cb", "b", amount=501, status="FAILED"), pr("pc", "cc", "c", status="REVERSED"),
               pr("pd", "cd", None, D - dt.timedelta(days=2)), pr("pe", "ce", None, D - dt.timedelta(days=1)),
               pr("pg1", "cg", "g"), pr("pg2", "cg", "g"), pr("pi1", "ci", "i"), pr("pi2", "ci", "i"),
               pr("pn1", "cn", None), pr("pn2", "cn", None), pr("pj", "cj", "j", amount=None),
               pr("pfee", "cx", "x", line_type="FEE")]
    out = run(spark, movements, records)
    got = {k: v.result for k, v in out.items()}
    assert got["internal:ia"] == got["partner:pa"] == "MATCHED_EXACT"
    assert got["internal:ib"] == got["partner:pb"] == "AMOUNT_DIFFERS"
    assert got["internal:ic"] == got["partner:pc"] == "STATUS_DISAGREES"
    assert got["internal:id"] == got["partner:pd"] == "MATCHED_SECONDARY"
    assert got["internal:ie"] == "MISSING_AT_PARTNER" and got["partner:pe"] == "MISSING_INTERNALLY"
    assert got["internal:if"] == "TIMING"
    assert got["internal:ig"] == got["partner:pg1"] == "MATCHED_EXACT" and got["partner:pg2"] == "DUPLICATE"
    assert got["internal:ih"] == "MISSING_AT_PARTNER"
    assert [got[k] for k in ["internal:ii1", "internal:ii2", "partner:pi1", "partner:pi2"]] == ["MATCHED_EXACT"] * 4
    assert got["internal:in1"] == got["partner:pn1"] == "MATCHED_SECONDARY"
    assert got["internal:in2"] == "MISSING_AT_PARTNER" and got["partner:pn2"] == "MISSING_INTERNALLY"
    assert got["internal:ij"] == got["partner:pj"] == "AMOUNT_DIFFERS"
    assert "partner:pfee" not in got
    assert out["internal:ia"].match_pair_id == out["partner:pa"].match_pair_id is not None
    assert len(out) == len(movements) + len(records) - 1


def brute_force_mutual_best(internal, partner, band=2):
    def gap(a, b):
        return abs((a[4] - b[4]).days)

    def ok(i, p):
        return i[1] == p[1] and i[2] is not None and i[2] == p[2] and i[3] == p[3] and gap(i, p) <= band
    best_i = {}
    for i in internal:
        c = [(gap(i, p), p[0]) for p in partner if ok(i, p)]
        if c:
            best_i[i[0]] = min(c)[1]
    best_p = {}
    for p in partner:
        c = [(gap(i, p), i[0]) for i in internal if ok(i, p)]
        if c:
            best_p[p[0]] = min(c)[1]
    return sorted((i, p) for i, p in best_i.items() if best_p.get(p) == i)


def test_mutual_best_matches_pair_enumeration(spark):
    rnd = random.Random(5)
    schema = "item_id string, vendor string, customer_id string, amount_paise long, business_date date, dup_rank int, payment_ref string"
    base = dt.date(2026, 6, 20)

    def side(prefix, n):
        return [(f"{prefix}{k:03d}", rnd.choice("VW"), rnd.choice(["c1", "c2", None]), rnd.choice([100, 200]),
                 base + dt.timedelta(days=rnd.randint(0, 6)), 1, None) for k in range(n)]
    internal, partner = side("i", 60), side("p", 60)
    i_df = spark.createDataFrame(internal, schema)
    p_df = spark.createDataFrame(partner, schema)
    exact = spark.createDataFrame([], "internal_id string, partner_id string")
    got = sorted((r.internal_id, r.partner_id) for r in reconcile.match_secondary(i_df, p_df, exact).collect())
    assert got == brute_force_mutual_best(internal, partner)


def test_matching_is_not_repeated_for_the_balance_check(spark, tmp_path):
    # Made-up sides, stored so that each use of them shows as a scan.
    window = reconcile.read_window_dates(spark, D)
    for name, side in {"internal": reconcile.internal_side(spark.createDataFrame([mv("i", "c", "r"), mv("j", "d", None)], MV)),
                       "partner": reconcile.partner_side(spark.createDataFrame([pr("p", "c", "r"), pr("q", "d", None)], PR))}.items():
        reconcile.rank_match_candidates(side, window).write.parquet(f"{tmp_path}/{name}")
    sides = [spark.read.parquet(f"{tmp_path}/{name}") for name in ("internal", "partner")]
    items = reconcile.reconcile_items(*sides, D)
    assert sorted(row.result for row in items.collect()) == ["MATCHED_EXACT"] * 2 + ["MATCHED_SECONDARY"] * 2
    sources = spark.createDataFrame([("V", D4, "internal", 2, 1000), ("V", D4, "partner", 2, 999)],
                                    "vendor string, business_date date, side string, source_items bigint, source_paise bigint")
    check = reconcile.check_reconciliation_balances(items, sources)
    assert [tuple(row) for row in check.collect()] == [("V", D4, "partner", 2, 999, 2, 1000)]
    assert check._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").count("parquet") == 2
