"""Item-by-item reconciliation of internal money movements against partner records.

Every item of both sides comes out exactly once, paired or not, with one of
eight results. Pairing is one-to-one on (vendor, payment ref, repeat rank);
the leftovers pair by mutual best choice within a two-day band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paisaline.functions import md5_key
from paisaline.operators.joins import bounded_broadcast
from paisaline.session import storage_root

MATCHED = ["MATCHED_EXACT", "MATCHED_SECONDARY"]
RESULTS = ["MATCHED_EXACT", "MATCHED_SECONDARY", "AMOUNT_DIFFERS", "STATUS_DISAGREES", "TIMING",
           "MISSING_AT_PARTNER", "MISSING_INTERNALLY", "DUPLICATE"]
BAD_PARTNER_STATUSES = ["FAILED", "REVERSED"]
CANDIDATE_COLUMNS = ["side", "item_id", "business_unit", "vendor", "customer_id", "business_date", "payment_ref",
                     "amount_paise", "vendor_status", "dup_rank"]
ITEM_COLUMNS = ["item_key", "side", "item_id", "match_pair_id", "business_unit", "vendor", "business_date",
                "payment_ref", "amount_paise", "result", "reconciled_for_run_date"]

#: Items dated in this many days up to the run date are reconciled again by each run.
OUTPUT_DAYS = 8


def _d(run_date) -> Column:
    return F.lit(run_date).cast("date")


def restated_dates(changes: DataFrame, run_date, days: int = 8) -> DataFrame:
    """Business dates (current and prior) of partner changes made in the last ``days`` days."""
    d = _d(run_date)
    recent = changes.filter(F.col("change_date").between(F.date_sub(d, days - 1), d))
    both = recent.select(F.col("business_date")).unionByName(
        recent.select(F.col("prior_business_date").alias("business_date")))
    return both.filter(F.col("business_date").isNotNull()).distinct()


def read_window_dates(spark, run_date, restated: DataFrame | None = None, before: int = 9, after: int = 2,
                      band: int = 2) -> DataFrame:
    """Dates either side may be read from: [D-9, D+2] plus each restated date +-2 days.

    The set is bounded by the calendar, not by the data, so it is broadcast.
    """
    d = _d(run_date)
    base = spark.range(1).select(F.explode(F.sequence(F.date_sub(d, before), F.date_add(d, after)))
                                 .alias("business_date"))
    if restated is not None:
        around = restated.select(F.explode(F.sequence(F.date_sub("business_date", band),
                                                      F.date_add("business_date", band))).alias("business_date"))
        base = base.unionByName(around)
    return bounded_broadcast(base.distinct())


def internal_side(movements: DataFrame) -> DataFrame:
    """Internal candidates: movements with a vendor, ordered by event time then ID within a ref."""
    return movements.filter(F.col("vendor").isNotNull()).select(
        F.lit("internal").alias("side"), "item_id", "business_unit", "vendor", "customer_id", "business_date",
        "payment_ref", "amount_paise", F.lit(None).cast("string").alias("vendor_status"),
        F.col("event_time_utc").cast("timestamp_ntz").alias("__ts"))


def partner_side(records: DataFrame) -> DataFrame:
    """Partner candidates: TRANSACTION records, ordered by business date then line ID within a ref."""
    return records.filter(F.col("line_type") == "TRANSACTION").select(
        F.lit("partner").alias("side"), F.col("partner_line_id").alias("item_id"), "business_unit", "vendor",
        "customer_id", "business_date", "payment_ref", "amount_paise", "vendor_status",
        F.lit(None).cast("timestamp_ntz").alias("__ts"))


def rank_match_candidates(side: DataFrame, window_dates: DataFrame) -> DataFrame:
    """Limits one side to the read window and numbers repeats of (vendor, payment ref) from 1.

    A NULL ref is a group of its own per item, which both gives it rank 1 and
    keeps the NULL refs from piling into one window partition.
    """
    kept = side.join(window_dates, "business_date", "left_semi")
    ref_group = F.coalesce(F.col("payment_ref"), F.concat(F.lit("\u0000"), F.col("item_id")))
    w = Window.partitionBy("side", "vendor", ref_group).orderBy(
        F.col("__ts").asc_nulls_last(), F.col("business_date").asc_nulls_last(), F.col("item_id").asc())
    return kept.withColumn("dup_rank", F.row_number().over(w)).select(*CANDIDATE_COLUMNS)


def match_exact(internal: DataFrame, partner: DataFrame) -> DataFrame:
    """One-to-one pairs on vendor, non-NULL payment ref and rank; no date condition.

    The amount is checked first (NULL differs from any amount), then a FAILED
    or REVERSED partner status.
    """
    i = internal.filter(F.col("payment_ref").isNotNull()).select(
        F.col("item_id").alias("internal_id"), "vendor", "payment_ref", "dup_rank", F.col("amount_paise").alias("ia"))
    p = partner.filter(F.col("payment_ref").isNotNull()).select(
        F.col("item_id").alias("partner_id"), "vendor", "payment_ref", "dup_rank", F.col("amount_paise").alias("pa"),
        "vendor_status")
    j = i.join(p, ["vendor", "payment_ref", "dup_rank"], "inner")
    both = F.col("ia").isNotNull() & F.col("pa").isNotNull()
    result = (F.when(~(both & (F.col("ia") == F.col("pa"))), "AMOUNT_DIFFERS")
              .when(F.col("vendor_status").isin(BAD_PARTNER_STATUSES), "STATUS_DISAGREES")
              .otherwise("MATCHED_EXACT"))
    return j.select("internal_id", "partner_id", "vendor", "payment_ref", F.col("dup_rank").cast("int"),
                    result.alias("result"))


def _best_counterpart(probe: DataFrame, target: DataFrame, band: int) -> DataFrame:
    """For each probe item, the target with the smallest day gap, then the smallest ID.

    Targets are first reduced to their smallest ID per (vendor, customer,
    amount, date); each probe then looks up at most 2*band+1 dates. This is
    exact and never enumerates the pairs of a hot group.
    """
    keys = ["vendor", "customer_id", "amount_paise"]
    best_per_day = target.groupBy(*keys, "business_date").agg(F.min("item_id").alias("other_id"))
    offsets = F.sequence(F.lit(-band), F.lit(band))
    probes = probe.select("item_id", *keys, "business_date", F.explode(offsets).alias("__off")).withColumn(
        "__day", F.date_add("business_date", F.col("__off")))
    cand = probes.join(best_per_day.withColumnRenamed("business_date", "__day"), [*keys, "__day"], "inner")
    cand = cand.withColumn("day_gap", F.abs(F.col("__off")).cast("int"))
    return cand.groupBy("item_id").agg(F.min(F.struct("day_gap", "other_id")).alias("__best")).select(
        "item_id", F.col("__best.other_id").alias("other_id"), F.col("__best.day_gap").alias("day_gap"))


def match_secondary(internal: DataFrame, partner: DataFrame, exact: DataFrame, band: int = 2) -> DataFrame:
    """Mutual-best pairs of rank-1 leftovers with the same vendor, customer and amount within ``band`` days.

    Each internal prefers the smallest gap, then the smallest partner line ID;
    each partner the smallest gap, then the smallest item ID. A pair forms only
    when both choose each other, in one pass (losers are not re-matched).
    Status is ignored; a NULL customer never matches.
    """
    def leftovers(side: DataFrame, id_col: str) -> DataFrame:
        paired = exact.select(F.col(id_col).alias("item_id"))
        return (side.filter((F.col("dup_rank") == 1) & F.col("customer_id").isNotNull()
                            & F.col("amount_paise").isNotNull() & F.col("business_date").isNotNull())
                .join(paired, "item_id", "left_anti")
                .select("item_id", "vendor", "customer_id", "amount_paise", "business_date"))
    i = leftovers(internal, "internal_id")
    p = leftovers(partner, "partner_id")
    i_best = _best_counterpart(i, p, band).select(F.col("item_id").alias("internal_id"),
                                                  F.col("other_id").alias("partner_id"), "day_gap")
    p_best = _best_counterpart(p, i, band).select(F.col("item_id").alias("partner_id"),
                                                  F.col("other_id").alias("internal_id"))
    mutual = i_best.join(p_best, ["internal_id", "partner_id"], "inner")
    vendors = i.select(F.col("item_id").alias("internal_id"), "vendor")
    return mutual.join(vendors, "internal_id", "inner").select("internal_id", "partner_id", "vendor", "day_gap")


def reconcile_items(internal: DataFrame, partner: DataFrame, run_date, restated: DataFrame | None = None,
                    output_days: int = OUTPUT_DAYS, band: int = 2, timing_days: int = 1) -> DataFrame:
    """Every item of both sides once, with a result, a pair ID and the run date.

    ``internal`` and ``partner`` are ranked candidates. Unpaired internal items
    are DUPLICATE (rank > 1), TIMING (dated D-1 or later) or MISSING_AT_PARTNER;
    unpaired partner items are DUPLICATE or MISSING_INTERNALLY. Output keeps
    items dated in the last ``output_days`` days or on a restated date.
    """
    d = _d(run_date)
    # Pairs are read many times below; stored once, they keep the plan small and are not matched again.
    storage_root(internal.sparkSession)
    exact = match_exact(internal, partner).checkpoint()
    secondary = match_secondary(internal, partner, exact, band)
    pairs = exact.select("internal_id", "partner_id", "result").unionByName(
        secondary.select("internal_id", "partner_id", F.lit("MATCHED_SECONDARY").alias("result")))
    pairs = pairs.withColumn("match_pair_id", md5_key("internal_id", "partner_id")).checkpoint()

    def side_items(side: DataFrame, own: str, unpaired: Column) -> DataFrame:
        p = pairs.select(F.col(own).alias("item_id"), F.col("result").alias("__r"), "match_pair_id")
        j = side.join(p, "item_id", "left")
        return j.select("side", "item_id", "match_pair_id", "business_unit", "vendor", "business_date",
                        "payment_ref", "amount_paise", F.coalesce(F.col("__r"), unpaired).alias("result"))

    internal_unpaired = (F.when(F.col("dup_rank") > 1, "DUPLICATE")
                         .when(F.col("business_date") >= F.date_sub(d, timing_days), "TIMING")
                         .otherwise("MISSING_AT_PARTNER"))
    partner_unpaired = F.when(F.col("dup_rank") > 1, "DUPLICATE").otherwise("MISSING_INTERNALLY")
    items = side_items(internal, "internal_id", internal_unpaired).unionByName(
        side_items(partner, "partner_id", partner_unpaired))
    in_output = F.col("business_date").between(F.date_sub(d, output_days - 1), d)
    if restated is not None:
        items = items.join(bounded_broadcast(restated.select(F.col("business_date").alias("__rd"))),
                           items["business_date"] == F.col("__rd"), "left")
        in_output = in_output | F.col("__rd").isNotNull()
    items = items.filter(in_output)
    return items.select(F.concat(F.col("side"), F.lit(":"), F.col("item_id")).alias("item_key"),
                        "side", "item_id", "match_pair_id", "business_unit", "vendor", "business_date",
                        "payment_ref", "amount_paise", "result", d.alias("reconciled_for_run_date"))


def reconciliation_breaks(items: DataFrame, run_date) -> DataFrame:
    """Open breaks: every item not matched (TIMING included), with owner and age in days."""
    d = _d(run_date)
    return items.filter(~F.col("result").isin(MATCHED)).select(
        "item_key", "side", "vendor", "business_date", "amount_paise", "result",
        F.concat(F.lit("vendor-ops:"), F.col("vendor")).alias("owner"),
        F.datediff(d, F.col("business_date")).alias("age_days"))


def reconciliation_daily(items: DataFrame) -> DataFrame:
    """Status per unit, vendor, business date and side: totals, matched and breaks in items and paise."""
    matched = F.col("result").isin(MATCHED)
    amount = F.coalesce(F.col("amount_paise"), F.lit(0))
    zero = F.lit(0).cast("bigint")
    agg = items.groupBy("business_unit", "vendor", "business_date", "side").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum(amount).cast("bigint").alias("total_paise"),
        F.count_if(matched).alias("matched_items"),
        F.coalesce(F.sum(F.when(matched, amount)), zero).cast("bigint").alias("matched_paise"),
        F.count_if(~matched).alias("break_items"),
        F.coalesce(F.sum(F.when(~matched, amount)), zero).cast("bigint").alias("break_paise"))
    return agg.withColumn("status", F.when(F.col("break_items") == 0, "RECONCILED").otherwise("BREAKS_OPEN"))


def reconciliation_match_rate(daily: DataFrame) -> DataFrame:
    """Matched share of items and of paise per vendor, business date and side (ratios of sums)."""
    agg = daily.groupBy("vendor", "business_date", "side").agg(
        F.sum("matched_items").alias("mi"), F.sum("total_items").alias("ti"),
        F.sum("matched_paise").alias("mp"), F.sum("total_paise").alias("tp"))

    def ratio(n: str, dn: str) -> Column:
        return F.when(F.col(dn) != 0, F.col(n).cast("double") / F.col(dn).cast("double"))
    return agg.select("vendor", "business_date", "side", ratio("mi", "ti").alias("match_rate"),
                      ratio("mp", "tp").alias("paise_match_rate"))


def reconcile(movements: DataFrame, records: DataFrame, run_date, changes: DataFrame | None = None) -> DataFrame:
    """Reconciliation items for ``run_date`` from movements, current partner records and their change log."""
    restated = restated_dates(changes, run_date) if changes is not None else None
    window = read_window_dates(movements.sparkSession, run_date, restated)
    internal = rank_match_candidates(internal_side(movements), window)
    partner = rank_match_candidates(partner_side(records), window)
    return reconcile_items(internal, partner, run_date, restated)


def source_totals(movements: DataFrame, records: DataFrame, run_date, restated: DataFrame | None = None,
                  output_days: int = 8) -> DataFrame:
    """Counts and paise per (vendor, business date, side) straight from the sources, for balance checks."""
    d = _d(run_date)
    i = internal_side(movements).select("side", "vendor", "business_date", "amount_paise")
    p = partner_side(records).select("side", "vendor", "business_date", "amount_paise")
    rows = i.unionByName(p)
    in_output = F.col("business_date").between(F.date_sub(d, output_days - 1), d)
    if restated is not None:
        rows = rows.join(bounded_broadcast(restated.select(F.col("business_date").alias("__rd"))),
                         rows["business_date"] == F.col("__rd"), "left")
        in_output = in_output | F.col("__rd").isNotNull()
    return rows.filter(in_output).groupBy("vendor", "business_date", "side").agg(
        F.count(F.lit(1)).alias("source_items"),
        F.coalesce(F.sum("amount_paise"), F.lit(0)).cast("bigint").alias("source_paise"))


def check_reconciliation_balances(items: DataFrame, sources: DataFrame) -> DataFrame:
    """Where item totals differ from independent source totals, or matched + breaks differ from the total."""
    keys = ["vendor", "business_date", "side"]
    # Both totals come from one pass: each further use of the items would plan and run the whole matching again.
    unbalanced = ((F.col("matched_items") + F.col("break_items") != F.col("total_items"))
                  | (F.col("matched_paise") + F.col("break_paise") != F.col("total_paise")))
    it = reconciliation_daily(items).groupBy(*keys).agg(
        F.sum("total_items").alias("item_items"), F.sum("total_paise").cast("bigint").alias("item_paise"),
        F.max(unbalanced).alias("unbalanced"))
    j = sources.alias("s").join(it.alias("i"), [F.col(f"s.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys],
                                "full_outer")
    zero = F.lit(0).cast("bigint")
    out = j.select(*[F.coalesce(F.col(f"s.{k}"), F.col(f"i.{k}")).alias(k) for k in keys],
                   F.coalesce("s.source_items", zero).alias("source_items"),
                   F.coalesce("s.source_paise", zero).alias("source_paise"),
                   F.coalesce("i.item_items", zero).alias("item_items"),
                   F.coalesce("i.item_paise", zero).alias("item_paise"), "i.unbalanced")
    return out.filter((F.col("source_items") != F.col("item_items")) | (F.col("source_paise") != F.col("item_paise"))
                      | F.col("unbalanced")).drop("unbalanced")
