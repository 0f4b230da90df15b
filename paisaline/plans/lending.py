"""Lending risk analytics from current loans and their schedules.

Each current loan row carries its whole repayment schedule as an array, so the
state of a loan on any day (outstanding principal, overdue, days past due) is
computed with higher-order functions on that row: no join with installments
and no shuffle. Shuffles happen only where the output itself is grouped.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paisaline.functions import business_date, minutes_between_boundaries, months_between_calendar

# Delinquency buckets by inclusive days past due; above 90 a loan is non-performing.
BUCKETS = [(0, 0, "CURRENT"), (1, 30, "SMA_0"), (31, 60, "SMA_1"), (61, 90, "SMA_2")]
NPA_BUCKET = "NPA"
NPA_DPD = 90

LOAN_DAY_COLUMNS = ["as_of_date", "loan_id", "customer_id", "lender_id", "product_code", "disbursal_date",
                    "cohort_month", "mob", "principal_paise", "pos_paise", "overdue_paise",
                    "installments_overdue", "oldest_overdue_due_date", "dpd", "dpd_bucket", "is_npa",
                    "npa_since_date"]


def _date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def _paid_by(x: Column, d: Column) -> Column:
    return F.coalesce(x.fully_paid_date <= d, F.lit(False))


def _overdue_amount(x: Column) -> Column:
    """What an unpaid, due installment still owes: all of it if fully paid later, else EMI less part payments."""
    emi = x.emi_due_paise
    part = F.when(emi.isNotNull(), emi - F.least(F.coalesce(x.paid_paise, F.lit(0)), emi))
    return F.coalesce(F.when(x.fully_paid_at.isNotNull(), emi).otherwise(part), F.lit(0))


def in_scope(d: Column) -> Column:
    """A loan is on the book on ``d`` if disbursed by then, not closed or written off by then, with a schedule."""
    return (F.coalesce(F.col("disbursal_date") <= d, F.lit(False))
            & F.coalesce(F.col("closed_date") > d, F.lit(True))
            & F.coalesce(F.col("written_off_date") > d, F.lit(True))
            & F.coalesce(F.size("installments") > 0, F.lit(False)))


def day_state(d: Column, installments: str = "installments") -> Column:
    """Struct of a loan's outstanding principal, overdue amount and days past due on ``d``.

    An installment counts as paid once the India date of its full payment is on
    or before ``d``. Principal outstanding sums every unpaid installment,
    future ones included; part payments do not reduce it.
    """
    inst = F.col(installments)
    unpaid = F.filter(inst, lambda x: ~_paid_by(x, d))
    overdue = F.filter(unpaid, lambda x: x.due_date <= d)
    oldest = F.array_min(F.transform(overdue, lambda x: x.due_date))
    zero = F.lit(0).cast("bigint")
    return F.struct(
        F.aggregate(unpaid, zero, lambda acc, x: acc + F.coalesce(x.principal_due_paise, zero)).alias("pos_paise"),
        F.aggregate(overdue, zero, lambda acc, x: acc + _overdue_amount(x)).alias("overdue_paise"),
        F.size(overdue).cast("bigint").alias("installments_overdue"),
        oldest.alias("oldest_overdue_due_date"),
        F.coalesce(F.datediff(d, oldest) + 1, F.lit(0)).alias("dpd"),
    )


def npa_since(d: Column) -> Column:
    """First day of the unbroken run of NPA days up to ``d``, judging every day since the disbursal; NULL if not NPA.

    A loan becomes NPA when an installment has been due for more than 90 days, and stays NPA while it owes anything
    overdue. The days with either are spans of its installments. Spans that touch form one stretch, which is NPA from
    its first day with such an old installment to its end, so one pass over the sorted spans replaces a row per day.
    """
    day, first_day = F.lit(None).cast("date"), F.col("disbursal_date")

    def span(x: Column) -> Column:
        end = F.coalesce(x.fully_paid_date, F.date_add(d, 1))
        old = F.greatest(F.date_add(x.due_date, NPA_DPD), first_day)
        return F.struct(F.when(_overdue_amount(x) > 0, F.greatest(x.due_date, first_day)).otherwise(old).alias("start"),
                        end.alias("end"), F.when((old < end) & (old <= d), old).alias("npa"))

    def extend(stretch: Column, s: Column) -> Column:
        touches = F.coalesce(s.start <= stretch.end, F.lit(False))
        return F.struct(F.when(touches, F.greatest(stretch.end, s.end)).otherwise(s.end).alias("end"),
                        F.when(touches, F.least(stretch.npa, s.npa)).otherwise(s.npa).alias("npa"))

    dated = F.filter("installments", lambda x: x.due_date.isNotNull())
    spans = F.array_sort(F.filter(F.transform(dated, span), lambda s: (s.start < s.end) & (s.start <= d)))
    return F.aggregate(spans, F.struct(day.alias("end"), day.alias("npa")), extend,
                       lambda stretch: F.when(stretch.end > d, stretch.npa))


def bucket_of(dpd: Column, is_npa: Column) -> Column:
    expr = F.when(is_npa, F.lit(NPA_BUCKET))
    for lo, hi, name in BUCKETS:
        expr = expr.when(dpd.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit(NPA_BUCKET))


def _with_day(df: DataFrame, d: Column, prefix: str, prev: str | None) -> DataFrame:
    """Adds ``prefix`` columns for day ``d``: scope, state, sticky NPA flag and NPA-since date.

    NPA holds when DPD exceeds 90, or when the loan was NPA the day before and
    still owes something overdue. ``prev`` names the previous day's prefix; a
    day without a previous row starts the chain fresh.
    """
    df = df.withColumn(f"{prefix}_on", in_scope(d)).withColumn(f"{prefix}_s", day_state(d))
    on, s = F.col(f"{prefix}_on"), F.col(f"{prefix}_s")
    if prev is None:
        npa = on & (s.dpd > NPA_DPD)
        since = F.when(npa, d)
    else:
        prev_npa = F.coalesce(F.col(f"{prev}_npa"), F.lit(False))
        npa = on & ((s.dpd > NPA_DPD) | (prev_npa & (s.overdue_paise > 0)))
        since = F.when(npa, F.coalesce(F.when(prev_npa, F.col(f"{prev}_since")), d))
    return df.withColumn(f"{prefix}_npa", npa).withColumn(f"{prefix}_since", since)


def _day_columns(prefix: str, d: Column) -> list[Column]:
    s = F.col(f"{prefix}_s")
    npa = F.col(f"{prefix}_npa")
    return [
        d.alias("as_of_date"), "loan_id", "customer_id", "lender_id", "product_code", "disbursal_date",
        F.trunc("disbursal_date", "month").alias("cohort_month"),
        months_between_calendar(d, F.col("disbursal_date")).alias("mob"),
        "principal_paise", s.pos_paise.alias("pos_paise"), s.overdue_paise.alias("overdue_paise"),
        s.installments_overdue.alias("installments_overdue"),
        s.oldest_overdue_due_date.alias("oldest_overdue_due_date"),
        s.dpd.cast("int").alias("dpd"), bucket_of(s.dpd, npa).alias("dpd_bucket"),
        npa.alias("is_npa"), F.col(f"{prefix}_since").alias("npa_since_date"),
    ]


def _chain(loans: DataFrame, as_of, chain_days: int | None, previous: DataFrame | None) -> DataFrame:
    """Loans with day columns for D - chain_days .. D; the last prefix is 'd0'."""
    d = _date(as_of)
    df = loans
    if previous is None and chain_days is None:
        return df.withColumns({"d0_on": in_scope(d), "d0_s": day_state(d)}).withColumn(
            "d0_since", F.when(F.col("d0_on"), npa_since(d))).withColumn("d0_npa", F.col("d0_since").isNotNull())
    if previous is not None:
        prev = previous.select(F.col("loan_id").alias("__pl"), F.col("is_npa").alias("p_npa"),
                               F.col("npa_since_date").alias("p_since"))
        df = df.join(prev, df["loan_id"] == prev["__pl"], "left").drop("__pl")
        return _with_day(df, d, "d0", "p")
    prev_prefix = None
    for k in range(chain_days, -1, -1):
        prefix = f"d{k}"
        df = _with_day(df, F.date_sub(d, k), prefix, prev_prefix)
        prev_prefix = prefix
    return df


def loan_daily(loans: DataFrame, as_of, previous: DataFrame | None = None, chain_days: int | None = 1) -> DataFrame:
    """Loan-day fact for ``as_of``: POS, overdue, inclusive DPD, bucket, sticky NPA, cohort and MOB.

    ``previous`` is the stored fact of the day before (loan_id, is_npa,
    npa_since_date). Without it the previous ``chain_days`` days are derived
    from the schedule, the earliest of them with no earlier day; None judges every day since the disbursal.
    """
    d = _date(as_of)
    df = _chain(loans, d, chain_days, previous)
    return df.filter(F.col("d0_on")).select(*_day_columns("d0", d))


def loan_daily_range(loans: DataFrame, start, end, seed: DataFrame | None = None) -> DataFrame:
    """Loan-day fact for every day in [start, end] in one job, equal to the daily job run day by day.

    A loan is on the book over one contiguous run of days, so the days are
    generated per loan (no join). Sticky NPA is a recurrence; it is solved with
    windows instead of a loop: each day with nothing overdue starts an island,
    and a day is NPA when some day of its island so far has DPD over 90. The
    NPA-since date is the first day of the current NPA streak. ``seed`` rows
    (the fact of the day before ``start``) carry into the first island.
    """
    s_date, e_date = _date(start), _date(end)
    exit_day = F.date_sub(F.least("closed_date", "written_off_date"), 1)
    first = F.greatest(F.col("disbursal_date"), s_date)
    last = F.coalesce(F.least(exit_day, e_date), e_date)
    has_schedule = F.coalesce(F.size("installments") > 0, F.lit(False))
    # greatest() skips NULL, so a loan without a disbursal date would otherwise start on the first day.
    on_book = has_schedule & F.col("disbursal_date").isNotNull() & (first <= last)
    days = F.when(on_book, F.sequence(first, last))
    base = loans.select("loan_id", "customer_id", "lender_id", "product_code", "disbursal_date",
                        "principal_paise", "installments", F.explode(days).alias("as_of_date"))
    state = day_state(F.col("as_of_date"))
    rows = base.withColumn("__s", state).select(
        "as_of_date", "loan_id", "customer_id", "lender_id", "product_code", "disbursal_date",
        F.trunc("disbursal_date", "month").alias("cohort_month"),
        months_between_calendar(F.col("as_of_date"), F.col("disbursal_date")).alias("mob"),
        "principal_paise", "__s.pos_paise", "__s.overdue_paise", "__s.installments_overdue",
        "__s.oldest_overdue_due_date", F.col("__s.dpd").cast("int").alias("dpd"),
        F.lit(None).cast("date").alias("__seed_since"))
    if seed is not None:
        carry = seed.filter(F.col("is_npa")).select(
            F.date_sub(s_date, 1).alias("as_of_date"), "loan_id",
            F.lit(NPA_DPD + 1).alias("dpd"), F.lit(1).cast("bigint").alias("overdue_paise"),
            F.col("npa_since_date").alias("__seed_since"))
        rows = rows.unionByName(carry, allowMissingColumns=True)
    by_loan = Window.partitionBy("loan_id").orderBy("as_of_date")
    running = by_loan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__island", F.sum(F.when(F.col("overdue_paise") > 0, 0).otherwise(1)).over(running))
    in_island = Window.partitionBy("loan_id", "__island").orderBy("as_of_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("is_npa", F.max(F.col("dpd") > NPA_DPD).over(in_island))
    gap = F.datediff("as_of_date", F.lag("as_of_date").over(by_loan))
    starts = F.col("is_npa") & ~F.coalesce(F.lag("is_npa").over(by_loan) & (gap == 1), F.lit(False))
    rows = rows.withColumn("__start", F.when(starts, F.coalesce("__seed_since", "as_of_date")))
    rows = rows.withColumn("npa_since_date", F.when(F.col("is_npa"), F.max("__start").over(running)))
    rows = rows.filter(F.col("as_of_date") >= s_date)
    return rows.withColumn("dpd_bucket", bucket_of(F.col("dpd"), F.col("is_npa"))).select(*LOAN_DAY_COLUMNS)


def portfolio_daily(loan_day: DataFrame) -> DataFrame:
    """Loan book by day, lender, product and bucket; NULL lender or product form their own group."""
    return loan_day.groupBy("as_of_date", "lender_id", "product_code", "dpd_bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("pos_paise").cast("bigint").alias("pos_paise"),
        F.sum("overdue_paise").cast("bigint").alias("overdue_paise"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def par_ratios(loan_day: DataFrame) -> DataFrame:
    """Portfolio at risk per lender: share of outstanding principal over 30 and over 90 DPD."""
    agg = loan_day.groupBy("lender_id").agg(
        F.sum("pos_paise").cast("bigint").alias("pos_paise"),
        F.sum(F.when(F.col("dpd") > 30, F.col("pos_paise")).otherwise(0)).alias("__p30"),
        F.sum(F.when(F.col("dpd") > 90, F.col("pos_paise")).otherwise(0)).alias("__p90"))
    return agg.select("lender_id", "pos_paise", _ratio(F.col("__p30"), F.col("pos_paise")).alias("par30"),
                      _ratio(F.col("__p90"), F.col("pos_paise")).alias("par90"))


def loan_milestones(loans: DataFrame) -> DataFrame:
    """First dates at DPD 1, 31, 61 and 91 and first-payment default, from the schedule alone.

    For k in 0, 30, 60, 90 the first date at DPD k+1 is the earliest due + k
    over installments unpaid or paid after due + k. Dates can be projections
    beyond today; consumers compare them with their own as-of date.
    """
    inst = F.col("installments")

    def first_at(k: int, arr: Column) -> Column:
        late = F.filter(arr, lambda x: x.fully_paid_at.isNull() | (x.fully_paid_date > F.date_add(x.due_date, k)))
        return F.array_min(F.transform(late, lambda x: F.date_add(x.due_date, k)))

    first_inst = F.filter(inst, lambda x: x.installment_no == 1)
    return loans.filter(F.coalesce(F.size("installments") > 0, F.lit(False))).select(
        "loan_id", "customer_id", "lender_id", "product_code",
        F.trunc("disbursal_date", "month").alias("cohort_month"), "disbursal_date", "principal_paise",
        "status", "closed_date", "written_off_date",
        F.coalesce(F.col("status") == "CANCELLED", F.lit(False)).alias("is_cancelled_cooling_off"),
        F.array_min(F.transform(inst, lambda x: x.due_date)).alias("first_due_date"),
        first_at(0, inst).alias("first_dpd1_date"), first_at(30, inst).alias("first_dpd31_date"),
        first_at(60, inst).alias("first_dpd61_date"), first_at(90, inst).alias("first_dpd91_date"),
        first_at(30, first_inst).alias("fpd30_date"),
        F.col("last_loaded_at").alias("loan_loaded_at"),
    )


def vintage_curves(milestones: DataFrame, as_of, max_mob: int = 60) -> DataFrame:
    """Cumulative ever-31, ever-91 and FPD30 per cohort month, lender, product and months on book.

    Milestones are stacked and aggregated once per (group, month offset); a
    dense grid of zero rows per group is added by union, and a running sum over
    months on book turns the offsets into curves. Groups are cohorts x lenders
    x products, so the grid stays small whatever the number of loans.
    """
    d = _date(as_of)
    month0 = F.trunc(d, "month")
    keys = ["cohort_month", "lender_id", "product_code"]
    m = milestones.filter(~F.col("is_cancelled_cooling_off") & (F.col("cohort_month") <= month0))

    def offset(col: str) -> Column:
        return F.when(F.col(col) <= d, months_between_calendar(F.col(col), F.col("cohort_month")))

    zero = F.lit(0).cast("bigint")
    events = m.select(*keys, "principal_paise", offset("first_dpd31_date").alias("o31"),
                      offset("first_dpd91_date").alias("o91"), offset("fpd30_date").alias("ofpd"))
    stacked = events.select(*keys, F.inline(F.array(
        F.struct(F.col("o31").alias("mob"), F.lit(1).cast("bigint").alias("n31"),
                 F.col("principal_paise").alias("p31"), zero.alias("n91"), zero.alias("p91"), zero.alias("nf")),
        F.struct(F.col("o91").alias("mob"), zero.alias("n31"), zero.alias("p31"),
                 F.lit(1).cast("bigint").alias("n91"), F.col("principal_paise").alias("p91"), zero.alias("nf")),
        F.struct(F.col("ofpd").alias("mob"), zero.alias("n31"), zero.alias("p31"), zero.alias("n91"),
                 zero.alias("p91"), F.lit(1).cast("bigint").alias("nf")),
    ))).filter(F.col("mob").between(0, max_mob))
    cohorts = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_loans"),
                                  F.sum("principal_paise").cast("bigint").alias("cohort_principal_paise"))
    last_mob = F.least(F.lit(max_mob), months_between_calendar(month0, F.col("cohort_month")))
    grid = cohorts.select(*keys, "cohort_loans", "cohort_principal_paise",
                          F.explode(F.sequence(F.lit(0), last_mob)).alias("mob"))
    hits = stacked.groupBy(*keys, "mob").agg(*[F.sum(c).alias(c) for c in ["n31", "p31", "n91", "p91", "nf"]])
    # NULL lender or product are values: the join compares them null-safely.
    cond = [grid[k].eqNullSafe(hits[k]) for k in keys] + [grid["mob"] == hits["mob"]]
    joined = grid.join(hits, cond, "left").select(
        *[grid[k] for k in keys], grid["mob"], "cohort_loans", "cohort_principal_paise",
        *[F.coalesce(hits[c], zero).alias(c) for c in ["n31", "p31", "n91", "p91", "nf"]])
    w = Window.partitionBy(*keys).orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *keys, F.col("mob").cast("int").alias("mob"), "cohort_loans", "cohort_principal_paise",
        F.sum("n31").over(w).cast("bigint").alias("loans_ever_dpd31"),
        F.sum("p31").over(w).cast("bigint").alias("principal_ever_dpd31_paise"),
        F.sum("n91").over(w).cast("bigint").alias("loans_ever_dpd91"),
        F.sum("p91").over(w).cast("bigint").alias("principal_ever_dpd91_paise"),
        F.sum("nf").over(w).cast("bigint").alias("loans_fpd30"),
        (F.add_months(F.col("cohort_month"), F.col("mob")) == month0).alias("is_partial_month"),
        d.alias("as_of_date"),
    )


def vintage_rates(vintage: DataFrame) -> DataFrame:
    """Principal share ever 31+ and 91+ DPD, and FPD30 loan share, per cohort and months on book."""
    return vintage.select(
        "cohort_month", "lender_id", "product_code", "mob",
        _ratio(F.col("principal_ever_dpd31_paise"), F.col("cohort_principal_paise")).alias("ever31_rate"),
        _ratio(F.col("principal_ever_dpd91_paise"), F.col("cohort_principal_paise")).alias("ever91_rate"),
        _ratio(F.col("loans_fpd30"), F.col("cohort_loans")).alias("fpd30_rate"))


ROLL_COLUMNS = ["as_of_month", "lender_id", "product_code", "from_bucket", "to_bucket", "loans", "from_pos_paise"]


def roll_rates(loans: DataFrame, as_of, chain_days: int | None = 1) -> DataFrame:
    """Bucket transitions from the previous month-end to ``as_of`` (a month-end); empty on other days.

    Both month-ends are evaluated on each loan row, so no join is needed. A
    loan off the book at ``as_of`` goes to WRITTEN_OFF, CLOSED or NOT_IN_SNAPSHOT.
    Loans new since the previous month-end do not appear. ``chain_days`` is that of ``loan_daily``.
    """
    d = _date(as_of)
    prev_end = F.last_day(F.add_months(d, -1))
    df = _chain(loans, prev_end, chain_days, None)
    chained = re.compile(r"d\d+_")
    df = df.select(*[c for c in df.columns if not chained.match(c)],
                   F.col("d0_on").alias("f_on"), F.col("d0_s").alias("f_s"), F.col("d0_npa").alias("f_npa"))
    df = _chain(df, d, chain_days, None)
    to_bucket = (F.when(F.col("d0_on"), bucket_of(F.col("d0_s.dpd"), F.col("d0_npa")))
                 .when(F.col("written_off_date") <= d, "WRITTEN_OFF")
                 .when(F.col("closed_date") <= d, "CLOSED")
                 .otherwise("NOT_IN_SNAPSHOT"))
    moves = df.filter(F.col("f_on") & (d == F.last_day(d))).select(
        "lender_id", "product_code", bucket_of(F.col("f_s.dpd"), F.col("f_npa")).alias("from_bucket"),
        to_bucket.alias("to_bucket"), F.col("f_s.pos_paise").alias("pos"))
    agg = moves.groupBy("lender_id", "product_code", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("pos").cast("bigint").alias("from_pos_paise"))
    return agg.select(F.trunc(d, "month").alias("as_of_month"), *ROLL_COLUMNS[1:])


def roll_rate_shares(rolls: DataFrame) -> DataFrame:
    """Roll-rate matrix as shares of loans and of opening principal per starting bucket."""
    cells = rolls.groupBy("from_bucket", "to_bucket").agg(
        F.sum("loans").cast("bigint").alias("loans"), F.sum("from_pos_paise").alias("pos"))
    w = Window.partitionBy("from_bucket")
    return cells.select("from_bucket", "to_bucket", "loans",
                        _ratio(F.col("loans"), F.sum("loans").over(w)).alias("loan_share"),
                        _ratio(F.col("pos"), F.sum("pos").over(w)).alias("pos_share"))


def disbursals_daily(loans: DataFrame, applications: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Disbursals of the last ``days`` days by day, lender, product and channel, cancellations included."""
    d = _date(as_of)
    recent = loans.filter(F.col("disbursal_date").between(F.date_sub(d, days - 1), d))
    channels = applications.select(F.col("application_id").alias("__app"), F.col("channel").alias("__channel"))
    joined = recent.join(channels, recent["application_id"] == channels["__app"], "left")
    cancelled = F.col("status") == "CANCELLED"
    dec = "decimal(38,0)"
    out = joined.groupBy("disbursal_date", "lender_id", "product_code",
                         F.coalesce("__channel", F.lit("UNKNOWN")).alias("channel")).agg(
        F.count(F.lit(1)).alias("loans_disbursed"),
        F.sum("principal_paise").cast("bigint").alias("principal_paise"),
        F.sum("processing_fee_paise").cast("bigint").alias("processing_fee_paise"),
        F.sum("net_disbursed_paise").cast("bigint").alias("net_disbursed_paise"),
        F.sum("tenure_months").cast("bigint").alias("sum_tenure_months"),
        F.sum(F.col("interest_rate_bps").cast(dec) * F.col("principal_paise").cast(dec)).cast(dec)
        .alias("sum_rate_bps_x_principal_paise"),
        F.count_if(cancelled).alias("loans_cancelled_cooling_off"),
        F.coalesce(F.sum(F.when(cancelled, F.col("principal_paise"))), F.lit(0)).cast("bigint")
        .alias("principal_cancelled_paise"))
    return out


def disbursal_ticket_and_rate(disbursals: DataFrame) -> DataFrame:
    """Average ticket and principal-weighted rate per lender and product, ratios of sums."""
    agg = disbursals.groupBy("lender_id", "product_code").agg(
        F.sum("loans_disbursed").cast("bigint").alias("loans"), F.sum("principal_paise").alias("__p"),
        F.sum("sum_rate_bps_x_principal_paise").alias("__r"))
    return agg.select("lender_id", "product_code", "loans", _ratio(F.col("__p"), F.col("loans")).alias("avg_ticket_paise"),
                      _ratio(F.col("__r"), F.col("__p")).alias("weighted_rate_bps"))


def funnel_daily(applications: DataFrame, as_of, days: int = 31) -> DataFrame:
    """Application funnel by submission day, product and channel over the last ``days`` days.

    Counts use each application's current state, not its state as of the day.
    """
    d = _date(as_of)
    apps = applications.filter(F.col("submitted_date").between(F.date_sub(d, days - 1), d))
    disbursed = F.col("disbursed_at").isNotNull()
    return apps.groupBy("submitted_date", "product_code", "channel").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("approved_amount_paise").isNotNull()).alias("approved"),
        F.count_if(F.col("status") == "REJECTED").alias("rejected"),
        F.count_if(F.col("accepted_at").isNotNull()).alias("accepted"),
        F.count_if(disbursed).alias("disbursed"),
        F.count_if(F.col("status").isin("CANCELLED", "EXPIRED")).alias("dropped"),
        F.coalesce(F.sum("requested_amount_paise"), F.lit(0)).cast("bigint").alias("requested_amount_paise"),
        F.coalesce(F.sum("approved_amount_paise"), F.lit(0)).cast("bigint").alias("approved_amount_paise"),
        F.coalesce(F.sum(F.when(disbursed, minutes_between_boundaries("submitted_at", "disbursed_at"))),
                   F.lit(0)).cast("bigint").alias("sum_minutes_submit_to_disburse"),
    ).withColumn("measured_on", d)


def collections_daily(installments: DataFrame, as_of, days: int = 36) -> DataFrame:
    """Collections on installments due in the last ``days`` days, by due day, lender and product."""
    d = _date(as_of)
    due = installments.filter(F.col("due_date").between(F.date_sub(d, days - 1), d)
                              & ~F.coalesce(F.col("loan_status") == "CANCELLED", F.lit(False)))
    paid_day = business_date("fully_paid_at")
    on_time = F.coalesce(paid_day <= F.col("due_date"), F.lit(False))
    emi = F.col("emi_due_paise")
    collected = F.when(emi.isNotNull(), F.least(F.col("paid_paise"), emi))
    return due.groupBy("due_date", "lender_id", "product_code").agg(
        F.count(F.lit(1)).alias("installments_due"),
        F.coalesce(F.sum(emi), F.lit(0)).cast("bigint").alias("emi_due_paise"),
        F.count_if(on_time).alias("paid_on_time_installments"),
        F.coalesce(F.sum(F.when(on_time, emi)), F.lit(0)).cast("bigint").alias("paid_on_time_paise"),
        F.count_if(F.coalesce(paid_day <= d, F.lit(False))).alias("paid_by_measure_installments"),
        F.coalesce(F.sum(collected), F.lit(0)).cast("bigint").alias("collected_paise"),
        F.count_if(F.col("bounce_count") > 0).alias("bounced_installments"),
    ).withColumn("measured_on", d)


def collection_efficiency(collections: DataFrame) -> DataFrame:
    """Collection efficiency, on-time rate and bounce rate per lender, ratios of sums."""
    agg = collections.groupBy("lender_id").agg(
        F.sum("collected_paise").alias("c"), F.sum("emi_due_paise").alias("e"),
        F.sum("paid_on_time_installments").alias("o"), F.sum("installments_due").alias("n"),
        F.sum("bounced_installments").alias("b"))
    return agg.select("lender_id", _ratio(F.col("c"), F.col("e")).alias("efficiency"),
                      _ratio(F.col("o"), F.col("n")).alias("on_time_rate"),
                      _ratio(F.col("b"), F.col("n")).alias("bounce_rate"))


CUSTOMER_SUMMARY_COLUMNS = ["customer_id", "active_loans", "total_outstanding_principal_paise",
                            "earliest_unpaid_due_date", "amount_due_on_earliest_paise", "source_loaded_at"]


def customer_summary(loans: DataFrame) -> DataFrame:
    """Per customer: active loans, their outstanding principal, earliest unpaid due date and the amount due then.

    Each loan first reduces its own schedule (earliest unpaid due date and what
    is owed on it). The customer grouping is then two partial-aggregating
    steps, so a customer holding a large share of all loans is combined
    map-side instead of landing whole in one task.
    """
    active = F.coalesce(F.col("status") == "ACTIVE", F.lit(False))
    open_inst = F.filter("installments", lambda x: x.fully_paid_at.isNull() & x.due_date.isNotNull())
    earliest = F.when(active, F.array_min(F.transform(open_inst, lambda x: x.due_date)))
    per_loan = loans.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", active.alias("__active"), "outstanding_principal_paise", "last_loaded_at",
        earliest.alias("__e"), "installments")
    zero = F.lit(0).cast("bigint")
    owed = F.aggregate(F.filter("installments", lambda x: x.fully_paid_at.isNull() & (x.due_date == F.col("__e"))),
                       zero, lambda acc, x: acc + F.coalesce(x.emi_due_paise - F.coalesce(x.paid_paise, zero), zero))
    per_loan = per_loan.withColumn("__owed", F.when(F.col("__e").isNotNull(), owed))
    by_date = per_loan.groupBy("customer_id", "__e").agg(
        F.count_if("__active").alias("n"),
        F.sum(F.when(F.col("__active"), F.col("outstanding_principal_paise"))).alias("p"),
        F.sum("__owed").alias("owed"), F.max("last_loaded_at").alias("loaded"))
    return by_date.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("active_loans"),
        F.coalesce(F.sum("p"), zero).cast("bigint").alias("total_outstanding_principal_paise"),
        F.min("__e").alias("earliest_unpaid_due_date"),
        F.min_by("owed", "__e").cast("bigint").alias("amount_due_on_earliest_paise"),
        F.max("loaded").alias("source_loaded_at"))
