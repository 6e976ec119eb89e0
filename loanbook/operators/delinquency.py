"""Delinquency: agreement lineage, overdue episodes, overdue days and amounts.

``overdue_history`` holds state rows of overdue episodes.  An episode is
identified by (agreement, tranche, kind, fee, start date); a zero-amount row
closes it.  Restructured agreements inherit the overdue history of every
ancestor reached through ``parent_id``.

Distinct overdue days are a union of date intervals.  The union is computed
per (agreement, calendar month): each interval is cut at month boundaries,
pieces are ordered by start within their month, and a piece adds only the days
after the running maximum end of the earlier pieces.  Cutting by month bounds
the rows any single window task sees by one month of one agreement's episodes,
so an agreement holding a large share of the history is spread over as many
tasks as it has months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, fee_list, materialize, nz

OVERDUE_KIND_SETS = {
    "A": ("A",),
    "I": ("I",),
    "O": ("O",),
    "C": ("C",),
    "AI": ("A", "I"),
    "IO": ("I", "O"),
    "AIO": ("A", "I", "O"),
    "AIOC": ("A", "I", "O", "C"),
}
MODES = {"ALL": "ALL", "NOT CANCELED": "NOT CANCELED", "NOT_CANCELED": "NOT CANCELED"}

# Amounts of interest episodes at or below this are rounding residue.
ROUNDING_RESIDUE = 0.01


def agreement_lineage(agreements: DataFrame) -> DataFrame:
    """``agr_id, ancestor_id, depth``: each agreement with itself and every ancestor.

    Ancestors up to a distance are joined with themselves, which doubles the
    distance, so a chain of n links takes about log2(n) joins.  A parent that
    names no agreement is listed but not followed.  A cycle raises ``ValueError``.
    """
    own = agreements.select("agr_id", F.col("agr_id").alias("ancestor_id"), F.lit(0).alias("depth"))
    parents = agreements.where(F.col("parent_id").isNotNull())
    found = materialize(parents.select("agr_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("depth")))
    distance = 1
    while True:
        if not found.where("agr_id = ancestor_id").isEmpty():
            raise ValueError(f"cycle in agreement parent links, at most {distance} links long")
        farthest = found.where(F.col("depth") == distance)
        if farthest.isEmpty():
            break
        beyond = found.select(F.col("agr_id").alias("_via"), F.col("ancestor_id").alias("_next"), F.col("depth").alias("_more"))
        further = farthest.join(beyond, F.col("ancestor_id") == F.col("_via")).select(
            "agr_id", F.col("_next").alias("ancestor_id"), (F.col("depth") + F.col("_more")).alias("depth")
        )
        found = materialize(found.unionByName(further))
        distance *= 2
    return own.unionByName(found)


def overdue_episodes(history: DataFrame, as_of) -> DataFrame:
    """One row per episode started on or before ``as_of`` (NULL fee is its own value)."""
    d = as_date(as_of)
    h = history.where(F.col("start_date") <= d)
    keys = ["agr_id", "part", "kind", "fee_id", "start_date"]
    return h.groupBy(*keys).agg(
        F.min(F.when(F.col("amount") == 0, F.col("state_date"))).alias("close_date"),
        F.max("amount").cast(MONEY).alias("max_amount"),
        F.max(F.when(F.col("state_date") <= d, F.struct("state_date", "amount"))).alias("_last"),
        F.max(F.col("is_acquired")).alias("acquired"),
    ).select(
        *keys,
        "close_date",
        (F.col("close_date").isNull() | (F.col("close_date") > d)).alias("open"),
        "max_amount",
        F.col("_last.amount").cast(MONEY).alias("last_amount"),
        F.coalesce("acquired", F.lit(False)).alias("acquired"),
    )


def _check_kinds(kinds: str) -> tuple[str, ...]:
    if kinds not in OVERDUE_KIND_SETS:
        raise ValueError(f"unknown overdue kinds {kinds!r}")
    return OVERDUE_KIND_SETS[kinds]


def _check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown overdue mode {mode!r}")
    return MODES[mode]


def episode_summary(
    agreements: DataFrame, history: DataFrame, kinds: Sequence[str], group_fee: bool = True
) -> DataFrame:
    """Episodes of the given kinds with their closing (first zero-amount) date.

    Interest kinds qualify only with a row above the rounding residue; fee
    episodes of penalty fees are left out.  Independent of any reporting date.
    """
    h = history.where(F.col("kind").isin(list(kinds)))
    keys = ["agr_id", "part", "kind", "start_date"]
    if group_fee:
        h = h.withColumn("fee_key", F.coalesce(F.col("fee_id"), F.lit(0)))
        keys.insert(3, "fee_key")
    ep = h.groupBy(*keys).agg(
        F.max("amount").alias("max_amount"),
        F.min(F.when(F.col("amount") == 0, F.col("state_date"))).alias("zero_date"),
    )
    ep = ep.where(~F.col("kind").isin("I", "O") | (F.col("max_amount") > ROUNDING_RESIDUE))
    if "C" in kinds and group_fee:
        penalties = fee_list(agreements).where(F.col("fee_type") == 1).select(
            "agr_id", F.col("fee_id").alias("fee_key"), F.lit(True).alias("is_penalty")
        ).distinct()
        ep = ep.join(penalties, ["agr_id", "fee_key"], "left").where(
            ~((F.col("kind") == "C") & F.coalesce(F.col("is_penalty"), F.lit(False)))
        ).drop("is_penalty")
    return ep


def episode_intervals(
    episodes: DataFrame, day: Column, period: int | None, mode: str, incl: str
) -> DataFrame:
    """Counting interval ``[lo, hi]`` of each episode for the reporting day ``day``."""
    end0 = F.coalesce(F.date_sub(F.col("zero_date"), 2), day)
    e = episodes.where(F.col("start_date") <= day)
    if mode == "ALL":
        if period is not None:
            e = e.where(F.datediff(day, end0) <= period)
    else:
        e = e.where(end0 >= day)
    hi = F.least(end0, day)
    if period is not None:
        clipped = F.datediff(day, F.col("start_date")) > period
        lo = F.when(clipped, F.date_add(day, 1 - period)).otherwise(
            F.date_sub(F.col("start_date"), 1) if incl == "1" else F.col("start_date")
        )
    else:
        lo = F.date_sub(F.col("start_date"), 1) if incl == "1" else F.col("start_date")
    return e.select("*", lo.alias("lo"), hi.alias("hi")).where(F.col("hi") >= F.col("lo"))


def disjoint_pieces(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The union of each key's ``[lo, hi]`` intervals as pieces that don't overlap, none longer than a month."""
    month = F.explode(
        F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), F.expr("INTERVAL 1 MONTH"))
    )
    pieces = intervals.select(*keys, "lo", "hi", month.alias("_m")).select(
        *keys,
        "_m",
        F.greatest(F.col("lo"), F.col("_m")).alias("lo"),
        F.least(F.col("hi"), F.last_day("_m")).alias("hi"),
    )
    w = Window.partitionBy(*keys, "_m").orderBy("lo", "hi").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_hi = F.max("hi").over(w)
    from_day = F.when(prev_hi.isNull(), F.col("lo")).otherwise(
        F.greatest(F.col("lo"), F.date_add(prev_hi, 1))
    )
    return pieces.select(*keys, from_day.alias("lo"), "hi").where("lo <= hi")


def covered_days(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of calendar days covered by at least one ``[lo, hi]`` interval per key."""
    days = F.datediff("hi", "lo") + 1
    return disjoint_pieces(intervals, keys).groupBy(*keys).agg(F.sum(days).cast("int").alias("days"))


def overdue_days(
    agreements: DataFrame,
    history: DataFrame,
    as_of,
    kinds: str = "AI",
    period: int | None = 180,
    mode: str = "ALL",
    incl: str = "0",
    lineage: DataFrame | None = None,
) -> DataFrame:
    """Distinct overdue days of each agreement and its ancestors: ``agr_id, overdue_days``."""
    kind_set = _check_kinds(kinds)
    mode = _check_mode(mode)
    if incl not in ("0", "1"):
        raise ValueError(f"unknown incl flag {incl!r}")
    d = as_date(as_of)
    lineage = lineage if lineage is not None else agreement_lineage(agreements)
    ep = episode_summary(agreements, history, kind_set)
    iv = episode_intervals(ep, d, period, mode, incl).select(
        F.col("agr_id").alias("owner"), "lo", "hi"
    ).distinct()
    mine = iv.join(lineage, iv["owner"] == lineage["ancestor_id"]).select("agr_id", "lo", "hi")
    days = covered_days(mine, ["agr_id"])
    return agreements.select("agr_id").join(days, "agr_id", "left").select(
        "agr_id", F.coalesce("days", F.lit(0)).cast("int").alias("overdue_days")
    )


def month_ends(first, last) -> Column:
    """Array of calendar month ends from ``first``'s month to ``last``'s month.

    ``first`` may be a Column, so each row can start at its own month.
    """
    lo, hi = F.trunc(as_date(first), "MM"), F.trunc(as_date(last), "MM")
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return F.transform(months, lambda m: F.last_day(m))


def monthly_overdue_days(
    agreements: DataFrame,
    history: DataFrame,
    first_month_end,
    last_month_end,
    kinds: str = "AI",
    period: int = 180,
    lineage: DataFrame | None = None,
) -> DataFrame:
    """Overdue days of each agreement at every month end in range: ``agr_id, month_end, overdue_days``.

    Each agreement's overdue days are merged once and turned into changes by
    day, so every month end is the difference of two running totals, and no row
    is made for an episode and a month.  Each result equals :func:`overdue_days`
    on that day.  ``first_month_end=None`` starts each agreement at its signing month.
    """
    last = as_date(last_month_end)
    since = F.col("sign_date") if first_month_end is None else F.greatest("sign_date", F.trunc(as_date(first_month_end), "MM"))
    grid = agreements.select("agr_id", F.explode(month_ends(since, last)).alias("month_end"))

    lineage = lineage if lineage is not None else agreement_lineage(agreements)
    ep = episode_summary(agreements, history, _check_kinds(kinds)).where(F.col("start_date") <= last)
    ended = F.least(F.coalesce(F.date_sub("zero_date", 2), last), last)
    iv = ep.select(F.col("agr_id").alias("owner"), F.col("start_date").alias("lo"), ended.alias("hi")).where("lo <= hi").distinct()
    mine = iv.join(lineage.hint("merge"), iv["owner"] == lineage["ancestor_id"]).select("agr_id", "lo", "hi")

    # Up to day x, an open piece from lo has x + 1 - lo days; hi + 1 takes its later ones off again.
    def change(day: Column, sign: int) -> Column:
        return F.struct(day.alias("day"), F.lit(sign).cast("long").alias("open"), (sign * F.unix_date(day)).cast("long").alias("from_days"))

    pieces = disjoint_pieces(mine, ["agr_id"])
    days = pieces.select("agr_id", F.inline(F.array(change(F.col("lo"), 1), change(F.date_add("hi", 1), -1))))
    # An episode that starts just as the window does counts its first day too.
    starts = mine.select("agr_id", "lo").distinct()
    one = F.array(
        F.struct(F.col("lo").alias("day"), F.lit(1).cast("long").alias("starting")),
        F.struct(F.date_add("lo", 1).alias("day"), F.lit(-1).cast("long").alias("starting")),
    )
    changes = days.unionByName(starts.select("agr_id", F.inline(one)), allowMissingColumns=True)

    # Month ends and changes share one pass over each agreement's days. Joining the month ends to their
    # totals instead could broadcast them, since Spark sizes them like the agreements that they come from.
    names = ["open", "from_days", "starting"]
    asked = grid.select("agr_id", F.col("month_end").alias("day"), F.lit(True).alias("asked"))
    by_day = changes.unionByName(asked, allowMissingColumns=True).groupBy("agr_id", F.unix_date("day").alias("day"))
    w = Window.partitionBy("agr_id").orderBy("day")
    until, earlier = w.rangeBetween(Window.unboundedPreceding, 0), w.rangeBetween(Window.unboundedPreceding, -period)
    totals = by_day.agg(*[F.sum(c).alias(c) for c in names], F.max("asked").alias("asked")).select(
        "agr_id", "day", "asked", *[nz(F.sum(c).over(until)).alias(c) for c in names], *[nz(F.sum(c).over(earlier)).alias(f"{c}_before") for c in names]
    )
    days_until = F.col("open") * (F.col("day") + 1) - F.col("from_days")
    days_before = F.col("open_before") * (F.col("day") - period + 1) - F.col("from_days_before") - F.col("starting_before")
    return totals.where("asked").select(
        "agr_id", F.date_from_unix_date("day").alias("month_end"), (days_until - days_before).cast("int").alias("overdue_days")
    )


def max_continuous_overdue(
    agreements: DataFrame,
    history: DataFrame,
    as_of,
    include_end: int = 0,
    lineage: DataFrame | None = None,
) -> DataFrame:
    """Longest single overdue episode (kinds A, I, O) of each agreement and its ancestors.

    Episodes starting after ``as_of`` are not yet open and are left out.
    """
    d = as_date(as_of)
    lineage = lineage if lineage is not None else agreement_lineage(agreements)
    ep = episode_summary(agreements, history, ("A", "I", "O"), group_fee=False).where(
        F.col("start_date") <= d
    )
    length = F.datediff(F.least(F.coalesce(F.col("zero_date"), d), d), F.col("start_date")) + 1
    per_owner = ep.groupBy(F.col("agr_id").alias("owner")).agg(F.max(length).alias("longest"))
    best = (
        per_owner.join(lineage, per_owner["owner"] == lineage["ancestor_id"])
        .groupBy("agr_id")
        .agg(F.max("longest").alias("longest"))
    )
    return agreements.select("agr_id").join(best, "agr_id", "left").select(
        "agr_id",
        (F.coalesce(F.col("longest") + include_end, F.lit(0))).cast("int").alias("max_days"),
    )


def overdue_amount(agreements: DataFrame, history: DataFrame, dues: DataFrame, as_of) -> DataFrame:
    """Open overdue amount of each agreement's own episodes plus its unpaid fines."""
    d = as_date(as_of)
    h = history.where((F.col("start_date") <= d) & (F.col("state_date") <= F.date_add(d, 1)))
    key = ["agr_id", "part", "kind", F.coalesce(F.col("fee_id"), F.lit(0)).alias("fee_key"), "start_date"]
    last = (
        h.groupBy(*key, "state_date")
        .agg(F.max("amount").alias("amount"))
        .groupBy("agr_id", "part", "kind", "fee_key", "start_date")
        .agg(F.max_by("amount", "state_date").alias("amount"))
    )
    open_sum = last.groupBy("agr_id").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("open")
    )
    fines = (
        dues.where(F.col("item") == "FINE")
        .groupBy("agr_id")
        .agg(F.sum(nz(F.col("total")) - nz(F.col("paid"))).alias("fines"))
    )
    return (
        agreements.select("agr_id")
        .join(open_sum, "agr_id", "left")
        .join(fines, "agr_id", "left")
        .select("agr_id", (nz(F.col("open")) + nz(F.col("fines"))).cast(MONEY).alias("overdue"))
    )


def allocate_overdue(moves: DataFrame, as_of) -> DataFrame:
    """Spread each agreement's overdue principal over its tranches, newest first.

    ``allocated = min(balance, max(total - balances of newer tranches, 0))``.
    The window holds one row per tranche of one agreement.
    """
    from loanbook.operators.ledger import moves_asof

    m = moves_asof(moves, as_of, [1, 5])
    parts = (
        m.where(F.col("balance_type") == 1)
        .groupBy("agr_id", "part")
        .agg(F.sum("amount").alias("bal"), F.min("move_date").alias("first_date"))
    )
    total = (
        m.where(F.col("balance_type") == 5)
        .groupBy("agr_id")
        .agg(F.sum("amount").alias("total"))
    )
    j = parts.join(total, "agr_id", "left")
    balance = F.greatest(F.col("bal"), F.lit(0))
    w = (
        Window.partitionBy("agr_id")
        .orderBy(F.col("first_date").desc(), F.col("part").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer = nz(F.sum(balance).over(w))
    avail = F.greatest(F.greatest(nz(F.col("total")), F.lit(0)) - newer, F.lit(0))
    return j.select(
        "agr_id",
        F.col("part").cast("int").alias("part"),
        balance.cast(MONEY).alias("balance"),
        F.least(balance, avail).cast(MONEY).alias("allocated"),
    )


def interest_days_past_due(
    agreements: DataFrame,
    dues: DataFrame,
    events: DataFrame,
    history: DataFrame,
    terms: DataFrame,
    as_of,
    flag: int = 0,
) -> DataFrame:
    """Age in days of the oldest unpaid interest, with purchased-loan overrides.

    For a purchased loan, acquired overdue (event 725 above 726) dates the
    debt from the acquired interest snapshot, else from signing; otherwise a
    premium/discount excess (715 above 718 for premium, 716 otherwise, by the
    discount type in force at ``as_of``) dates it from the first 715 event.
    """
    from loanbook.operators.ledger import event_type_sums
    from loanbook.operators.terms import discount_terms

    d = as_date(as_of)
    unpaid = (
        dues.where(
            (F.col("item") == "INT")
            & (F.col("due_date") <= d)
            & ((nz(F.col("total")) - nz(F.col("paid"))) > 0)
        )
        .groupBy("agr_id")
        .agg(F.min("due_date").alias("since_due"))
    )
    sums = event_type_sums(events, as_of, [715, 716, 718, 725, 726])
    acquired = (
        history.where(F.col("is_acquired") & (F.col("kind") == "I"))
        .groupBy("agr_id", "state_date")
        .agg(F.min("start_date").alias("first_start"))
        .groupBy("agr_id")
        .agg(F.max_by("first_start", "state_date").alias("acq_start"))
    )
    first715 = (
        events.where(F.col("event_type") == 715).groupBy("agr_id").agg(F.min("event_date").alias("first715"))
    )
    j = (
        agreements.select("agr_id", "is_cession", "sign_date")
        .join(discount_terms(agreements, terms, as_of).select("agr_id", "discount_type"), "agr_id", "left")
        .join(unpaid, "agr_id", "left")
        .join(sums, "agr_id", "left")
        .join(acquired, "agr_id", "left")
        .join(first715, "agr_id", "left")
    )

    def s(t: int) -> Column:
        return nz(F.col(f"s{t}"))

    cession = F.coalesce(F.col("is_cession"), F.lit(False))
    offset = F.when(F.col("discount_type") == 2, s(718)).otherwise(s(716))
    since = (
        F.when(cession & (s(725) > s(726)), F.coalesce(F.col("acq_start"), F.col("sign_date")))
        .when(cession & (s(715) > offset), F.col("first715"))
        .otherwise(F.col("since_due"))
    )
    days = F.when(since.isNull(), F.lit(0)).otherwise(F.datediff(d, since) + flag)
    return j.select("agr_id", days.cast("int").alias("days"))
