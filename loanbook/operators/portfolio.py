"""Portfolio-level analytics: delinquency buckets, roll rates, vintages,
exposure, coverage, collection, approximate statistics and borrower groups.

These roll per-agreement measures up to branches, currencies, months or
borrower groups.  Every roll-up is a grouped aggregate, so partial sums are
combined map-side and a dominant branch or currency costs one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, RATE, as_date, live_at, materialize, money, nz
from loanbook.functions.fx import daily_rates, rates_asof
from loanbook.operators.accounts import balances_in_roubles
from loanbook.operators.collateral import collateral_value
from loanbook.operators.delinquency import monthly_overdue_days, overdue_days
from loanbook.operators.ledger import balance_columns, moves_asof, premium_discount_balance
from loanbook.operators.statements import purchased_flag

# Overdue-day buckets: label and inclusive lower bound.
OVERDUE_BUCKETS = (("0", 0), ("1-30", 1), ("31-60", 31), ("61-90", 61), ("91+", 91))


def overdue_bucket(days: Column) -> Column:
    """Bucket label of an overdue-day count."""
    out = None
    for label, low in reversed(OVERDUE_BUCKETS):
        out = F.when(days >= low, F.lit(label)) if out is None else out.when(days >= low, F.lit(label))
    return out


def live_agreements(agreements: DataFrame, as_of) -> DataFrame:
    """Agreements live at ``as_of``: signed and active, or completed after it."""
    return agreements.where(live_at(agreements, as_of))


def principal_asof(moves: DataFrame, as_of) -> DataFrame:
    """``agr_id, principal`` = balance types 1 + 5 as of D (agreements with movements)."""
    return balance_columns(moves, as_of, {"principal": [1, 5]})


def delinquency_buckets_by_branch(
    agreements: DataFrame, moves: DataFrame, history: DataFrame, as_of, lineage: DataFrame | None = None
) -> DataFrame:
    """Count and principal of live agreements per branch and overdue-day bucket."""
    live = live_agreements(agreements, as_of).select("agr_id", "branch_id")
    days = overdue_days(agreements, history, as_of, lineage=lineage)
    j = live.join(days, "agr_id", "left").join(principal_asof(moves, as_of), "agr_id", "left")
    return j.groupBy("branch_id", overdue_bucket(nz(F.col("overdue_days"))).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_agreements"),
        nz(F.sum("principal")).cast(MONEY).alias("principal"),
    )


def roll_rate_matrix(
    agreements: DataFrame, history: DataFrame, first_month_end, last_month_end, lineage: DataFrame | None = None
) -> DataFrame:
    """Transitions between overdue buckets from each month end to the next.

    ``share`` divides by the agreements of the from-bucket live at both ends.
    """
    days = monthly_overdue_days(
        agreements, history, first_month_end, last_month_end, lineage=lineage
    )
    agr = agreements.select("agr_id", "sign_date", "status", "close_date")
    live = F.col("sign_date") <= F.col("month_end")
    live = live & ((F.col("status") == 2) | ((F.col("status") == 3) & (F.col("close_date") > F.col("month_end"))))
    snap = days.join(agr.hint("merge"), "agr_id").select(
        "agr_id", "month_end", live.alias("live"), overdue_bucket(F.col("overdue_days")).alias("bucket")
    )
    w = Window.partitionBy("agr_id").orderBy("month_end")
    pairs = snap.select(
        "agr_id",
        "month_end",
        "live",
        "bucket",
        F.lead("month_end").over(w).alias("next_end"),
        F.lead("live").over(w).alias("next_live"),
        F.lead("bucket").over(w).alias("next_bucket"),
    ).where(
        F.col("live")
        & F.col("next_live")
        & (F.col("next_end") == F.last_day(F.add_months(F.col("month_end"), 1)))
    )
    counts = pairs.groupBy(
        "month_end", F.col("bucket").alias("from_bucket"), F.col("next_bucket").alias("to_bucket")
    ).agg(F.count(F.lit(1)).alias("n"))
    wf = Window.partitionBy("month_end", "from_bucket")
    return counts.select(
        "month_end", "from_bucket", "to_bucket", "n", (F.col("n") / F.sum("n").over(wf)).alias("share")
    )


def vintage_delinquency(
    agreements: DataFrame, history: DataFrame, last_month_end, lineage: DataFrame | None = None
) -> DataFrame:
    """Share of agreements above 30 overdue days by signing quarter and months on book."""
    last = as_date(last_month_end)
    days = monthly_overdue_days(agreements, history, None, last, lineage=lineage)
    agr = agreements.select("agr_id", "sign_date", "close_date")
    limit = F.least(F.coalesce(F.col("close_date"), last), last)
    j = days.join(agr.hint("merge"), "agr_id").where(F.col("month_end") <= limit)
    mob = (F.year("month_end") * 12 + F.month("month_end")) - (
        F.year("sign_date") * 12 + F.month("sign_date")
    )
    out = j.groupBy(F.trunc("sign_date", "quarter").alias("vintage"), mob.cast("int").alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("n_agreements"),
        F.sum(F.when(F.col("overdue_days") > 30, 1).otherwise(0)).cast("long").alias("n_bad"),
    )
    return out.select("*", (F.col("n_bad") / F.col("n_agreements")).alias("bad_share"))


def top_borrower_exposure(
    agreements: DataFrame, moves: DataFrame, fx: DataFrame, borrowers: DataFrame, as_of, k: int = 20
) -> DataFrame:
    """The ``k`` borrowers with the largest rouble exposure over their live agreements."""
    live = live_agreements(agreements, as_of).select("agr_id", "client_id")
    rub = balances_in_roubles(agreements, moves, fx, as_of).select("agr_id", "principal_rub")
    per = (
        live.join(rub, "agr_id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("n_agreements"),
            nz(F.sum("principal_rub")).cast(MONEY).alias("exposure"),
        )
    )
    top = per.orderBy(F.col("exposure").desc(), F.col("client_id").asc()).limit(k)
    names = borrowers.select("client_id", "name")
    ranked = top.join(names, "client_id", "left")
    w = Window.orderBy(F.col("exposure").desc(), F.col("client_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "client_id", "name", "n_agreements", "exposure"
    )


def collateral_coverage(agreements: DataFrame, moves: DataFrame, collateral: DataFrame, as_of) -> DataFrame:
    """Pledged collateral value over outstanding principal for each live agreement."""
    live = live_agreements(agreements, as_of).select("agr_id")
    j = (
        live.join(principal_asof(moves, as_of), "agr_id", "left")
        .join(collateral_value(collateral, as_of, kind=1), "agr_id", "left")
    )
    principal = nz(F.col("principal")).cast(MONEY)
    value = nz(F.col("collateral_value")).cast(MONEY)
    return j.select(
        "agr_id",
        principal.alias("principal"),
        value.alias("collateral_value"),
        F.when(principal > 0, value.cast("double") / principal.cast("double")).alias("coverage"),
    )


def currency_exposure(agreements: DataFrame, moves: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """Live principal per agreement currency, with the rate and rouble value at D."""
    live = live_agreements(agreements, as_of).select("agr_id", "currency")
    per = (
        live.join(principal_asof(moves, as_of), "agr_id", "left")
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n_agreements"), nz(F.sum("principal")).cast(MONEY).alias("principal"))
    )
    return per.join(rates_asof(fx, as_of), "currency", "left").select(
        "currency",
        "n_agreements",
        "principal",
        F.col("rate").cast(RATE).alias("rate"),
        money(F.col("principal") * F.col("rate")).alias("principal_rub"),
    )


def dues_collection_by_month(dues: DataFrame) -> DataFrame:
    """Scheduled and paid amounts per due month and item, with the collection ratio."""
    paid = nz(F.col("paid"))
    out = dues.groupBy(F.trunc("due_date", "MM").alias("due_month"), "item").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("total") - paid > 0, 1).otherwise(0)).cast("long").alias("n_unpaid"),
        F.sum("total").cast(MONEY).alias("scheduled"),
        F.sum(paid).cast(MONEY).alias("paid"),
    )
    return out.select(
        "*",
        F.when(F.col("scheduled") == 0, F.lit(None))
        .otherwise(F.col("paid").cast("double") / F.col("scheduled").cast("double"))
        .alias("ratio"),
    )


def approx_distinct_borrowers_by_branch(agreements: DataFrame, as_of, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers of live agreements per branch."""
    live = live_agreements(agreements, as_of)
    return live.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_agreements"),
        F.approx_count_distinct("client_id", rsd).cast("long").alias("n_borrowers"),
    )


def approx_debt_quantiles_by_branch(
    agreements: DataFrame, moves: DataFrame, as_of, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles and 99th percentile of live principal per branch."""
    live = live_agreements(agreements, as_of).select("agr_id", "branch_id")
    j = live.join(principal_asof(moves, as_of), "agr_id", "left").select(
        "branch_id", nz(F.col("principal")).cast(MONEY).alias("principal")
    )
    q = F.percentile_approx("principal", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = j.groupBy("branch_id").agg(F.count(F.lit(1)).alias("n_agreements"), q.alias("q"))
    return out.select(
        "branch_id",
        "n_agreements",
        *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))],
    )


def fx_daily_rates(fx: DataFrame, first, last) -> DataFrame:
    """Rate of every currency (and RUR) for every calendar day, carried over gaps."""
    daily = daily_rates(fx, first, last)
    workdays = fx.select(F.col("rate_date").alias("day")).distinct().select("day", F.lit(True).alias("w"))
    return daily.join(workdays, "day", "left").select(
        "currency",
        "day",
        F.col("rate").cast(RATE).alias("rate"),
        "rate_date",
        F.coalesce("w", F.lit(False)).alias("is_workday"),
    )


def borrower_groups(
    agreements: DataFrame, collateral: DataFrame, moves: DataFrame, as_of
) -> DataFrame:
    """Connected groups of clients linked by agreements' pledgers and guarantors.

    Minimum-label propagation with pointer jumping: each round every client
    takes the smallest label among itself and its neighbours, then the label
    of that label, until no label changes.  The jump halves long chains each
    round, so a group of diameter ``k`` settles in about ``log2 k`` rounds
    instead of ``k``.  Labels are checkpointed per round; a label shared by a
    very large group is a skewed join key, which adaptive execution splits.
    """
    borrower = collateral.select("agr_id", "pledger_id", "guarantor_client_id").join(
        agreements.select("agr_id", "client_id"), "agr_id"
    )
    one_way = borrower.select(
        "client_id", F.explode(F.array("pledger_id", "guarantor_client_id")).alias("other")
    ).where(F.col("other").isNotNull() & (F.col("other") != F.col("client_id")))
    edges = materialize(
        one_way.select(F.col("client_id").alias("src"), F.col("other").alias("dst"))
        .unionByName(one_way.select(F.col("other").alias("src"), F.col("client_id").alias("dst")))
        .distinct()
    )
    nodes = (
        agreements.select(F.col("client_id").alias("node"))
        .unionByName(collateral.select(F.col("pledger_id").alias("node")))
        .unionByName(collateral.select(F.col("guarantor_client_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        offers = edges.join(labels, edges["src"] == labels["node"]).select(
            F.col("dst").alias("node"), "label"
        )
        spread = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        nxt = materialize(
            spread.join(parent, spread["label"] == parent["_p"], "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
            )
        )
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = nxt
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    principal = (
        agreements.select("agr_id", "client_id")
        .join(principal_asof(moves, as_of), "agr_id")
        .join(labels.withColumnRenamed("node", "client_id"), "client_id")
        .groupBy("label")
        .agg(F.sum("principal").alias("group_principal"))
    )
    return (
        labels.join(sizes, "label")
        .join(principal, "label", "left")
        .select(
            F.col("node").alias("client_id"),
            F.col("label").alias("group_id"),
            "group_size",
            nz(F.col("group_principal")).cast(MONEY).alias("group_principal"),
        )
    )


# Line types whose tranches can be drawn again once repaid (a line without a
# type is one), and those whose drawn amounts stay used up.
REVOLVING_LINE_TYPES = (0, 2)
DRAWN_ONCE_LINE_TYPES = (1, 3, 4)


def tranche_remainder(agreements: DataFrame, limits: DataFrame, moves: DataFrame, as_of) -> DataFrame:
    """Undrawn remainder of each credit line, summed over its tranches: ``agr_id, remainder``.

    A tranche counts when it has a limit and a principal or overdue principal
    movement dated on or before the date.  Its remainder is the limit less what
    is owed (revolving lines) or less all that was ever drawn; other line types
    and missing amounts give none.  Lines without any remainder show NULL.
    """
    per_tranche = moves_asof(moves, as_of, [1, 5]).groupBy("agr_id", "part").agg(
        F.sum("amount").alias("owed"),
        nz(F.sum(F.when((F.col("balance_type") == 1) & (F.col("amount") > 0), F.col("amount")))).alias("drawn"),
    )
    lines = agreements.where("is_line").select("agr_id", nz(F.col("line_type")).alias("line_type"))
    tranches = limits.groupBy("agr_id", "part").agg(F.max("amount").alias("amount")).join(per_tranche, ["agr_id", "part"])
    used = F.when(F.col("line_type").isin(*REVOLVING_LINE_TYPES), F.col("owed")).when(
        F.col("line_type").isin(*DRAWN_ONCE_LINE_TYPES), F.col("drawn")
    )
    left = tranches.join(lines, "agr_id").groupBy("agr_id").agg(F.sum(F.col("amount") - used).cast(MONEY).alias("remainder"))
    return lines.select("agr_id").join(left, "agr_id", "left")


def overdue_roll_forward(agreements: DataFrame, moves: DataFrame, first_month, last_month) -> DataFrame:
    """Monthly roll-forward of overdue principal (balance type 5) per branch.

    For each branch and each month from ``first_month`` to ``last_month``
    (first days of months): the opening balance (all movements before the
    month), the increase (positive movements in the month), the decrease
    (negative movements, as a positive amount) and the closing balance, so
    that opening + increase - decrease = closing.  Movements count once per
    ``move_id``.  Per-agreement monthly sums are aggregated before the join
    to branches, and the running balance is a window over one branch's
    months, so neither a busy agreement nor a busy branch gathers raw rows.
    """
    lo, hi = F.trunc(as_date(first_month), "MM"), F.trunc(as_date(last_month), "MM")
    last_day = F.last_day(hi)
    m = moves_asof(moves, last_day, [5]).select(
        "agr_id", F.trunc("move_date", "MM").alias("month"), "amount"
    )
    per_agr = m.groupBy("agr_id", F.greatest(F.col("month"), F.date_sub(lo, 1)).alias("month")).agg(
        F.sum("amount").alias("net"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("inc"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).alias("dec"),
    )
    per_branch = (
        per_agr.join(agreements.select("agr_id", "branch_id"), "agr_id")
        .groupBy("branch_id", "month")
        .agg(F.sum("net").alias("net"), F.sum("inc").alias("inc"), F.sum("dec").alias("dec"))
    )
    branches = agreements.select("branch_id").distinct()
    months = branches.select("branch_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = per_branch.where(F.col("month") < lo).select("branch_id", F.col("net").alias("before"))
    grid = (
        months.join(per_branch.where(F.col("month") >= lo), ["branch_id", "month"], "left")
        .join(before, "branch_id", "left")
    )
    w = Window.partitionBy("branch_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = nz(F.col("before")) + F.sum(nz(F.col("net"))).over(w)
    out = grid.select(
        "branch_id", "month", closing.alias("closing"), nz(F.col("inc")).alias("increase"),
        nz(F.col("dec")).alias("decrease"),
    )
    return out.select(
        "branch_id",
        "month",
        (F.col("closing") - F.col("increase") + F.col("decrease")).cast(MONEY).alias("opening"),
        F.col("increase").cast(MONEY).alias("increase"),
        F.col("decrease").cast(MONEY).alias("decrease"),
        F.col("closing").cast(MONEY).alias("closing"),
    )


def fee_income_by_month(agreements: DataFrame, dues: DataFrame) -> DataFrame:
    """Regular fee charges per due month, branch and fee, with what was paid and what remains.

    ``month, branch_id, fee_id, n_dues, charged, paid, unpaid``: over the
    schedule's regular (``R``) fee rows, ``charged`` sums ``total``, ``paid``
    sums ``paid`` (NULL as 0) and ``unpaid`` sums each row's positive
    remainder.  Rows are summed per agreement before the join to branches.
    """
    fees = dues.where((F.col("item") == "FEE") & (F.col("row_type") == "R")).select(
        "agr_id", "fee_id", F.trunc("due_date", "MM").alias("month"), "total", "paid"
    )
    per_agr = fees.groupBy("agr_id", "fee_id", "month").agg(
        F.count(F.lit(1)).alias("n_dues"),
        F.sum("total").alias("charged"),
        F.sum(nz(F.col("paid"))).alias("paid"),
        F.sum(F.greatest(F.col("total") - nz(F.col("paid")), F.lit(0))).alias("unpaid"),
    )
    return (
        per_agr.join(agreements.select("agr_id", "branch_id"), "agr_id")
        .groupBy("month", "branch_id", "fee_id")
        .agg(
            F.sum("n_dues").alias("n_dues"),
            F.sum("charged").cast(MONEY).alias("charged"),
            F.sum("paid").cast(MONEY).alias("paid"),
            F.sum("unpaid").cast(MONEY).alias("unpaid"),
        )
    )


def cession_portfolio_summary(
    agreements: DataFrame, moves: DataFrame, events: DataFrame, as_of, seller_marker: str = "КПК"
) -> DataFrame:
    """Purchased loans per seller and signing quarter: count, principal and remaining premium/discount.

    A loan is purchased when it is a cession or its index code is ``цс``; the
    seller is ``marker`` when the agreement number contains
    ``seller_marker``, else ``other``.  ``principal`` sums balance types 1
    and 5 at the date; ``premium_discount`` sums the remaining balances of
    all premium and discount buckets at the date.
    """
    bought = agreements.where(purchased_flag()).select(
        "agr_id",
        F.when(F.col("agr_no").contains(seller_marker), F.lit("marker")).otherwise(F.lit("other")).alias("seller"),
        F.trunc("sign_date", "quarter").alias("sign_quarter"),
    )
    principal = balance_columns(moves, as_of, {"principal": [1, 5]})
    remaining = premium_discount_balance(events, as_of).groupBy("agr_id").agg(F.sum("balance").alias("pd"))
    return (
        bought.join(principal, "agr_id", "left")
        .join(remaining, "agr_id", "left")
        .groupBy("seller", "sign_quarter")
        .agg(
            F.count(F.lit(1)).alias("n_agreements"),
            nz(F.sum("principal")).cast(MONEY).alias("principal"),
            nz(F.sum("pd")).cast(MONEY).alias("premium_discount"),
        )
    )
