"""Loan-loss reserves: weighted reserve shares, Form 808 movements and totals.

The reporting period of each agreement has its own two end dates, so balances
and rates are read per row.  Movements are first summed per (agreement, day)
-- one partial row per agreement and day leaves each map task -- and only
those daily totals meet the one-row-per-agreement period table, which keeps a
very active agreement from dragging its raw rows through the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.asof import latest
from loanbook.functions.common import INTEREST_TYPES, MONEY, as_date, live_at, money, nz, prorated, unique_rows, within_months
from loanbook.functions.fx import daily_rates, rates_asof, workday
from loanbook.operators.accounts import agreement_links, latest_account_rows
from loanbook.operators.ledger import balance_columns

COEF = "decimal(18,8)"


def _to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def report_period(report_date, mode: int = 0) -> tuple[dt.date, dt.date]:
    """``(B, E)``: E is the last day of the month before the report date; B starts
    the 3 (mode 0) or 12 (mode 1) calendar months ending at E."""
    if mode not in (0, 1):
        raise ValueError(f"unknown reserve period mode {mode!r}")
    r = _to_date(report_date)
    e = r.replace(day=1) - dt.timedelta(days=1)
    months = 3 if mode == 0 else 12
    y, m = e.year, e.month - (months - 1)
    while m <= 0:
        m += 12
        y -= 1
    return dt.date(y, m, 1), e


def weighted_reserve(
    agreements: DataFrame,
    moves: DataFrame,
    terms: DataFrame,
    fx: DataFrame,
    balances: DataFrame,
    as_of,
    rate_shift: int = 0,
) -> DataFrame:
    """Each loan account's pro-rata share of its agreement's reserve.

    ``full`` = principal (cession: 701 + 711 + 5, else 1 + 5) at D-1 in roubles
    at D; ``reserve`` = full x RISK% at D-1; ``share`` = balance x reserve / full.
    ``rate_shift`` takes the exchange rates of another workday, -1 for the one before D.
    """
    d = as_date(as_of)
    prev = F.date_sub(d, 1)
    accts = (
        agreement_links(agreements)
        .where(F.col("role").isin(1, 5))
        .groupBy("agr_id", "account")
        .agg(F.min_by("currency", "pos").alias("currency"))
    )
    rows = latest_account_rows(balances, d).select("account", "currency", "closing")
    bal = balance_columns(moves, prev, {"b1_5": [1, 5], "ces": [701, 711, 5]})
    risk = latest(
        terms.where(F.col("term") == "RISK"), ["agr_id"], "term_date", prev, ["pct"], order=["pct"]
    ).withColumnRenamed("pct", "risk")
    rates = rates_asof(fx, workday(fx, as_of, rate_shift))
    agr = (
        agreements.select("agr_id", "currency", "is_cession")
        .join(bal, "agr_id", "left")
        .join(risk, "agr_id", "left")
        .join(rates, "currency", "left")
    )
    principal = F.when(F.coalesce("is_cession", F.lit(False)), nz(F.col("ces"))).otherwise(nz(F.col("b1_5")))
    full = money(principal * F.col("rate"))
    agr = agr.select("agr_id", full.alias("full"), F.round("risk", 2).alias("risk"))
    reserve = money(F.col("full") * F.col("risk") / 100)
    j = (
        accts.join(rows, ["account", "currency"], "left")
        .join(agr, "agr_id", "left")
        .withColumn("reserve", reserve)
    )
    denom = F.when(F.col("full") == 0, F.lit(1)).otherwise(F.col("full"))
    share = F.when(
        F.col("full").isNull() | F.col("risk").isNull(), F.lit(0)
    ).otherwise(prorated(nz(F.col("closing")), F.col("reserve"), denom))
    return j.select(
        "agr_id",
        "account",
        nz(F.col("closing")).cast(MONEY).alias("balance"),
        F.col("full").cast(MONEY).alias("full"),
        F.col("reserve").cast(MONEY).alias("reserve"),
        share.cast(MONEY).alias("share"),
    )


def reserve_period(
    agreements: DataFrame, terms: DataFrame, fx: DataFrame, report_date, mode: int = 0
) -> DataFrame:
    """Live agreements of the period with clipped ends and FX and reserve rates at both ends."""
    b, e = report_period(report_date, mode)
    lb, le = F.lit(b), F.lit(e)

    def within(c: str) -> Column:
        return (F.col(c) >= lb) & (F.col(c) <= le)

    live = agreements.where(live_at(agreements, e)).select(
        "agr_id",
        "currency",
        F.when(within("sign_date"), F.col("sign_date")).otherwise(lb).alias("period_start"),
        F.when(within("end_date"), F.col("end_date")).otherwise(le).alias("period_end"),
    )
    # Both ends lie in [B, E], so the rate calendar of that window (at most a
    # year of days per currency, from a rate table that does not grow with the
    # book) holds every rate needed; it is small enough to broadcast.
    calendar = F.broadcast(daily_rates(fx, b, e).select("currency", "day", "rate"))
    live = live.join(
        calendar.select("currency", F.col("day").alias("period_start"), F.col("rate").alias("fx_start")),
        ["currency", "period_start"],
        "left",
    ).join(
        calendar.select("currency", F.col("day").alias("period_end"), F.col("rate").alias("fx_end")),
        ["currency", "period_end"],
        "left",
    )
    # Both reserve coefficients in one pass: each agreement meets its own
    # RESCOEF rows once, and the latest row on or before each end wins
    # (ties: the greater value; NULL values sort lowest).
    coef = terms.where(F.col("term") == "RESCOEF").select(
        "agr_id", F.col("term_date").alias("_d"), F.col("pct").alias("_pct")
    )
    keys = ["agr_id", "currency", "period_start", "period_end", "fx_start", "fx_end"]

    def at(end_col: str) -> Column:
        return F.max(F.when(F.col("_d") <= F.col(end_col), F.struct(F.col("_d"), F.col("_pct"))))

    out = (
        live.join(coef, "agr_id", "left")
        .groupBy(*keys)
        .agg(at("period_start")["_pct"].alias("c0"), at("period_end")["_pct"].alias("c1"))
    )

    def floor0(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.greatest(F.col(c), F.lit(0)))

    return out.select(
        "agr_id",
        "period_start",
        "period_end",
        floor0("fx_start").cast("decimal(12,6)").alias("fx_start"),
        floor0("fx_end").cast("decimal(12,6)").alias("fx_end"),
        (F.col("c0") / 100).cast(COEF).alias("coef_start"),
        (F.col("c1") / 100).cast(COEF).alias("coef_end"),
    )


# Loan event types carrying the principal reserve effects: debt, rate, FX.
PRINCIPAL_EFFECT_TYPES = {71: "debt", 72: "rate", 73: "fx"}


def reserve_movement(
    agreements: DataFrame,
    moves: DataFrame,
    events: DataFrame,
    terms: DataFrame,
    fx: DataFrame,
    report_date,
    mode: int = 0,
) -> DataFrame:
    """Form 808 rows: ``agr_id, direction, base, debt_effect, rate_effect, fx_effect``.

    Direction 1 is an increase, 2 a decrease; base 0 is principal, 1 interest.
    Interest effects split ``I1*k1*c1 - I0*k0*c0`` into debt ``(I1-I0)k1c1``,
    rate ``(c1-c0)k1I0`` and FX ``(k1-k0)c0I0``.  Principal effects are the
    positive and negative sums of event types 71-73 within the period.
    """
    periods = reserve_period(agreements, terms, fx, report_date, mode)
    per = periods.select("agr_id", "period_start", "period_end")
    b, e = report_period(report_date, mode)
    moves = within_months(moves, "move_month", last=e).where(F.col("move_date") <= F.lit(e))
    events = within_months(events, "event_month", b, e).where(F.col("event_date").between(F.lit(b), F.lit(e)))
    daily = (
        unique_rows(
            moves.where(F.col("balance_type").isin(list(INTEREST_TYPES))).select(
                "move_id", "agr_id", "move_date", "amount"
            ),
            ["move_id"],
        )
        .groupBy("agr_id", "move_date")
        .agg(F.sum("amount").alias("amount"))
    )
    interest = (
        daily.join(per, "agr_id")
        .groupBy("agr_id")
        .agg(
            nz(F.sum(F.when(F.col("move_date") <= F.col("period_start"), F.col("amount")))).alias("i0"),
            nz(F.sum(F.when(F.col("move_date") <= F.col("period_end"), F.col("amount")))).alias("i1"),
        )
    )
    ev = (
        unique_rows(
            events.where(F.col("event_type").isin(list(PRINCIPAL_EFFECT_TYPES))).select(
                "event_id", "agr_id", "event_type", "event_date", "amount"
            ),
            ["event_id"],
        )
        .groupBy("agr_id", "event_date", "event_type")
        .agg(
            F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("pos"),
            F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("neg"),
        )
    )
    in_period = (F.col("event_date") >= F.col("period_start")) & (F.col("event_date") <= F.col("period_end"))
    principal = (
        ev.join(per, "agr_id")
        .where(in_period)
        .groupBy("agr_id")
        .agg(
            *[
                nz(F.sum(F.when(F.col("event_type") == t, F.col(side)))).alias(f"{name}_{side}")
                for t, name in PRINCIPAL_EFFECT_TYPES.items()
                for side in ("pos", "neg")
            ]
        )
    )
    j = (
        periods.select("agr_id", "fx_start", "fx_end", "coef_start", "coef_end")
        .join(interest, "agr_id", "left")
        .join(principal, "agr_id", "left")
    )
    i0, i1 = nz(F.col("i0")), nz(F.col("i1"))
    k0, k1 = nz(F.col("fx_start")), nz(F.col("fx_end"))
    c0, c1 = nz(F.col("coef_start")), nz(F.col("coef_end"))

    def product(amount: Column, rate: Column, coef: Column) -> Column:
        # These widths keep all 16 places of the product, so money() rounds once. Larger values
        # (an amount of 10**13, a rate of 10**5) fail instead of losing digits.
        return amount.cast("decimal(15,2)") * (rate.cast("decimal(11,6)") * coef.cast("decimal(10,8)"))

    effects = {
        "debt": product(i1 - i0, k1, c1),
        "rate": product(i0, k1, c1 - c0),
        "fx": product(i0, k1 - k0, c0),
    }
    j = j.select(
        "agr_id",
        *[money(v).alias(f"int_{k}") for k, v in effects.items()],
        *[money(nz(F.col(f"{k}_pos"))).alias(f"pr_{k}_pos") for k in ("debt", "rate", "fx")],
        *[money(F.abs(nz(F.col(f"{k}_neg")))).alias(f"pr_{k}_neg") for k in ("debt", "rate", "fx")],
    )
    zero = F.lit(0).cast(MONEY)

    def up(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c)).otherwise(zero)

    def down(c: str) -> Column:
        return F.when(F.col(c) < 0, -F.col(c)).otherwise(zero)

    def row(direction: int, base: int, debt: Column, rate: Column, fxe: Column) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            F.lit(base).alias("base"),
            debt.cast(MONEY).alias("debt_effect"),
            rate.cast(MONEY).alias("rate_effect"),
            fxe.cast(MONEY).alias("fx_effect"),
        )

    rows = F.array(
        row(1, 0, F.col("pr_debt_pos"), F.col("pr_rate_pos"), F.col("pr_fx_pos")),
        row(2, 0, F.col("pr_debt_neg"), F.col("pr_rate_neg"), F.col("pr_fx_neg")),
        row(1, 1, up("int_debt"), up("int_rate"), up("int_fx")),
        row(2, 1, down("int_debt"), down("int_rate"), down("int_fx")),
    )
    return j.select("agr_id", F.inline(rows)).where(
        (F.col("debt_effect") != 0) | (F.col("rate_effect") != 0) | (F.col("fx_effect") != 0)
    ).select(
        "agr_id",
        F.col("direction").cast("int").alias("direction"),
        F.col("base").cast("int").alias("base"),
        "debt_effect",
        "rate_effect",
        "fx_effect",
    )


# Reserve event types and the default set of charging types.
RESERVE_EVENT_TYPES = tuple(range(51, 55)) + tuple(range(151, 159)) + tuple(range(251, 255))
CHARGE_TYPES = (51, 53, 151, 153, 155, 157, 251, 253)
# Account prefixes of reserve charges and releases, and of reserve accounts.
CHARGE_ACCOUNT_PREFIX = "70606810"
RELEASE_ACCOUNT_PREFIX = "70601810"
RESERVE_ACCOUNT_PREFIX = "47425"


def reserve_totals(
    agreements: DataFrame,
    events: DataFrame,
    postings: DataFrame,
    begin,
    end,
    charge_types: Sequence[int] = CHARGE_TYPES,
) -> DataFrame:
    """One row ``charged, released`` over ``[begin, end]`` (postings: ``[begin, end)``)."""
    b, e = as_date(begin), as_date(end)
    live = agreements.where(live_at(agreements, e)).select("agr_id")
    events = within_months(events, "event_month", b, e)
    ev = unique_rows(
        events.where(
            F.col("event_type").isin(list(RESERVE_EVENT_TYPES))
            & (F.col("event_date") >= b)
            & (F.col("event_date") <= e)
        ).select("event_id", "agr_id", "event_type", "trn_id", "trn_sub"),
        ["event_id"],
    ).join(live, "agr_id", "left_semi")
    # A linked posting may be dated outside the window, so this leg reads all postings.
    # Only those that an event points to are de-duplicated.
    link = ["trn_id", "trn_sub"]
    post = unique_rows(postings.select(*link, "amount").join(ev.select(*link), link, "left_semi"), link)
    linked = ev.join(post, ["trn_id", "trn_sub"]).select(
        F.when(F.col("event_type").isin(list(charge_types)), F.col("amount")).alias("charged"),
        F.when(~F.col("event_type").isin(list(charge_types)), F.col("amount")).alias("released"),
    )
    window = (F.col("trn_date") >= b) & (F.col("trn_date") < e)
    charge = (
        F.col("debit_account").startswith(CHARGE_ACCOUNT_PREFIX)
        & F.col("credit_account").startswith(RESERVE_ACCOUNT_PREFIX)
    )
    release = (
        F.col("credit_account").startswith(RELEASE_ACCOUNT_PREFIX)
        & F.col("debit_account").startswith(RESERVE_ACCOUNT_PREFIX)
    )
    # Copies are identical, so the window and account tests can run before de-duplication
    # and reach the scan (and the month folders, when postings are stored by month).
    in_window = within_months(postings, "trn_month", b, e).where(window & (charge | release))
    direct = unique_rows(
        in_window.select("trn_id", "trn_sub", "debit_account", "credit_account", "amount"), ["trn_id", "trn_sub"]
    ).select(
        F.when(charge, F.col("amount")).alias("charged"),
        F.when(release & ~charge, F.col("amount")).alias("released"),
    )
    both = linked.unionByName(direct)
    return both.agg(
        nz(F.sum("charged")).cast(MONEY).alias("charged"),
        nz(F.sum("released")).cast(MONEY).alias("released"),
    )


def reserve_movement_totals(agreements: DataFrame, movement: DataFrame) -> DataFrame:
    """Form 808 bottom lines: the movement rows summed per branch, direction and base.

    ``branch_id, direction, base, n_agreements, debt_effect, rate_effect,
    fx_effect``.  One grouped aggregate over the movement rows, which carry at
    most four rows per agreement.
    """
    return (
        movement.join(agreements.select("agr_id", "branch_id"), "agr_id")
        .groupBy("branch_id", "direction", "base")
        .agg(
            F.countDistinct("agr_id").alias("n_agreements"),
            F.sum("debt_effect").cast(MONEY).alias("debt_effect"),
            F.sum("rate_effect").cast(MONEY).alias("rate_effect"),
            F.sum("fx_effect").cast(MONEY).alias("fx_effect"),
        )
    )


def reserve_coefficient_changes(agreements: DataFrame, terms: DataFrame, moves: DataFrame, fx: DataFrame, month) -> DataFrame:
    """Live agreements whose reserve coefficient changed within a month, with the effect on their reserve.

    The coefficients are those of the last days of the month before and of the
    month.  Each effect is their difference times the debt in roubles at the
    month's end, rounded once; below 0 it releases reserve.
    """
    end = F.last_day(as_date(month))
    before = F.date_sub(F.trunc(end, "MM"), 1)
    row = F.struct("term_date", "pct")
    pct = terms.where((F.col("term") == "RESCOEF") & (F.col("term_date") <= end)).groupBy("agr_id").agg(
        F.max(F.when(F.col("term_date") <= before, row))["pct"].alias("old"), F.max(row)["pct"].alias("new")
    )
    changed = pct.where(nz(F.col("old")) != nz(F.col("new")))
    debt = balance_columns(moves, end, {"own": [1, 5], "bought": [701, 711, 5], "interest": INTEREST_TYPES})
    live = agreements.where(live_at(agreements, end)).select("agr_id", "branch_id", "currency", "is_cession")
    j = live.join(changed, "agr_id").join(debt, "agr_id", "left").join(rates_asof(fx, end), "currency", "left")
    # Per cent of roubles are kopecks; these widths keep every digit of the product.
    step = (nz(F.col("new")) - nz(F.col("old"))).cast("decimal(9,6)")
    principal = F.when(F.col("is_cession"), F.col("bought")).otherwise(F.col("own"))

    def effect(amount: Column) -> Column:
        kopecks = F.round(nz(amount).cast("decimal(16,2)") * F.col("rate").cast("decimal(10,6)") * step, 0)
        return (kopecks / 100).cast(MONEY)

    return j.select(
        "agr_id",
        "branch_id",
        (F.col("old") / 100).cast(COEF).alias("old_coef"),
        (F.col("new") / 100).cast(COEF).alias("new_coef"),
        effect(principal).alias("principal_effect"),
        effect(F.col("interest")).alias("interest_effect"),
    )
