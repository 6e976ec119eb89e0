"""Revaluation of foreign-currency principal at the official exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, money, nz
from loanbook.functions.fx import ROUBLE, daily_rates
from loanbook.operators.ledger import moves_asof

#: Wide enough for a currency's rate and the sum of its rises or falls; its product with money keeps all digits.
_RATE_SUM, _ROUBLES = "decimal(15,6)", "decimal(30,8)"


def rate_paths(fx: DataFrame, first, last) -> DataFrame:
    """``currency, day, rate, up, down``: each day's rate, and how far it has risen and fallen since ``first``.

    Days off keep the rate of the workday before; it is 0 before a currency's first rate.
    """
    order = Window.partitionBy("currency").orderBy("day")  # a calendar per currency, which doesn't grow with the book
    daily = daily_rates(fx, first, last, with_rouble=False).withColumn("rate", nz(F.col("rate")).cast("decimal(12,6)"))
    step = F.coalesce(F.col("rate") - F.lag("rate").over(order), F.lit(0))
    daily = daily.withColumn("step", step)
    up, down = (F.sum(F.greatest(sign * F.col("step"), F.lit(0))).over(order).cast(_RATE_SUM) for sign in (1, -1))
    return daily.select("currency", "day", "rate", up.alias("up"), down.alias("down"))


def currency_revaluation_by_month(agreements: DataFrame, moves: DataFrame, fx: DataFrame, first_month, last_month) -> DataFrame:
    """Gains and losses from revaluing principal daily: ``agr_id, month, opening, moves, gain, loss, closing``.

    A day's effect is the debt of the evening before times the day's change of
    the rate.  While the debt stays the same its gains are the debt times the
    rises of the rate, so rows are made for days with movements and month ends
    only.  All amounts are roubles; months in which all are 0 have no row.
    """
    first, last = F.trunc(as_date(first_month), "MM"), F.last_day(as_date(last_month))
    before = F.date_sub(first, 1)
    foreign = agreements.where(F.col("currency") != ROUBLE).select("agr_id", "currency", "is_cession")
    counted = F.when(F.col("is_cession"), F.col("balance_type").isin(5, 701, 711)).otherwise(F.col("balance_type").isin(1, 5))
    own = moves_asof(moves, last, [1, 5, 701, 711]).join(foreign, "agr_id").where(counted)
    changes = own.select("agr_id", "currency", F.greatest("move_date", before).alias("day"), "amount")
    month_starts = F.sequence(first, F.date_add(last, 1), F.expr("INTERVAL 1 MONTH"))
    ends = foreign.select("agr_id", "currency", F.explode(F.transform(month_starts, lambda m: F.date_sub(m, 1))).alias("day"))
    rows = changes.unionByName(ends.withColumn("amount", F.lit(0).cast(MONEY)))
    days = rows.groupBy("agr_id", "currency", "day").agg(F.sum("amount").cast(MONEY).alias("amount"))
    days = days.join(rate_paths(fx, before, last), ["currency", "day"])

    order = Window.partitionBy("agr_id").orderBy("day")
    debt = F.sum("amount").over(order).cast(MONEY)
    days = days.select(
        "*", debt.alias("debt"), (F.col("up") - F.lag("up").over(order)).cast(_RATE_SUM).alias("rise"), (F.col("down") - F.lag("down").over(order)).cast(_RATE_SUM).alias("fall")
    )
    held = (F.col("debt") - F.col("amount")).cast(MONEY)  # since the row before
    rise, fall = F.col("rise"), F.col("fall")

    def total(value: Column, name: str) -> Column:
        return F.sum(value).cast(_ROUBLES).alias(name)

    months = days.where(F.col("day") >= first).groupBy("agr_id", F.trunc("day", "MM").alias("month")).agg(
        total(F.col("amount") * F.col("rate"), "moves"),
        total(F.abs(held) * F.when(held > 0, rise).otherwise(fall), "gain"),
        total(F.abs(held) * F.when(held > 0, fall).otherwise(rise), "loss"),
        total(F.when(F.col("day") == F.last_day("day"), F.col("debt") * F.col("rate")), "closing"),
    )
    months = months.withColumn("opening", F.col("closing") - F.col("moves") - F.col("gain") + F.col("loss"))
    amounts = ("opening", "moves", "gain", "loss", "closing")
    rounded = months.select("agr_id", "month", *[money(F.col(c)).alias(c) for c in amounts])
    return rounded.where(" or ".join(f"{c} != 0" for c in amounts))
