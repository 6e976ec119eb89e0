"""Exchange rates: roubles per unit of currency, carried over non-workdays.

``fx_rates`` holds workday rows only and no rouble row.  A rate "as of" a day
is the latest row dated on or before it; the rouble is always 1.

The rate table is small and does not grow with the portfolio, so the daily
calendar built from it is bounded by (currencies x days it spans).  Joins to it
are left to adaptive execution, which broadcasts it once its measured size is
under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.asof import latest
from loanbook.functions.common import RATE, as_date

ROUBLE = "RUR"


def unique_rates(fx: DataFrame) -> DataFrame:
    """One row per (currency, rate_date); repeated rows are copies."""
    return fx.dropDuplicates(["currency", "rate_date"])


def rates_asof(fx: DataFrame, as_of) -> DataFrame:
    """``(currency, rate)`` as of one date, including ``RUR`` at 1."""
    cur = latest(unique_rates(fx), ["currency"], "rate_date", as_of, ["rate"])
    rub = fx.sparkSession.range(1).select(
        F.lit(ROUBLE).alias("currency"), F.lit(1).cast(RATE).alias("rate")
    )
    return cur.where(F.col("currency") != ROUBLE).unionByName(rub)


def workday(fx: DataFrame, day, shift: int) -> Column:
    """The day ``shift`` workdays after ``day`` (before it, if negative; ``day`` itself if 0).

    The rate table is the calendar: a workday has a rate row.  Days beyond its
    ends are not known, so a shift that leaves it fails.
    """
    d = as_date(day)
    if not shift:
        return d
    after = F.col("rate_date") > d if shift > 0 else F.col("rate_date") < d
    order = F.asc("rate_date") if shift > 0 else F.desc("rate_date")
    days = fx.where(after).select("rate_date").distinct().orderBy(order).limit(abs(shift)).collect()
    if len(days) < abs(shift):
        raise ValueError(f"the rate table has fewer than {abs(shift)} workdays beyond {day}")
    return F.lit(days[-1][0])


def rates_with_target(fx: DataFrame, as_of, target: str) -> DataFrame:
    """``(currency, rate, t_rate)`` as of one date, ``t_rate`` being ``target``'s rate.

    The target rate is spread over the rate rows by a window over this
    one-row-per-currency table, so callers meet it with an ordinary equi-join
    on currency instead of a join without keys.
    """
    rates = rates_asof(fx, as_of)
    whole = Window.partitionBy()
    return rates.withColumn(
        "t_rate", F.max(F.when(F.col("currency") == target, F.col("rate"))).over(whole)
    )


def rate_intervals(fx: DataFrame) -> DataFrame:
    """Each rate row with the last day it stays in force (NULL: open-ended)."""
    w = Window.partitionBy("currency").orderBy("rate_date")
    return unique_rates(fx).select(
        "currency",
        "rate_date",
        "rate",
        F.date_sub(F.lead("rate_date").over(w), 1).alias("valid_to"),
    )


def daily_rates(fx: DataFrame, first, last, with_rouble: bool = True) -> DataFrame:
    """One row per (currency, day) in ``[first, last]`` with the carried rate.

    Columns: ``currency, day, rate, rate_date`` (NULL rate and date before a
    currency's first row; ``RUR`` is 1 with a NULL date).
    """
    f, l = as_date(first), as_date(last)
    # Only rates in force at some day of the window: Spark's sequence counts
    # down when its start is after its stop, so intervals that ended before
    # the window must not reach it.
    iv = rate_intervals(fx).where(
        (F.col("rate_date") <= l) & (F.coalesce(F.col("valid_to"), l) >= f)
    )
    covered = iv.select(
        "currency",
        "rate",
        "rate_date",
        F.explode(
            F.sequence(
                F.greatest(F.col("rate_date"), f),
                F.least(F.coalesce(F.col("valid_to"), l), l),
            )
        ).alias("day"),
    )
    currencies = fx.select("currency").distinct()
    if with_rouble:
        currencies = currencies.unionByName(
            fx.sparkSession.range(1).select(F.lit(ROUBLE).alias("currency"))
        ).distinct()
    grid = currencies.select("currency", F.explode(F.sequence(f, l)).alias("day"))
    out = grid.join(covered.where(F.col("currency") != ROUBLE), ["currency", "day"], "left")
    is_rub = F.col("currency") == ROUBLE
    return out.select(
        "currency",
        "day",
        F.when(is_rub, F.lit(1).cast(RATE)).otherwise(F.col("rate")).alias("rate"),
        F.when(is_rub, F.lit(None).cast("date")).otherwise(F.col("rate_date")).alias("rate_date"),
    )
