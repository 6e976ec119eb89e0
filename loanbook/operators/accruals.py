"""Interest recomputed from the histories of principal and rates.

Both are held as changes: movements change an agreement's principal, new
conditions change its rate.  Merged by day they cut the calendar into
stretches in which principal and rate are constant, so interest is a product
per stretch, never a row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, RATE, as_date, money, nz, per_rate, within_months
from loanbook.operators.ledger import moves_asof
from loanbook.operators.terms import RATE_COMPONENTS

#: Own and purchased principal that is not overdue.
PRINCIPAL_TYPES = (1, 701)
#: Own and purchased overdue principal.
OVERDUE_PRINCIPAL_TYPES = (5, 711)


def rate_changes(terms: DataFrame, names=RATE_COMPONENTS) -> DataFrame:
    """``agr_id, day, rate``: by how much the sum of the named conditions changes on each day.

    Of several rows of one condition on a day the greatest pct counts; a
    missing or NULL one adds 0.
    """
    rows = terms.where(F.col("term").isin(list(names))).groupBy("agr_id", "term", "term_date").agg(nz(F.max("pct")).alias("pct"))
    before = F.lag("pct").over(Window.partitionBy("agr_id", "term").orderBy("term_date"))
    return rows.select("agr_id", F.col("term_date").alias("day"), (F.col("pct") - nz(before)).cast(RATE).alias("rate"))


def constant_stretches(principal: DataFrame, rates: DataFrame, first, last) -> DataFrame:
    """``agr_id, day, until, principal, rate``: longest stretches up to ``last`` in which both are constant and above 0.

    ``principal`` and ``rates`` hold changes per ``agr_id, day``; those that cancel
    out within a day split nothing.  Changes before ``first`` (None: no such day)
    count on that day, so an agreement has at most one row a day.
    """
    hi = as_date(last)
    changes = principal.select("agr_id", "day", "principal", F.lit(0).cast(RATE).alias("rate")).unionByName(
        rates.select("agr_id", "day", F.lit(0).cast(MONEY).alias("principal"), "rate")
    )
    days = (
        changes.where(F.col("day") <= hi)
        .groupBy("agr_id", (F.col("day") if first is None else F.greatest("day", as_date(first))).alias("day"))
        .agg(F.sum("principal").alias("principal"), F.sum("rate").alias("rate"))
        .where("principal != 0 or rate != 0")
    )
    order = Window.partitionBy("agr_id").orderBy("day")
    return days.select(
        "agr_id",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), hi).alias("until"),
        F.sum("principal").over(order).cast(MONEY).alias("principal"),
        F.sum("rate").over(order).cast(RATE).alias("rate"),
    ).where("principal > 0 and rate > 0")


def interest_accrual_by_month(moves: DataFrame, terms: DataFrame, first_month, last_month) -> DataFrame:
    """Interest that each agreement accrues per month: ``agr_id, month, days, interest``.

    A day accrues principal x rate / 100 / days of its year, on the principal
    of the evening before and the rate of the day.  Months without an accruing
    day have no row; interest is rounded once.
    """
    first, last = F.trunc(as_date(first_month), "MM"), F.last_day(as_date(last_month))
    daily = moves_asof(moves, F.date_sub(last, 1), PRINCIPAL_TYPES).groupBy("agr_id", F.date_add("move_date", 1).alias("day"))
    stretches = constant_stretches(daily.agg(F.sum("amount").cast(MONEY).alias("principal")), rate_changes(terms), first, last)
    month = F.explode(F.sequence(F.trunc("day", "MM"), F.trunc("until", "MM"), F.expr("INTERVAL 1 MONTH")))
    pieces = stretches.select("*", month.alias("month"))
    days = F.datediff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1
    pieces = pieces.select("agr_id", "month", days.alias("days"), (F.col("principal") * F.col("rate")).cast("decimal(28,8)").alias("yearly"))
    sums = pieces.groupBy("agr_id", "month").agg(
        F.sum("days").cast("int").alias("days"), F.sum((F.col("yearly") * F.col("days").cast("decimal(2,0)"))).alias("due")
    )
    return sums.select("agr_id", "month", "days", money(per_rate(F.col("due"), _yearly_parts(F.col("month")))).alias("interest"))


def _yearly_parts(day: Column) -> Column:
    """100 times the days of the day's year: what principal x per cent x days is divided by."""
    return (F.dayofyear(F.last_day(F.add_months(F.trunc(day, "YEAR"), 11))) * 100).cast("decimal(5,0)")


def overdue_rate_changes(terms: DataFrame, moves: DataFrame, as_of) -> DataFrame:
    """``agr_id, day, rate``: by how much the overdue rate changes on each day up to ``as_of``.

    The rate is the latest one of the highest tranche that has had a movement.
    A tranche takes over on its first movement, so an agreement has few periods
    and each meets only its own tranche's conditions.
    """
    seen = (
        within_months(moves, "move_month", last=as_of)
        .where(F.col("move_date") <= as_date(as_of))
        .groupBy("agr_id", "part")
        .agg(F.min("move_date").alias("since"))
    )
    earlier = Window.partitionBy("agr_id").orderBy("since", F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    top = seen.withColumn("higher", F.max("part").over(earlier)).where("higher is null or part > higher")
    top = top.withColumn("replaced", F.lead("since").over(Window.partitionBy("agr_id").orderBy("since"))).drop("higher")
    known = terms.where(F.col("term") == "OVDRATE").groupBy("agr_id", "part", "term_date").agg(F.max("pct").alias("pct"))
    known = known.withColumn("changed", F.lead("term_date").over(Window.partitionBy("agr_id", "part").orderBy("term_date")))
    start, end = F.greatest("since", "term_date"), F.least("replaced", "changed")
    periods = top.join(known, ["agr_id", "part"]).where(F.col("pct").isNotNull() & (end.isNull() | (start < end)))
    edges = F.array(
        F.struct(start.alias("day"), F.col("pct").cast(RATE).alias("rate")), F.struct(end.alias("day"), (-F.col("pct")).cast(RATE).alias("rate"))
    )
    return periods.select("agr_id", F.inline(edges)).where("day is not null")


def overdue_claim_calculation(moves: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Interest owed on overdue principal up to ``as_of``, as attached to a court claim.

    One row per longest run of days within a year with the same overdue
    principal (of the evening before) and overdue rate, both above 0:
    ``agr_id, first_day, last_day, days, debt, rate, interest, claim_total``.
    Interest is rounded once per row, and ``claim_total`` adds up the agreement's
    rows in order of time.
    """
    d = as_date(as_of)
    daily = moves_asof(moves, F.date_sub(d, 1), OVERDUE_PRINCIPAL_TYPES).groupBy("agr_id", F.date_add("move_date", 1).alias("day"))
    debt = daily.agg(F.sum("amount").cast(MONEY).alias("principal"))
    stretches = constant_stretches(debt, overdue_rate_changes(terms, moves, as_of), None, as_of)
    years = F.sequence(F.trunc("day", "YEAR"), F.trunc("until", "YEAR"), F.expr("INTERVAL 1 YEAR"))
    runs = stretches.select("*", F.explode(years).alias("year")).select(
        "agr_id",
        F.greatest("day", "year").alias("first_day"),
        F.least("until", F.last_day(F.add_months("year", 11))).alias("last_day"),
        F.col("principal").alias("debt"),
        "rate",
    )
    runs = runs.withColumn("days", F.datediff("last_day", "first_day") + 1)
    due = (F.col("debt") * F.col("rate")).cast("decimal(28,8)") * F.col("days").cast("decimal(3,0)")
    runs = runs.withColumn("interest", money(per_rate(due, _yearly_parts(F.col("first_day")))))
    so_far = Window.partitionBy("agr_id").orderBy("first_day")
    total = F.sum("interest").over(so_far).cast(MONEY).alias("claim_total")
    return runs.select("agr_id", "first_day", "last_day", F.col("days").cast("int").alias("days"), "debt", "rate", "interest", total)
