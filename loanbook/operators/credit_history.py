"""The monthly report of retail loans to the credit bureau."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, nz
from loanbook.operators.delinquency import month_ends, overdue_episodes
from loanbook.operators.ledger import balance_columns

#: Marks of a month by the age in days of the oldest overdue debt at its end; 1 stands for a month without any.
DISCIPLINE = ((120, "5"), (90, "4"), (60, "3"), (30, "2"), (1, "A"))


def reported_agreements(agreements: DataFrame, month_end) -> DataFrame:
    """Agreements signed by the month end that are active, or were closed in that month or later."""
    e = as_date(month_end)
    open_or_just_closed = (F.col("status") == 2) | ((F.col("status") == 3) & (F.col("close_date") >= F.trunc(e, "MM")))
    return agreements.where((F.col("sign_date") <= e) & open_or_just_closed)


def overdue_marks(history: DataFrame, month_end) -> DataFrame:
    """``agr_id, marks``: a map from each month end with overdue principal or interest to its mark.

    An episode counts where no earlier one is still open, so an agreement has at
    most one row per month, however many episodes overlap.
    """
    e = as_date(month_end)
    episodes = overdue_episodes(history.where(F.col("kind").isin("A", "I")), month_end)
    open_until = F.date_sub(F.coalesce(F.least("close_date", F.date_add(e, 1)), F.date_add(e, 1)), 1)
    earlier = Window.partitionBy("agr_id").orderBy("start_date", F.desc("until")).rowsBetween(Window.unboundedPreceding, -1)
    oldest = (
        episodes.select("agr_id", "start_date", open_until.alias("until"))
        .withColumn("since", F.greatest("start_date", F.date_add(F.max("until").over(earlier), 1)))
        .where("since <= until")
    )
    months = oldest.select("agr_id", "start_date", "until", F.explode(month_ends(F.col("since"), F.col("until"))).alias("month_end"))
    days = F.datediff("month_end", "start_date") + 1
    mark = F.coalesce(*[F.when(days >= least, F.lit(sign)) for least, sign in DISCIPLINE])
    months = months.where("month_end <= until").select("agr_id", F.struct("month_end", mark.alias("mark")).alias("entry"))
    return months.groupBy("agr_id").agg(F.map_from_entries(F.collect_list("entry")).alias("marks"))


def credit_history_export(agreements: DataFrame, borrowers: DataFrame, moves: DataFrame, history: DataFrame, month_end) -> DataFrame:
    """Each retail loan with its borrower's identity, debt, and a mark for every month since signing, latest first.

    ``month_end`` is the reported month's last day.  Amounts are in agreement
    currency; ``close_date`` is NULL if it lies after that day.
    """
    e = as_date(month_end)
    people = borrowers.where(F.col("flag").isin(1, 4)).select("client_id", "name", "doc_series", "doc_number", "tax_no")
    debts = balance_columns(moves, month_end, {"debt": [1, 701], "overdue": [5, 711]})
    months = F.sequence(F.trunc(e, "MM"), F.trunc("sign_date", "MM"), F.expr("INTERVAL -1 MONTH"))
    marks = F.transform(months, lambda m: F.coalesce(F.element_at("marks", F.last_day(m)), F.lit("1")))
    return (
        reported_agreements(agreements, month_end)
        .join(people, "client_id")
        .join(debts, "agr_id", "left")
        .join(overdue_marks(history, month_end), "agr_id", "left")
        .select(
            "agr_id",
            "agr_no",
            "client_id",
            "name",
            "doc_series",
            "doc_number",
            "tax_no",
            "sign_date",
            F.when(F.col("close_date") <= e, F.col("close_date")).alias("close_date"),
            "currency",
            nz(F.col("debt")).cast(MONEY).alias("debt"),
            nz(F.col("overdue")).cast(MONEY).alias("overdue"),
            F.array_join(marks, "").alias("history"),
        )
    )
