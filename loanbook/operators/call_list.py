"""The collections desk's call list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, live_at, money, nz
from loanbook.functions.fx import rates_asof
from loanbook.functions.running import numbered
from loanbook.operators.delinquency import interest_days_past_due
from loanbook.operators.statements import debt_line_amounts


def collection_calls_list(
    agreements: DataFrame,
    borrowers: DataFrame,
    dues: DataFrame,
    events: DataFrame,
    history: DataFrame,
    terms: DataFrame,
    moves: DataFrame,
    fx: DataFrame,
    as_of,
) -> DataFrame:
    """Live agreements with interest past due, the oldest and largest debts first.

    ``amount`` is the unpaid interest due before the date, for a purchased loan
    with that taken over from the seller.  Agreements without a phone or a known
    borrower stay.  ``position`` counts from 1 over the whole list.
    """
    d = as_date(as_of)
    days = interest_days_past_due(agreements, dues, events, history, terms, as_of).where("days > 0")
    owed = nz(F.col("total")) - nz(F.col("paid"))
    unpaid = dues.where((F.col("item") == "INT") & (F.col("due_date") < d) & (owed > 0)).groupBy("agr_id").agg(F.sum(owed).alias("unpaid"))
    bought = agreements.where("is_cession")
    taken_over = debt_line_amounts(bought, moves, events, dues.where(F.lit(False)), as_of).select("agr_id", F.col("l14").alias("taken_over"))
    people = borrowers.select("client_id", "name", F.array_compact(F.array("phone1", "phone2", "phone3")).alias("phones"))
    amount = (nz(F.col("unpaid")) + nz(F.col("taken_over"))).cast(MONEY)
    rows = (
        agreements.where(live_at(agreements, d))
        .join(days, "agr_id")
        .join(unpaid, "agr_id", "left")
        .join(taken_over, "agr_id", "left")
        .join(people, "client_id", "left")
        .join(rates_asof(fx, d), "currency", "left")
        .select(
            "agr_id",
            "agr_no",
            "client_id",
            "name",
            F.when(F.size("phones") > 0, F.array_join("phones", ", ")).alias("phones"),
            "days",
            "currency",
            amount.alias("amount"),
            money(amount * F.col("rate")).alias("amount_rub"),
        )
    )
    placed = numbered(rows, [F.desc("days"), F.desc_nulls_last("amount_rub"), F.asc("agr_id")])
    return placed.select(F.col("position").cast("int").alias("position"), *rows.columns)
