"""Data-quality and reconciliation reports over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.common import INTEREST_TYPES, MONEY, money, nz, stored_day, unique_rows
from loanbook.functions.fx import rates_asof
from loanbook.operators import accounts
from loanbook.operators.ledger import balance_columns


def _arrivals(df: DataFrame, source: str, id_col: str, date_col: str, lag: int) -> DataFrame:
    """Per arrival day: rows, copies, late first arrivals and the largest delay.

    Two grouped aggregates instead of a window: rows and delays per arrival
    day straight from the feed, and each id's first arrival (its copies are
    identical, so the earliest ``loaded_at`` and its business date suffice).
    Copies of a day are its rows less the ids that first arrived that day.
    """
    load_day = stored_day(F.col("loaded_at"))
    delay = F.datediff(load_day, F.col(date_col))
    per_day = df.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.greatest(delay, F.lit(0))).cast("int").alias("max_lag_days"),
    )
    first = df.groupBy(id_col).agg(F.min(F.struct("loaded_at", F.col(date_col).alias("d"))).alias("f"))
    first_day = stored_day(F.col("f.loaded_at"))
    firsts = first.groupBy(first_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_first"),
        F.sum(F.when(F.datediff(first_day, F.col("f.d")) > lag, 1).otherwise(0)).cast("long").alias("n_late"),
    )
    return per_day.join(firsts, "load_day", "left").select(
        F.lit(source).alias("source"),
        "load_day",
        "n_rows",
        (F.col("n_rows") - F.coalesce("n_first", F.lit(0))).cast("long").alias("n_copies"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        "max_lag_days",
    )


def late_arrival_report(moves: DataFrame, events: DataFrame, lag: int = 2) -> DataFrame:
    """Per source and arrival day: rows, redelivered copies, late first arrivals, largest delay."""
    return _arrivals(moves, "balance_moves", "move_id", "move_date", lag).unionByName(
        _arrivals(events, "loan_events", "event_id", "event_date", lag)
    )


def event_posting_reconciliation(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Events whose posting link is missing (``no link``), dangling, or differs in ``amount``.

    Events without a complete link never meet the postings: a fifth of all
    events may lack one, and an outer join would hash every NULL key into
    the same task.  Only fully linked events are joined.
    """
    ev = unique_rows(
        events.select("event_id", "agr_id", "event_type", "amount", "trn_id", "trn_sub"), ["event_id"]
    )
    post = unique_rows(postings.select("trn_id", "trn_sub", "amount"), ["trn_id", "trn_sub"]).select(
        "trn_id", "trn_sub", F.col("amount").alias("posting_amount")
    )
    linked = F.col("trn_id").isNotNull() & F.col("trn_sub").isNotNull()
    unmatched = ev.where(~linked).select(
        "event_id",
        "agr_id",
        "event_type",
        F.when(F.col("trn_id").isNull(), F.lit("no link")).otherwise(F.lit("dangling")).alias("status"),
        "amount",
        F.lit(None).cast(MONEY).alias("posting_amount"),
    )
    joined = ev.where(linked).join(post, ["trn_id", "trn_sub"], "left")
    status = F.when(F.col("posting_amount").isNull(), F.lit("dangling")).when(
        F.col("posting_amount") != F.abs(F.col("amount")), F.lit("amount")
    )
    matched = joined.select(
        "event_id",
        "agr_id",
        "event_type",
        status.alias("status"),
        "amount",
        F.when(status == "amount", F.col("posting_amount")).cast(MONEY).alias("posting_amount"),
    )
    return (
        unmatched.unionByName(matched)
        .where(F.col("status").isNotNull())
        .select(
            "event_id",
            "agr_id",
            "event_type",
            "status",
            F.col("amount").cast(MONEY).alias("event_amount"),
            "posting_amount",
        )
    )


def account_turnover_by_month(postings: DataFrame) -> DataFrame:
    """Debit and credit turnover of every account per month.

    A posting that debits and credits the same account counts on both sides
    but once in ``n_postings``.
    """
    p = unique_rows(
        postings.select("trn_id", "trn_sub", "trn_date", "debit_account", "credit_account", "amount"),
        ["trn_id", "trn_sub"],
    )
    month = F.trunc("trn_date", "MM")
    sides = F.array(
        F.struct(
            F.col("debit_account").alias("account"),
            F.col("amount").alias("debit"),
            F.lit(None).cast(MONEY).alias("credit"),
            F.lit(1).alias("n"),
        ),
        F.struct(
            F.col("credit_account").alias("account"),
            F.lit(None).cast(MONEY).alias("debit"),
            F.col("amount").alias("credit"),
            F.when(F.col("credit_account") == F.col("debit_account"), 0).otherwise(1).alias("n"),
        ),
    )
    rows = p.select(month.alias("month"), F.inline(sides))
    return rows.groupBy("account", "month").agg(
        F.coalesce(F.sum("debit"), F.lit(0)).cast(MONEY).alias("debit"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast(MONEY).alias("credit"),
        F.sum("n").cast("long").alias("n_postings"),
    )


def ledger_account_breaks(agreements: DataFrame, moves: DataFrame, balances: DataFrame, fx: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Agreements whose ledger balance differs from their linked accounts, in roubles.

    ``agr_id, measure, ledger, accounts, difference``: one row per agreement and
    measure (principal, overdue, interest) with a difference.  An agreement
    without accounts shows its whole ledger balance.
    """
    sides = {
        "principal": (accounts.principal_on_accounts, "principal", [1, 701]),
        "overdue": (accounts.overdue_principal_on_accounts, "overdue_principal", [5, 711]),
        "interest": (accounts.interest_on_accounts, "interest", INTEREST_TYPES),
    }
    ledger = balance_columns(moves, as_of, {name: types for name, (_, _, types) in sides.items()})
    j = agreements.select("agr_id", "currency").join(ledger, "agr_id", "left").join(rates_asof(fx, as_of), "currency", "left")
    rows = []
    for name, (on_accounts, column, _) in sides.items():
        own = on_accounts(agreements, balances, fx, terms, as_of, ces=False)
        j = j.join(own.select("agr_id", F.col(column).alias(f"{name}_accounts")), "agr_id")
        booked = money(nz(F.col(name) * F.col("rate")))
        held = F.col(f"{name}_accounts")
        rows.append(F.struct(F.lit(name).alias("measure"), booked.alias("ledger"), held.alias("accounts"), (booked - held).cast(MONEY).alias("difference")))
    return j.select("agr_id", F.inline(F.array(*rows))).where("difference != 0")
