"""Column helpers shared by every operator.

All helpers build JVM-side expressions; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.session import ensure_checkpoint_dir

MONEY = "decimal(22,2)"
RATE = "decimal(12,6)"

# Balance types that carry interest on the ledger.
INTEREST_TYPES = (6, 10, 101, 106)


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))


def money(col: Column) -> Column:
    """Round half up to kopecks and type as money."""
    return F.round(col, 2).cast(MONEY)


def per_rate(roubles: Column, rate: Column) -> Column:
    """Roubles in another currency, with enough places to round once afterwards.

    Spark cuts a wide decimal quotient to 6 places, which can turn a value just
    under half a kopeck into one above it; the narrower dividend leaves 12.
    Amounts of 10**20 roubles or more fail instead of losing digits.
    """
    return roubles.cast("decimal(28,8)") / rate


def prorated(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` in money, rounded half up once.

    Whole kopecks are divided, so no digit of the quotient is cut before it is
    rounded.  Amounts of 10**16 or more fail instead of losing digits.
    """
    a, p, w = ((F.abs(c) * 100).cast("decimal(18,0)") for c in (amount, part, whole))
    kopecks = F.call_function("div", (a * p * 2 + w).cast("decimal(38,0)"), w * 2)
    sign = F.signum(amount) * F.signum(part) * F.signum(whole)
    return (kopecks * sign.cast("int") / 100).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def nz(col: Column) -> Column:
    """NULL counts as zero."""
    return F.coalesce(col, F.lit(0))


def unique_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies.

    Spark plans this as a hash aggregate on the key with a map-side partial
    step, so redelivered copies collapse before the shuffle.
    """
    return df.dropDuplicates(keys)


def live_at(agreements: DataFrame, day) -> Column:
    """Agreement is live on ``day``: signed by then and active, or closed later."""
    d = as_date(day)
    return (F.col("sign_date") <= d) & (
        (F.col("status") == 2) | ((F.col("status") == 3) & (F.col("close_date") > d))
    )


def within_months(df: DataFrame, month_col: str, first=None, last=None) -> DataFrame:
    """Also bound the month partition column, when the table has one.

    A table stored partitioned by month carries ``month_col`` (the first day
    of the row's month); bounding it by the months of ``first`` and ``last``
    lets Spark skip whole month folders.  Tables without it are unchanged.
    """
    if month_col not in df.columns:
        return df
    if first is not None:
        df = df.where(F.col(month_col) >= F.trunc(as_date(first), "MM"))
    if last is not None:
        df = df.where(F.col(month_col) <= F.trunc(as_date(last), "MM"))
    return df


def first_of_month(col: Column) -> Column:
    return F.trunc(col, "MM")


def fee_list(agreements: DataFrame) -> DataFrame:
    """The agreement's fees list as rows, keeping the first entry per fee id."""
    fees = agreements.select("agr_id", F.posexplode("fees").alias("pos", "fee"))
    first = fees.groupBy("agr_id", F.col("fee.fee_id").alias("fee_id")).agg(
        F.min_by("fee", "pos").alias("fee")
    )
    return first.select(
        "agr_id",
        "fee_id",
        F.col("fee.name").alias("name"),
        F.col("fee.fee_type").alias("fee_type"),
        F.col("fee.mode").alias("mode"),
        F.col("fee.base_code").alias("base_code"),
        F.col("fee.period_code").alias("period_code"),
        F.col("fee.pct").alias("pct"),
        F.col("fee.amount").alias("amount"),
        F.col("fee.currency").alias("currency"),
    )


def stored_day(instant: Column) -> Column:
    """The calendar day of an instant as the extract states it, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the checkpoint folder, which all executors share.

    A lost executor costs no recomputation, and files that ``df`` was read from
    may be replaced afterwards.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
