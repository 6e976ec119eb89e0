"""A maintained history of month-end ledger balances, corrected by late movements.

The job keeps two tables: the movements taken in so far, by month, and the
balances of every month end.  A load adds the movements that are not stored
yet and rebuilds the months from the earliest one they reach: balances of the
month end before it, plus the stored movements since.  Closed months before
that are neither read nor written, so the cost of a load follows how far back
its movements reach, not the length of the history.

Each load first notes the month from which it changes the history, and marks
the note as done at its end.  The next load also rebuilds what a stopped one
left open, so the balances always agree with the stored movements.  One load
may run at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, materialize
from loanbook.sources.sinks import append, overwrite_partitions, partitions_touched, read_if_exists, unstored

MOVES_SCHEMA = f"move_id BIGINT, agr_id BIGINT, balance_type INT, amount {MONEY}, move_month DATE"
HISTORY_SCHEMA = f"agr_id BIGINT, balance_type INT, balance {MONEY}, month_end DATE"
NOTES_SCHEMA = "load STRING, first_month DATE, done BOOLEAN"
PAIR = ["agr_id", "balance_type"]


def load_month_ends(moves: DataFrame, path: str, last=None) -> DataFrame:
    """Take ``moves`` into the history under ``path``; return it through the month end ``last``.

    ``last`` defaults to the end of the latest movement's month.  Movements are
    told apart by ``move_id``; loading one again changes nothing.  Those
    without an id or a date are left out.

    Columns: ``agr_id, balance_type, month_end, balance``, from the month of the
    pair's first movement on.
    """
    spark = moves.sparkSession
    taken, notes = f"{path}/moves", f"{path}/notes"
    rows = moves.where(F.col("move_id").isNotNull() & F.col("move_date").isNotNull()).select(
        "move_id", *PAIR, "amount", F.trunc("move_date", "MM").alias("move_month")
    )
    new = materialize(unstored(rows, taken, MOVES_SCHEMA, "move_month", ["move_id"]))
    changed = partitions_touched(new, "move_month")
    load = uuid.uuid4().hex
    if changed:
        _note(spark, notes, load, min(changed), done=False)
        append(new, taken, "move_month")

    stored = read_if_exists(spark, taken, MOVES_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], HISTORY_SCHEMA).select(*PAIR, "month_end", "balance")
    latest = stored.agg(F.max("move_month")).first()[0]
    until = as_date(last) if last is not None else F.last_day(F.lit(latest))
    _rebuild(spark, path, stored, latest, last)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/balances")
    return history.where(F.col("month_end") <= until).select(*PAIR, "month_end", "balance")


def _rebuild(spark: SparkSession, path: str, stored: DataFrame, latest: dt.date, last) -> None:
    """Bring the balances up to date from the earliest month that any unfinished load changed."""
    notes = read_if_exists(spark, f"{path}/notes", NOTES_SCHEMA)
    open_loads = notes.groupBy("load").agg(F.min("first_month").alias("first"), F.max("done").alias("done")).where("not done").collect()
    history = read_if_exists(spark, f"{path}/balances", HISTORY_SCHEMA)
    known = history.agg(F.max("month_end")).first()[0] if history is not None else None
    end = max(latest, dt.date.fromisoformat(str(last)).replace(day=1) if last is not None else latest)
    firsts = [r["first"] for r in open_loads]
    if known is not None and known < end:
        firsts.append(known + dt.timedelta(days=1))  # months that only repeat the balances before them
    if not firsts:
        return
    first = min(firsts)
    end = max(end, known.replace(day=1)) if known else end

    sums = stored.where(F.col("move_month") >= F.lit(first)).groupBy(*PAIR, F.col("move_month").alias("month")).agg(F.sum("amount").alias("change"))
    if history is not None:
        before = history.where(F.col("month_end") == F.lit(first - dt.timedelta(days=1)))
        opening = before.select(*PAIR, F.lit(first).alias("month"), F.col("balance").alias("change"))
        sums = sums.unionByName(opening).groupBy(*PAIR, "month").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy(*PAIR).orderBy("month")  # at most one row a month
    running = sums.select(
        *PAIR,
        "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(end)).alias("to"),
        F.sum("change").over(by_month).cast(MONEY).alias("balance"),
    )
    month = F.explode(F.sequence("month", "to", F.expr("INTERVAL 1 MONTH")))
    months = running.select(*PAIR, "balance", month.alias("month"))
    balances = months.select(*PAIR, "balance", F.last_day("month").alias("month_end"))
    # Few files a month, and large months still split over tasks.
    overwrite_partitions(balances.hint("rebalance", "month_end"), f"{path}/balances", ["month_end"])
    for r in open_loads:
        _note(spark, f"{path}/notes", r["load"], r["first"], done=True)


def _note(spark: SparkSession, path: str, load: str, first: dt.date, done: bool) -> None:
    note = spark.range(1).select(F.lit(load).alias("load"), F.lit(first).alias("first_month"), F.lit(done).alias("done"))
    note.write.mode("append").parquet(path)
