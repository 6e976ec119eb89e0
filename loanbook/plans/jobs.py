"""Scheduled jobs that write dated report tables.

Each job computes one business date (or report date) for the whole book in a
single Spark plan and writes it as that date's partition with dynamic
partition overwrite: a rerun for a date replaces that date only, other dates
stay untouched, and a run that stops part way leaves no partial partition
visible because files are staged and swapped in when the job commits.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, live_at, materialize
from loanbook.operators import credit_history, delinquency, reserves, statements
from loanbook.operators.collateral import collateral_value
from loanbook.operators.ledger import balance_columns
from loanbook.sources.sinks import MAX_RECORDS_PER_FILE, overwrite_partitions, read_day, read_if_exists, replace_day, run_folder

SNAPSHOT_COLUMNS = [
    "as_of", "agr_id", "branch_id", "currency", "principal", "overdue_principal", "interest",
    "overdue_days", "collateral_value",
]
SNAPSHOT_SCHEMA = (
    "agr_id BIGINT, branch_id BIGINT, currency STRING, principal DECIMAL(22,2), "
    "overdue_principal DECIMAL(22,2), interest DECIMAL(22,2), overdue_days INT, "
    "collateral_value DECIMAL(22,2), as_of DATE"
)


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def portfolio_snapshot(
    agreements: DataFrame,
    moves: DataFrame,
    overdue_history: DataFrame,
    collateral: DataFrame,
    as_of,
) -> DataFrame:
    """Per live agreement at ``as_of``: balances, overdue days and pledged collateral value."""
    d = as_date(as_of)
    live = agreements.where(live_at(agreements, d)).select("agr_id", "branch_id", "currency")
    bal = balance_columns(
        moves,
        d,
        {"principal": [1], "overdue_principal": [5], "interest": [6, 10, 101, 106]},
    )
    days = delinquency.overdue_days(agreements, overdue_history, d)
    pledged = collateral_value(collateral, d, kind=1)
    zero = F.lit(0).cast(MONEY)
    return (
        live.join(bal, "agr_id", "left")
        .join(days, "agr_id", "left")
        .join(pledged, "agr_id", "left")
        .select(
            d.alias("as_of"),
            "agr_id",
            "branch_id",
            "currency",
            F.coalesce("principal", zero).alias("principal"),
            F.coalesce("overdue_principal", zero).alias("overdue_principal"),
            F.coalesce("interest", zero).alias("interest"),
            F.coalesce("overdue_days", F.lit(0)).cast("int").alias("overdue_days"),
            F.coalesce("collateral_value", zero).alias("collateral_value"),
        )
    )


def write_portfolio_snapshot(snapshot: DataFrame, path: str, as_of) -> DataFrame:
    """Write the snapshot as the partition of its date; return that partition as stored."""
    replace_day(snapshot, path, _day(as_of))
    return read_day(snapshot.sparkSession, path, SNAPSHOT_SCHEMA, _day(as_of)).select(*SNAPSHOT_COLUMNS)


STATEMENT_COLUMNS = [
    "as_of", "agr_id", "row_no", "line_no", "amount", "units", "kopecks", "running_total",
]
STATEMENT_SCHEMA = (
    "agr_id BIGINT, row_no INT, line_no INT, amount DECIMAL(22,2), units BIGINT, kopecks INT, "
    "running_total DECIMAL(22,2), as_of DATE"
)
CERTIFICATE_SCHEMA = (
    "agr_id BIGINT, total DECIMAL(22,2), purchased BOOLEAN, sentence INT, feminine BOOLEAN, "
    "total_text STRING, as_of DATE"
)


def daily_debt_statements(
    agreements: DataFrame,
    borrowers: DataFrame,
    moves: DataFrame,
    events: DataFrame,
    dues: DataFrame,
    as_of,
    statements_path: str,
    certificates_path: str,
) -> DataFrame:
    """Write the statement lines and certificate totals of every agreement for ``as_of``.

    The statement is computed once and checkpointed, then written as the
    date's partition of the lines table, and summed into the certificate
    table's partition for the same date.  Returns the lines as stored.
    """
    d = _day(as_of)
    lines = materialize(
        statements.debt_statement(agreements, moves, events, dues, d).withColumn("as_of", F.lit(d))
    )
    certificate = statements.debt_certificate(agreements, borrowers, lines.drop("as_of")).withColumn(
        "as_of", F.lit(d)
    )
    replace_day(lines, statements_path, d)
    replace_day(certificate, certificates_path, d)
    return read_day(agreements.sparkSession, statements_path, STATEMENT_SCHEMA, d).select(*STATEMENT_COLUMNS)


RESERVE_REPORT_COLUMNS = ["branch_id", "agr_id", "direction", "base", "debt_effect", "rate_effect", "fx_effect"]
RESERVE_REPORT_SCHEMA = (
    "agr_id BIGINT, direction INT, base INT, debt_effect DECIMAL(22,2), rate_effect DECIMAL(22,2), "
    "fx_effect DECIMAL(22,2), stamp STRING, report_date DATE, mode INT, branch_id BIGINT"
)
CERTIFICATE_TEXT_SCHEMA = (
    "request_id BIGINT, agr_id BIGINT, notice STRING, sentence STRING, `lines` STRING, signer STRING, town STRING"
)


def write_certificates(printed: DataFrame, requests: DataFrame, agreements: DataFrame, path: str) -> DataFrame:
    """Write a certificate run to a new folder under ``path``; return its texts as stored.

    ``certificates`` holds one row per printed request, ``quarantine`` the
    requests whose agreement is unknown.
    """
    folder = run_folder(path)
    printed.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{folder}/certificates")
    unknown = requests.join(agreements.select("agr_id"), "agr_id", "left_anti").dropDuplicates(["request_id"])
    unknown.withColumn("reason", F.lit("unknown agreement")).write.parquet(f"{folder}/quarantine")
    return printed.sparkSession.read.schema(CERTIFICATE_TEXT_SCHEMA).parquet(f"{folder}/certificates")


CREDIT_HISTORY_SCHEMA = (
    "agr_id BIGINT, agr_no STRING, client_id BIGINT, name STRING, doc_series STRING, doc_number STRING, tax_no STRING, "
    "sign_date DATE, close_date DATE, currency STRING, debt DECIMAL(22,2), overdue DECIMAL(22,2), history STRING, as_of DATE"
)


def write_credit_history(report: DataFrame, agreements: DataFrame, borrowers: DataFrame, month_end, path: str) -> DataFrame:
    """Store the month's credit bureau report, replacing that month's earlier one; return it as stored.

    Agreements of unknown borrowers can't be reported and go to the month's quarantine.
    """
    e = _day(month_end)
    replace_day(report.withColumn("as_of", F.lit(e)), f"{path}/report", e)
    unknown = credit_history.reported_agreements(agreements, e).join(borrowers.select("client_id"), "client_id", "left_anti")
    unknown = unknown.select("agr_id", "client_id", F.lit("unknown borrower").alias("reason"), F.lit(e).alias("as_of"))
    replace_day(unknown, f"{path}/quarantine", e)
    return read_day(report.sparkSession, f"{path}/report", CREDIT_HISTORY_SCHEMA, e).drop("as_of")


def write_matches(matches: DataFrame, path: str) -> DataFrame:
    """Write matched payments, and the others for clarification, to a new folder under ``path``; return them all."""
    matches, folder = materialize(matches), run_folder(path)
    for name, wanted in (("matched", F.col("agr_id").isNotNull()), ("clarification", F.col("agr_id").isNull())):
        matches.where(wanted).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{folder}/{name}")
    return matches


BRANCH_DONE_SCHEMA = "run_id STRING, stamp STRING, n_rows BIGINT, report_date DATE, mode INT, branch_id BIGINT"


RESERVE_RUN_SCHEMA = "run_id STRING, finished BOOLEAN, report_date DATE, mode INT"


def open_reserve_run(spark, report_path: str, report_date, mode: int, restart: bool = False) -> str:
    """Id of the report's stopped run, to finish it, or of a new run when there is none or on ``restart``."""
    runs = read_if_exists(spark, f"{report_path.rstrip('/')}/_runs", RESERVE_RUN_SCHEMA)
    if runs is not None and not restart:
        same = (F.col("report_date") == F.lit(_day(report_date))) & (F.col("mode") == mode)
        stopped = runs.where(same & ~F.col("finished")).first()
        if stopped:
            return stopped.run_id
    run = uuid.uuid4().hex
    record_reserve_run(spark, report_path, report_date, mode, run, finished=False)
    return run


def record_reserve_run(spark, report_path: str, report_date, mode: int, run_id: str, finished: bool) -> None:
    """Record the latest run of the report for a date and mode, and whether it has finished."""
    row = spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.lit(finished).alias("finished"),
        F.lit(_day(report_date)).alias("report_date"),
        F.lit(mode).alias("mode"),
    )
    overwrite_partitions(row, f"{report_path.rstrip('/')}/_runs", ["report_date", "mode"])


class BranchFailed(RuntimeError):
    """A branch of the reserve report could not be produced."""


def reserve_report_by_branch(
    agreements: DataFrame,
    moves: DataFrame,
    events: DataFrame,
    terms: DataFrame,
    fx: DataFrame,
    report_date,
    mode: int,
    branches: Sequence[int] | None,
    report_path: str,
    run_id: str | None = None,
    resume: bool = True,
    branches_per_step: int | None = None,
) -> DataFrame:
    """Form 808 rows per branch, each branch replacing its earlier output for the same R and mode.

    ``branches`` is a list of branch ids, or None for every branch of the
    book.  A requested branch with no agreements fails the job, naming it.
    Branches are computed ``branches_per_step`` at a time (default: all in
    one step, one scan of the ledger), each step one Spark job over the book
    restricted to its branches; smaller steps trade extra scans for a finer
    restart.  A step that fails is halved until the failing branches stand
    alone; the others finish, and the error names those that failed.  Each finished
    branch is recorded with its ``run_id`` in ``<report_path>/_branches``.  A
    rerun with the same ``run_id`` (default: the report date and mode) and
    ``resume=True`` skips the branches already recorded, so a stopped run
    finishes the rest; ``resume=False`` recomputes them all.  Every write
    stamps its rows with a fresh id recorded beside the branch, and readers
    take only rows carrying the recorded stamp, so a branch whose new output
    is empty never shows stale rows.
    """
    spark = agreements.sparkSession
    r = _day(report_date)
    run = run_id or f"{r.isoformat()}-m{mode}"
    known = agreements.select("branch_id").distinct()
    if branches is None:
        chosen = sorted(row[0] for row in known.collect())
    else:
        chosen = sorted(set(int(b) for b in branches))
        present = {row[0] for row in known.where(F.col("branch_id").isin(chosen)).collect()}
        missing = [b for b in chosen if b not in present]
        if missing:
            raise BranchFailed(f"branch {missing[0]} has no agreements in the book")
    done_path = f"{report_path.rstrip('/')}/_branches"
    done: set[int] = set()
    if resume:
        recorded = read_if_exists(spark, done_path, BRANCH_DONE_SCHEMA)
        if recorded is not None:
            done = {
                row[0]
                for row in recorded.where(
                    (F.col("report_date") == F.lit(r)) & (F.col("mode") == mode) & (F.col("run_id") == run)
                )
                .select("branch_id")
                .collect()
            }
    pending = [b for b in chosen if b not in done]
    size = branches_per_step or max(len(pending), 1)
    steps = [pending[i : i + size] for i in range(0, len(pending), size)]
    failed: dict[int, Exception] = {}
    while steps:
        step = steps.pop(0)
        try:
            _reserve_step(agreements, moves, events, terms, fx, r, mode, step, report_path, done_path, run)
        except Exception as exc:
            if len(step) == 1:
                failed[step[0]] = exc
            else:
                steps[:0] = [step[: len(step) // 2], step[len(step) // 2 :]]
    if failed:
        first = next(iter(failed.values()))
        raise BranchFailed(f"reserve report failed for branch {', '.join(map(str, failed))}: {first}") from first
    return read_reserve_report(spark, report_path, r, mode, chosen)


def _reserve_step(agreements, moves, events, terms, fx, r, mode, step, report_path, done_path, run) -> None:
    spark = agreements.sparkSession
    stamp = uuid.uuid4().hex
    mine = agreements.where(F.col("branch_id").isin(step))
    rows = reserves.reserve_movement(mine, moves, events, terms, fx, r, mode)
    branch_of = mine.select("agr_id", "branch_id")
    out = rows.join(branch_of, "agr_id").select(
        "agr_id", "direction", "base", "debt_effect", "rate_effect", "fx_effect",
        F.lit(stamp).alias("stamp"), F.lit(r).alias("report_date"), F.lit(mode).alias("mode"), "branch_id",
    )
    overwrite_partitions(out, report_path, ["report_date", "mode", "branch_id"])
    written = (
        spark.read.schema(RESERVE_REPORT_SCHEMA)
        .parquet(report_path)
        .where((F.col("report_date") == F.lit(r)) & (F.col("mode") == mode) & F.col("branch_id").isin(step))
        .where(F.col("stamp") == stamp)
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    ids = spark.createDataFrame([(b,) for b in step], "branch_id BIGINT")
    marks = ids.join(written, "branch_id", "left").select(
        F.lit(run).alias("run_id"),
        F.lit(stamp).alias("stamp"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.lit(r).alias("report_date"),
        F.lit(mode).alias("mode"),
        "branch_id",
    )
    overwrite_partitions(marks, done_path, ["report_date", "mode", "branch_id"])


def read_reserve_report(spark, report_path: str, report_date, mode: int, branches=None) -> DataFrame:
    """The stored Form 808 rows of a report date and mode, from each branch's latest recorded run."""
    r = _day(report_date)
    marks = spark.read.schema(BRANCH_DONE_SCHEMA).parquet(f"{report_path.rstrip('/')}/_branches")
    rows = spark.read.schema(RESERVE_REPORT_SCHEMA).parquet(report_path)
    cond = (F.col("report_date") == F.lit(r)) & (F.col("mode") == mode)
    if branches is not None:
        cond = cond & F.col("branch_id").isin(list(branches))
    marks = marks.where(cond).select("branch_id", "stamp")
    return rows.where(cond).join(marks, ["branch_id", "stamp"], "left_semi").select(*RESERVE_REPORT_COLUMNS)
