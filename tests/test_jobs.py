"""Dated jobs: snapshot and statement partitions, the branch-by-branch reserve report."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from loanbook import reports
from loanbook.operators import delinquency, reserves
from loanbook.plans import jobs
from loanbook.sources.tables import LoanBook

from table_checks import assert_same_rows, duck, sf_dir

D1 = dt.date(2016, 6, 30)
D2 = dt.date(2016, 9, 30)


@pytest.fixture(scope="module")
def book(spark):
    return LoanBook(spark, sf_dir("sf0.01"))


@pytest.fixture(scope="module")
def con():
    return duck(sf_dir("sf0.01"))


SNAPSHOT_SQL = """
WITH mv AS (SELECT DISTINCT move_id, agr_id, balance_type, amount FROM balance_moves WHERE move_date <= DATE '{d}'),
b AS (
  SELECT agr_id,
         sum(CASE WHEN balance_type = 1 THEN amount ELSE 0 END) AS principal,
         sum(CASE WHEN balance_type = 5 THEN amount ELSE 0 END) AS overdue_principal,
         sum(CASE WHEN balance_type IN (6, 10, 101, 106) THEN amount ELSE 0 END) AS interest
  FROM mv GROUP BY agr_id),
v AS (
  SELECT c.collateral_id, c.agr_id,
         (SELECT max_by(x.amount, x.amount) FROM unnest(c.valuations) AS t(x)
           WHERE x.value_date = (SELECT max(y.value_date) FROM unnest(c.valuations) AS u(y)
                                 WHERE y.value_date <= DATE '{d}')) AS amount
  FROM collateral c WHERE c.kind = 1),
cv AS (SELECT agr_id, sum(coalesce(amount, 0)) AS collateral_value FROM v GROUP BY agr_id)
SELECT DATE '{d}' AS as_of, a.agr_id, a.branch_id, a.currency,
       CAST(coalesce(b.principal, 0) AS DECIMAL(22,2)) AS principal,
       CAST(coalesce(b.overdue_principal, 0) AS DECIMAL(22,2)) AS overdue_principal,
       CAST(coalesce(b.interest, 0) AS DECIMAL(22,2)) AS interest,
       CAST(coalesce(cv.collateral_value, 0) AS DECIMAL(22,2)) AS collateral_value
FROM agreements a LEFT JOIN b USING (agr_id) LEFT JOIN cv USING (agr_id)
WHERE a.sign_date <= DATE '{d}' AND (a.status = 2 OR (a.status = 3 AND a.close_date > DATE '{d}'))
"""


def test_snapshot_partition_matches_sql_and_rerun_replaces_only_its_date(spark, book, con):
    out = tempfile.mkdtemp(prefix="snap-") + "/snap"
    args = (book.agreements, book.balance_moves, book.overdue_history, book.collateral)
    s1 = jobs.write_portfolio_snapshot(jobs.portfolio_snapshot(*args, D1), out, D1)
    cols = ["as_of", "agr_id", "branch_id", "currency", "principal", "overdue_principal", "interest",
            "collateral_value"]
    assert_same_rows(s1.select(cols), con, SNAPSHOT_SQL.format(d=D1.isoformat()))
    days = delinquency.overdue_days(book.agreements, book.overdue_history, D1)
    mismatch = s1.join(days.withColumnRenamed("overdue_days", "want"), "agr_id").where("overdue_days <> want")
    assert mismatch.count() == 0
    jobs.write_portfolio_snapshot(jobs.portfolio_snapshot(*args, D2), out, D2)
    n2 = spark.read.schema(jobs.SNAPSHOT_SCHEMA).parquet(out).where(F.col("as_of") == D2).count()
    again = jobs.write_portfolio_snapshot(jobs.portfolio_snapshot(*args, D1), out, D1)
    assert_same_rows(again.select(cols), con, SNAPSHOT_SQL.format(d=D1.isoformat()))
    stored = spark.read.schema(jobs.SNAPSHOT_SCHEMA).parquet(out)
    assert stored.where(F.col("as_of") == D2).count() == n2
    assert stored.count() == again.count() + n2


def test_snapshot_rerun_without_rows_replaces_the_old_ones(spark, book):
    out = tempfile.mkdtemp(prefix="snap-") + "/snap"
    args = (book.balance_moves, book.overdue_history, book.collateral)
    first = jobs.write_portfolio_snapshot(jobs.portfolio_snapshot(book.agreements, *args, D1), out, D1)
    assert first.count() > 0
    nothing = jobs.portfolio_snapshot(book.agreements.where("false"), *args, D1)
    assert jobs.write_portfolio_snapshot(nothing, out, D1).count() == 0


def _reserve_args(book):
    return (book.agreements, book.balance_moves, book.loan_events, book.terms, book.fx_rates)


def test_reserve_report_rows_are_the_movement_rows_with_their_branch(spark, book):
    out = tempfile.mkdtemp(prefix="f808-") + "/report"
    r = dt.date(2016, 10, 15)
    got = jobs.reserve_report_by_branch(*_reserve_args(book), r, 0, None, out)
    want = reserves.reserve_movement(*_reserve_args(book), r, 0).join(
        book.agreements.select("agr_id", "branch_id"), "agr_id"
    ).select(*jobs.RESERVE_REPORT_COLUMNS)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


def test_reserve_report_one_branch_leaves_the_others_and_resume_skips_done(spark, book, monkeypatch):
    out = tempfile.mkdtemp(prefix="f808-") + "/report"
    r = dt.date(2016, 10, 15)
    all_rows = sorted(jobs.reserve_report_by_branch(*_reserve_args(book), r, 0, None, out).collect())
    counts = {}
    for row in all_rows:
        counts[row.branch_id] = counts.get(row.branch_id, 0) + 1
    busiest = max(counts, key=counts.get)
    one = jobs.reserve_report_by_branch(*_reserve_args(book), r, 0, [busiest], out, resume=False)
    assert sorted(one.collect()) == [x for x in all_rows if x.branch_id == busiest]
    assert sorted(jobs.read_reserve_report(spark, out, r, 0).collect()) == all_rows

    def refuse(*args, **kwargs):
        raise AssertionError("a finished branch was computed again")

    monkeypatch.setattr(jobs, "_reserve_step", refuse)
    resumed = jobs.reserve_report_by_branch(*_reserve_args(book), r, 0, None, out, resume=True)
    assert sorted(resumed.collect()) == all_rows


def test_reserve_report_names_a_branch_that_fails(spark, book):
    out = tempfile.mkdtemp(prefix="f808-") + "/report"
    with pytest.raises(jobs.BranchFailed, match="branch 987654"):
        jobs.reserve_report_by_branch(*_reserve_args(book), dt.date(2016, 10, 15), 0, [987654], out)


def test_reserve_report_names_only_the_failing_branch_and_a_rerun_finishes_it(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="f808-")
    r = dt.date(2016, 10, 15)
    root = sf_dir("sf0.01")
    branches = sorted(x[0] for x in LoanBook(spark, root).agreements.select("branch_id").distinct().collect())
    bad, step, finished = branches[1], jobs._reserve_step, []

    def failing(*args):
        if bad in args[7]:
            raise ValueError("no disk")
        step(*args)
        finished.extend(args[7])

    monkeypatch.setattr(jobs, "_reserve_step", failing)
    with pytest.raises(jobs.BranchFailed, match=f"branch {bad}: no disk"):
        reports.reserve_report_by_branch(spark, root, r, out=out)
    assert sorted(finished) == [b for b in branches if b != bad]

    again = []
    monkeypatch.setattr(jobs, "_reserve_step", lambda *args: (again.extend(args[7]), step(*args)))
    got = reports.reserve_report_by_branch(spark, root, r, out=out)
    assert again == [bad]
    whole = reports.reserve_report_by_branch(spark, root, r, out=tempfile.mkdtemp(prefix="f808-"))
    assert sorted(got.collect()) == sorted(whole.collect())
    again.clear()
    reports.reserve_report_by_branch(spark, root, r, out=out)
    assert again == branches


def test_reserve_report_stale_rows_of_an_emptied_branch_are_not_read(spark, book):
    out = tempfile.mkdtemp(prefix="f808-") + "/report"
    r = dt.date(2016, 10, 15)
    first = jobs.reserve_report_by_branch(*_reserve_args(book), r, 0, None, out)
    branch = first.select("branch_id").first().branch_id
    # The branch's agreements disappear from a corrected extract: its rows must go too.
    fewer = book.agreements.where(F.col("branch_id") != branch).unionByName(
        book.agreements.where(F.col("branch_id") == branch).withColumn("status", F.lit(0))
    )
    args = (fewer,) + _reserve_args(book)[1:]
    jobs.reserve_report_by_branch(*args, r, 0, [branch], out, resume=False)
    assert jobs.read_reserve_report(spark, out, r, 0, [branch]).count() == 0


def test_borrower_register_file_is_sorted_by_flag_then_name(spark):
    import csv
    import glob
    import os

    base = tempfile.mkdtemp(prefix="register-") + "/register"
    reg = reports.borrower_register_export(spark, sf_dir("sf0.01"), path=base)
    (out,) = glob.glob(os.path.join(base, "run=*"))
    rows = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, encoding="utf-8", newline="") as fh:
            rows += list(csv.DictReader(fh, reg.columns))
    assert len(rows) == reg.count() > 0
    keys = [(-int(r["flag"]), r["name"]) for r in rows]
    assert keys == sorted(keys)
