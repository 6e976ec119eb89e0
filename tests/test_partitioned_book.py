"""Reports over fact tables stored by month, as the ingest jobs write them."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from loanbook import reports
from loanbook.plans import ingest
from loanbook.sources.tables import SCHEMAS, LoanBook, table_path

from table_checks import sf_dir

FACTS = {"balance_moves": ingest.BALANCE_MOVES, "loan_events": ingest.LOAN_EVENTS, "postings": ingest.POSTINGS}


@pytest.fixture(scope="module")
def books(spark):
    flat = sf_dir("sf0.01")
    stored = tempfile.mkdtemp(prefix="book-")
    for name in SCHEMAS:
        if name not in FACTS:
            shutil.copy(table_path(flat, name), table_path(stored, name))
    work = tempfile.mkdtemp(prefix="book-q-")
    raw = LoanBook(spark, flat)
    for name, spec in FACTS.items():
        ingest.ingest(getattr(raw, name), spec, table_path(stored, name), os.path.join(work, name))
    return flat, stored


def test_fact_tables_are_read_with_their_month_column(spark, books):
    _, stored = books
    book = LoanBook(spark, stored)
    assert book.balance_moves.columns[-1] == "move_month"
    assert book.loan_events.columns[-1] == "event_month"
    assert book.agreements.columns == LoanBook(spark, books[0]).agreements.columns


@pytest.mark.parametrize(
    "name", ["debt_statement", "loan_balances_asof", "event_totals", "reserve_movement", "reserve_totals", "overdue_rate"]
)
def test_reports_match_the_flat_extracts(spark, books, name):
    flat, stored = books
    day = dt.date(2016, 6, 30)
    fn = getattr(reports, name)
    args = {"reserve_movement": {"report_date": day}, "reserve_totals": {}}.get(name, {"as_of": day})
    if name == "reserve_totals":
        args = {"begin": dt.date(2016, 4, 1), "end": day}
    want = sorted(map(tuple, fn(spark, flat, **args).collect()), key=repr)
    got = sorted(map(tuple, fn(spark, stored, **args).collect()), key=repr)
    assert got == want and len(got) > 0


def test_as_of_reads_skip_later_months(spark, books):
    _, stored = books
    df = reports.loan_balances_asof(spark, stored, as_of=dt.date(2015, 3, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(move_month" in plan and "move_month#" in plan
    assert "<= 2015-03-01" in plan


def test_business_date_reads_only_the_latest_month(spark, books):
    flat, stored = books
    assert reports.business_date(LoanBook(spark, stored)) == reports.business_date(LoanBook(spark, flat))
