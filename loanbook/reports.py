"""Report entry points: each takes a Spark session and the folder of extracts.

Every function reads the extracts it needs with their declared schemas and
returns a lazy DataFrame.  Reporting parameters default to the book's business
date, the latest movement date in the ledger (``business_date``), so a report
run without arguments describes the book as loaded.  Pass ``as_of`` (and the
other parameters) to report any other date.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.common import materialize
from loanbook.operators import (
    accounts,
    accruals,
    call_list,
    certificates,
    collateral,
    credit_history,
    delinquency,
    fees,
    ledger,
    payments,
    portfolio,
    quality,
    registers,
    reserves,
    revaluation,
    statements,
    terms,
)
from loanbook.plans import default_model, ingest, jobs, month_ends
from loanbook.sources.sinks import output_root
from loanbook.sources.tables import LoanBook, latest_month, table_path
from loanbook.streaming import feeds


def business_date(book: LoanBook) -> dt.date:
    """The book's business date: the latest movement date in the ledger.

    For a ledger stored by month only the latest month folder is read.
    """
    moves = book.balance_moves
    last = latest_month(book.spark, book.root, "balance_moves")
    if last is not None:
        moves = moves.where(F.col("move_month") == F.lit(last))
    return moves.agg(F.max("move_date")).first()[0]


def _as_of(book: LoanBook, as_of) -> dt.date:
    if as_of is None:
        return business_date(book)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def last_month_end(day: dt.date) -> dt.date:
    """The latest calendar month end on or before ``day``."""
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    end = nxt - dt.timedelta(days=1)
    return end if end == day else day.replace(day=1) - dt.timedelta(days=1)


def months_back(month_end: dt.date, n: int) -> dt.date:
    """The month end ``n`` months before ``month_end``."""
    y, m = month_end.year, month_end.month - n
    while m <= 0:
        m += 12
        y -= 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def default_month_range(d: dt.date, months: int = 12) -> tuple[dt.date, dt.date]:
    """The ``months`` month ends ending at the last month end on or before ``d``."""
    last = last_month_end(d)
    return months_back(last, months - 1), last


# --- ledger and terms -------------------------------------------------------


def loan_balances_asof(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ledger balance per agreement and balance type at ``as_of``."""
    b = LoanBook(spark, root)
    return ledger.loan_balances_asof(b.balance_moves, _as_of(b, as_of))


def event_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Event amounts per agreement, event type and subtype up to ``as_of``."""
    b = LoanBook(spark, root)
    return ledger.event_totals(b.loan_events, _as_of(b, as_of))


def premium_discount_balance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Remaining purchased-loan premium or discount per agreement and bucket at ``as_of``."""
    b = LoanBook(spark, root)
    return ledger.premium_discount_balance(b.loan_events, _as_of(b, as_of))


def premium_discount_detail(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The premium and discount balances split into their two sub-buckets."""
    b = LoanBook(spark, root)
    return ledger.premium_discount_detail(b.loan_events, _as_of(b, as_of))


def terms_asof(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest value of every condition per agreement, term, tranche and fee at ``as_of``."""
    b = LoanBook(spark, root)
    return terms.terms_asof(b.terms, _as_of(b, as_of))


def discount_terms(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Discount type, premium rate and discount rate of each agreement at ``as_of``."""
    b = LoanBook(spark, root)
    return terms.discount_terms(b.agreements, b.terms, _as_of(b, as_of))


def full_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Full cost-of-credit percentage of each agreement at ``as_of``."""
    b = LoanBook(spark, root)
    return terms.full_rate(b.agreements, b.terms, _as_of(b, as_of))


def limit_close_date(spark: SparkSession, root: str) -> DataFrame:
    """Date each credit limit was last set to zero, else the agreement end date."""
    b = LoanBook(spark, root)
    return terms.limit_close_date(b.agreements, b.terms)


def purpose_class(spark: SparkSession, root: str) -> DataFrame:
    """Lending purpose class of each agreement."""
    return terms.purpose_class(LoanBook(spark, root).agreements)


def fee_rate_loading(spark: SparkSession, root: str, as_of=None, include_end: int = 0) -> DataFrame:
    """Fees of each agreement as annual percentage points added to its rate."""
    b = LoanBook(spark, root)
    return terms.fee_rate_loading(b.agreements, b.terms, _as_of(b, as_of), include_end)


def fixed_fee_loading(spark: SparkSession, root: str, as_of=None, include_end: int = 0) -> DataFrame:
    """Fixed-amount fees of each agreement as annual percentage points of its debt."""
    b = LoanBook(spark, root)
    return fees.fixed_fee_loading(b.agreements, b.terms, b.dues, b.balance_moves, b.fx_rates, _as_of(b, as_of), include_end)


def effective_rate(spark: SparkSession, root: str, as_of=None, include_end: int = 0) -> DataFrame:
    """Base, overdue-day, floating and discount rates plus the fee loading."""
    b = LoanBook(spark, root)
    return terms.effective_rate(b.agreements, b.terms, _as_of(b, as_of), include_end)


def overdue_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Overdue rate at ``as_of`` from each agreement's highest tranche."""
    b = LoanBook(spark, root)
    return terms.overdue_rate(b.agreements, b.terms, b.balance_moves, _as_of(b, as_of))


def agreement_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each agreement with itself and every ancestor, with the depth."""
    return delinquency.agreement_lineage(LoanBook(spark, root).agreements)


def extract_fields(spark: SparkSession, root: str, keys=registers.DETAIL_KEYS) -> DataFrame:
    """Payment-detail ``key=value`` fields of each posting as one column per key."""
    return registers.extract_fields(LoanBook(spark, root).postings, keys)


def interest_accrual_by_month(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Interest that each agreement accrues per month (default: the twelve latest whole months)."""
    b = LoanBook(spark, root)
    lo, hi = default_month_range(_as_of(b, None))
    return accruals.interest_accrual_by_month(b.balance_moves, b.terms, first or lo, last or hi)


# --- accounts ---------------------------------------------------------------


def account_balances_asof(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest closing balance and payment position of every account, with its rouble value."""
    b = LoanBook(spark, root)
    return accounts.account_balances_asof(b.account_balances, b.fx_rates, _as_of(b, as_of))


def linked_payment_position(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Payment position of each agreement's main and extra accounts, in agreement currency."""
    b = LoanBook(spark, root)
    return accounts.linked_payment_position(b.agreements, b.account_balances, b.fx_rates, _as_of(b, as_of))


def linked_account_balance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Closing balance of each agreement's main and extra accounts, in agreement currency."""
    b = LoanBook(spark, root)
    return accounts.linked_account_balance(b.agreements, b.account_balances, b.fx_rates, _as_of(b, as_of))


def client_account_balance(spark: SparkSession, root: str, as_of=None, currency: str = "RUR") -> DataFrame:
    """Positive balances of each client's open current accounts, in ``currency``."""
    b = LoanBook(spark, root)
    return accounts.client_account_balance(b.account_balances, b.fx_rates, _as_of(b, as_of), currency)


def interest_on_accounts(spark: SparkSession, root: str, as_of=None, ces=None) -> DataFrame:
    """Rouble balance of each agreement's interest accounts, net of purchase premium."""
    b = LoanBook(spark, root)
    return accounts.interest_on_accounts(
        b.agreements, b.account_balances, b.fx_rates, b.terms, _as_of(b, as_of), ces
    )


def principal_on_accounts(spark: SparkSession, root: str, as_of=None, ces=None) -> DataFrame:
    """Rouble balance of each agreement's tranche loan accounts, net of purchase premium."""
    b = LoanBook(spark, root)
    return accounts.principal_on_accounts(
        b.agreements, b.account_balances, b.fx_rates, b.terms, _as_of(b, as_of), ces
    )


def overdue_principal_on_accounts(spark: SparkSession, root: str, as_of=None, ces=None) -> DataFrame:
    """Rouble balance of each agreement's overdue principal accounts, net of purchase premium."""
    b = LoanBook(spark, root)
    return accounts.overdue_principal_on_accounts(
        b.agreements, b.account_balances, b.fx_rates, b.terms, _as_of(b, as_of), ces
    )


def balances_in_roubles(spark: SparkSession, root: str, as_of=None, target: str = "USD", rate_shift: int = 0) -> DataFrame:
    """Principal in agreement currency, in roubles and in ``target`` at ``as_of``.

    ``rate_shift`` takes the exchange rates of another workday, -1 for the one before.
    """
    b = LoanBook(spark, root)
    return accounts.balances_in_roubles(b.agreements, b.balance_moves, b.fx_rates, _as_of(b, as_of), target, rate_shift)


# --- delinquency ------------------------------------------------------------


def overdue_episodes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Overdue episodes opened by ``as_of`` with closing date and amounts."""
    b = LoanBook(spark, root)
    return delinquency.overdue_episodes(b.overdue_history, _as_of(b, as_of))


def overdue_days(
    spark: SparkSession, root: str, as_of=None, kinds="AI", period=180, mode="ALL", incl="0"
) -> DataFrame:
    """Distinct overdue days of each agreement and its ancestors in the look-back window."""
    b = LoanBook(spark, root)
    return delinquency.overdue_days(
        b.agreements, b.overdue_history, _as_of(b, as_of), kinds, period, mode, incl
    )


def monthly_overdue_days(spark: SparkSession, root: str, first_month_end=None, last=None) -> DataFrame:
    """Overdue days of each agreement at every month end of a range (default: twelve months)."""
    b = LoanBook(spark, root)
    lo, hi = default_month_range(_as_of(b, None))
    return delinquency.monthly_overdue_days(
        b.agreements, b.overdue_history, first_month_end or lo, last or hi
    )


def max_continuous_overdue(spark: SparkSession, root: str, as_of=None, include_end: int = 0) -> DataFrame:
    """Longest single overdue episode of each agreement and its ancestors, in days."""
    b = LoanBook(spark, root)
    return delinquency.max_continuous_overdue(b.agreements, b.overdue_history, _as_of(b, as_of), include_end)


def overdue_amount(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Open overdue amount of each agreement plus its unpaid fines."""
    b = LoanBook(spark, root)
    return delinquency.overdue_amount(b.agreements, b.overdue_history, b.dues, _as_of(b, as_of))


def allocate_overdue(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Overdue principal spread over each agreement's tranches, newest first."""
    b = LoanBook(spark, root)
    return delinquency.allocate_overdue(b.balance_moves, _as_of(b, as_of))


def interest_days_past_due(spark: SparkSession, root: str, as_of=None, flag: int = 0) -> DataFrame:
    """Age of each agreement's oldest unpaid interest, with purchased-loan rules."""
    b = LoanBook(spark, root)
    return delinquency.interest_days_past_due(
        b.agreements, b.dues, b.loan_events, b.overdue_history, b.terms, _as_of(b, as_of), flag
    )


def collection_calls_list(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Live agreements with interest past due in calling order, with the borrower's phones."""
    b = LoanBook(spark, root)
    return call_list.collection_calls_list(
        b.agreements, b.borrowers, b.dues, b.loan_events, b.overdue_history, b.terms, b.balance_moves, b.fx_rates, _as_of(b, as_of)
    )


# --- reserves ---------------------------------------------------------------


def weighted_reserve(spark: SparkSession, root: str, as_of=None, rate_shift: int = 0) -> DataFrame:
    """Each loan account's share of its agreement's loss reserve at ``as_of`` (rates: see ``balances_in_roubles``)."""
    b = LoanBook(spark, root)
    return reserves.weighted_reserve(
        b.agreements, b.balance_moves, b.terms, b.fx_rates, b.account_balances, _as_of(b, as_of), rate_shift
    )


def reserve_period(spark: SparkSession, root: str, report_date=None, mode: int = 0) -> DataFrame:
    """Live agreements of the reporting period with rates and coefficients at both ends."""
    b = LoanBook(spark, root)
    return reserves.reserve_period(b.agreements, b.terms, b.fx_rates, _as_of(b, report_date), mode)


def reserve_movement(spark: SparkSession, root: str, report_date=None, mode: int = 0) -> DataFrame:
    """Form 808 rows: reserve change split into debt, rate and exchange-rate effects."""
    b = LoanBook(spark, root)
    return reserves.reserve_movement(
        b.agreements, b.balance_moves, b.loan_events, b.terms, b.fx_rates, _as_of(b, report_date), mode
    )


def reserve_coefficient_changes(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Agreements whose reserve coefficient changed within a month (default: the latest whole one)."""
    b = LoanBook(spark, root)
    month = month or last_month_end(_as_of(b, None))
    return reserves.reserve_coefficient_changes(b.agreements, b.terms, b.balance_moves, b.fx_rates, month)


def reserve_totals(spark: SparkSession, root: str, begin=None, end=None) -> DataFrame:
    """Reserve charged and released over a period (default: the last reported quarter)."""
    b = LoanBook(spark, root)
    if begin is None or end is None:
        begin, end = reserves.report_period(_as_of(b, None), 0)
    return reserves.reserve_totals(b.agreements, b.loan_events, b.postings, begin, end)


# --- statements -------------------------------------------------------------


def _statement(b: LoanBook, d) -> DataFrame:
    return statements.debt_statement(b.agreements, b.balance_moves, b.loan_events, b.dues, d)


def debt_statement(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Numbered non-zero debt lines of every agreement at ``as_of`` (the flagship report)."""
    b = LoanBook(spark, root)
    return _statement(b, _as_of(b, as_of))


def debt_statement_text(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each agreement's debt statement folded into one letter text."""
    b = LoanBook(spark, root)
    return statements.debt_statement_text(b.agreements, _statement(b, _as_of(b, as_of)))


def debt_certificate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Certificate total of each agreement and which sentence applies."""
    b = LoanBook(spark, root)
    return statements.debt_certificate(b.agreements, b.borrowers, _statement(b, _as_of(b, as_of)))


def certificate_party(spark: SparkSession, root: str) -> DataFrame:
    """Borrower and agreement details for the certificate, with the cession notice form."""
    b = LoanBook(spark, root)
    return statements.certificate_party(b.agreements, b.borrowers)


def certificate_header(spark: SparkSession, root: str, printed_at=None) -> DataFrame:
    """Header block of each certificate request (dates, issuing user, dollar and euro rates).

    ``printed_at`` defaults to the last moment at which the ledger was loaded, so
    that a report can be repeated.
    """
    b = LoanBook(spark, root)
    printed_at = printed_at or b.balance_moves.agg(F.max("loaded_at")).first()[0]
    return certificates.certificate_header(b.certificate_requests, b.users, b.fx_rates, printed_at)


def certificate_signatory(spark: SparkSession, root: str) -> DataFrame:
    """Signatory block of each certificate request: name, authority document and office."""
    b = LoanBook(spark, root)
    return certificates.certificate_signatory(b.certificate_requests, b.users)


def issue_certificates(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Print the debt certificate of every request, and return the texts.

    Each run writes its texts, and the requests for unknown agreements with the
    reason, to a new folder under ``path``, by default under ``certificates``
    among the job tables of this book.
    """
    b = LoanBook(spark, root)
    printed = certificates.issue_certificates(
        b.certificate_requests, b.print_texts, b.users, b.agreements, b.borrowers, b.balance_moves, b.loan_events, b.dues
    )
    target = path or f"{output_root(spark, root)}/certificates"
    return jobs.write_certificates(printed, b.certificate_requests, b.agreements, target)


# --- collateral and fees ----------------------------------------------------


def collateral_summary(spark: SparkSession, root: str, as_of=None, kind=-1) -> DataFrame:
    """Text list of each agreement's collateral valued above zero at ``as_of``."""
    b = LoanBook(spark, root)
    return collateral.collateral_summary(b.agreements, b.collateral, b.borrowers, _as_of(b, as_of), kind)


def fee_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Text list of each agreement's fees with period, rate and this month's charge."""
    b = LoanBook(spark, root)
    return collateral.fee_summary(b.agreements, b.dues, b.terms, _as_of(b, as_of))


def collateral_attributes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Vehicle attributes of each collateral item at ``as_of`` as one text."""
    b = LoanBook(spark, root)
    return collateral.collateral_attributes(b.collateral, _as_of(b, as_of))


def guarantee_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Organisation agreements with up to five guarantee accounts, balances and guarantors."""
    b = LoanBook(spark, root)
    return collateral.guarantee_report(
        b.agreements, b.borrowers, b.collateral, b.account_balances, _as_of(b, as_of)
    )


# --- registers and audit ----------------------------------------------------


def active_agreements(spark: SparkSession, root: str) -> DataFrame:
    """Agreements in active status."""
    return registers.active_agreements(LoanBook(spark, root).agreements)


def borrower_register_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The retail borrower register, written as CSV sorted by flag then name; returns it."""
    b = LoanBook(spark, root)
    register = materialize(registers.borrower_register(b.agreements, b.borrowers))
    registers.write_register(register, path or f"{output_root(spark, root)}/borrower_register")
    return register


def logon_audit(spark: SparkSession, root: str, start=None, end=None, users=(), hosts=()) -> DataFrame:
    """LOGON rows strictly between ``start`` and ``end``, less listed users and hosts."""
    return registers.logon_audit(LoanBook(spark, root).logons, start, end, users, hosts)


# --- portfolio analytics ----------------------------------------------------


def delinquency_buckets_by_branch(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Live agreements and principal per branch and overdue-day bucket."""
    b = LoanBook(spark, root)
    return portfolio.delinquency_buckets_by_branch(
        b.agreements, b.balance_moves, b.overdue_history, _as_of(b, as_of)
    )


def roll_rate_matrix(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Month-to-month transitions between overdue-day buckets."""
    b = LoanBook(spark, root)
    lo, hi = default_month_range(_as_of(b, None))
    return portfolio.roll_rate_matrix(b.agreements, b.overdue_history, first or lo, last or hi)


def vintage_delinquency(spark: SparkSession, root: str, last=None) -> DataFrame:
    """Share of agreements past 30 overdue days by signing quarter and months on book."""
    b = LoanBook(spark, root)
    return portfolio.vintage_delinquency(
        b.agreements, b.overdue_history, last or last_month_end(_as_of(b, None))
    )


def top_borrower_exposure(spark: SparkSession, root: str, as_of=None, k: int = 20) -> DataFrame:
    """The ``k`` borrowers with the largest rouble exposure over live agreements."""
    b = LoanBook(spark, root)
    return portfolio.top_borrower_exposure(
        b.agreements, b.balance_moves, b.fx_rates, b.borrowers, _as_of(b, as_of), k
    )


def collateral_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Pledged collateral value over principal for each live agreement."""
    b = LoanBook(spark, root)
    return portfolio.collateral_coverage(b.agreements, b.balance_moves, b.collateral, _as_of(b, as_of))


def currency_exposure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Live-book principal per currency, in currency and in roubles."""
    b = LoanBook(spark, root)
    return portfolio.currency_exposure(b.agreements, b.balance_moves, b.fx_rates, _as_of(b, as_of))


def dues_collection_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled and paid amounts per due month and item, with the collection ratio."""
    return portfolio.dues_collection_by_month(LoanBook(spark, root).dues)


def approx_distinct_borrowers_by_branch(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate distinct borrowers with live agreements per branch."""
    b = LoanBook(spark, root)
    return portfolio.approx_distinct_borrowers_by_branch(b.agreements, _as_of(b, as_of))


def approx_debt_quantiles_by_branch(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate principal quartiles and 99th percentile per branch."""
    b = LoanBook(spark, root)
    return portfolio.approx_debt_quantiles_by_branch(b.agreements, b.balance_moves, _as_of(b, as_of))


def fx_daily_rates(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Rate of every currency for every day of a range, carried over non-workdays."""
    b = LoanBook(spark, root)
    d = _as_of(b, None)
    return portfolio.fx_daily_rates(b.fx_rates, first or d.replace(month=1, day=1), last or d)


def borrower_groups(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Connected groups of borrowers through pledgers and guarantors, with group principal."""
    b = LoanBook(spark, root)
    return portfolio.borrower_groups(b.agreements, b.collateral, b.balance_moves, _as_of(b, as_of))


# --- data quality -----------------------------------------------------------


def late_arrival_report(spark: SparkSession, root: str, lag: int = 2) -> DataFrame:
    """Rows, repeated deliveries and late first arrivals per source and arrival day."""
    b = LoanBook(spark, root)
    return quality.late_arrival_report(b.balance_moves, b.loan_events, lag)


def event_posting_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Events whose posting link is missing, dangling or differs in amount."""
    b = LoanBook(spark, root)
    return quality.event_posting_reconciliation(b.loan_events, b.postings)


def ledger_account_breaks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Agreements whose ledger balance differs from the balance of their linked accounts."""
    b = LoanBook(spark, root)
    return quality.ledger_account_breaks(b.agreements, b.balance_moves, b.account_balances, b.fx_rates, b.terms, _as_of(b, as_of))


def account_turnover_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit turnover of every account per month."""
    return quality.account_turnover_by_month(LoanBook(spark, root).postings)


def tranche_remainder(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Undrawn remainder of each credit line over its tranches at ``as_of``."""
    b = LoanBook(spark, root)
    return portfolio.tranche_remainder(b.agreements, b.tranche_limits, b.balance_moves, _as_of(b, as_of))


# --- look-ups and mailing runs over uploaded lists ---------------------------


def payment_lookup(spark: SparkSession, root: str, trn_ids=None, uins=None) -> DataFrame:
    """Payments by listed transaction numbers and payment identifiers (lists or DataFrames)."""
    return registers.payment_lookup(LoanBook(spark, root).postings, trn_ids, uins)


def _letter_texts(b: LoanBook, mailing: DataFrame, d: dt.date) -> DataFrame:
    """Debt texts of the agreements a mailing list matches; others are left out before any sum."""
    ids = registers.mailing_matches(b.agreements, b.borrowers, mailing).select("agr_id").distinct()
    agreements, moves, events, dues = (
        t.join(ids, "agr_id", "left_semi") for t in (b.agreements, b.balance_moves, b.loan_events, b.dues)
    )
    return statements.debt_statement_text(b.agreements, statements.debt_statement(agreements, moves, events, dues, d))


def mailing_list(spark: SparkSession, root: str, mailing: DataFrame, as_of=None) -> DataFrame:
    """Letters for an uploaded ``(agr_no, client_name)`` list, with address and debt text."""
    b = LoanBook(spark, root)
    text = _letter_texts(b, mailing, _as_of(b, as_of))
    return registers.mailing_list(b.agreements, b.borrowers, mailing, text)


def missing_addresses(spark: SparkSession, root: str, mailing: DataFrame) -> DataFrame:
    """Mailing rows whose chosen address is absent or has no settlement, street or house."""
    b = LoanBook(spark, root)
    return registers.missing_addresses(b.agreements, b.borrowers, mailing)


def postal_export_file(
    spark: SparkSession, root: str, mailing: DataFrame, as_of=None, path: str | None = None
) -> DataFrame:
    """Letter records for an uploaded list, written as the post office's text file.

    The file goes to a new run folder under ``path``, by default under
    ``postal_export`` among the job tables of this book.
    """
    b = LoanBook(spark, root)
    text = _letter_texts(b, mailing, _as_of(b, as_of))
    export = materialize(registers.postal_export(b.agreements, b.borrowers, mailing, text))
    target = path or f"{output_root(spark, root)}/postal_export"
    registers.write_postal_file(export, target)
    return export


def mailing_rejects(spark: SparkSession, root: str, mailing: DataFrame) -> DataFrame:
    """Rows of uploaded mailing lists that get no letter, with the reason and the agreement probably meant."""
    b = LoanBook(spark, root)
    return payments.mailing_rejects(b.agreements, b.borrowers, mailing)


# --- received payments --------------------------------------------------------


def match_repayments(spark: SparkSession, root: str, received: DataFrame, path: str | None = None) -> DataFrame:
    """Match received payments to agreements; write the matched ones and those to clarify to a new folder.

    The folder lies under ``path``, by default under ``repayments`` among the
    job tables of this book.
    """
    b = LoanBook(spark, root)
    matches = payments.match_repayments(b.agreements, b.borrowers, received)
    return jobs.write_matches(matches, path or f"{output_root(spark, root)}/repayments")


def allocate_repayments(spark: SparkSession, root: str, received: DataFrame, as_of=None) -> DataFrame:
    """Spread the payments received up to ``as_of`` over the unpaid dues of their agreements."""
    b = LoanBook(spark, root)
    matches = payments.match_repayments(b.agreements, b.borrowers, received)
    return payments.allocate_repayments(b.agreements, b.dues, received, matches, _as_of(b, as_of))


# --- ingest jobs --------------------------------------------------------------


def _ingest(spark: SparkSession, root: str, spec: ingest.IngestSpec, out: str | None) -> DataFrame:
    raw = getattr(LoanBook(spark, root), spec.table)
    base = out or output_root(spark, root)
    return ingest.ingest(raw, spec, f"{base}/clean/{spec.table}", f"{base}/quarantine/{spec.table}")


def ingest_balance_moves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean movement table from the raw movement files under ``root``."""
    return _ingest(spark, root, ingest.BALANCE_MOVES, out)


def ingest_loan_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean event table from the raw event files under ``root``."""
    return _ingest(spark, root, ingest.LOAN_EVENTS, out)


def ingest_postings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean posting table from the raw posting files under ``root``."""
    return _ingest(spark, root, ingest.POSTINGS, out)


def ingest_account_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean account balance history from the raw balance rows under ``root``."""
    base = out or output_root(spark, root)
    return ingest.ingest_account_balances(
        LoanBook(spark, root).account_balances,
        f"{base}/clean/account_balances",
        f"{base}/quarantine/account_balances",
    )


def upsert_agreements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the agreements extract under ``root`` into the current-state agreement table."""
    base = out or output_root(spark, root)
    return ingest.upsert_agreements([LoanBook(spark, root).agreements], f"{base}/current/agreements")


def month_end_balances(spark: SparkSession, root: str, last=None, out: str | None = None) -> DataFrame:
    """Take the movements under ``root`` into the month-end history; return it through ``last``."""
    base = out or output_root(spark, root)
    return month_ends.load_month_ends(LoanBook(spark, root).balance_moves, f"{base}/month_ends", last)


# --- dated jobs -----------------------------------------------------------------


def portfolio_snapshot(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the day's portfolio snapshot partition and return it."""
    b = LoanBook(spark, root)
    d = _as_of(b, as_of)
    snap = jobs.portfolio_snapshot(b.agreements, b.balance_moves, b.overdue_history, b.collateral, d)
    base = out or output_root(spark, root)
    return jobs.write_portfolio_snapshot(snap, f"{base}/portfolio_snapshot", d)


def daily_debt_statements(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the day's statement lines and certificate totals; return the lines."""
    b = LoanBook(spark, root)
    base = out or output_root(spark, root)
    return jobs.daily_debt_statements(
        b.agreements, b.borrowers, b.balance_moves, b.loan_events, b.dues, _as_of(b, as_of),
        f"{base}/debt_statements", f"{base}/debt_certificates",
    )


def reserve_report_by_branch(
    spark: SparkSession,
    root: str,
    report_date=None,
    mode: int = 0,
    branches=None,
    out: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Form 808 rows for all branches (or the listed ones), replacing each branch's output.

    A stopped run is finished by the next one, unless ``resume`` is off; after
    a finished run the next one computes every branch anew.
    """
    b = LoanBook(spark, root)
    base = out or output_root(spark, root)
    path, r = f"{base}/reserve_report", _as_of(b, report_date)
    run = jobs.open_reserve_run(spark, path, r, mode, restart=not resume)
    report = jobs.reserve_report_by_branch(
        b.agreements, b.balance_moves, b.loan_events, b.terms, b.fx_rates, r, mode, branches, path, run_id=run
    )
    jobs.record_reserve_run(spark, path, r, mode, run, finished=True)
    return report


# --- streams ------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, root: str, name: str, out: str | None) -> tuple[str, str]:
    """``(output folder, checkpoint folder)`` of a stream built from the book under ``root``.

    Progress is kept under ``spark.checkpoint.dir`` in a folder named after
    the output folder, so a stream resumes only into the output it wrote.
    """
    base = out or output_root(spark, root)
    target = f"{base}/stream/{name}"
    tag = hashlib.sha1(target.encode("utf-8")).hexdigest()[:16]
    ckpt = feeds.checkpoint_root(spark, f"{base}/_streams")
    return target, f"{ckpt}/loanbook-streams/{name}-{tag}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_balance_moves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the movement files under ``root`` into the clean movement table until caught up."""
    target, ckpt = _stream_dirs(spark, root, "balance_moves", out)
    spec = ingest.BALANCE_MOVES
    _run(feeds.ingest_stream(spark, spec, table_path(root, spec.table), f"{target}/clean",
                             f"{target}/quarantine", ckpt))
    return spark.read.schema(spec.clean_schema).parquet(f"{target}/clean")


def stream_loan_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the event files under ``root`` into the clean event table until caught up."""
    target, ckpt = _stream_dirs(spark, root, "loan_events", out)
    spec = ingest.LOAN_EVENTS
    _run(feeds.ingest_stream(spark, spec, table_path(root, spec.table), f"{target}/clean",
                             f"{target}/quarantine", ckpt))
    return spark.read.schema(spec.clean_schema).parquet(f"{target}/clean")


def stream_overdue_openings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream overdue state rows into the episode openings feed; return its current state."""
    target, ckpt = _stream_dirs(spark, root, "overdue_openings", out)
    _run(feeds.overdue_openings_stream(spark, table_path(root, "overdue_history"), target, ckpt))
    return feeds.read_overdue_openings(spark, target)


def failed_logon_bursts(
    spark: SparkSession, root: str, threshold: int = 5, out: str | None = None
) -> DataFrame:
    """Stream the logon audit trail into failed-logon counts; return the alerting windows."""
    target, ckpt = _stream_dirs(spark, root, "failed_logons", out)
    _run(feeds.failed_logon_stream(spark, table_path(root, "logons"), target, ckpt))
    return feeds.read_failed_logon_bursts(spark, target, threshold)


# --- default model --------------------------------------------------------------


def default_probability_model(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Learn from the book's history and score every live agreement's probability of default.

    The fitted pipeline is saved in a new run folder under
    ``models/default_probability/<date>`` of the job tables, with its
    held-out measures beside it.
    """
    b = LoanBook(spark, root)
    d = _as_of(b, as_of)
    scores, model = default_model.default_probability(
        b.agreements, b.balance_moves, b.overdue_history, b.dues, b.collateral, d
    )
    base = out or output_root(spark, root)
    default_model.save(model, f"{base}/models/default_probability/{d.isoformat()}")
    return scores


# --- claims, revaluation and the credit bureau -------------------------------------


def overdue_claim_calculation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Interest owed on overdue principal up to ``as_of``, by periods of constant debt and rate."""
    b = LoanBook(spark, root)
    return accruals.overdue_claim_calculation(b.balance_moves, b.terms, _as_of(b, as_of))


def currency_revaluation_by_month(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Gains and losses from revaluing foreign-currency principal, per agreement and month."""
    b = LoanBook(spark, root)
    if first is None or last is None:
        lo, hi = default_month_range(business_date(b))
        first, last = first or lo, last or hi
    return revaluation.currency_revaluation_by_month(b.agreements, b.balance_moves, b.fx_rates, first, last)


def credit_history_export(spark: SparkSession, root: str, month_end=None, out: str | None = None) -> DataFrame:
    """Write the month's report to the credit bureau and return it; by default that of the last full month."""
    b = LoanBook(spark, root)
    e = last_month_end(_as_of(b, month_end))
    report = credit_history.credit_history_export(b.agreements, b.borrowers, b.balance_moves, b.overdue_history, e)
    base = out or output_root(spark, root)
    return jobs.write_credit_history(report, b.agreements, b.borrowers, e, f"{base}/credit_history")


# --- added portfolio reports ------------------------------------------------------


def reserve_movement_totals(spark: SparkSession, root: str, report_date=None, mode: int = 0) -> DataFrame:
    """Form 808 totals per branch, direction and base."""
    b = LoanBook(spark, root)
    movement = reserves.reserve_movement(
        b.agreements, b.balance_moves, b.loan_events, b.terms, b.fx_rates, _as_of(b, report_date), mode
    )
    return reserves.reserve_movement_totals(b.agreements, movement)


def overdue_roll_forward(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Monthly opening, increase, decrease and closing overdue principal per branch."""
    b = LoanBook(spark, root)
    d = _as_of(b, None)
    lo, hi = default_month_range(d)
    return portfolio.overdue_roll_forward(
        b.agreements, b.balance_moves, first or lo.replace(day=1), last or d.replace(day=1)
    )


def stale_collateral_valuations(spark: SparkSession, root: str, as_of=None, max_age_days: int = 365) -> DataFrame:
    """Pledges of live agreements whose latest valuation is older than a year (or missing)."""
    b = LoanBook(spark, root)
    return collateral.stale_collateral_valuations(b.agreements, b.collateral, _as_of(b, as_of), max_age_days)


def fee_income_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Regular fee charges, payments and remainders per due month, branch and fee."""
    b = LoanBook(spark, root)
    return portfolio.fee_income_by_month(b.agreements, b.dues)


def cession_portfolio_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Purchased loans per seller and signing quarter with principal and remaining premium/discount."""
    b = LoanBook(spark, root)
    return portfolio.cession_portfolio_summary(b.agreements, b.balance_moves, b.loan_events, _as_of(b, as_of))
