"""Plan checks: no Python evaluation, no joins without keys, no unpartitioned window over facts."""

import re

import pytest

from loanbook import reports

from table_checks import sf_dir

REPORTS = [
    "account_balances_asof", "account_turnover_by_month", "active_agreements", "agreement_lineage",
    "allocate_overdue", "approx_debt_quantiles_by_branch", "approx_distinct_borrowers_by_branch",
    "balances_in_roubles", "borrower_groups", "certificate_party", "client_account_balance",
    "collateral_attributes", "collateral_coverage", "collateral_summary", "currency_exposure",
    "debt_certificate", "debt_statement", "debt_statement_text", "delinquency_buckets_by_branch",
    "cession_portfolio_summary", "discount_terms", "dues_collection_by_month", "fee_income_by_month", "effective_rate", "event_posting_reconciliation",
    "event_totals", "extract_fields", "fee_rate_loading", "fee_summary", "full_rate", "fx_daily_rates",
    "guarantee_report", "interest_days_past_due", "interest_on_accounts", "late_arrival_report",
    "limit_close_date", "linked_account_balance", "linked_payment_position", "loan_balances_asof",
    "logon_audit", "max_continuous_overdue", "monthly_overdue_days", "overdue_amount", "overdue_days",
    "overdue_episodes", "overdue_principal_on_accounts", "overdue_rate", "overdue_roll_forward",
    "premium_discount_balance", "premium_discount_detail", "principal_on_accounts", "purpose_class",
    "reserve_movement", "reserve_movement_totals", "reserve_period", "reserve_totals", "roll_rate_matrix",
    "stale_collateral_valuations", "terms_asof", "top_borrower_exposure", "tranche_remainder",
    "vintage_delinquency", "weighted_reserve", "certificate_header", "certificate_signatory", "collection_calls_list",
    "fixed_fee_loading", "interest_accrual_by_month", "issue_certificates", "ledger_account_breaks", "reserve_coefficient_changes",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

# Reports allowed one window without partitioning: over the k ranked rows, or
# over the one-row-per-currency rate table.
WHOLE_WINDOW_OK = {"top_borrower_exposure", "balances_in_roubles", "client_account_balance"}


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering or the frame, i.e. with no partition keys."""
    firsts = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    return [f for f in firsts if re.search(r"\b(ASC|DESC)\b", f) or f.startswith("specifiedwindowframe")]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm_and_partitions_its_windows(spark, name):
    df = getattr(reports, name)(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    whole = unpartitioned_windows(plan)
    if name not in WHOLE_WINDOW_OK:
        assert not whole, whole


def test_the_window_check_sees_an_unpartitioned_window(spark):
    plan = reports.top_borrower_exposure(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert unpartitioned_windows(plan)
    partitioned = reports.debt_statement(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(" in partitioned and not unpartitioned_windows(partitioned)


@pytest.mark.parametrize("name", ["monthly_overdue_days", "roll_rate_matrix", "vintage_delinquency"])
def test_month_ends_of_agreements_are_never_broadcast(spark, name):
    """Spark sizes them like the agreements, though there are many to each, so they would fill the driver."""
    plan = getattr(reports, name)(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
