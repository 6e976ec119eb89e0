"""Account balances as of a date and the agreement measures built on them.

``account_balances`` stores one row per change of an account's closing
balance.  The balance as of D is the latest row dated on or before D; among
distinct rows on that date the greater closing wins.  Agreements reach their
accounts through the ``links`` list (role 0 payment accounts, role 1 tranche
loan accounts, 5/6/10/101/106/711 balance accounts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.asof import latest
from loanbook.functions.common import MONEY, as_date, money, nz, per_rate
from loanbook.functions.fx import rates_asof, rates_with_target, workday
from loanbook.operators.ledger import balance_columns
from loanbook.operators.terms import discount_terms

ACCOUNT_KEYS = ["account", "currency"]


def latest_account_rows(balances: DataFrame, as_of) -> DataFrame:
    """Latest row per (account, currency) dated on or before ``as_of``."""
    return latest(
        balances,
        ACCOUNT_KEYS,
        "balance_date",
        as_of,
        ["closing", "payment_position", "client_id", "status", "is_excluded"],
        order=["closing", "payment_position", "client_id", "status", "is_excluded"],
        keep_date_as="balance_date",
    )


def account_balances_asof(balances: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """Closing balance and payment position of every account, with its rouble value."""
    rows = latest_account_rows(balances, as_of)
    rates = rates_asof(fx, as_of)
    return rows.join(rates, "currency", "left").select(
        "account",
        "currency",
        "balance_date",
        "closing",
        "payment_position",
        "client_id",
        "status",
        money(F.col("closing") * F.col("rate")).alias("closing_rub"),
    )


def agreement_links(agreements: DataFrame) -> DataFrame:
    """The agreement's account links as rows."""
    return agreements.select(
        "agr_id", "currency", "is_other_accounts_pay", F.posexplode("links").alias("pos", "l")
    ).select(
        "agr_id",
        F.col("currency").alias("agr_currency"),
        "is_other_accounts_pay",
        "pos",
        F.col("l.account").alias("account"),
        F.col("l.currency").alias("currency"),
        F.col("l.role").alias("role"),
        F.col("l.link_type").alias("link_type"),
        F.col("l.pay_order").alias("pay_order"),
        F.col("l.part").alias("part"),
    )


def _linked_measure(
    agreements: DataFrame, balances: DataFrame, fx: DataFrame, as_of, measure: str, out: str
) -> DataFrame:
    links = agreement_links(agreements).where(F.col("role") == 0)
    main = (
        links.where(F.col("link_type") == 1)
        .groupBy("agr_id")
        .agg(F.min_by(F.struct("account", "currency"), "pos").alias("m"))
        .select("agr_id", F.col("m.account").alias("account"), F.col("m.currency").alias("currency"))
    )
    extras = links.where(
        F.col("link_type").isin(2, 100)
        & F.col("pay_order").isNotNull()
        & F.coalesce(F.col("is_other_accounts_pay"), F.lit(False))
    ).select("agr_id", "account", "currency").distinct()
    rows = latest_account_rows(balances, as_of).select(
        *ACCOUNT_KEYS, F.col(measure).alias("value")
    )
    rates = rates_asof(fx, as_of)
    agr = agreements.select("agr_id", F.col("currency").alias("agr_currency"))

    main_v = main.join(rows, ACCOUNT_KEYS, "left").select(
        "agr_id", F.greatest(nz(F.col("value")), F.lit(0)).alias("main_value")
    )
    extra_v = (
        extras.join(rows, ACCOUNT_KEYS, "left")
        .join(agr, "agr_id")
        .join(rates.withColumnRenamed("rate", "x_rate"), "currency", "left")
        .join(
            rates.select(F.col("currency").alias("agr_currency"), F.col("rate").alias("a_rate")),
            "agr_currency",
            "left",
        )
        .groupBy("agr_id")
        .agg(
            F.sum(
                per_rate(F.greatest(nz(F.col("value")), F.lit(0)) * F.col("x_rate"), F.col("a_rate"))
            ).alias("extra_value")
        )
    )
    return (
        agreements.select("agr_id")
        .join(main_v, "agr_id", "left")
        .join(extra_v, "agr_id", "left")
        .select(
            "agr_id",
            money(F.col("main_value") + nz(F.col("extra_value"))).alias(out),
        )
    )


def linked_payment_position(agreements, balances, fx, as_of) -> DataFrame:
    """Payment position of the main and extra payment accounts, in agreement currency."""
    return _linked_measure(agreements, balances, fx, as_of, "payment_position", "position")


def linked_account_balance(agreements, balances, fx, as_of) -> DataFrame:
    """Closing balance of the main and extra payment accounts, in agreement currency."""
    return _linked_measure(agreements, balances, fx, as_of, "closing", "balance")


# Current-account number prefixes of private clients, and the closed status
# (Cyrillic letter Ze).
CURRENT_ACCOUNT_PREFIXES = ("40817", "40820")
CLOSED_STATUS = "З"


def client_account_balance(balances: DataFrame, fx: DataFrame, as_of, currency: str = "RUR") -> DataFrame:
    """Per client: positive closing balances of open current accounts, in ``currency``."""
    acct = F.col("account")
    rows = latest_account_rows(
        balances.where(acct.startswith(CURRENT_ACCOUNT_PREFIXES[0]) | acct.startswith(CURRENT_ACCOUNT_PREFIXES[1])),
        as_of,
    ).where((F.col("status") != CLOSED_STATUS) & ~F.col("is_excluded"))
    rates = rates_with_target(fx, as_of, currency)
    contrib = (
        rows.join(rates, "currency", "left")
        .groupBy("client_id")
        .agg(
            F.sum(per_rate(F.greatest(F.col("closing"), F.lit(0)) * F.col("rate"), F.col("t_rate"))).alias("b")
        )
    )
    clients = balances.select("client_id").distinct()
    return clients.join(contrib, "client_id", "left").select(
        "client_id", money(nz(F.col("b"))).alias("balance")
    )


INTEREST_ROLES = (6, 10, 101, 106)
LOAN_ROLES = (1,)
OVERDUE_PRINCIPAL_ROLES = (5, 711)


def _role_balance(
    agreements: DataFrame,
    balances: DataFrame,
    fx: DataFrame,
    terms: DataFrame,
    as_of,
    roles: Sequence[int],
    out: str,
    ces: bool | None = None,
) -> DataFrame:
    accts = (
        agreement_links(agreements)
        .where(F.col("role").isin(list(roles)))
        .select("agr_id", "account", "currency")
        .distinct()
    )
    rows = latest_account_rows(balances, as_of).select(*ACCOUNT_KEYS, "closing")
    rates = rates_asof(fx, as_of)
    total = (
        accts.join(rows, ACCOUNT_KEYS, "left")
        .join(rates, "currency", "left")
        .groupBy("agr_id")
        .agg(F.sum(nz(F.col("closing") * F.col("rate"))).alias("total"))
    )
    prem = discount_terms(agreements, terms, as_of).select("agr_id", "premium_rate")
    cession = F.lit(ces) if ces is not None else F.coalesce(F.col("is_cession"), F.lit(False))
    j = (
        agreements.select("agr_id", "is_cession", "discount_type")
        .join(total, "agr_id", "left")
        .join(prem, "agr_id", "left")
    )
    value = nz(F.col("total"))
    adjusted = F.when(
        cession & (F.col("discount_type") == 2),
        per_rate(value.cast("decimal(26,8)") * 100, 100 + nz(F.col("premium_rate"))),
    ).otherwise(value)
    return j.select("agr_id", money(adjusted).alias(out))


def interest_on_accounts(agreements, balances, fx, terms, as_of, ces=None) -> DataFrame:
    """Rouble balance of interest accounts (roles 6, 10, 101, 106), net of premium."""
    return _role_balance(agreements, balances, fx, terms, as_of, INTEREST_ROLES, "interest", ces)


def principal_on_accounts(agreements, balances, fx, terms, as_of, ces=None) -> DataFrame:
    """Rouble balance of tranche loan accounts (role 1), net of premium."""
    return _role_balance(agreements, balances, fx, terms, as_of, LOAN_ROLES, "principal", ces)


def overdue_principal_on_accounts(agreements, balances, fx, terms, as_of, ces=None) -> DataFrame:
    """Rouble balance of overdue principal accounts (roles 5, 711), net of premium."""
    return _role_balance(
        agreements, balances, fx, terms, as_of, OVERDUE_PRINCIPAL_ROLES, "overdue_principal", ces
    )


def balances_in_roubles(
    agreements: DataFrame, moves: DataFrame, fx: DataFrame, as_of, target: str = "USD", rate_shift: int = 0
) -> DataFrame:
    """Principal (balance types 1 and 5) in agreement currency, roubles and ``target``.

    ``rate_shift`` takes the rates of another workday, -1 for the one before.
    """
    bal = balance_columns(moves, as_of, {"principal": [1, 5]})
    rates = rates_with_target(fx, workday(fx, as_of, rate_shift), target)
    j = (
        agreements.select("agr_id", "currency")
        .join(bal, "agr_id", "left")
        .join(rates, "currency", "left")
    )
    principal = F.coalesce(F.col("principal"), F.lit(0).cast(MONEY))
    return j.select(
        "agr_id",
        "currency",
        principal.cast(MONEY).alias("principal"),
        money(principal * F.col("rate")).alias("principal_rub"),
        money(per_rate(principal * F.col("rate"), F.col("t_rate"))).alias("principal_t"),
    )


def as_of_date(value):
    return as_date(value)
