"""Effective-dated agreement conditions: rates, limits, fees and purpose.

Conditions live in ``terms`` as history rows keyed by (agreement, term,
tranche, fee).  Every lookup is an as-of read (see ``functions.asof``): the row
with the greatest date on or before the reporting date, ties broken by the
greatest ``pct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.asof import latest
from loanbook.functions.common import RATE, as_date, fee_list, nz, within_months

TERM_KEYS = ["agr_id", "term", "part", "fee_id"]
TERM_VALUES = ["int_value", "pct", "amount"]


def terms_asof(terms: DataFrame, as_of) -> DataFrame:
    """Latest value of every (agr_id, term, part, fee_id) on or before ``as_of``.

    Ties on the latest date go to the greatest pct, then amount, then
    int_value (NULL lowest).  A NULL on the latest row is kept as NULL.
    """
    return latest(
        terms,
        TERM_KEYS,
        "term_date",
        as_of,
        TERM_VALUES,
        order=["pct", "amount", "int_value"],
        keep_date_as="term_date",
    ).select(*TERM_KEYS, "term_date", *TERM_VALUES)


def terms_asof_probes(terms: DataFrame, probes: DataFrame, date_col: str = "date") -> DataFrame:
    """As :func:`terms_asof` for a per-agreement date: probes are ``(agr_id, <date_col>)``.

    Each probe joins only its own agreement's history, so the cost is the
    number of probes per agreement times its history length.
    """
    p = probes.select("agr_id", date_col).distinct()
    row = F.struct(
        F.col("term_date").alias("_d"),
        F.col("pct").alias("_o0"),
        F.col("amount").alias("_o1"),
        F.col("int_value").alias("_o2"),
        *[F.col(c).alias(c) for c in TERM_VALUES],
    )
    h = terms.select(*TERM_KEYS, "term_date", row.alias("_row"))
    best = (
        p.join(h, (p["agr_id"] == h["agr_id"]) & (h["term_date"] <= p[date_col]))
        .groupBy(p["agr_id"], p[date_col], "term", "part", "fee_id")
        .agg(F.max("_row").alias("_best"))
    )
    return best.select(
        "agr_id",
        date_col,
        "term",
        "part",
        "fee_id",
        F.col("_best._d").alias("term_date"),
        *[F.col(f"_best.{c}").alias(c) for c in TERM_VALUES],
    )


def term_asof(terms: DataFrame, term: str, as_of, by_part: bool = False) -> DataFrame:
    """Latest row of one term per agreement (and tranche): ``agr_id[, part], int_value, pct, amount``.

    Ties on the date go to the greatest pct, then int_value.
    """
    keys = ["agr_id", "part"] if by_part else ["agr_id"]
    return latest(
        terms.where(F.col("term") == term),
        keys,
        "term_date",
        as_of,
        TERM_VALUES,
        order=["pct", "int_value", "amount"],
    )


def discount_terms(agreements: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Discount type, premium rate (type 2) and discount rate (type 1) per agreement."""
    t = term_asof(terms, "DISCRATE", as_of)
    j = agreements.select("agr_id").join(t, "agr_id", "left")
    pct = nz(F.col("pct")).cast(RATE)
    zero = F.lit(0).cast(RATE)
    return j.select(
        "agr_id",
        F.col("int_value").cast("int").alias("discount_type"),
        F.when(F.col("int_value") == 2, pct).otherwise(zero).alias("premium_rate"),
        F.when(F.col("int_value") == 1, pct).otherwise(zero).alias("discount_rate"),
    )


def full_rate(agreements: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Full cost-of-credit percentage per agreement as of ``as_of`` (NULL if none)."""
    t = term_asof(terms, "FULLRATE", as_of)
    return agreements.select("agr_id").join(t, "agr_id", "left").select(
        "agr_id", F.col("pct").cast(RATE).alias("full_rate")
    )


def limit_close_date(agreements: DataFrame, terms: DataFrame) -> DataFrame:
    """Last date the credit limit was set to exactly 0, else the agreement end date."""
    closed = (
        terms.where((F.col("term") == "LIMIT") & (F.col("amount") == 0))
        .groupBy("agr_id")
        .agg(F.max("term_date").alias("zero_date"))
    )
    return agreements.select("agr_id", "end_date").join(closed, "agr_id", "left").select(
        "agr_id", F.coalesce("zero_date", "end_date").alias("limit_close_date")
    )


# Lending purpose classes by purpose group.
PURPOSE_CLASSES = {
    5: "жилищная ссуда",
    6: "ипотека",
    9: "иные потребительские",
    11: "автокредиты",
}


def purpose_class(agreements: DataFrame, classes: dict[int, str] | None = None) -> DataFrame:
    """Lending purpose class from the purpose group; other or NULL groups give NULL."""
    classes = classes or PURPOSE_CLASSES
    pairs = []
    for k, v in classes.items():
        pairs += [F.lit(k), F.lit(v)]
    return agreements.select(
        "agr_id", F.create_map(*pairs)[F.col("purpose_group")].alias("purpose_class")
    )


# Monthly frequency of a fee by period code: monthly, quarterly, half-yearly,
# yearly, daily; any other code is a one-off (0).
FEE_FREQUENCY = {1: 1.0, 2: 1.0 / 3, 3: 1.0 / 6, 4: 1.0 / 12, 0: 365.0 / 12}

# Fee base codes that do not load the rate.
NON_LOADING_BASE_CODES = (2, 4, 5, 22)


def loading_fees(agreements: DataFrame, terms: DataFrame, as_of, include_end: int = 0) -> DataFrame:
    """The fees that load each agreement's rate, with the values in force and the agreement's ``months``.

    pct and amount come from the fee's latest condition, else from the fee itself.
    """
    fees = fee_list(agreements).where(
        F.col("base_code").isNotNull() & ~F.col("base_code").isin(list(NON_LOADING_BASE_CODES))
    )
    comm = latest(
        terms.where(F.col("term") == "COMMRATE"),
        ["agr_id", "fee_id"],
        "term_date",
        as_of,
        ["pct", "amount"],
        order=["pct", "amount"],
    ).select("agr_id", "fee_id", F.col("pct").alias("c_pct"), F.col("amount").alias("c_amount"))
    months = F.months_between("end_date", F.date_add("sign_date", include_end), roundOff=False)
    agr = agreements.select("agr_id", months.alias("months"))
    values = {"pct": F.coalesce("c_pct", "pct"), "amount": F.coalesce("c_amount", "amount")}
    return fees.join(comm, ["agr_id", "fee_id"], "left").join(agr, "agr_id").withColumns(values).drop("c_pct", "c_amount")


def fee_rate_loading(agreements: DataFrame, terms: DataFrame, as_of, include_end: int = 0) -> DataFrame:
    """Fees as annual percentage points added to the rate: ``agr_id, fee_loading``.

    Per fee: mode 0 adds pct; mode 2 adds ``pct*12/m`` for one-off fees and
    ``pct*f*12`` otherwise (nothing when the term ``m`` in months is 0); fixed
    amounts (mode 1) depend on the debt, see ``fees.fixed_fee_loading``.
    """
    pct, months = F.col("pct").cast("double"), F.col("months")
    freq = F.coalesce(_double_map(FEE_FREQUENCY)[F.col("period_code")], F.lit(0.0))
    mode2 = (
        F.when(months.isNull() | (months == 0), F.lit(0.0))
        .when(freq == 0, pct * 12 / months)
        .otherwise(pct * freq * 12)
    )
    contrib = F.when(F.col("mode") == 0, pct).when(F.col("mode") == 2, mode2).otherwise(F.lit(0.0))
    per = loading_fees(agreements, terms, as_of, include_end).groupBy("agr_id").agg(F.sum(nz(contrib)).alias("fee_loading"))
    return agreements.select("agr_id").join(per, "agr_id", "left").select(
        "agr_id", F.coalesce("fee_loading", F.lit(0.0)).alias("fee_loading")
    )


def _double_map(mapping: dict) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.create_map(*pairs)


RATE_COMPONENTS = ("BASE", "OVERDAY", "FLOAT", "INTD")


def effective_rate(agreements: DataFrame, terms: DataFrame, as_of, include_end: int = 0) -> DataFrame:
    """Sum of base, overdue-day, floating and discount rates plus fee loading.

    NULL when any of the four components is missing or NULL.
    """
    comps = latest(
        terms.where(F.col("term").isin(list(RATE_COMPONENTS))),
        ["agr_id", "term"],
        "term_date",
        as_of,
        ["pct"],
        order=["pct"],
    )
    wide = comps.groupBy("agr_id").agg(
        *[F.max(F.when(F.col("term") == t, F.col("pct"))).alias(t) for t in RATE_COMPONENTS]
    )
    loading = fee_rate_loading(agreements, terms, as_of, include_end)
    total = sum((F.col(t).cast("double") for t in RATE_COMPONENTS), F.lit(0.0))
    return (
        agreements.select("agr_id")
        .join(wide, "agr_id", "left")
        .join(loading, "agr_id", "left")
        .select("agr_id", (total + F.col("fee_loading")).alias("effective_rate"))
    )


def overdue_rate(agreements: DataFrame, terms: DataFrame, moves: DataFrame, as_of) -> DataFrame:
    """``OVDRATE`` as of D on the highest tranche with a movement dated <= D."""
    top = (
        within_months(moves, "move_month", last=as_of)
        .where(F.col("move_date") <= as_date(as_of))
        .groupBy("agr_id")
        .agg(F.max("part").alias("part"))
    )
    rate = term_asof(terms, "OVDRATE", as_of, by_part=True)
    return (
        agreements.select("agr_id")
        .join(top, "agr_id", "left")
        .join(rate, ["agr_id", "part"], "left")
        .select("agr_id", F.col("pct").cast(RATE).alias("overdue_rate"))
    )
