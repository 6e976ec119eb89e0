"""Fixed-amount fees expressed as a rate on the debt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.common import nz
from loanbook.functions.fx import rates_asof
from loanbook.operators.ledger import balance_columns
from loanbook.operators.terms import loading_fees


def fixed_fee_loading(
    agreements: DataFrame, terms: DataFrame, dues: DataFrame, moves: DataFrame, fx: DataFrame, as_of, include_end: int = 0
) -> DataFrame:
    """Fees charged as fixed amounts, as annual percentage points of the debt: ``agr_id, fixed_fee_loading``.

    A fee's amount times its number of instalments is spread over the years of
    the agreement and set against its debt, both in roubles.  Monthly to yearly
    fees count their instalments in the schedule, daily ones 365, others one.
    Without a term, a debt or a rate the fee adds nothing.
    """
    fees = loading_fees(agreements, terms, as_of, include_end).where(F.col("mode") == 1)
    planned = dues.where(F.col("item") == "FEE").groupBy("agr_id", "fee_id").agg(F.count(F.lit(1)).alias("planned"))
    rates = rates_asof(fx, as_of)
    debt = (
        agreements.select("agr_id", F.col("currency").alias("own"))
        .join(balance_columns(moves, as_of, {"debt": [1, 5]}), "agr_id")
        .join(rates.select(F.col("currency").alias("own"), F.col("rate").alias("own_rate")), "own")
        .select("agr_id", (F.col("debt").cast("double") * F.col("own_rate").cast("double")).alias("debt"))
    )
    times = F.when(F.col("period_code").isin(1, 2, 3, 4), nz(F.col("planned"))).when(F.col("period_code") == 0, 365).otherwise(1)
    charged = nz(F.col("amount")).cast("double") * nz(F.col("rate")).cast("double") * times
    loading = (
        fees.join(debt.where("debt != 0"), "agr_id")
        .where("months != 0")
        .join(planned, ["agr_id", "fee_id"], "left")
        .join(rates, "currency", "left")
        .groupBy("agr_id")
        .agg(F.sum(100 * charged / (F.col("months") / 12) / F.col("debt")).alias("loading"))
    )
    return agreements.select("agr_id").join(loading, "agr_id", "left").select(
        "agr_id", F.coalesce("loading", F.lit(0.0)).alias("fixed_fee_loading")
    )
