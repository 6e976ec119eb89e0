"""Ledger balances, event totals and the purchased-loan premium/discount ledger.

Balances are sums of movements dated on or before the as-of date.  Every
movement is counted once by ``move_id`` (redelivered copies are identical), and
every event once by ``event_id``.  All sums aggregate map-side before the
shuffle, so one very active agreement costs a single partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, nz, unique_rows, within_months

# Up to so many balance columns are added up in one step.
NARROW_COLUMNS = 4


def moves_asof(moves: DataFrame, as_of, types: Sequence[int] | None = None) -> DataFrame:
    """Movements dated on or before ``as_of``, one per ``move_id``."""
    m = within_months(moves, "move_month", last=as_of).where(F.col("move_date") <= as_date(as_of))
    if types is not None:
        m = m.where(F.col("balance_type").isin(list(types)))
    m = m.select("move_id", "agr_id", "part", "balance_type", "move_date", "amount")
    return unique_rows(m, ["move_id"])


def events_asof(events: DataFrame, as_of, types: Sequence[int] | None = None) -> DataFrame:
    """Events dated on or before ``as_of``, one per ``event_id``."""
    e = within_months(events, "event_month", last=as_of).where(F.col("event_date") <= as_date(as_of))
    if types is not None:
        e = e.where(F.col("event_type").isin(list(types)))
    e = e.select("event_id", "agr_id", "event_type", "subtype", "event_date", "amount")
    return unique_rows(e, ["event_id"])


def loan_balances_asof(moves: DataFrame, as_of) -> DataFrame:
    """Balance of each agreement by balance type: ``agr_id, balance_type, balance``."""
    return (
        moves_asof(moves, as_of)
        .groupBy("agr_id", "balance_type")
        .agg(F.sum("amount").cast(MONEY).alias("balance"))
    )


def balance_columns(
    moves: DataFrame, as_of, columns: Mapping[str, Sequence[int]]
) -> DataFrame:
    """One row per agreement with a movement of a listed type, one column per group.

    ``columns`` maps an output name to the balance types it adds up, e.g.
    ``{"principal": [1, 5]}``.  A group without movements is 0.

    A row with many partial sums is wider than the movements that it adds up.
    So for many columns each balance type is added up in narrow rows first, and
    only these few rows of an agreement are brought together.
    """
    wanted = sorted({t for ts in columns.values() for t in ts})
    m = moves_asof(moves, as_of, wanted)
    if len(columns) > NARROW_COLUMNS:
        m = m.groupBy("agr_id", "balance_type").agg(F.sum("amount").alias("amount")).repartition("agr_id")
    aggs = [
        nz(F.sum(F.when(F.col("balance_type").isin(list(ts)), F.col("amount"))))
        .cast(MONEY)
        .alias(name)
        for name, ts in columns.items()
    ]
    return m.groupBy("agr_id").agg(*aggs)


def event_totals(events: DataFrame, as_of) -> DataFrame:
    """Total amount per ``(agr_id, event_type, subtype)`` up to ``as_of``.

    A NULL subtype is its own group; negative amounts subtract.
    """
    return (
        events_asof(events, as_of)
        .groupBy("agr_id", "event_type", "subtype")
        .agg(F.sum("amount").cast(MONEY).alias("total"))
    )


def event_type_sums(events: DataFrame, as_of, types: Sequence[int]) -> DataFrame:
    """One row per agreement with a listed event: column ``s<type>`` per type (0 if none)."""
    e = events_asof(events, as_of, types)
    return e.groupBy("agr_id").agg(
        *[
            nz(F.sum(F.when(F.col("event_type") == t, F.col("amount")))).alias(f"s{t}")
            for t in types
        ]
    )


# Premium/discount ledger of purchased loans.  Each rule reads: bucket,
# sub-bucket, sign, event types, subtypes.  A subtype of None means "events
# without a subtype".  Sub-bucket 2 holds the pairs the detailed report splits
# out; everything else is sub-bucket 1.
PREMIUM_DISCOUNT_RULES: list[tuple[int, int, int, tuple[int, ...], tuple[int | None, ...]]] = [
    (701, 1, +1, (794, 795), (701,)),
    (701, 1, -1, (791, 797), (702,)),
    (701, 1, -1, (796,), (704,)),
    (701, 1, -1, (709, 710), (711,)),
    (701, 1, -1, (793,), (702, 706, 736, 746, 756, None)),
    (705, 1, +1, (794, 795), (705,)),
    (705, 1, -1, (797,), (706,)),
    (705, 1, -1, (796,), (708,)),
    (705, 1, -1, (709, 710), (715,)),
    (735, 1, +1, (794, 795), (735,)),
    (735, 1, -1, (709, 710), (745,)),
    (711, 1, +1, (709, 710), (711,)),
    (711, 1, -1, (791, 797), (712,)),
    (711, 1, -1, (796,), (714,)),
    (711, 2, -1, (797,), (722,)),
    (711, 2, -1, (796,), (724,)),
    (715, 1, +1, (709, 710), (715,)),
    (715, 1, -1, (791, 797), (716,)),
    (715, 1, -1, (796,), (718,)),
    (715, 2, -1, (795,), (725,)),
    (715, 2, -1, (797,), (726,)),
    (715, 2, -1, (796,), (728,)),
    (755, 1, +1, (709, 710), (745,)),
    (755, 1, -1, (709, 710), (755,)),
    (755, 1, -1, (791, 797), (746,)),
    (755, 1, -1, (796,), (748,)),
    (755, 2, -1, (795,), (755,)),
    (755, 2, -1, (797,), (756,)),
    (755, 2, -1, (796,), (758,)),
]

PREMIUM_DISCOUNT_BUCKETS = (701, 705, 735, 711, 715, 755)


def _rule_table(spark) -> DataFrame:
    """The rules as a small in-plan table (no driver-side data shipping)."""
    rows = [
        F.struct(
            F.lit(bucket).alias("bucket"),
            F.lit(sub).alias("sub_bucket"),
            F.lit(sign).alias("sign"),
            F.lit(etype).alias("r_type"),
            F.lit(subtype).cast("int").alias("r_subtype"),
        )
        for bucket, sub, sign, etypes, subtypes in PREMIUM_DISCOUNT_RULES
        for etype in etypes
        for subtype in subtypes
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _has_rule() -> Column:
    """Whether some premium/discount rule names the event's type and subtype."""
    subtypes: dict[int, set[int | None]] = {}
    for _, _, _, etypes, listed in PREMIUM_DISCOUNT_RULES:
        for etype in etypes:
            subtypes.setdefault(etype, set()).update(listed)
    subtype = F.col("subtype")
    found = F.lit(False)
    for etype, listed in subtypes.items():
        known = subtype.isin(sorted(s for s in listed if s is not None))
        found = found | ((F.col("event_type") == etype) & (known | subtype.isNull() if None in listed else known))
    return found


def _premium_discount_sums(events: DataFrame, as_of, keys: Sequence[str] = ("agr_id",), split: bool = False) -> DataFrame:
    """Per agreement (or other ``keys``) with an event dated <= as_of: column ``p<bucket>`` per bucket.

    ``split`` gives a column ``b<bucket>_<sub-bucket>`` for each sub-bucket instead.
    """
    e = events_asof(events, as_of)
    # The rule table is a fixed ~50-row constant, so broadcasting it is always safe.
    rules = F.broadcast(_rule_table(events.sparkSession))
    j = e.join(
        rules,
        (e["event_type"] == rules["r_type"]) & e["subtype"].eqNullSafe(rules["r_subtype"]),
        "left",
    )
    signed = F.col("amount") * F.col("sign")
    columns = {f"p{b}": F.col("bucket") == b for b in PREMIUM_DISCOUNT_BUCKETS}
    if split:
        columns = {
            f"b{b}_{s}": (F.col("bucket") == b) & (F.col("sub_bucket") == s)
            for b in PREMIUM_DISCOUNT_BUCKETS
            for s in (1, 2)
        }
    return j.groupBy(*keys).agg(*[nz(F.sum(F.when(hit, signed))).alias(name) for name, hit in columns.items()])


def premium_discount_detail(events: DataFrame, as_of) -> DataFrame:
    """``agr_id, bucket, sub_bucket, balance`` for every agreement with an event."""
    sums = _premium_discount_sums(events, as_of, split=True)
    entries = [
        F.struct(F.lit(b).alias("bucket"), F.lit(s).alias("sub_bucket"), F.col(f"b{b}_{s}").cast(MONEY).alias("balance"))
        for b in PREMIUM_DISCOUNT_BUCKETS
        for s in (1, 2)
    ]
    return sums.select("agr_id", F.inline(F.array(*entries)))


def premium_discount_balance(events: DataFrame, as_of) -> DataFrame:
    """``agr_id, bucket, balance`` for every agreement with an event."""
    sums = _premium_discount_sums(events, as_of)
    entries = [
        F.struct(
            F.lit(b).alias("bucket"),
            F.col(f"p{b}").cast(MONEY).alias("balance"),
        )
        for b in PREMIUM_DISCOUNT_BUCKETS
    ]
    return sums.select("agr_id", F.inline(F.array(*entries)))


def premium_discount_wide(events: DataFrame, as_of, by_day: bool = False) -> DataFrame:
    """One row per agreement with an event that a rule names: column ``p<bucket>`` per bucket.

    ``by_day`` gives each ``event_date``'s own changes instead of their totals.
    """
    keys = ["agr_id", "event_date"] if by_day else ["agr_id"]
    return _premium_discount_sums(events.where(_has_rule()), as_of, keys)
