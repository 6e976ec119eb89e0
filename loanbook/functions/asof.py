"""As-of lookups: the latest history row on or before a date.

Spark has no as-of join.  Two skew-safe shapes cover every use here:

* :func:`latest` — one constant date for the whole portfolio.  A filter on the
  date (pushed to the scan) followed by ``max(struct(date, tie-breakers,
  payload))`` per key.  ``max`` is an ordinary aggregate, so Spark combines it
  map-side before the shuffle and a hot key never lands as raw rows in one
  task, unlike ``row_number()`` over a window.
* :func:`latest_per_row` — a date per probe row.  Probes are equi-joined to
  the key's history with ``history_date <= probe_date`` and reduced with the
  same ``max(struct)``.  Work is probes-per-key times history-per-key, so it is
  meant for a handful of probes per key (period ends, report dates).  Dense
  daily probes use a calendar table instead (see ``fx.daily_rates``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.common import as_date


def _order_struct(date_col: str, order: Sequence[str | Column], payload: Sequence[str]) -> Column:
    parts = [F.col(date_col).alias("_d")]
    for i, o in enumerate(order):
        parts.append((F.col(o) if isinstance(o, str) else o).alias(f"_o{i}"))
    for p in payload:
        parts.append(F.col(p).alias(p))
    return F.struct(*parts)


def latest(
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    as_of,
    payload: Sequence[str],
    order: Sequence[str | Column] = (),
    keep_date_as: str | None = None,
) -> DataFrame:
    """Per key, the payload of the row with the greatest ``date_col <= as_of``.

    ``order`` breaks ties on that date (greatest wins; NULL sorts lowest, so
    exact repeated rows and NULL tie-breakers are harmless).  Keys with no row
    on or before ``as_of`` are absent from the result.
    """
    d = as_date(as_of)
    best = (
        history.where(F.col(date_col) <= d)
        .groupBy(*keys)
        .agg(F.max(_order_struct(date_col, order, payload)).alias("_best"))
    )
    cols = [F.col(k) for k in keys]
    if keep_date_as:
        cols.append(F.col("_best._d").alias(keep_date_as))
    cols += [F.col(f"_best.{p}").alias(p) for p in payload]
    return best.select(*cols)


def latest_per_row(
    probes: DataFrame,
    probe_keys: Sequence[str],
    probe_date: str,
    history: DataFrame,
    history_keys: Sequence[str],
    history_date: str,
    payload: Sequence[str],
    order: Sequence[str | Column] = (),
    keep_date_as: str | None = None,
) -> DataFrame:
    """Probes left-joined to the latest history row dated on or before their date.

    ``probes`` must be unique on ``probe_keys + [probe_date]``.  Probes with no
    qualifying history keep NULL payload.
    """
    h = history.select(
        *[F.col(hk).alias(f"_k{i}") for i, hk in enumerate(history_keys)],
        _order_struct(history_date, order, payload).alias("_row"),
    )
    p = probes.select(*probe_keys, probe_date).distinct()
    cond = [p[pk] == h[f"_k{i}"] for i, pk in enumerate(probe_keys)]
    cond.append(h["_row._d"] <= p[probe_date])
    best = (
        p.join(h, cond, "inner")
        .groupBy(*[p[k] for k in probe_keys], p[probe_date])
        .agg(F.max("_row").alias("_best"))
    )
    cols = [F.col(f"_best.{c}").alias(c) for c in payload]
    if keep_date_as:
        cols.insert(0, F.col("_best._d").alias(keep_date_as))
    best = best.select(*probe_keys, probe_date, *cols)
    return probes.join(best, [*probe_keys, probe_date], "left")
