"""Running totals and positions over long ordered tables.

Totals run over one agreement's days at a time.  Positions run over a whole
sorted table, which no single task ever holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import materialize


def totals_at(changes: DataFrame, probes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sums of each agreement's changes dated on or before the asked days.

    ``changes``: ``agr_id, day`` and the ``columns`` (NULL adds nothing);
    ``probes``: ``agr_id, day``.  Returns one row per distinct probe; a total
    without changes is 0.

    Changes should be added up per day where an agreement has many.  They are not
    added up again here: rows are wide, and a task would hold all of its own.
    """
    asked = probes.select("agr_id", "day").distinct().withColumn("asked", F.lit(True))
    rows = changes.select("agr_id", "day", *columns).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("agr_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select("agr_id", "day", "asked", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in columns])
    return running.where("asked").drop("asked")


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``rows`` with their place in the whole sorted table, from 1 and without gaps.

    Rows are sorted across tasks by range; each task's places start after the
    rows of the tasks before it.  ``order`` must tell all rows apart.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33).alias("_task")
    before, starts = 0, []
    for r in placed.groupBy(task).count().orderBy("_task").collect():  # one row per task
        starts.append((r["_task"], before - (r["_task"] << 33) + 1))
        before += r["count"]
    shifts = placed.sparkSession.createDataFrame(starts, "_task BIGINT, _shift BIGINT")
    return (
        placed.withColumn("_task", task)
        .join(F.broadcast(shifts), "_task")
        .withColumn(name, F.col("_at") + F.col("_shift"))
        .drop("_at", "_task", "_shift")
    )
