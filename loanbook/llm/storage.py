"""Cut points of long jobs: rows stored once in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanbook.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from ``spark.checkpoint.dir``, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
