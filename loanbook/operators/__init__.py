"""Portfolio-wide loan-book operators: DataFrames in, DataFrames out.

Some operators, jobs and streams ship a DuckDB SQL statement of the same
result, written independently (``<name>.sql`` beside their modules), used to
check the Spark plans.  :func:`check_sql` returns one with its includes
expanded.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_PACKAGE = os.path.dirname(_HERE)
_FOLDERS = [os.path.join(_PACKAGE, sub) for sub in ("operators", "plans", "streaming")]
_INCLUDE = re.compile(r"__INCLUDE\((\w+)\)__")


def check_sql(name: str) -> str:
    """The checking SQL of ``name`` over tables registered under their own names."""
    path = next(
        (os.path.join(d, f"{name}.sql") for d in _FOLDERS if os.path.exists(os.path.join(d, f"{name}.sql"))),
        None,
    )
    if path is None:
        raise KeyError(f"no checking SQL for {name!r}")
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return _INCLUDE.sub(lambda m: check_sql(m.group(1)), text)


def check_sql_names() -> list[str]:
    """Names of all operators that have checking SQL."""
    return sorted(f[:-4] for d in _FOLDERS for f in os.listdir(d) if f.endswith(".sql"))
