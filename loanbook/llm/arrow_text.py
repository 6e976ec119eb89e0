"""Arrow helpers for tasks that read many texts: bounded slices and word tables.

A slice's words are encoded against the slice's distinct words, so per-word
work (hashing, scoring, tokenizing) runs once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.worker_memory import release_others, return_unused

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """Words of several texts: text i has ``codes[offsets[i]:offsets[i + 1]]``, indices into ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", table: tuple | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of text; a longer text stands alone. Null texts become empty.

    ``table`` names what the task has kept in its worker; tables of other operators go.
    """
    release_others(table)
    for batch in batches:
        at = batch.schema.get_field_index(column)
        filled = pc.fill_null(batch.column(at).cast(pa.string()), "")
        batch = pa.RecordBatch.from_arrays(
            [filled if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names
        )
        ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            return_unused()
            start = stop
        del batch, filled
    return_unused()


def without(offsets: np.ndarray, codes: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and codes after removing the items that ``dropped`` marks."""
    kept = np.concatenate([[0], np.cumsum(~dropped)])
    return kept[offsets], codes[~dropped]


def split_words(texts: pa.StringArray, lower: bool = False) -> Words:
    """Words between ASCII white space; ``lower`` lower-cases A-Z only."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = offsets - offsets[0]
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        offsets, codes = without(offsets, codes, codes == empty)
    return Words(offsets, codes, encoded.dictionary)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def map_texts(
    docs: DataFrame,
    columns: list[str],
    schema: str,
    make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    table: tuple | None = None,
) -> DataFrame:
    """Apply a function of one text slice over ``docs``; ``make`` builds it once per task (``table``: see ``text_slices``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        each = make()
        for part in text_slices(batches, table=table):
            yield each(part)

    return docs.select(*(F.col(c) for c in columns)).mapInArrow(run, schema)
