"""Document fingerprints from prefix polynomial hashes.

The prefix arrays of a text give the hash of any span in constant time, so two
spans can be compared, and the longest common extension of two positions found
by binary search, without reading the text again. A fingerprint holds the hash
of the whole text and the smallest hashes of its windows, from which two
fingerprints tell how much their texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from loanbook.llm.arrow_text import text_slices
from loanbook.llm.storage import stored

#: A Mersenne prime, and two bases whose hashes together tell spans apart.
PRIME, BASES = (1 << 31) - 1, (911_382_323, 972_663_749)
INVERSES = tuple(pow(base, -1, PRIME) for base in BASES)
#: Characters in a window, and window hashes in a fingerprint.
WINDOW, KEPT = 16, 64
#: Bytes of text that one task reads in order, and the most parts before they grow instead.
PART_BYTES, PARTS = 16 << 20, 50_000


@lru_cache(maxsize=64)
def _powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the powers 0 .. 2 ** bits - 1, modulo the prime."""
    found = np.ones(1, dtype=np.uint64)
    for i in range(bits):
        found = np.concatenate([found, found * np.uint64(pow(base, 1 << i, PRIME)) % np.uint64(PRIME)])
    return found


class PrefixHashes:
    """Span hashes of one text; positions are code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.size, self.bits = len(points), max(6, len(points).bit_length())
        self.sums = []
        for base in BASES:
            terms = points * _powers(base, self.bits)[: self.size] % np.uint64(PRIME)
            self.sums.append(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms) % np.uint64(PRIME)]))

    def span(self, start: int, length: int) -> int:
        """62-bit hash of the span of ``length`` at ``start``; equal spans of any texts have equal hashes."""
        out = 0
        for inverse, sums in zip(INVERSES, self.sums):
            back = int(_powers(inverse, self.bits)[start])
            out = (out << 31) | ((int(sums[start + length]) - int(sums[start])) * back % PRIME)
        return out

    def windows(self, length: int) -> np.ndarray:
        """``span`` of ``length`` at every position that has one."""
        count = self.size - length + 1
        out = np.zeros(count, dtype=np.uint64)
        for inverse, sums in zip(INVERSES, self.sums):
            spans = sums[length:] + np.uint64(PRIME) - sums[:count]
            out = (out << np.uint64(31)) | (spans * _powers(inverse, self.bits)[:count] % np.uint64(PRIME))
        return out

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.span(start, middle) == other.span(other_start, middle)
            low, high = (middle, high) if same else (low, middle - 1)
        return low

    def fingerprint(self) -> str:
        """Hash of the whole text, then the smallest window hashes, in hexadecimal; equal for equal texts."""
        width = min(WINDOW, self.size)
        windows = self.windows(width) if self.size else np.zeros(0, dtype=np.uint64)
        mixed = (windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        if len(mixed) > 8 * KEPT:
            least = np.unique(np.partition(mixed, 4 * KEPT)[: 4 * KEPT])
            mixed = least if len(least) >= KEPT else mixed
        return f"{self.span(0, self.size):016x}" + np.unique(mixed)[:KEPT].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of text that two fingerprints' documents have in common, from 0 to 1."""
    if a == b:
        return 1.0
    x, y = (set(np.frombuffer(bytes.fromhex(s[16:]), dtype=">u4").tolist()) for s in (a, b))
    if not x or not y:
        return 0.0
    union = sorted(x | y)[:KEPT]
    shared = len((x & y).intersection(union))
    return 2 * shared / (len(union) + shared)


def _part_ends(docs: DataFrame) -> np.ndarray:
    """The last doc_id of each part, in order; a part is a range of doc_ids with about ``PART_BYTES`` of text.

    Ids are sorted across tasks by range, and each range is cut where its running sum of bytes passes a multiple.
    """
    sizes = docs.where("doc_id is not null").groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    sizes = stored(sizes)
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    size = max(PART_BYTES, total // PARTS)
    ranges = sizes.repartitionByRange(-(-total // (8 * size)) or 1, "doc_id").withColumn("range", F.spark_partition_id())
    so_far = F.sum("bytes").over(Window.partitionBy("range").orderBy("doc_id"))
    parts = ranges.withColumn("piece", F.floor((so_far - 1) / size)).groupBy("range", "piece").agg(F.max("doc_id").alias("last"))
    return np.array(sorted(r["last"] for r in parts.collect()), dtype=np.int64)  # one number for each part


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version of it that ends with the next document's start.

    ``docs``: doc_id, text (null: empty); other columns are ignored. The next
    document is the one with the next smaller doc_id, after the last the first;
    a single document follows itself, and so does each without a doc_id;
    repeated ids follow one another. The last third of a text's characters gives way to as many of the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited and to the next text) and
    kept_start (characters before the first difference of the edited text).
    """
    ends = _part_ends(docs)

    @F.pandas_udf(ArrayType(IntegerType()))
    def places(doc_id: pd.Series) -> pd.Series:
        """A document's part, and for a part's last document the part that it follows on."""
        own = np.searchsorted(ends, doc_id)
        follows = ends[own] == doc_id
        return pd.Series([[a, (a + 1) % len(ends)] if b else [a] for a, b in zip(own.tolist(), follows)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # part, doc_id, text, hashes and fingerprint of the row before
        for batch in text_slices(batches):
            rows = []
            for part, lends, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = PrefixHashes(text)
                own = hashes.fingerprint()
                if waiting and waiting[0] == part:
                    rows.append(compared(*waiting[1:], text, own))
                waiting = None if lends else (part, doc_id, text, hashes, own)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def compared(doc_id: int | None, text: str, hashes: PrefixHashes, own: str, following: str, next_own: str) -> dict:
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        other = PrefixHashes(edited)
        print_of_edited = other.fingerprint()
        return {
            "doc_id": doc_id,
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": own,
            "edited_fingerprint": print_of_edited,
            "near_edited": likeness(own, print_of_edited),
            "near_next": likeness(own, next_own),
            "kept_start": hashes.common_extension(0, other, 0),
        }

    def run_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                hashes = PrefixHashes(text)
                own = hashes.fingerprint()
                rows.append(compared(None, text, hashes, own, text, own))
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    strings, numbers = pa.string(), pa.float64()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", strings), ("fingerprint", strings)]
        + [("edited_fingerprint", strings), ("near_edited", numbers), ("near_next", numbers), ("kept_start", pa.int64())]
    )
    placed = docs.where("doc_id is not null").select(F.posexplode(places("doc_id")).alias("lends", "part"), "doc_id", "text")
    ordered = placed.repartitionById(max(1, len(ends)), "part").sortWithinPartitions("part", "lends", F.desc("doc_id"))
    columns = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double, kept_start long"
    )
    found = ordered.select("part", "lends", "doc_id", "text").mapInArrow(run, columns)
    return found.union(docs.where("doc_id is null").select("text").mapInArrow(run_alone, columns))
