"""Best-fit packing of tokenized documents into training sequences.

Documents meet only as counts by length, so the plan's size depends on the
sequence length and not on the number of documents. Pieces longer than a third
of a sequence share one with at most one other such piece: the longest takes
the longest partner that still fits. Shorter pieces then go, longest first,
where the smallest gap that holds them is. Each step of the plan covers a run
of sequences; pieces take their places in it by their rank among equals.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrow_text import gather, text_slices
from loanbook.llm.bpe import shared_file
from loanbook.llm.storage import stored
from loanbook.llm.worker_memory import kept

#: Texts that the tokenizer gets in one call, and words that are joined to one.
ENCODED_AT_ONCE, JOINED = 256, 64
#: White space, in the widest sense that a tokenizer may give it.
GAP = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class Step(NamedTuple):
    """Pieces of one length, from ``first_rank`` on, go into sequences from ``sequence`` on, ``each`` per sequence."""

    length: int
    first_rank: int
    sequence: int
    each: int
    offset: int


def packing_plan(counts: dict[int, int], capacity: int) -> list[Step]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity`` tokens."""
    steps: list[Step] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, how many)
    used = 0
    large = {n: c for n, c in sorted(counts.items(), reverse=True) if 3 * n > capacity and c}
    placed = dict.fromkeys(counts, 0)

    def place(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        steps.append(Step(length, placed[length], sequence, each, offset))
        placed[length] += sequences * each

    for length in list(large):
        while left := large[length]:
            partner = next((n for n in large if n <= length and n + length <= capacity and large[n] > (n == length)), 0)
            if partner == length:
                run = left // 2
                place(length, used, run, 2, 0)
                large[length] -= 2 * run
            else:
                run = min(left, large[partner]) if partner else left
                place(length, used, run, 1, 0)
                large[length] -= run
                if partner:
                    place(partner, used, run, 1, length)
                    large[partner] -= run
            gaps.setdefault(capacity - length - partner, []).append((used, run))
            used += run
    for length in sorted((n for n, c in counts.items() if 3 * n <= capacity and c), reverse=True):
        left = counts[length]
        while left:
            gap = min((g for g in gaps if g >= length), default=0)
            if not gap:
                each = min(left, capacity // length)
                gaps.setdefault(capacity, []).append((used, left // each))
                used += left // each
                continue
            first, run = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = min(left, gap // length)
            filled = min(run, left // each)
            place(length, first, filled, each, capacity - gap)
            gaps.setdefault(gap - each * length, []).append((first, filled))
            if filled < run:
                gaps.setdefault(gap, []).append((first + filled, run - filled))
            left -= filled * each
    return steps


class WordIds:
    """Token ids of texts and words, as 32-bit numbers; words that come again are remembered.

    Kept are the words of the last slice, and up to ``most`` that came in two slices running.
    """

    def __init__(self, path: str, most: int = 300_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in tokens.items() if token.startswith("Ġ")]] = True  # how byte-level tokens write a space
        self.most, self.lasting = most, 0
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def encode(self, texts: list[str]) -> pa.LargeBinaryArray:
        """The ids of each text."""
        found = []
        for at in range(0, len(texts), ENCODED_AT_ONCE):  # an encoding takes far more memory than its ids
            encoded = self.tokenizer.encode_batch_fast(texts[at : at + ENCODED_AT_ONCE], add_special_tokens=False)
            found += [array("I", x.ids).tobytes() for x in encoded]
        return pa.array(found, pa.large_binary())

    def encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each word with a space before it.

        Many words are encoded as one text, in which every token with a space
        begins the next word. Words that end in white space would change there.
        """
        alone = pc.match_substring_regex(words, f"{GAP}$|^$").to_numpy(zero_copy_only=False)
        together = words.filter(pa.array(~alone))
        cuts = np.append(np.arange(0, len(together), JOINED), len(together)).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), together), " ").to_pylist()
        ids = array("I")
        for at in range(0, len(texts), ENCODED_AT_ONCE // JOINED):
            part = [" " + text for text in texts[at : at + ENCODED_AT_ONCE // JOINED]]
            for encoded in self.tokenizer.encode_batch_fast(part, add_special_tokens=False):
                ids.fromlist(encoded.ids)
        ids = np.array(ids, dtype=np.uint32)
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) != len(together):  # the tokenizer has tokens of its own for spaces
            return self.encode([" " + word for word in words.to_pylist()])
        bounds = 4 * np.append(starts, len(ids)).astype(np.int64)
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(together), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        if not alone.any():
            return found
        others = self.encode([" " + word for word in words.filter(pa.array(alone)).to_pylist()])
        return pa.concat_arrays([found, others]).take(pa.array(np.argsort(np.argsort(alone, kind="stable"))))

    def look_up(self, words: pa.StringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Ids of words with a space before them, and where among these each of the distinct ``words`` is."""
        found = pc.index_in(words, value_set=self.words)
        new = found.is_null().to_numpy(zero_copy_only=False)
        places = found.fill_null(0).to_numpy().astype(np.int64)
        fresh, before = words.filter(pa.array(new)), len(self.words)
        ids = pa.concat_arrays([self.ids, self.encode_words(fresh)])
        again = places[~new & (places >= self.lasting)][: self.most - self.lasting]
        places[new] = before + np.arange(len(fresh))
        keep = pa.array(np.concatenate([np.arange(self.lasting), again, np.arange(before, len(ids))]))
        self.words, self.ids = pa.concat_arrays([self.words, fresh]).take(keep), ids.take(keep)
        self.lasting += len(again)
        return ids, places


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_token: int) -> DataFrame:
    """Pieces of the documents' token sequences, numbered among equal lengths within each task."""
    name = shared_file(docs, tokenizer)
    table = ("word ids", name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        words = kept(table, lambda: WordIds(SparkFiles.get(name)))
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for part in text_slices(batches, table=table):
            ids, bounds = _token_ids(part.column("text"), words, end_token)
            lengths = np.diff(bounds)
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            number = gather(np.zeros(len(pieces), dtype=np.int64), pieces)
            first = lengths - (pieces - 1) * capacity  # the first piece takes what the full ones leave
            start = np.where(number, first[doc] + (number - 1) * capacity, 0)
            length = np.where(number, capacity, first[doc])
            order = np.argsort(length, kind="stable")
            sizes, at, many = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(length), dtype=np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(at, many) + np.repeat(seen[sizes], many)
            seen[sizes] += many
            begin = bounds[doc] + start
            data = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(doc)),
                    *map(pa.array, (number.astype(np.int32), start, length)),
                    pa.array(crc, pa.int64()),
                    pa.array(np.full(len(doc), task, dtype=np.int32)),
                    pa.array(rank),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _token_ids(texts: pa.StringArray, table: WordIds, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_token``, and where each text begins.

    A byte-level tokenizer begins a new word at every space that follows no
    other white space. Texts in which all spaces are such are encoded by their
    distinct words, after the first one, the others whole.
    """
    whole = pc.match_substring_regex(texts, f"{GAP} ")
    words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = words.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    flat, number = words.flatten(), np.arange(len(texts))
    heads = pc.if_else(whole, texts, flat.take(pa.array(offsets[:-1])))
    later = np.ones(len(flat), dtype=bool)
    later[offsets[:-1]] = False
    encoded = flat.filter(pa.array(later)).dictionary_encode()
    known, places = table.look_up(encoded.dictionary)
    end = pa.array([np.uint32(end_token).tobytes()], pa.large_binary())
    parts = np.full(len(flat) + len(texts), len(known) + len(texts), dtype=np.int64)  # each text's words, then the end
    ends = offsets[1:] + number
    inner = np.ones(len(parts), dtype=bool)
    inner[ends] = inner[offsets[:-1] + number] = False
    parts[inner] = places[encoded.indices.to_numpy()]
    parts[offsets[:-1] + number] = len(known) + number
    found = pa.concat_arrays([known, table.encode(heads.to_pylist()), end]).take(pa.array(parts))
    _, bounds, data = found.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[: len(parts) + 1] // 4
    return np.frombuffer(data, dtype=np.uint32, count=bounds[-1]), np.concatenate([[0], bounds[ends + 1]])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_token: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens, in as few as the plan finds.

    ``docs``: doc_id, text (null: empty; other columns are ignored; repeated
    rows are packed each). A document is its ids and ``end_token``; one longer
    than a sequence is cut into full pieces, after a first piece with the rest.
    An empty table gives no rows.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of little-endian 32-bit ids),
    sequence_id and offset (place in the sequence, without gaps).
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_token))
    counts = pieces.groupBy("task", "length").count()
    totals = {r.length: r["sum(count)"] for r in counts.groupBy("length").sum("count").collect()}  # capacity rows at most
    steps = sorted(packing_plan(totals, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    length, first, sequence, each, offset = np.array(steps, dtype=np.int64).reshape(-1, 5).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(length, np.arange(capacity + 2))
        for batch in batches:
            n, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.empty(len(n), dtype=np.int64)
            order = np.argsort(n, kind="stable")
            sizes, cuts = np.unique(n[order], return_index=True)
            for size, rows in zip(sizes, np.split(order, cuts[1:])):
                own = slice(starts[size], starts[size + 1])
                at[rows] = starts[size] + np.searchsorted(first[own], rank[rows], side="right") - 1
            inner = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + inner // each[at]), pa.array(offset[at] + inner % each[at] * n)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(earlier, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("task_rank")).alias("rank")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)
