"""Repetition inside texts, from suffix arrays over their words.

All texts of a slice share one suffix array in which suffixes of different
texts never meet. Neighbours in it tell how long the longest repeat at each
word is: the longest-common-prefix interval around a suffix holds all places
of its repeat. Maximal repeats are those that don't continue a longer one to
the left; the union of their spans is the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanbook.llm.arrow_text import map_texts, split_words

#: Characters that rarely occur in prose.
SYMBOLS = "[#*$%&|<>]"


def longest_repeats(offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For every word, how many words from it on occur again in the same text.

    Text i has the words ``codes[offsets[i]:offsets[i + 1]]``. Ranks of the next
    1, 2, 4, ... words come from those of half as many, and only suffixes that
    still share theirs are sorted on. Takes about 4 bytes a word for each
    doubling up to the longest repeat.
    """
    many = len(codes)
    if not many:
        return np.zeros(0, dtype=np.int64)
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.repeat(offsets[1:], lengths)
    ranks = np.zeros(many, dtype=np.int64)
    shared = _rank(ranks, np.arange(many), text * (int(codes.max()) + 1) + codes)
    levels, step = [], 1
    while len(shared):
        levels.append(ranks.astype(np.int32))
        following = np.zeros(len(shared), dtype=np.int64)  # 0: the text ends there
        inside = shared + step < ends[shared]
        following[inside] = ranks[shared[inside] + step] + 1
        shared = _rank(ranks, shared, ranks[shared] * (many + 1) + following)
        step *= 2
    order = np.empty(many, dtype=np.int64)
    order[ranks] = np.arange(many)
    here, there = order[:-1], order[1:]
    common = np.zeros(many + 1, dtype=np.int64)  # with the suffix before, in suffix order
    for level in reversed(range(len(levels))):
        a, b = here + common[1:-1], there + common[1:-1]
        open_ = np.flatnonzero((a < ends[here]) & (b < ends[there]))
        same = open_[levels[level][a[open_]] == levels[level][b[open_]]]
        common[same + 1] += 1 << level
    return np.maximum(common[:-1], common[1:])[ranks]


def _rank(ranks: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rank ``places`` by key; ones with equal keys get the same rank, and are returned.

    A rank is the place of its first suffix in the order so far, so ranks given earlier stay right.
    """
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    old = ranks[places]
    at = np.arange(len(places))
    new_group = np.r_[True, old[1:] != old[:-1]]
    new_key = np.r_[True, keys[1:] != keys[:-1]]
    within = at - np.maximum.accumulate(np.where(new_group, at, 0))
    first = np.maximum.accumulate(np.where(new_key, at, 0))
    ranks[places] = old + within[first]
    alone = new_key & np.r_[new_key[1:], True]
    return places[~alone]


def covered(starts: np.ndarray, lengths: np.ndarray, many: int) -> np.ndarray:
    """Which of ``many`` words lie in the union of the spans."""
    change = np.bincount(starts, minlength=many + 1) - np.bincount(starts + lengths, minlength=many + 1)
    return np.cumsum(change)[:many] > 0


def repetition_rules(docs: DataFrame, min_words: int = 8, max_covered: float = 0.4, max_repeat: int = 50) -> DataFrame:
    """Measure repetition in whole texts and decide which documents to keep.

    ``docs``: doc_id, text; other columns are ignored, and repeated rows give
    repeated results. Words stand between ASCII white space. A document fails
    the plain rules (base_failed) with fewer than 50 words, or if more than half
    of them lie in 3-word windows that occur twice; null and empty texts
    therefore fail. Otherwise it is kept unless repeats of at least
    ``min_words`` words cover more than ``max_covered`` of it, or one of them is
    longer than ``max_repeat`` words.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words, base_failed, kept,
    covered_words, longest_repeat, and the repeated ``spans`` (first word and
    number of words).
    """

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text")
        words = split_words(texts)
        sizes = np.diff(words.offsets)
        rows, many = len(sizes), len(words.codes)
        owner = np.repeat(np.arange(rows), sizes)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, weights=values, minlength=rows).astype(np.int64)

        def of_words(values: pa.Array) -> np.ndarray:
            return total(values.to_numpy(zero_copy_only=False)[words.codes])

        repeats = longest_repeats(words.offsets, words.codes)
        windows = np.flatnonzero(repeats >= 3)
        in_windows = total(covered(windows, np.full(len(windows), 3), many))
        previous = np.r_[0, repeats[:-1]]  # a longer repeat one word earlier holds this one
        maximal = np.flatnonzero((repeats >= min_words) & (previous != repeats + 1))
        marked = covered(maximal, repeats[maximal], many)
        longest = np.zeros(rows, dtype=np.int64)
        np.maximum.at(longest, owner[maximal], repeats[maximal])

        first = np.flatnonzero(marked & (np.r_[True, ~marked[:-1]] | np.r_[True, owner[1:] != owner[:-1]]))
        last = np.flatnonzero(marked & (np.r_[~marked[1:], True] | np.r_[owner[1:] != owner[:-1], True]))
        spans = pa.StructArray.from_arrays([pa.array(first - words.offsets[owner[first]]), pa.array(last - first + 1)], names=["first", "words"])
        starts = np.searchsorted(owner[first], np.arange(rows + 1)).astype(np.int32)

        covered_words = total(marked)
        failed = (sizes < 50) | (100 * in_windows > 50 * sizes)
        kept = ~failed & (covered_words <= max_covered * sizes) & (longest <= max_repeat)
        return pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(sizes),
                pa.array(of_words(pc.utf8_length(words.distinct))),
                pa.array(of_words(pc.count_substring_regex(words.distinct, SYMBOLS))),
                pa.array(repeated_lines(texts)),
                pa.array(in_windows),
                pa.array(failed),
                pa.array(kept),
                pa.array(covered_words),
                pa.array(longest),
                pa.ListArray.from_arrays(pa.array(starts), spans),
            ],
            names=[field.split()[0] for field in schema.split(", ")],
        )

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, covered_words long, longest_repeat long, spans array<struct<first:long,words:long>>"
    )
    return map_texts(docs, ["doc_id", "text"], schema, lambda: measure)


def repeated_lines(texts: pa.StringArray) -> np.ndarray:
    """How many lines of each text have a word and equal an earlier line of it."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy().astype(np.int64)
    encoded = lines.flatten().dictionary_encode()
    words = pc.match_substring_regex(encoded.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    owner, codes = owner[words[codes]], codes[words[codes]]
    distinct = np.unique(owner * max(1, len(words)) + codes) // max(1, len(words))
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))
