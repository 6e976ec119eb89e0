"""Language identification of documents, also where the language changes within one.

Each word's script leaves only the languages that are written in it. Its
letter sequences give it a score for each of those, learned as smoothed
frequencies. The best path through a document's words, at a fixed price for
every change of language, then labels its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrow_text import gather, split_words, text_slices

#: Hash values of letter sequences, and their lengths in bytes.
FEATURES, LENGTHS = 1 << 16, (2, 3, 4)
#: First and last code points of scripts, those of one script under one name. Other letters form a script of their own.
SCRIPT_RANGES = (
    ("Latin", 0x41, 0x5A),
    ("Latin", 0x61, 0x7A),
    ("Latin", 0xAA, 0xAA),
    ("Latin", 0xBA, 0xBA),
    ("Latin", 0xC0, 0x2AF),
    ("Greek", 0x370, 0x3FF),
    ("Cyrillic", 0x400, 0x52F),
    ("Hebrew", 0x590, 0x5FF),
    ("Arabic", 0x600, 0x7FF),
    ("Indic", 0x900, 0xDFF),
    ("Thai and Lao", 0xE00, 0xEFF),
    ("Hangul", 0x1100, 0x11FF),
    ("Latin", 0x1E00, 0x1EFF),
    ("Greek", 0x1F00, 0x1FFF),
    ("Han and kana", 0x3040, 0x30FF),
    ("Han and kana", 0x3400, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
    ("Han and kana", 0xF900, 0xFAFF),
    ("Arabic", 0xFB50, 0xFDFF),
    ("Arabic", 0xFE70, 0xFEFC),
    ("Han and kana", 0x20000, 0x3FFFF),
)
#: None, those of the ranges, and that of other letters.
SCRIPTS = ("", *dict.fromkeys(name for name, _, _ in SCRIPT_RANGES), "other")
#: Price of a change of language between two words, in units of log-likelihood.
SWITCH = 12.0


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # log-likelihood by letter sequence and language
    writes: np.ndarray  # whether a language is written in a script


def _scripts(distinct: pa.StringArray) -> np.ndarray:
    """The script of each word's letters; 0 for words without any."""
    if not len(distinct):
        return np.zeros(0, dtype=np.int64)
    edges = np.array([(first, last + 1) for _, first, last in SCRIPT_RANGES]).ravel()
    of_range = np.zeros(len(edges) + 1, dtype=np.int64)  # between the ranges: none
    of_range[1::2] = [SCRIPTS.index(name) for name, _, _ in SCRIPT_RANGES]
    data, _, _ = _bytes(distinct)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    own = np.append(of_range[np.searchsorted(edges, points, side="right")], 0)
    sizes = pc.utf8_length(distinct).to_numpy()
    found = np.maximum.reduceat(own, np.cumsum(sizes) - sizes) * (sizes > 0)
    lettered = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False)
    return np.where(lettered, np.where(found, found, len(SCRIPTS) - 1), 0)


def _bytes(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[:-1] - offsets[0], np.diff(offsets)


def _letter_sequences(distinct: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the hashed sequences of all words, and how many each word has."""
    data, starts, sizes = _bytes(pc.binary_join_element_wise(" ", distinct, " ", ""))
    for n in LENGTHS:
        many = np.maximum(sizes - n + 1, 0)
        at = gather(starts, many)
        code = np.zeros(len(at), dtype=np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + data[at + i]
        yield ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64), many


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the texts and languages of all ``docs`` (text, lang; rows without either are ignored).

    Every task adds up fixed-size counts for each language, so the model's size
    does not depend on the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            words = split_words(pc.utf8_lower(part.column("text")))
            if not len(words.codes):
                continue
            languages = part.column("lang").dictionary_encode()
            owner = np.repeat(languages.indices.to_numpy(), np.diff(words.offsets))
            scripts = _scripts(words.distinct)
            many = [np.bincount(words.codes[owner == i], minlength=len(scripts)) * (scripts > 0) for i in range(len(languages.dictionary))]
            for codes, each in _letter_sequences(words.distinct):
                for language, own in zip(languages.dictionary.to_pylist(), many):
                    total = sums.setdefault(language, np.zeros(FEATURES + len(SCRIPTS)))
                    total[:FEATURES] += np.bincount(codes, weights=np.repeat(own, each), minlength=FEATURES)
            for language, own in zip(languages.dictionary.to_pylist(), many):
                sums[language][FEATURES:] += np.bincount(scripts, weights=own, minlength=len(SCRIPTS))
        yield _rows(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[language] = sums.get(language, 0) + np.frombuffer(counts.as_buffer())
        yield _rows(sums)

    def _rows(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array([x.tobytes() for x in sums.values()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([*sums], pa.string()), counts], names=["lang", "counts"])

    schema = "lang string, counts binary"
    learned = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(count, schema)
    rows = sorted(learned.repartition("lang").mapInArrow(add, schema).collect())  # one row for each language
    counts = np.array([np.frombuffer(r.counts) for r in rows]).reshape(len(rows), -1)
    if not rows:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((len(SCRIPTS), 0), dtype=bool))
    letters, scripts = counts[:, :FEATURES] + 0.5, counts[:, FEATURES:]
    return LanguageModel(
        [r.lang for r in rows],
        np.log(letters / letters.sum(axis=1, keepdims=True)).T.copy(),
        (scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T & (np.arange(len(SCRIPTS)) > 0)[:, None],
    )


def _word_scores(distinct: pa.StringArray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each word for each language, whether a language uses its letters, and whether it has any."""
    scores = np.zeros((len(distinct), len(model.languages)))
    for codes, many in _letter_sequences(distinct):
        full = np.flatnonzero(many)
        if len(full):
            scores[full] += np.add.reduceat(model.scores[codes], (np.cumsum(many) - many)[full], axis=0)
    scripts = _scripts(distinct)
    fits = model.writes[scripts]
    known = fits.any(axis=1)
    scores = np.where(fits, scores, -np.inf)
    best = np.where(known, scores.max(axis=1), 0)
    return np.where(known[:, None], np.maximum(scores - best[:, None], -2 * SWITCH), 0.0), known, scripts > 0


def best_paths(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The language of each word on its document's best path; all documents advance word by word together."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = offsets[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    came, changed = np.zeros(len(scores), dtype=np.int32), np.zeros(scores.shape, dtype=bool)
    now = np.zeros((len(sizes), scores.shape[1]))
    for t, n in enumerate(active):
        at, before = starts[:n] + t, now[:n]
        came[at] = before.argmax(axis=1)
        change = before.max(axis=1, keepdims=True) - (SWITCH if t else 0)
        changed[at] = change > before
        now[:n] = np.maximum(before, change) + scores[at]
    labels, own = np.zeros(len(scores), dtype=np.int32), now.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = own[:n]
        own[:n] = np.where(changed[at, own[:n]], came[at], own[:n])
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label the language spans of every document.

    ``docs``: doc_id, text; other columns are ignored, and repeated rows give
    repeated results. Returns doc_id, lang_pred (the language of most words;
    ``und`` for null texts and those without a letter), score (its share of all
    words with letters) and spans (lang, first word, words). Words in scripts
    that no learned language uses count for none, so a text of such words has a
    learned language with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("first", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        model = shared.value
        names = pa.array([*model.languages, "und"])
        for part in text_slices(batches):
            words, rows = split_words(pc.utf8_lower(part.column("text"))), part.num_rows
            lettered = pc.match_substring_regex(part.column("text"), r"\p{L}").to_numpy(zero_copy_only=False)
            if model.languages:
                scores, known, worded = _word_scores(words.distinct, model)
                labels, known, worded = best_paths(scores[words.codes], words.offsets), known[words.codes], worded[words.codes]
            else:
                labels = np.zeros(len(words.codes), dtype=np.int32)
                known = worded = np.zeros(len(words.codes), dtype=bool)
            doc = np.repeat(np.arange(rows), np.diff(words.offsets))
            wide = max(1, len(model.languages))
            votes = np.bincount(doc * wide + labels, weights=known, minlength=rows * wide).reshape(rows, wide)
            best, total = votes.argmax(axis=1), np.bincount(doc, weights=worded, minlength=rows)
            lettered &= bool(model.languages)
            labels = np.where(lettered[doc], labels, len(model.languages))
            first = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(labels, prepend=-1))
            spans = pa.StructArray.from_arrays(
                [
                    names.take(pa.array(labels[first])),
                    pa.array(first - words.offsets[doc[first]]),
                    pa.array(np.diff(first, append=len(doc))),
                ],
                fields=list(span),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    names.take(pa.array(np.where(lettered, best, len(model.languages)))),
                    pa.array(np.where(lettered, votes.max(axis=1) / np.maximum(total, 1), 0.0)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[first], np.arange(rows + 1)), pa.int32()), spans),
                ],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first:long,words:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def learning_rows(doc_id: str = "doc_id"):
    """Marks the documents that models learn from; the others, a fifth chosen by doc_id, stay held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0
