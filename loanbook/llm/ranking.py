"""Ranked lexical search of many items at once, exact, over two trees.

Items and documents are vectors over the items' terms. Both sides form trees
whose nodes hold the largest value that any member has for each term, so the
product of two nodes bounds every score between their members. A pair of nodes
is dropped with all its members once its bound is below the weakest k-th score
of the node's items; what is left is scored exactly.

Scores are integers. A document's part for a term is fixed by its length and
the term's count, an item's part by the term's weight and repeats.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrow_text import map_texts, split_words
from loanbook.llm.storage import stored

#: Items searched for in one pass over the documents.
ITEMS_TOGETHER = 4096
#: Members of a leaf, and nodes below one parent, in both trees.
LEAF, FAN = 16, 8
#: Documents times terms in one document tree.
CELLS = 4 << 20
#: Documents whose scores give the first bounds. More only drop pairs earlier; results stay the same.
FIRST_DOCUMENTS = 4096

#: Bytes of terms: ASCII letters lower-cased, digits, and all of other characters; the rest separates.
TERM_BYTES = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], dtype=np.uint8)
TERM_BYTES[65:91] += 32


class Items(NamedTuple):
    """Items in tree order: ``weights[i, t]`` is what term t adds to item i per unit of a document's part."""

    numbers: np.ndarray
    terms: pa.StringArray
    weights: np.ndarray


class Lengths(NamedTuple):
    documents: int
    terms: int


def term_text(texts: pa.StringArray) -> pa.StringArray:
    """The texts with one blank for every byte outside terms."""
    valid, offsets, data = texts.buffers()
    if data is None:
        return texts
    cleaned = TERM_BYTES[np.frombuffer(data, dtype=np.uint8)]
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(cleaned), valid, texts.null_count, texts.offset)


def term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """doc_id, n_terms, and the terms of the vocabulary (their places in it) with their counts, per document."""

    def make():
        wanted = pa.array(vocabulary, pa.string())

        def count(part: pa.RecordBatch) -> pa.RecordBatch:
            words = split_words(term_text(part.column("text")))
            sizes = np.diff(words.offsets)
            places = pc.fill_null(pc.index_in(words.distinct, wanted), -1).to_numpy(zero_copy_only=False)[words.codes]
            keys = np.repeat(np.arange(len(sizes)), sizes)[places >= 0] * len(wanted) + places[places >= 0]
            keys, counts = np.unique(keys, return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(sizes) + 1) * len(wanted)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys % max(1, len(wanted)), counts)]
            return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], names=["doc_id", "n_terms", "terms", "counts"])

        return count

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_terms long, terms array<int>, counts array<int>", make)


def grouped_maxima(leaves: np.ndarray) -> list[np.ndarray]:
    """The levels of a tree from its leaves' maxima up to one root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


def in_tree_order(matrix: np.ndarray, common: np.ndarray) -> np.ndarray:
    """An order in which rows stand next to ones that share their commonest and their heaviest term."""
    shared = np.where(matrix > 0, common, -1).argmax(axis=1)
    return np.lexsort((matrix.argmax(axis=1), shared))


class Search:
    """The best documents found so far for every item."""

    def __init__(self, items: Items, lengths: Lengths, common: np.ndarray, k: int, weakest: np.ndarray):
        self.items, self.lengths, self.common, self.k = items, lengths, common, k
        self.weakest = weakest.copy()
        self.tree = grouped_maxima(np.maximum.reduceat(items.weights, np.arange(0, len(items.weights), LEAF)))
        none = np.zeros(0, dtype=np.int64)
        self.best = (none, none, none)  # item, score, document

    def add(self, ids: np.ndarray, n_terms: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search one group of documents; document i has ``terms[offsets[i]:offsets[i + 1]]``."""
        norms = 25 + 75 * n_terms * self.lengths.documents // max(1, self.lengths.terms)
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        parts = np.zeros((len(ids), len(self.common)))
        parts[owner, terms] = 1_000_000_000 * counts // (1000 * counts + 8 * norms[owner])
        order = in_tree_order(parts, self.common)
        ids, parts = ids[order], parts[order]
        tree = grouped_maxima(np.maximum.reduceat(parts, np.arange(0, len(parts), LEAF)))
        alive = np.ones((1, 1), dtype=bool)
        for depth in reversed(range(max(len(tree), len(self.tree)))):
            mine, theirs = self.tree[min(depth, len(self.tree) - 1)], tree[min(depth, len(tree) - 1)]
            alive = _below(_below(alive, len(mine)).T, len(theirs)).T
            rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            if not len(rows):
                return
            lowest = np.minimum.reduceat(self.weakest, np.arange(0, len(self.weakest), LEAF * FAN ** min(depth, len(self.tree) - 1)))
            bound = mine[rows] @ theirs[columns].T
            alive[np.ix_(rows, columns)] &= (bound > 0) & (bound >= lowest[rows, None])
        found = []
        for leaf in np.flatnonzero(alive.any(axis=0)):
            members = np.flatnonzero(np.repeat(alive[:, leaf], LEAF)[: len(self.weakest)])
            scores = self.items.weights[members] @ parts[leaf * LEAF : (leaf + 1) * LEAF].T
            at, document = np.nonzero((scores > 0) & (scores >= self.weakest[members, None]))
            found.append((members[at], scores[at, document].astype(np.int64), ids[leaf * LEAF + document]))
        self._keep(found)

    def _keep(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        item, score, document = (np.concatenate(x) for x in zip(self.best, *found))
        order = np.lexsort((document, -score, item))
        item, score, document = item[order], score[order], document[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.k
        self.best = item[kept], score[kept], document[kept]
        last = rank == self.k - 1
        self.weakest[item[last]] = np.maximum(self.weakest[item[last]], score[last])


def _below(alive: np.ndarray, nodes: int) -> np.ndarray:
    """Rows for the next level's nodes: each takes over its parent's."""
    return alive if len(alive) == nodes else np.repeat(alive, FAN, axis=0)[:nodes]


#: Stands for a missing doc_id inside tasks; ranks behind all others.
NO_ID = np.iinfo(np.int64).max


def search_documents(vectors: DataFrame, items: Items, lengths: Lengths, common: np.ndarray, k: int, weakest: np.ndarray) -> DataFrame:
    """Each task's k best documents (item, doc_id, score) of every item, from the rows of ``term_counts``."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, common, weakest))  # ITEMS_TOGETHER items at most
    together = max(LEAF, CELLS // max(1, len(common)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, common, weakest = shared.value
        search = Search(items, lengths, common, k, weakest)
        for batch in batches:
            for start in range(0, len(batch), together):
                part = batch.slice(start, together)
                terms, counts = part.column("terms"), part.column("counts")
                offsets = terms.offsets.to_numpy().astype(np.int64)
                search.add(
                    pc.fill_null(part.column("doc_id"), NO_ID).to_numpy(),
                    part.column("n_terms").to_numpy(),
                    offsets - offsets[0],
                    terms.flatten().to_numpy(),
                    counts.flatten().to_numpy().astype(np.int64),
                )
        item, score, document = search.best
        ids = pa.array(document, mask=document == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(items.numbers[item]), ids, pa.array(score)], names=["item", "doc_id", "score"])

    return vectors.where("size(terms) > 0").select("doc_id", "n_terms", "terms", "counts").mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of the highest score for every item.

    ``docs``: doc_id, text; ``items``: item_id, text; other columns are ignored.
    Terms are runs of ASCII letters and digits and other than ASCII characters,
    with A-Z lower-cased. Common terms weigh less, repeats in a document count
    ever less, and long documents are discounted. Only scores above 0 rank;
    equal ones by ascending doc_id, documents without one last. Repeated rows
    take part each, and items without terms, null texts and empty tables give
    no rows.

    Items are the stated queries: the Spark driver reads them in groups of
    ``ITEMS_TOGETHER``, with one pass over the documents for each. Scores are
    exact for items of up to a hundred thousand terms.

    Returns item_id, rank (from 1), doc_id, score.
    """
    found = [_rank_group(docs, group, k) for group in batched(items.select("item_id", "text").toLocalIterator(), ITEMS_TOGETHER)]
    found = [f for f in found if f is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def _rank_group(docs: DataFrame, rows: tuple, k: int) -> DataFrame | None:
    spark = docs.sparkSession
    words = split_words(term_text(pa.array([r.text or "" for r in rows], pa.string())))
    vocabulary = words.distinct.to_pylist()
    repeats = [Counter(words.codes[a:b].tolist()) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    asked = [i for i, r in enumerate(repeats) if r]
    if not asked:
        return None

    vectors = stored(term_counts(docs, vocabulary))
    lengths = Lengths(*vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first())
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # the items' terms at most
    frequency = np.array([held.get(t, 0) for t in range(len(vocabulary))])
    weight = [math.floor(1000 * math.log((2 * lengths.documents + 2) / (2 * f + 1))) for f in frequency.tolist()]
    weights = np.zeros((len(asked), len(vocabulary)))
    for at, i in enumerate(asked):
        for term, times in repeats[i].items():
            weights[at, term] = weight[term] * times
    order = in_tree_order(weights, frequency)
    group = Items(np.array(asked)[order], words.distinct, weights[order])

    weakest = np.zeros(len(asked), dtype=np.int64)
    first = search_documents(vectors.limit(FIRST_DOCUMENTS), group, lengths, frequency, k, weakest)
    reached = first.groupBy("item").agg(F.count("*").alias("many"), F.min("score").alias("score")).where(F.col("many") == k)
    place = {number: at for at, number in enumerate(group.numbers.tolist())}
    for item, _, score in reached.collect():  # one row an item
        weakest[place[item]] = score

    best = search_documents(vectors, group, lengths, frequency, k, weakest)
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, rows[i].item_id) for i in asked], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
