"""Nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots. Each pivot has an
inverted file with the vectors that rank it and their ranks; summed over a
query's pivots these give the footrule distance between two orders. The
vectors at the smallest distances are then compared with the query itself.
An exact check follows: vectors with the same nearest pivot form a cell, and by
the triangle inequality the cell's angles to the pivots say how near a query any
of its vectors can be. Only cells that can't hold a nearer one are left out.

There are two such indexes. Pivots that lie far apart tell all regions from one
another, however many vectors one of them holds. Pivots drawn at random are as
dense as the vectors, and tell the members of a crowded region apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots of each index, and how many of them a vector ranks.
PIVOTS, RANKED = 128, 64
#: Vectors among which pivots that lie far apart are chosen.
SAMPLE = 1536
#: Vectors in an index block and queries in a query block.
INDEX_BLOCK, QUERY_BLOCK = 4096, 1024
#: Vectors of an index block that each index gives for comparison with a query before the exact check.
COMPARED = 512
#: Decimals to which directions and cosines count as equal; beyond them lies only what rounding leaves.
DIGITS = 12


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find each query's ``k`` nearest vectors by cosine, but for the vector with the query's own id.

    ``vectors`` and ``queries``: vec_id, embedding; other columns are ignored.
    Null or zero vectors and those with null or non-finite components take no
    part. Both indexes hold every other vector; only their pivots come from a
    sample (``SAMPLE`` vectors, chosen by a hash of their id). Vectors that have
    not the most frequent length take no part either. Vectors of one direction take
    one place in the ranking and all count as found. A query id that occurs again
    is asked once, with the smallest of its vectors. No nearer vector is missed.

    Returns query_id, rank (from 1), vec_id and score (the cosine, in double
    precision), nearest first and ties (to ``DIGITS``) to the smaller vec_id.
    """
    usable = (
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors = vectors.select("vec_id", "embedding").where(usable)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, many = lengths or (0, 0)
    vectors = vectors.where(F.size("embedding") == length)
    queries = queries.where(usable & (F.size("embedding") == length)).groupBy(F.col("vec_id").alias("query_id"))
    queries = queries.agg(F.min("embedding").alias("asked"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample = np.array([r.embedding for r in sample], dtype=np.float64).reshape(len(sample), length or 1)
    pivot_sets = [_far_apart(_unit(np.unique(sample, axis=0))), _unit(np.unique(sample[:PIVOTS], axis=0))]
    blocks = -(-many // INDEX_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    index = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if own.empty or asked.empty:
            return empty
        own = own.sort_values("vec_id")
        ids = own["vec_id"].to_numpy()
        units = _unit(np.stack(own["embedding"]).astype(np.float64))
        # Adding 0 makes -0 equal to 0.
        _, firsts, group = np.unique(units.round(DIGITS) + 0.0, axis=0, return_index=True, return_inverse=True)
        units = units[firsts]
        members = np.argsort(group.ravel(), kind="stable")  # ids stay in order within equal vectors
        starts = np.searchsorted(group.ravel()[members], np.arange(len(units) + 1))
        cells = np.argsort(np.argmax(units @ pivot_sets[0].T, axis=1), kind="stable")
        units, firsts, order = units[cells], firsts[cells], cells
        indexes = [(pivots, _inverted_files(units, pivots)) for pivots in pivot_sets]
        compared = min(len(units), max(8 * k, COMPARED))
        vectors = _unit(np.stack(asked["asked"]).astype(np.float64))
        scores = np.full((len(vectors), len(units)), -np.inf)
        for vector, own_scores in zip(vectors, scores):
            for pivots, files in indexes:
                weights = _inverted_files(vector[None], pivots)[:, 0]
                ranked = np.flatnonzero(weights)
                shared = np.minimum(files[ranked], weights[ranked, None]).sum(axis=0, dtype=np.int32)  # most: least distance
                near = np.argpartition(-shared, compared - 1)[:compared]
                own_scores[near] = units[near] @ vector
        _compare_rest(scores, vectors, units, pivot_sets[0], k + 1)
        found = []
        for query, own_scores, least in zip(asked["query_id"], scores, _kth(scores, k + 1)):
            near = np.flatnonzero(own_scores >= least - 10.0**-DIGITS)
            best = near[np.lexsort((firsts[near], -own_scores[near].round(DIGITS)))[: k + 1]]  # rows stand by id
            for at in best:
                same = ids[members[starts[order[at]] : starts[order[at] + 1]]]
                found += [(query, i, min(1.0, own_scores[at])) for i in same[same != query][:k].tolist()]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]) if found else empty

    keys = ["block", "query_block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k``-th highest score, or its lowest if there are fewer."""
    at = max(0, scores.shape[1] - k)
    return np.partition(scores, at, axis=1)[:, at]


def _compare_rest(scores: np.ndarray, vectors: np.ndarray, units: np.ndarray, pivots: np.ndarray, k: int) -> None:
    """Fill in ``scores`` of all units that can be among the ``k`` nearest of a vector; units stand by their nearest pivot."""
    angles = np.arccos(np.clip(units @ pivots.T, -1, 1))
    starts = np.flatnonzero(np.diff(angles.argmin(axis=1), prepend=-1))
    low, high = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
    asked = np.arccos(np.clip(vectors @ pivots.T, -1, 1))
    farthest = np.arccos(np.clip(_kth(scores, k), -1, 1)) + 1e-6  # more than what rounding takes from an angle
    for start, stop, least, most in zip(starts, [*starts[1:], len(units)], low, high):
        apart = np.maximum(least - asked, asked - most).max(axis=1)
        near = np.flatnonzero(apart <= farthest)
        scores[near, start:stop] = vectors[near] @ units[start:stop].T


def _far_apart(units: np.ndarray) -> np.ndarray:
    """``PIVOTS`` of the vectors, each next one the farthest from those before."""
    chosen, nearest = [], np.full(len(units), -np.inf)
    for _ in range(min(PIVOTS, len(units))):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
        nearest[chosen[-1]] = np.inf
    return units[chosen]


def _inverted_files(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot, how early each vector ranks it: RANKED for its nearest pivot, 0 for pivots that it doesn't rank."""
    ranked = min(RANKED, len(pivots))
    order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :ranked]
    files = np.zeros((len(units), len(pivots)), dtype=np.int16)
    np.put_along_axis(files, order, np.arange(ranked, 0, -1, dtype=np.int16)[None].repeat(len(units), axis=0), axis=1)
    return np.ascontiguousarray(files.T)
