"""Exact Jaccard similarity join of documents on their word shingles.

Documents are points of the metric space of shingle sets. Whole documents make
poor pivots in it, since unrelated ones all lie at distance 1, so regions form
around single shingles: every document belongs to the regions of its rarest
shingles, and the triangle inequality says how many of them it must enter for
linked documents to meet in one (the window that replicates documents near a
border). Inside a region documents become pivots in turn: the others are
compared with the pivot, linked ones join its component, and a region whose
documents are all connected is finished; the rest go on with new pivots.
Before any set is read, pairs are compared by one bit for every few hash values,
which says whether the set has an odd number of shingles there. Each bit in
which two sets differ stands for a shingle that only one of them has, so pairs
with too many such bits are ruled out. Longer sets have more bits, so this works
at any length.

That finds as many links as connect each group. All links of a group are then
counted by comparing its sets with one another, block by block.

Equal sets count as one document throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrow_text import split_words, text_slices
from loanbook.llm.components import connected_components
from loanbook.llm.storage import stored

#: Counters that estimate how common shingles are (a power of two).
COUNTERS = 1 << 22
#: Parts in which they are added up.
BLOCKS = 16
#: Bits that mark the documents whose full sets are read.
BITMAP = 1 << 23
#: Sets in a block of a large group, and shingles looked at together, when links are counted.
TOGETHER, WIDTH = 1024, 2048


def shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles; a shorter text is one shingle, an empty one none."""
    found = split_words(texts, lower=True)
    if len(found.distinct):
        keys = pd.util.hash_array(found.distinct.to_numpy(zero_copy_only=False), categorize=False)[found.codes]
    else:
        keys = np.empty(0, dtype=np.uint64)
    factors = np.random.default_rng(5).integers(1, 1 << 63, size=words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    rolling = np.zeros(max(0, len(keys) - words + 1), dtype=np.uint64)
    for i, factor in enumerate(factors if len(rolling) else ()):
        rolling += keys[i : i + len(rolling)] * factor
    rolling = mixed(rolling)
    for start, stop in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist()):
        if stop - start >= words:
            yield np.unique(rolling[start : stop - words + 1])
        elif stop > start:
            own = keys[start:stop]
            yield mixed(np.array([(own * factors[: len(own)]).sum() + np.uint64(len(own))], dtype=np.uint64))
        else:
            yield keys[:0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that high and low bits serve as independent hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def set_key(shingles: np.ndarray) -> np.int64:
    """A 64-bit key of the whole set."""
    return mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64)


def odd_bits(shingles: np.ndarray) -> bytes:
    """A bit for each remainder of the hashes, set where an odd number of them falls; two to four bits a shingle."""
    size = 1 << max(3, (2 * len(shingles)).bit_length())
    found = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((found & 1).astype(bool)).tobytes()


def least_apart(a: bytes, b: bytes) -> int:
    """How many shingles, at least, only one of two sets has, by their :func:`odd_bits`."""
    if len(a) > len(b):
        a, b = b, a
    size, bits = len(b), int.from_bytes(b)
    while size > len(a):  # halves laid over each other give the bits of the next smaller size
        size //= 2
        bits = (bits >> 8 * size) ^ (bits & ((1 << 8 * size) - 1))
    return (bits ^ int.from_bytes(a)).bit_count()


def shingle_summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, key and odd bits; per task also the counters, in rows with a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        counters = np.zeros(COUNTERS, dtype=np.uint32)
        for part in text_slices(batches):
            sizes, keys, bits, seen = [], [], [], []
            for own in shingle_sets(part.column("text"), words):
                sizes.append(len(own))
                keys.append(set_key(own))
                bits.append(odd_bits(own))
                seen.append(own)
            at = (np.concatenate(seen) & np.uint64(COUNTERS - 1)).astype(np.int64)
            counters += np.bincount(at, minlength=COUNTERS).astype(np.uint32)
            none = pa.nulls(len(sizes), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("mark"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), none, pa.array(bits, pa.binary())],
                names=["doc_id", "mark", "n_shingles", "key", "block", "bits"],
            )
        blocks = np.minimum(counters, 255).astype(np.uint8).reshape(BLOCKS, -1)
        none = pa.nulls(BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())],
            names=["doc_id", "mark", "n_shingles", "key", "block", "bits"],
        )

    schema = "doc_id long, mark long, n_shingles long, key long, block int, bits binary"
    return docs.select("doc_id", "mark", "text").mapInArrow(run, schema)


def commonness(summaries: DataFrame) -> np.ndarray:
    """How common each counter's shingles are: 0 for the bulk, one more for each doubling above it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(counts.as_buffer(), dtype=np.uint8).astype(np.uint32)
                sums[block] = sums[block] + found if block in sums else found
        # A byte for each counter: eight steps to a doubling.
        steps = [(8 * np.log2(np.maximum(x, 1))).astype(np.uint8).tobytes() for x in sums.values()]
        totals = [int(x.sum()) for x in sums.values()]
        data = [pa.array([*sums], pa.int32()), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())]
        yield pa.RecordBatch.from_arrays(data, names=["block", "total", "steps"])

    parts = summaries.where("block is not null").select("block", F.col("bits").alias("counts")).repartition(BLOCKS, "block")
    rows = sorted(parts.mapInArrow(add, "block int, total long, steps binary").collect())  # COUNTERS bytes, whatever the input
    mean = max(1.0, sum(r.total for r in rows) / COUNTERS)
    level = np.maximum(np.arange(256) / 8 - np.log2(mean), 0).astype(np.uint8)
    return np.concatenate([level[np.frombuffer(r.steps, dtype=np.uint8)] for r in rows]) if rows else np.zeros(COUNTERS, dtype=np.uint8)


def regions(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """The regions that each set enters: those of its rarest shingles, as many as linked sets need to share one.

    ``central`` is the mean commonness of a set. A text that others were made
    from has more of what they share than they have, and links most at once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        common = shared.value
        for part in text_slices(batches):
            cells, keys, sizes, central = [], [], {}, []
            for own in shingle_sets(part.column("text"), words):
                key = int(set_key(own))
                if len(own) and key not in sizes:
                    enter = len(own) - -(-percent * len(own) // 100) + 1
                    levels = common[(own & np.uint64(COUNTERS - 1)).astype(np.int64)]
                    order = np.argsort(levels, kind="stable")
                    central.append(int(100 * levels.mean()))
                    cells.append(own[order[:enter]])
                    keys.append(key)
                    sizes[key] = len(own)
            if keys:
                repeat = [len(c) for c in cells]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(cells).view(np.int64)),
                        pa.array(np.repeat(np.array(keys, dtype=np.int64), repeat)),
                        pa.array(np.repeat(np.array([*sizes.values()], dtype=np.int32), repeat)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in repeat])),
                        pa.array(np.repeat(np.array(central, dtype=np.int32), repeat)),
                    ],
                    names=["region", "key", "size", "place", "central"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "region long, key long, size int, place int, central int")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    ``docs``: doc_id, text; other columns are ignored, and repeated rows give
    repeated results. Words are what stands between ASCII white space, with A-Z
    lower-cased. Two sets link when their intersection is at least ``percent``
    hundredths of their union; no link is missed or left uncounted. Texts with fewer than
    ``words`` words count as one shingle; null and empty texts have none and
    link with nothing. Documents without a doc_id take part like all others.

    Returns doc_id, n_shingles, component_id, the smallest doc_id of the group
    (null if none of its documents has one), and n_links, how many other
    documents, copies included, the document itself links with.
    """
    # Tells which texts to read again.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("mark"))
    summaries = stored(shingle_summaries(docs, words))
    sets = summaries.where("block is null")
    classes = stored(
        sets.where("n_shingles > 0").groupBy("key").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("mark").alias("mark"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("size"),
            F.first("bits").alias("bits"),
        )
    )
    by_region = Window.partitionBy("region")
    met = regions(docs, words, percent, commonness(summaries))
    met = met.withColumns({"low": F.min("key").over(by_region), "high": F.max("key").over(by_region)})
    members = stored(met.where("low < high").drop("low", "high").distinct().withColumn("component", F.col("key")))

    links, labels, pivots = None, None, 1
    while not members.isEmpty():
        # Pivots come from the region's smallest components: once those are compared, one component is left.
        ranked = members.repartition("region").withColumn("many", F.count("*").over(Window.partitionBy("region", "component")))
        ranked = ranked.withColumn("rank", F.row_number().over(by_region.orderBy("many", F.desc("central"), "key")))
        chosen = ranked.where(F.col("rank") <= pivots)
        chosen = chosen.select("region", *(F.col(c).alias(f"pivot_{c}") for c in ("key", "size", "place", "component", "rank")))
        # What both can still share from here on; linked sets pass at the first region that they share.
        most = F.least(F.col("size") - F.col("place"), F.col("pivot_size") - F.col("pivot_place"))
        pairs = ranked.join(chosen, "region").where(
            (F.col("rank") > F.col("pivot_rank"))
            & (F.col("component") != F.col("pivot_component"))
            & (most * (100 + percent) >= (F.col("size") + F.col("pivot_size")) * percent)
        )
        found = stored(linked_pairs(docs, classes, pairs.select("key", "pivot_key").distinct(), words, percent))
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connected_components(links.toDF("a", "b"))
        # A region with one document left is finished.
        rest = ranked.withColumn("last", F.max("rank").over(by_region)).where((F.col("rank") > pivots) & (F.col("last") > pivots + 1))
        rest = rest.drop("component", "many", "rank", "last")
        rest = rest.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        rest = rest.withColumns({"low": F.min("component").over(by_region), "high": F.max("component").over(by_region)})
        members = stored(rest.where("low < high").drop("low", "high"))
        pivots *= 8

    grouped = classes.select("key", "doc_id", (F.col("copies") - 1).alias("n_links"))
    if labels is not None:
        grouped = grouped.join(labels.withColumnRenamed("node", "key"), "key", "left")
        lowest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
        grouped = grouped.join(lowest, "component", "left").withColumn("doc_id", F.coalesce("lowest", "doc_id"))
        grouped = grouped.join(links_in_groups(docs, classes, labels.toDF("key", "component"), words, percent), "key", "left")
        grouped = grouped.withColumn("n_links", F.col("n_links") + F.coalesce("links", F.lit(0)))
    grouped = grouped.select("key", F.col("doc_id").alias("component_id"), "n_links")
    keyed = sets.withColumn("key", F.when(F.col("n_shingles") > 0, F.col("key")))
    return keyed.join(grouped, "key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def links_in_groups(docs: DataFrame, classes: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """key and links: the documents with other sets that each set of ``groups`` (key, component) links with.

    Every two blocks of a group meet in one task, so a large group is spread
    over many, and pairs are counted without becoming rows. What travels between
    the blocks of a large group are not its sets but where they differ from one
    of them, which for near copies is little and gives the same counts.
    """

    def count(sets: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(s, dtype=np.uint64) for s in sets["shingles"]]
        lengths = np.array([len(s) for s in found], dtype=np.int32)
        _, codes, many = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        common = many[codes] > 1
        owner, codes = np.repeat(np.arange(len(found)), lengths)[common], (np.cumsum(many > 1) - 1)[codes[common]]
        order = np.argsort(codes, kind="stable")
        owner, codes = owner[order], codes[order]
        both = np.zeros((len(found), len(found)), dtype=np.float32)  # counts below 2**24 are exact
        for start in range(0, int((many > 1).sum()), WIDTH):
            first, last = np.searchsorted(codes, [start, start + WIDTH])
            has = np.zeros((len(found), min(WIDTH, int(codes[-1]) + 1 - start)), dtype=np.float32)
            has[owner[first:last], codes[first:last] - start] = 1
            both += has @ has.T
        sizes, copies, block = (sets[c].to_numpy() for c in ("size", "copies", "block"))
        apart = sets["low"].iat[0] != sets["high"].iat[0]  # pairs within a block count where it meets itself
        links = np.empty(len(found), dtype=np.int64)
        for i in range(len(found)):
            union_and_shared = sizes[i] + sizes
            shared = (union_and_shared - lengths[i] - lengths + 2 * both[i].astype(np.int64)) // 2
            linked = 100 * shared >= percent * (union_and_shared - shared)
            linked[i] = False
            links[i] = copies[linked & (block != block[i]) if apart else linked].sum()
        return pd.DataFrame({"key": sets["key"], "links": links})

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / TOGETHER).alias("blocks"))
    placed = groups.join(classes.select("key", "copies", "size"), "key").join(blocks, "component")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).join(full_sets(docs, classes, groups.select("key"), words), "key")
    placed = stored(placed)
    large = placed.where("blocks > 1")
    # A component is named after one of its sets; each block gets that one.
    middle = large.where("key = component").select(
        "component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("shingles").alias("middle")
    )
    differing = large.join(middle, ["component", "block"]).select(*placed.columns, "middle").mapInArrow(_differences, placed.schema)
    met = differing.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.unionByName(placed.where("blocks = 1").withColumn("other", F.col("block")))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    counted = met.select("component", "low", "high", "block", "key", "copies", "size", "shingles").groupBy("component", "low", "high")
    return counted.applyInPandas(count, "key long, links long").groupBy("key").agg(F.sum("links").alias("links"))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each set by the shingles that either it or the ``middle`` one has, but not both."""
    for batch in batches:
        found = [
            np.setxor1d(np.frombuffer(a.as_buffer(), dtype=np.uint64), np.frombuffer(b.as_buffer(), dtype=np.uint64), assume_unique=True).tobytes()
            for a, b in zip(batch.column("shingles"), batch.column("middle"))
        ]
        names = [n for n in batch.schema.names if n != "middle"]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()) if n == "shingles" else batch.column(n) for n in names], names=names)


def full_sets(docs: DataFrame, classes: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """key and shingles (sorted 64-bit hashes) of the sets with these keys, for one action.

    A bitmap of fixed size picks their documents while the texts are read, so no
    other text is shingled or shuffled; the join then drops its few false hits.
    """
    wanted = stored(keys.distinct().join(classes.select("key", "mark"), "key"))

    # Spark builds the bitmap in parts of 4 KB, each in one place, so the driver gets every bit once.
    place = F.pmod(F.xxhash64("mark"), F.lit(BITMAP))
    by_part = wanted.groupBy(F.bitmap_bucket_number(place + 1).alias("part"))
    parts = by_part.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("marks"))
    marks = np.zeros((BITMAP // 32768, 4096), dtype=np.uint8)
    for part in parts.collect():
        marks[part.part - 1] = np.frombuffer(part.marks, dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(marks.ravel())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        marked = np.unpackbits(shared.value, bitorder="little").view(bool)
        picked = (batch.filter(pa.array(marked[batch.column("place").to_numpy()])) for batch in batches)
        for part in text_slices(picked):
            found = {int(set_key(own)): own.tobytes() for own in shingle_sets(part.column("text"), words)}
            data = [pa.array([*found], pa.int64()), pa.array([*found.values()], pa.binary())]
            yield pa.RecordBatch.from_arrays(data, names=["key", "shingles"])

    found = docs.select(place.alias("place"), "text").mapInArrow(sets, "key long, shingles binary")
    return found.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"])


def linked_pairs(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (key, pivot_key) whose sets are similar enough, compared exactly."""
    here = classes.select("key", "size", "bits")
    there = classes.select(*(F.col(c).alias(f"pivot_{c}") for c in ("key", "size", "bits")))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy() + batch.column("pivot_size").to_numpy()
            both = zip(batch.column("bits").to_pylist(), batch.column("pivot_bits").to_pylist())
            apart = np.fromiter((least_apart(a, b) for a, b in both), dtype=np.int64, count=len(size))
            fits = percent * (size + apart) <= 100 * (size - apart)
            yield batch.select(["key", "pivot_key"]).filter(pa.array(fits))

    likely = pairs.join(here, "key").join(there, "pivot_key")
    likely = stored(likely.select("key", "pivot_key", "size", "pivot_size", "bits", "pivot_bits").mapInArrow(possible, "key long, pivot_key long"))
    if likely.isEmpty():
        return likely
    # One pass over the texts finds the sets of both sides; they are dealt out by key once.
    full = full_sets(docs, classes, likely.select(F.explode(F.array("key", "pivot_key")).alias("key")), words)
    pivots = full.toDF("pivot_key", "pivot_shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for a, b in zip(batch.column("shingles"), batch.column("pivot_shingles")):
                a, b = np.frombuffer(a.as_buffer(), dtype=np.uint64), np.frombuffer(b.as_buffer(), dtype=np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                fits.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["key", "pivot_key"]).filter(pa.array(fits, pa.bool_()))

    both = likely.join(full, "key").join(pivots, "pivot_key").select("key", "pivot_key", "shingles", "pivot_shingles")
    return both.mapInArrow(compare, "key long, pivot_key long")
