"""The manifest against trees built in plain Python, on small rows made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_and_proofs(leaves):
    """The root over the leaves, and each leaf's siblings (before, after) on its way there."""
    level, at, proofs = leaves, [*range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            start = i // 8 * 8
            proof.append(("".join(level[start:i]), "".join(level[i + 1 : start + 8])))
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], proofs


def records(spark, sizes):
    """Trees of the given sizes, in mixed order, with columns named like the ones that the manifest uses."""
    rows = [(name, key, sha(f"{name}{key}"), 7, "x") for name, size in sizes.items() for key in range(size)]
    rows.sort(key=lambda r: r[2])
    return spark.createDataFrame(rows, "tree string, key long, digest string, size int, note string")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {None: 9, "": 1, "é": 65, "z": 7}, {f"t{i:03}": 2 for i in range(20)} | {"hot": 600}])
def test_roots_and_proofs_equal_plain_trees(spark, sizes):
    got = {(r.tree, r.key): r for r in merkle.manifest(records(spark, sizes)).collect()}
    assert len(got) == sum(sizes.values())
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    trees = [root_and_proofs([sha(f"{n}{k}") for k in range(sizes[n])]) for n in names]
    root, upper = root_and_proofs([subroot for subroot, _ in trees])
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for key, proof in enumerate(proofs):
            row = got[name, key]
            assert (row.subroot, row.root, row.note) == (subroot, root, "x")
            assert [(p.before, p.after) for p in row.path] == proof + above


def test_only_the_right_record_leads_to_the_root(spark):
    found = merkle.manifest(records(spark, {"a": 70, "b": 3}))
    assert found.where(merkle.folded(F.col("digest"), F.col("path")) != F.col("root")).isEmpty()
    assert found.where(merkle.folded(F.sha2("digest", 256), F.col("path")) == F.col("root")).isEmpty()


def test_root_depends_on_neither_storage_nor_repeated_keys(spark):
    rows = [("a", key, sha(str(i))) for key in (None, 1, 1, 2) for i in range(40)] + [("a", 5, "same")] * 30
    docs = spark.createDataFrame(rows, "tree string, key long, digest string")
    roots = defaultdict(int)
    for stored in (docs, docs.orderBy(F.desc("digest")), docs.repartition(7)):
        for r in merkle.manifest(stored).select("root").collect():
            roots[r.root] += 1
    assert [*roots.values()] == [3 * len(rows)]
    assert merkle.manifest(docs.limit(0)).collect() == []


def test_record_hash_tells_nulls_and_borders_apart(spark):
    row = spark.createDataFrame([(None, "é", "", 12)], "a string, b string, c string, d long")
    hashed = row.select(merkle.record_hash(*(F.col(c) for c in "abcd"))).first()[0]
    assert hashed == sha("-2:é0:2:12")
