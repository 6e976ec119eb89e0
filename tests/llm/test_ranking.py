"""Ranked search against scoring every pair, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from loanbook.llm import ranking


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def best_of_all_pairs(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    many, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 25 + 75 * c.total() * many // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * many + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def rank(spark, docs, items, k):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_terms int, item string").repartition(5)
    items = spark.createDataFrame([(i, t, 3) for i, t in items], "item_id long, text string, score int")
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in ranking.rank_documents(docs, items, k).collect())


@pytest.mark.parametrize("together", [7, ranking.ITEMS_TOGETHER])
def test_ranks_equal_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(ranking, "ITEMS_TOGETHER", together)
    monkeypatch.setattr(ranking, "FIRST_DOCUMENTS", 50)
    chance = random.Random(8)
    words = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "naïve", "日本"]
    text = lambda longest: " ".join(chance.choices(words, weights=[1 / (1 + i) for i in range(len(words))], k=chance.randint(0, longest)))
    docs = [(i, text(60)) for i in range(900)] + [(2000 + i, "W3, w3-w9!") for i in range(30)]  # many equal scores
    docs += [(None, "w3 w9"), (5000, None), (5001, ""), (5002, "--- "), (5003, "w1 " * 20_000)]
    items = [(i, text(12)) for i in range(40)] + [(90, None), (91, "unknown"), (92, "w3 W9 w9")]
    assert rank(spark, docs, items, 10) == best_of_all_pairs(docs, items, 10)


def test_few_documents_or_none(spark):
    docs = [(2, "a b"), (1, "b a"), (None, "a b")]
    assert [r[:3] for r in rank(spark, docs, [(7, "a")], 5)] == [(7, 1, 1), (7, 2, 2), (7, 3, None)]
    assert rank(spark, [], [(7, "a")], 5) == []
    assert rank(spark, docs, [], 5) == []
