"""Repetition rules against brute force, on small texts made up for the tests."""

import random
import re
from collections import Counter

from loanbook.llm import repetition

WORD = r"[^\x20\x09-\x0D]+"


def measured(text, min_words):
    """What the operator returns for one text, by comparing every two places in it."""
    words, longest = re.findall(WORD, text or ""), []
    for a in range(len(words)):
        best = 0
        for b in range(len(words)):
            same = 0
            while a != b and max(a, b) + same < len(words) and words[a + same] == words[b + same]:
                same += 1
            best = max(best, same)
        longest.append(best)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    in_windows = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    covered = {i + j for i, n in enumerate(longest) if n >= min_words for j in range(n)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(in_windows),
        "base_failed": len(words) < 50 or 100 * len(in_windows) > 50 * len(words),
        "covered_words": len(covered),
        "longest_repeat": max([n for n in longest if n >= min_words], default=0),
    }, covered


def test_measures_equal_brute_force(spark):
    chance = random.Random(9)
    texts = [None, "", " \n\t", "é🎉 a\xa0b", "same line\n\nsame line\r\nsame line\n", "a " * 120]
    for size in (3, 60, 90, 130):
        for letters in ("ab", "abcdefghijklmnop", "#|xyz"):
            text = " ".join(chance.choice(letters) + chance.choice(["", "", "\n"]) for _ in range(size))
            texts += [text, text + " and " + text[: len(text) // 3]]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(3, texts[3], 0, "again"), (None, "a b", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept string")
    got = repetition.repetition_rules(docs, min_words=4, max_covered=0.2, max_repeat=12).collect()
    assert len(got) == len(rows)
    for row in got:
        want, covered = measured("a b" if row.doc_id is None else texts[row.doc_id], 4)
        assert {name: row[name] for name in want} == want
        spans = [range(s.first, s.first + s.words) for s in row.spans]
        assert sorted(i for s in spans for i in s) == sorted(covered)
        assert row.kept == (not want["base_failed"] and len(covered) <= 0.2 * want["n_words"] and want["longest_repeat"] <= 12)


def test_long_repeats_drop_a_document(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words + words[:60]), " ".join(words[:100] + words[:60]), "x " * 200_000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = repetition.repetition_rules(docs).orderBy("doc_id").collect()
    assert [(r.kept, r.base_failed, r.longest_repeat) for r in got] == [(True, False, 0), (False, False, 60), (False, True, 60), (False, True, 199_999)]
    assert repetition.repetition_rules(docs.limit(0)).collect() == []
