"""The text operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from loanbook.llm import arrow_text, bpe, fingerprints, language, licences, near_duplicates, neighbours, packing, personal_data, quality, sharding

# Invented texts: null, empty, blank, repeated, very long, mixed white space, and a special token's string.
ODD = [None, "", "  \n ", "the cat sat", "the cat sat", "a  b \t c", "x" * 30_000, "word " * 6_000, "it's <|endoftext|> déjà vu 🎉"]


def documents(spark, texts):
    """Texts with ids from 1, and columns whose names operators also use."""
    rows = [(i, t, "x", 0) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_balanced_and_gapless(spark):
    rows = sharding.balanced_shards(documents(spark, ODD + [f"text {i}" for i in range(500)]), 4).collect()
    assert len(rows) == len(ODD) + 500
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == [*range(sum(r.shard == shard for r in rows))]
    assert sharding.balanced_shards(documents(spark, []), 4).count() == 0


@pytest.mark.parametrize("copies", [1, 40, 4000])
def test_equal_texts_share_a_shard(spark, copies):
    texts = ["copied text " * 3] * copies + [f"text {i % 700}" for i in range(3000)] + ODD
    rows = sharding.balanced_shards(documents(spark, texts), 4).collect()
    shards, sizes = {}, Counter()
    for r in rows:
        text = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards.setdefault(text, set()).add(r.shard)
        sizes[r.shard] += r.size
    assert len(rows) == len(texts) and all(len(s) == 1 for s in shards.values())
    for shard in sizes:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == [*range(len(own))]
    groups = Counter()
    for r in rows:
        groups[r.text_crc32] += r.size
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(groups.values())


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.token_digests(documents(spark, ODD), path).collect()}
    for i, text in enumerate(ODD, 1):
        ids = exact.encode(text or "", add_special_tokens=False).ids
        decoded = exact.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("capacity", [10, 64, 2048])
def test_plan_places_every_piece_once_without_gaps(capacity):
    chance = random.Random(capacity)
    counts = Counter(chance.randint(1, capacity) for _ in range(400))
    sequences = {}
    steps = sorted(packing.packing_plan(counts, capacity))
    for length, many in counts.items():
        for rank in range(many):
            step = [s for s in steps if s.length == length and s.first_rank <= rank][-1]
            inner = rank - step.first_rank
            place = (step.offset + inner % step.each * length, length)
            sequences.setdefault(step.sequence + inner // step.each, []).append(place)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_packed_pieces_hold_all_tokens(spark):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(spark, ODD), path).collect()
    for i, text in enumerate(ODD, 1):
        size = len(exact.encode(text or "", add_special_tokens=False).ids) + 1
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(n for _, n in pieces) == size
        assert all(n == 2048 for _, n in pieces[1:])


def test_texts_encoded_by_words_equal_the_tokenizer():
    # Invented texts of all kinds of white space, a special token's string and the sign that tokens have for a space.
    parts = [*"ab.1\n\t\v\x1c\x85é🎉Ġ中", " ", " ", " ", "  ", "\n\n", "\u00a0", "\u3000", "The", "it's", "<|endoftext|>"]
    chance = random.Random(1)
    table = packing.WordIds(tokenizer("byte_bpe_50k.json"), most=50)
    for _ in range(20):
        texts = ["".join(chance.choices(parts, k=chance.choice([0, 1, 2, 5, 12, 30]))) for _ in range(200)]
        ids, bounds = packing._token_ids(pa.array(texts), table, 0)
        for text, first, last in zip(texts, bounds[:-1], bounds[1:]):
            assert ids[first:last].tolist() == [*table.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_words_reach_the_tokenizer_together_and_once():
    table, asked = packing.WordIds(tokenizer("byte_bpe_50k.json")), []
    exact = table.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return exact.encode_batch_fast(texts, **options)

    table.tokenizer = Counted()
    text = "\n\n".join(" ".join(f"word{i}x{j}" for i in range(100)) for j in range(20))
    for _ in range(3):
        ids, _ = packing._token_ids(pa.array([text]), table, 0)
        assert ids.tolist() == [*exact.encode(text, add_special_tokens=False).ids, 0]
    assert len(asked) < 50 and sum(map(len, asked)) < 1.1 * len(text)


def test_languages_and_spans(spark):
    words = {"en": "the and with from this".split(), "ru": "это что как для или".split(), "de": "der und nicht auch wird".split()}
    chance = random.Random(1)
    texts = [(" ".join(chance.choices(words[n], k=30)), n) for n in words for _ in range(30)]
    model = language.train_language_model(spark.createDataFrame(texts, "text string, lang string"))
    mixed = " ".join(words["en"] * 6 + words["de"] * 4)
    got = language.identify_languages(documents(spark, [None, "12 34", "как это", "nicht der", mixed]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "ru", "de", "en"]
    assert [(s.lang, s.first, s.words) for s in got[-1].spans] == [("en", 0, 30), ("de", 30, 20)]


def test_words_in_unlearned_scripts_lower_the_score(spark):
    texts = [("the and with from this", "en"), ("der und nicht auch wird", "de")]
    model = language.train_language_model(spark.createDataFrame(texts, "text string, lang string"))
    asked = documents(spark, ["это что как для или", "这 是 什么", "это что как the", "the and"])
    got = language.identify_languages(asked, model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in got] == [("de", 0), ("de", 0), ("en", 0.25), ("en", 1)]


def test_typographic_signs_belong_to_no_script(spark):
    texts = [("the and with from this don’t", "en"), ("der und nicht auch wird", "de")]
    model = language.train_language_model(spark.createDataFrame(texts, "text string, lang string"))
    asked = documents(spark, ["“don’t” – the “and” …", "„und“ – auch …", "… “”"])
    got = language.identify_languages(asked, model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in got] == [("en", 1), ("de", 1), ("und", 0)]


def test_hundreds_of_languages(spark):
    names = [f"l{i:03}" for i in range(200)]
    texts = [(f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 4}" + " abc", n) for i, n in enumerate(names)]
    model = language.train_language_model(spark.createDataFrame(texts, "text string, lang string"))
    got = language.identify_languages(documents(spark, [t[:7] for t, _ in texts]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == names


def test_language_stage_drops_unlearned_scripts(spark):
    texts = ["the and with from this"] * 200 + ["это что как для или это что как the"]
    docs = spark.createDataFrame([(i, t, "en", "x", 9) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 200


def test_memory_of_texts_is_free_again_once_they_are_read():
    def taken() -> float:
        with open("/proc/self/status") as status:
            return int(re.search(r"RssAnon:\s+(\d+)", status.read())[1]) / 1024

    texts = pa.array([" ".join(f"word{i * j}" for j in range(300)) for i in range(10_000)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    pa.default_memory_pool().release_unused()
    before = taken()
    for part in arrow_text.text_slices(iter([batch])):
        arrow_text.split_words(part.column("text"))
    assert taken() - before < 16


def test_quality_separates_noise(spark):
    chance = random.Random(2)
    word = lambda: "".join(chance.choices("etaoin", k=chance.randint(2, 8)))
    texts = [" ".join(word() + ("***" if i % 3 == 0 else "") for _ in range(60)) + "." for i in range(300)]
    labels = spark.createDataFrame([(i, int((i - 1) % 3 > 0)) for i in range(1, 200)], "doc_id long, quality int")
    features = quality.text_statistics(documents(spark, texts + [None, ""]))
    scores = {r.doc_id: r.score for r in quality.score_quality(features, quality.train_quality_model(features, labels)).collect()}
    assert all((scores[i] >= 0.3) == ((i - 1) % 3 > 0) for i in range(200, 301))
    assert 0 <= scores[301] <= 1 and scores[301] == scores[302]


@pytest.mark.parametrize("together", [5, near_duplicates.TOGETHER])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(near_duplicates, "TOGETHER", together)
    chance = random.Random(3)
    texts = [*ODD]
    for _ in range(12):
        base = [f"w{chance.randrange(5000)}" for _ in range(chance.choice([3, 40, 200]))]
        for _ in range(12):
            texts.append(" ".join(w if chance.random() > 0.02 else f"v{chance.randrange(99)}" for w in base))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group, links = [*range(1, len(texts) + 1)], [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if not a or 100 * len(a & sets[j]) < 75 * len(a | sets[j]):
                continue
            links[i] += 1
            links[j] += 1
            if group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in sorted(got)] == group
    assert [got[i].n_shingles for i in sorted(got)] == [*map(len, sets)]
    assert [got[i].n_links for i in sorted(got)] == links


def test_odd_bits_never_overstate_a_distance():
    chance = np.random.default_rng(3)
    pool = chance.integers(0, 1 << 63, size=9000, dtype=np.uint64)
    for size, other, shared in [(1, 1, 0), (1, 1, 1), (3, 4, 3), (120, 130, 110), (500, 600, 480), (4000, 4500, 0), (4000, 4100, 3900)]:
        a, b = np.sort(pool[:size]), np.sort(pool[size - shared : size - shared + other])
        apart = size + other - 2 * shared
        for x, y in ((a, b), (b, a)):
            found = near_duplicates.least_apart(near_duplicates.odd_bits(x), near_duplicates.odd_bits(y))
            assert found <= apart and (apart - found) % 2 == 0 and found >= apart / 3 - 1


def test_long_unrelated_texts_are_told_apart_without_their_sets(spark, monkeypatch):
    # Invented texts that share a passage, so that they meet, and nothing else.
    passage = " ".join(f"common{i}" for i in range(100))
    texts = [" ".join([passage, *(f"text{n}word{i}" for i in range(6000))]) for n in range(3)]
    read, full_sets = [], near_duplicates.full_sets

    def counted(docs, classes, keys, words):
        read.append(keys.count())
        return full_sets(docs, classes, keys, words)

    monkeypatch.setattr(near_duplicates, "full_sets", counted)
    # As in a large corpus, where a passage of a few texts is no more common than other words.
    monkeypatch.setattr(near_duplicates, "commonness", lambda _: np.zeros(near_duplicates.COUNTERS, dtype=np.uint8))
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in rows) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]
    assert not any(read)


def test_near_duplicates_send_little_to_the_driver(spark, monkeypatch):
    frame = type(spark.range(0))
    sent, collect = [], frame.collect

    def counted(self):
        rows = collect(self)
        sent.append(sum(len(v) for r in rows for v in r if isinstance(v, (bytes, bytearray))))
        return rows

    texts = [" ".join(f"text{n // 2}word{i}" for i in range(60 - n % 2)) for n in range(40)]
    docs = documents(spark, texts).repartition(8)
    monkeypatch.setattr(frame, "collect", counted)
    found = near_duplicates.near_duplicates(docs)
    assert sent[0] == near_duplicates.COUNTERS  # a byte each
    assert len(sent) > 1 and max(sent[1:]) <= near_duplicates.BITMAP // 8
    assert all(r.n_links == 1 for r in found.select("n_links").toLocalIterator())


def test_documents_without_an_id_are_grouped_and_fingerprinted(spark):
    base = [f"w{i}" for i in range(60)]
    near = [" ".join(base[:-i] if i else base) for i in range(3)]
    other = " ".join(f"v{i}" for i in range(50))
    rows = [(None, near[0]), (7, near[1]), (5, near[2]), (None, other), (None, other + " end"), (9, "alone"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 0, 0), (0, 46, 0), (0, 47, 0), (0, 56, 5), (5, 54, 5), (7, 55, 5), (9, 1, 9)
    ]
    prints = fingerprints.edit_fingerprints(docs).collect()
    assert sorted(r.doc_id or 0 for r in prints) == [0, 0, 0, 0, 5, 7, 9]
    assert all(r.near_next == 1 for r in prints if r.doc_id is None)


def test_repeated_rows_count_once_among_near_duplicates(spark):
    near = [" ".join(f"w{i}" for i in range(60 - n)) for n in range(2)]
    rows = [(3, near[0]), (3, near[0]), (4, near[1]), (5, "alone"), (5, "alone"), (5, "another"), (None, "none"), (None, "none"), (None, None), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "x", 9) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(3, near[0]), (5, "alone"), (5, "another"), (None, "none"), (None, None), (6, None)]
    )


def test_neighbours_skip_unusable_vectors(spark):
    chance = random.Random(4)
    rows = [(i, [chance.gauss(0, 1) for _ in range(8)]) for i in range(300)] + [(900 + i, [1.0] * 8) for i in range(20)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id in (900, 1000)")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [901, 902, 903, 904, 905]


def test_neighbour_ties_go_by_id(spark):
    rows = [(i, [0.3 * (i + 1), 0.7 * (i + 1), -0.1 * (i + 1)]) for i in range(30)]  # one direction, many lengths
    rows += [(0, rows[0][1]), (50, [1.0, 2.0]), (51, [0.0, 0.0, 1.0])]  # a repeated row, and a vector of another length
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id in (0, 50)")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, i, i) for i in range(1, 6)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_no_near_vector_is_missed_among_vectors_without_regions(spark):
    units = np.random.default_rng(3).normal(size=(3000, 768))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    cosines = units[::50] @ units.T
    cosines[np.arange(60), np.arange(0, 3000, 50)] = -2
    assert found == {50 * i: np.argsort(-row)[:5].tolist() for i, row in enumerate(cosines)}


def test_neighbours_are_found_beside_and_within_a_crowd(spark):
    chance = np.random.default_rng(5)
    spread = chance.normal(size=(2000, 16))
    crowd = spread[0] + 0.001 * chance.normal(size=(2000, 16))
    units = np.vstack([spread, crowd]).astype(np.float32).astype(float)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(units.tolist())], "vec_id long, embedding array<float>")
    assert neighbours.COMPARED * 2 < len(units) <= neighbours.INDEX_BLOCK
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 7")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    for first, last in ((0, 2000), (2000, 4000)):
        asked = [i for i in found if first <= i < last]
        nearest = [set(np.argsort(-(units @ units[i]) + 9 * (np.arange(4000) == i))[:5].tolist()) for i in asked]
        assert np.mean([len(found[i] & n) / 5 for i, n in zip(asked, nearest)]) >= 0.9


def test_prefix_hashes_find_common_extensions():
    a, b = fingerprints.PrefixHashes("xxabcdefgh"), fingerprints.PrefixHashes("abcdefzz")
    assert a.common_extension(2, b, 0) == 6
    assert a.common_extension(0, b, 0) == 0


def test_window_hashes_equal_those_of_single_spans():
    for text in ("", "a", "it's déjà vu 🎉, twice: it's déjà vu 🎉", "ab" * 400):
        hashes = fingerprints.PrefixHashes(text)
        for length in {min(n, len(text)) for n in (1, 16, 500)}:
            expected = []
            for start in range(len(text) - length + 1):
                sums = [sum((ord(c) + 1) * pow(base, i, fingerprints.PRIME) for i, c in enumerate(text[start : start + length])) for base in fingerprints.BASES]
                expected.append(sums[0] % fingerprints.PRIME << 31 | sums[1] % fingerprints.PRIME)
            assert hashes.windows(length).tolist() == expected
            assert [hashes.span(start, length) for start in range(len(expected))] == expected


def test_likeness_counts_the_smallest_hashes_that_both_have():
    def written(*hashes):
        return "0" * 16 + "".join(f"{h:08x}" for h in hashes)

    assert fingerprints.likeness(written(1, 2, 3), written(2, 3, 4)) == 4 / 6
    assert fingerprints.likeness(written(*range(64)), written(*range(32, 96))) == 2 * 32 / (64 + 32)
    assert fingerprints.likeness(written(), written(1)) == 0


def test_fingerprints_of_edited_texts(spark):
    rows = fingerprints.edit_fingerprints(documents(spark, ODD)).orderBy("doc_id").collect()
    texts = [t or "" for t in ODD]
    for i, r in enumerate(rows):
        own, following = texts[i], texts[i - 1]
        edited = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[3].fingerprint == rows[4].fingerprint and rows[4].near_next == 1


def test_fingerprints_of_large_ids_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_BYTES", 200)
    ids = random.Random(6).sample(range(1 << 60, 1 << 62), 400)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.edited_sha256 for r in fingerprints.edit_fingerprints(docs).collect()}
    ids.sort()
    for at, i in enumerate(ids):
        own, following = f"text {i}", f"text {ids[at - 1]}"
        edited = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert got[i] == hashlib.sha256(edited.encode()).hexdigest()


def test_fingerprint_parts_hold_equal_bytes(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_BYTES", 1000)
    lengths = {i: 1 if i % 7 else 299 for i in range(700)} | {700: 9000}
    docs = spark.createDataFrame([(i, "x" * n) for i, n in lengths.items()] + [(None, "x"), (701, None)], "doc_id long, text string")
    ends = fingerprints._part_ends(docs)
    parts = [0] * len(ends)
    for i, n in lengths.items():
        parts[ends.searchsorted(i)] += n + 1
    assert ends[-1] == 701 and max(parts[:-2]) <= 1300 and 30 < len(ends) < 60


def test_personal_data_places(spark):
    # Invented addresses and numbers.
    text = "é🎉 me@example.org, 10.0.0.1 or 999.1.1.1; 4111 1111 1111 1111 +1 (555) 010-9999"
    got = personal_data.find_personal_data(documents(spark, [text, None, "1" * 20_000])).orderBy("doc_id").collect()
    assert [(s.kind, text[s.first : s.end]) for s in got[0].found] == [
        ("email", "me@example.org"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert not got[1].found and not got[2].found


def test_personal_data_equals_plain_search(spark):
    # Invented addresses and numbers among noise; matches that fail a check are dropped without another try.
    chance = random.Random(7)
    parts = ["a.b@c.org", "x@y", "10.0.0.1", "1.2.3.400", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12 34", "é🎉", "@", "7", "."]
    texts = [chance.choice(["", " "]).join(chance.choices(parts, k=chance.randint(0, 12))) for _ in range(300)]
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, hit):
        digits = [int(c) for c in hit if c.isdigit()] if kind in ("card", "phone") else []
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")), "phone": 8 <= len(digits) <= 15}[kind]

    for r in personal_data.find_personal_data(documents(spark, texts)).collect():
        text = texts[r.doc_id - 1]
        expected = [(k, m.start(), m.end()) for k, form in forms.items() for m in re.finditer(form, text) if valid(k, m.group())]
        assert [tuple(s) for s in r.found if s.kind in forms] == expected


def test_credentials_by_votes(spark):
    # Invented credentials: the classifier learns from labelers that mostly agree.
    chance = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["sk-" + "".join(chance.choices(letters, k=37)) + "7" for _ in range(60)]
    texts = [f"api_key = {k} and release-2024-notes" for k in keys] + ["see release-2024-notes and chapter-12-figures"] * 60
    for r in personal_data.mask_personal_data(documents(spark, texts)).collect():
        assert r.text == ("api_key = <credential> and release-2024-notes" if r.doc_id <= 60 else texts[-1])


def test_vote_model_trusts_labelers_that_agree():
    votes = np.array([[0, 0, 0], [1, 1, 0], [1, 1, 1], [0, 0, 1]], dtype=bool)
    chances = personal_data.vote_model(votes, np.array([900.0, 50, 40, 10]))
    assert chances[0] < 0.1 and chances[1] > 0.9 and chances[2] > 0.9
    weights = personal_data.span_classifier(votes, np.array([900.0, 50, 40, 10]), chances)
    assert ((votes @ weights[:-1] + weights[-1] > 0) == (chances > 0.5))[:3].all()


def test_masking_goes_by_each_rows_own_text(spark):
    # Invented addresses; ids are missing or occur twice, and columns have the names of kinds.
    rows = [(1, "me@example.org is me", "a"), (1, "clean words only here", "b"), (None, "🎉 10.0.0.1", "c"), (None, None, "d"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, email string")
    got = {(r.doc_id, r.text, r.email) for r in personal_data.mask_personal_data(docs).collect()}
    assert got == {(1, "<email> is me", "a"), (1, "clean words only here", "b"), (None, "🎉 <ip>", "c"), (None, None, "d"), (2, "", None)}


def test_many_matches_in_one_text(spark):
    # 50,000 invented addresses between signs of several bytes.
    docs = documents(spark, ["é🎉".join(f" me{i}@example.org " for i in range(50_000))])
    assert personal_data.mask_personal_data(docs).first().text == "é🎉".join([" <email> "] * 50_000)


def test_licences_come_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.txt", "text"), (3, "d/e.txt", None), (4, None, None)]
    rows += [(5, "a/b/f.txt", "Licensed under CC BY-NC 4.0.")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in licences.scan_licences(files).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "a"), 3: (None, None), 4: (None, None), 5: ("CC-BY-NC-4.0", None)}


def test_standard_licence_texts(spark):
    holder = "Copyright (c) 2021 Some Holder\n\n"  # an invented holder
    mit, bsd, apache, gpl, mpl = (licences.TEMPLATES[n][-1] for n in ("MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "MPL-2.0"))
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
    commented = "\n".join(f" * {line}" for line in textwrap.wrap(gpl, 70))
    texts = [
        ("m/LICENSE", "MIT License\n\n" + holder + textwrap.fill(mit, 78) + "\n\n" + warranty, "MIT"),
        ("b/LICENSE", holder + "\n".join(textwrap.wrap(bsd, 78)), "BSD-3-Clause"),
        ("a/LICENSE", "    Apache License\n    Version 2.0, January 2004\n    http://www.apache.org/licenses/\n\nTERMS AND CONDITIONS " + "x y z " * 900, "Apache-2.0"),
        ("g/COPYING", "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n" + "other words " * 900, "GPL-3.0"),
        ("p/LICENSE", "Mozilla Public License Version 2.0\n==========\n\n1. Definitions", "MPL-2.0"),
        ("x/a.c", "/*\n" + commented + "\n */\nint main() {}", "GPL-3.0"),
        ("x/b.js", "// SPDX-License-Identifier: MIT\nlet a = 1", "MIT"),
        ("x/c.py", "\n".join(f"# {line}" for line in textwrap.wrap(apache, 70)) + "\n\nimport os", "Apache-2.0"),
        ("x/d.rs", "\n".join(f"/* {line} */" for line in textwrap.wrap(mpl, 70)), "MPL-2.0"),
        ("x/e.txt", "You need permission or a license to fish in this lake, which the town sells on Mondays.", None),
    ]
    files = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(texts)], "doc_id long, path string, text string")
    got = {r.path: r.licence for r in licences.scan_licences(files).collect()}
    assert got == {p: n for p, _, n in texts}


def test_licence_scan_keeps_every_row(spark):
    notice = "Released under the MIT License."
    rows = [(1, "a/x", notice), (1, "b/y", "text"), (None, "c/z", notice), (None, None, notice), (2, "a/x", None), (2, "a/x", None)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    got = Counter((r.doc_id, r.path, r.licence) for r in licences.scan_licences(files).collect())
    assert got == Counter([(1, "a/x", "MIT"), (1, "b/y", None), (None, "c/z", "MIT"), (None, None, "MIT"), (2, "a/x", None), (2, "a/x", None)])
    assert licences.scan_licences(files.limit(0)).count() == 0
