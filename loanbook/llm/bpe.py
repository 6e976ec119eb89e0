"""Byte-pair encoding and decoding as a streaming transducer with bounded lookahead.

The transducer reads one symbol at a time. For every prefix of its input the
merge list leaves exactly one possible last token: the one whose neighbour on
the left would not merge with it differently. A later token can start no
further back than the longest token is long, so that length is the sufficient
lookahead: tokens on which all prefixes within it agree are final and leave
the window. Memory is therefore bounded for any input length.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from loanbook.llm.arrow_text import map_texts, split_words, without
from loanbook.llm.worker_memory import WordMemory, kept


class MergeTransducer:
    """Encodes the symbols of one word at a time by a merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocab, self.word_end = vocab, word_end
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.token = {i: t for t, i in vocab.items()}
        #: Symbols that each token spans.
        self.spans = {i: len(t.removesuffix(word_end)) if word_end else len(t) for t, i in vocab.items()}
        #: The most symbols that a token spans, so the reach of any later change.
        self.lookahead = max(self.spans.values(), default=1)
        self.stays_apart = lru_cache(maxsize=1 << 19)(self._stays_apart)

    def _symbols(self, token: str) -> list[str]:
        end = self.word_end
        if end and token.endswith(end):
            body = token.removesuffix(end)
            return [*body[:-1], body[-1] + end]
        return list(token)

    def merged(self, parts: list[str]) -> list[str]:
        """Apply the merges, lowest rank and leftmost first, until none fits."""
        while len(parts) > 1:
            ranked = [(self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:]))]
            rank, at = min(ranked)
            if rank == 1 << 60:
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def _stays_apart(self, left: int, right: int) -> bool:
        a, b = self.token[left], self.token[right]
        return self.merged(self._symbols(a) + self._symbols(b)) == [a, b]

    @lru_cache(maxsize=1 << 17)
    def _is_itself(self, token: int) -> bool:
        text = self.token[token]
        return self.merged(self._symbols(text)) == [text]

    def _last_token(self, text: str, stop: int, base: int, last: list[int], left: int) -> int:
        """Last token of ``text[:stop]``; ``last`` has those of its prefixes after ``base``, ``left`` what precedes."""
        find, apart = self.vocab.get, self.stays_apart
        for start in range(max(base, stop - self.lookahead - len(self.word_end)), stop):
            token = find(text[start:stop])
            if token is not None:
                before = last[start - base] if start > base else left
                if apart(before, token) if before >= 0 else self._is_itself(token):
                    return token
        raise ValueError(f"no token ends at {text[:stop][-1]!r}")

    def encode(self, word: str) -> Iterator[int]:
        """Ids of one word, each yielded as soon as no later symbol can change it."""
        size, full = len(word), word + self.word_end
        base, left = 0, -1  # symbols and last token already yielded
        last = [-1]  # last[i]: last token of the first i symbols after base
        for stop in range(1, size + 1):
            last.append(self._last_token(full, stop if stop < size else len(full), base, last, left))
            if stop - base >= 8 * self.lookahead and stop < size:
                done, final = self._settled(last)
                yield from final
                if final:
                    base, left, last = base + done, final[-1], [-1, *last[done + 1 :]]
        yield from self._path(last, size - base)[1]

    def encode_all(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of many words; in sorted order each goes on from the state that it shares with the one before."""
        found: dict[str, tuple[int, ...]] = {}
        before, last = "", [-1]
        for word in sorted(words):
            size = len(word)
            if size >= 8 * self.lookahead:
                found[word] = (*self.encode(word),)
                continue
            same, most = 0, min(size - 1, len(last) - 1)
            while same < most and word[same] == before[same]:
                same += 1
            del last[same + 1 :]
            for stop in range(same + 1, size):
                last.append(self._last_token(word, stop, 0, last, -1))
            full = word + self.word_end
            ids, at = [self._last_token(full, len(full), 0, last, -1)] if word else [], size
            while ids and (at := at - self.spans[ids[-1]]):
                ids.append(last[at])
            found[word], before = tuple(ids[::-1]), word
        return [found[word] for word in words]

    def _path(self, last: list[int], stop: int) -> tuple[list[int], list[int]]:
        """Ends and tokens of the only split of the window's first ``stop`` symbols."""
        ends, tokens = [], []
        while stop:
            token = last[stop]
            ends.append(stop)
            tokens.append(token)
            stop -= self.spans[token]
        return ends[::-1], tokens[::-1]

    def _settled(self, last: list[int]) -> tuple[int, list[int]]:
        """Where the splits of all prefixes within the lookahead agree, and the tokens up to there."""
        stop = len(last) - 1
        shared, tokens = self._path(last, stop)
        common = set(shared)
        for at in range(stop - self.lookahead + 1, stop):
            common &= {*self._path(last, at)[0]}
        done = max(common, default=0)
        return done, tokens[: shared.index(done) + 1] if done else []


class TokenText:
    """Incremental decoder: takes ids one by one and returns the text that each completes.

    Without a decoder in the tokenizer's file the text is the tokens joined by
    one space. With a byte-level decoder tokens are bytes, and a character
    appears once its last byte has arrived; broken bytes become U+FFFD.
    """

    def __init__(self, tokens: dict[int, str], byte_level: bool):
        self.tokens, self.byte_level = tokens, byte_level
        self.bytes = {c: b for b, c in enumerate(byte_characters())}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.started = False

    def feed(self, token: int) -> str:
        text = self.tokens.get(token)
        if text is None:
            return ""
        if self.byte_level:
            known = all(c in self.bytes for c in text)
            return self.state.decode(bytes(self.bytes[c] for c in text) if known else text.encode())
        text, self.started = (" " if self.started else "") + text, True
        return text

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others, in order,
    take the characters from U+0100 on.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordCodec:
    """Encodes texts word by word as the tokenizer in a JSON file does, and decodes ids.

    The file's own normalizer and split rules prepare each word; the merges run
    in the transducer. Strings of special tokens become those tokens. Only for
    vocabularies whose split rules drop white space, so words are independent.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.rules = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            said = json.load(file)
        model = said["model"]
        self.special = {t["content"]: t["id"] for t in said["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = MergeTransducer(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.pieces, self.memory = WordMemory(), WordMemory()
        self.tokens = self.words.token | {i: t for t, i in self.special.items()}
        self.byte_level = bool(said["decoder"]) and said["decoder"]["type"] == "ByteLevel"

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.marks.split(text) if self.marks and "<" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                if self.rules.normalizer:
                    part = self.rules.normalizer.normalize_str(part)
                for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(part):
                    ids += self.words.encode(word)
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; the file's rules run once over all of them."""
        if self.marks:
            marked = {i: self.encode(w) for i, w in enumerate(words) if "<" in w and self.marks.search(w)}
            words = ["" if i in marked else w for i, w in enumerate(words)]
        else:
            marked = {}
        line = " ".join(words)
        line = self.rules.normalizer.normalize_str(line) if self.rules.normalizer else line
        sizes = [len(w) + 1 for w in line.split(" ")]
        if len(sizes) != len(words) or marked:  # white space within a word, or a gap
            rest = [w for i, w in enumerate(words) if i not in marked]
            if len(rest) == 1 or len(sizes) != len(words):
                return [marked[i] if i in marked else self.encode(w) for i, w in enumerate(words)]
            ids = iter(self.encode_words(rest))
            return [marked[i] if i in marked else next(ids) for i in range(len(words))]
        ids: list[list[int]] = [[] for _ in words]
        pieces = self.rules.pre_tokenizer.pre_tokenize_str(line)
        distinct = [*{word for word, _ in pieces}]
        known = dict(zip(distinct, self.pieces.look_up(distinct, self.words.encode_all)))
        at, end = -1, 0
        for word, (start, _) in pieces:
            while start >= end:
                at += 1
                end += sizes[at]
            ids[at] += known[word]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        if not self.byte_level:
            return " ".join(self.tokens[i] for i in ids if i in self.tokens)
        text = TokenText(self.tokens, self.byte_level)
        return "".join([*map(text.feed, ids), text.finish()])

    def printed(self, words: list[str]) -> list[tuple[int, str, str]]:
        """Number of ids, ids and decoded text of each word, remembered for words that come again."""

        def find(new: list[str]) -> list[tuple[int, str, str]]:
            return [(len(ids), " ".join(map(str, ids)), self.decode(ids)) for ids in self.encode_words(new)]

        return self.memory.look_up(words, find)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text; return counts and SHA-256 digests of both.

    ``docs``: doc_id, text (null: empty; other columns are ignored; repeated
    rows give repeated results). ``tokenizer``: path of the tokenizer's JSON
    file, which is sent to the executors.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by one space) and
    decoded_sha256 (the decoded text).
    """
    name = shared_file(docs, tokenizer)
    table = ("word codec", name)

    def make():
        codec = kept(table, lambda: WordCodec(SparkFiles.get(name)))
        if codec.byte_level:
            raise ValueError("word digests need a tokenizer that drops white space and joins tokens by spaces")
        def digests(part: pa.RecordBatch) -> pa.RecordBatch:
            offsets, codes, distinct = split_words(part.column("text"))
            found = codec.printed(distinct.to_pylist())
            counts = np.array([n for n, _, _ in found], dtype=np.int64)
            ids, texts = [x for _, x, _ in found], [x for _, _, x in found]
            if len(counts) and not counts.all():
                offsets, codes = without(offsets, codes, counts[codes] == 0)
            sums = np.concatenate([[0], np.cumsum(counts[codes])]) if len(codes) else np.zeros(1, dtype=np.int64)
            return pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sums[offsets[1:]] - sums[offsets[:-1]], pa.int64()),
                    _joined_digest(ids, codes, offsets),
                    _joined_digest(texts, codes, offsets),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

        return digests

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, ["doc_id", "text"], schema, make, table)


def _joined_digest(pieces: list[str], codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """SHA-256 of each text's pieces joined by one space."""
    taken = pa.array(pieces, pa.string()).take(pa.array(codes, pa.int32()))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), taken), " ")
    bounds = np.frombuffer(joined.buffers()[1], dtype=np.int32)[: len(joined) + 1]
    data = memoryview(joined.buffers()[2] or b"")
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string())


def shared_file(docs: DataFrame, path: str) -> str:
    """Send a file of the driver to every executor; return its name for ``SparkFiles.get``."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]
