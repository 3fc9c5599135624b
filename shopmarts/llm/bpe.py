"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

The words that occur most in the corpus are encoded once and compiled into a minimal acyclic
transducer: an automaton whose words share beginnings and endings and which numbers its words in
order, so that a number leads to the word's token ids. Every task maps the compiled arrays into
memory. Words outside the lexicon are merged pair by pair, with the same result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct
import sys
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.batches import pieces
from shopmarts.llm.corpus import saved, table

CACHED_WORDS = 300_000
SHORT_WORD = 40  # bytes; longer words are rare and merged one by one
NO_RANK = 1 << 30
SPECIAL = "\n"  # no word holds white space, so this marks a special token


PLAIN_LIMIT = 0x250  # texts of Latin letters only use a pattern with few character ranges, which is much faster
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"  # the Unicode property White_Space


def _characters(kind: str, below: int) -> str:
    """The characters of a Unicode category as ranges inside a character class."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(below))
    return "".join(f"\\U{m.start():08x}-\\U{m.end() - 1:08x}" for m in regex.finditer(rf"\p{{{kind}}}+", every))


def word_pattern(below: int = sys.maxunicode + 1) -> re.Pattern:
    """English contractions, runs of letters, single digits, and runs of anything else but white space."""
    letters, digits = _characters("L", below), _characters("N", below)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{WHITE}{letters}{digits}]+")


class Words:
    """Splits texts into words after putting them into composed lower-case characters."""

    def __init__(self) -> None:
        self.plain, self.full = word_pattern(PLAIN_LIMIT).findall, None
        self.other = re.compile(f"[^\\x00-{chr(PLAIN_LIMIT - 1)}]").search

    def __call__(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not self.other(text):
            return self.plain(text)
        self.full = self.full or word_pattern().findall
        return self.full(text)


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, merge ranks and special strings of a word-level BPE vocabulary."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    special: dict[str, int]
    word_end: str

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a tokenizer file (JSON) with lower-casing, white space dropped and word ends."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        return Vocabulary(model["vocab"], {tuple(m): i for i, m in enumerate(model["merges"])},
                          {t["content"]: t["id"] for t in spec["added_tokens"]}, model["end_of_word_suffix"])


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


_LETTERS = byte_letters()


def merge(word: str, vocabulary: Vocabulary) -> list[str]:
    """The tokens of one word of any length: the best-ranked neighbouring pair is joined until none is left."""
    parts: list[str | None] = [_LETTERS[b] for b in word.encode("utf-8", "replace")]
    parts[-1] += vocabulary.word_end
    ranks, n = vocabulary.ranks, len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue
        parts[i], parts[j] = left + right, None
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (pair := (parts[a], parts[b])) in ranks:
                heapq.heappush(queue, (ranks[pair], a, *pair))
    return [p for p in parts if p is not None]


def byte_matrix(words: list[bytes]) -> np.ndarray:
    """A row of bytes for each short word, filled up with at least one zero (no word holds a zero byte)."""
    return np.array(words, f"S{SHORT_WORD + 1}").view(np.uint8).reshape(len(words), SHORT_WORD + 1)


class Merger:
    """Merges many short words at once; a row of token numbers for each, joined step by step."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids, end = vocabulary.ids, vocabulary.word_end
        self.inner = np.array([ids[_LETTERS[b]] for b in range(256)])
        self.last = np.array([ids[_LETTERS[b] + end] for b in range(256)])
        self.span = max(ids.values()) + 2
        codes = np.array([(ids[a] + 1) * self.span + ids[b] + 1 for a, b in vocabulary.ranks])
        self.joined = np.array([ids[a + b] for a, b in vocabulary.ranks])
        self.rank_of = np.argsort(codes)
        self.codes = codes[self.rank_of]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = (left + 1) * self.span + right + 1
        at = np.searchsorted(self.codes, code).clip(max=len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.rank_of[at], NO_RANK)

    def __call__(self, matrix: np.ndarray) -> list[list[int]]:
        """The token ids of every row of ``byte_matrix``."""
        length = (matrix != 0).sum(axis=1)
        width = int(length.max(initial=0)) + 1
        rows = np.arange(len(matrix))
        tokens = np.where(matrix[:, :width] != 0, self.inner[matrix[:, :width]], -1)
        tokens[rows, length - 1] = self.last[matrix[rows, length - 1]]
        ranks = np.full((len(matrix), width), NO_RANK)
        a, b = np.nonzero(tokens[:, 1:] >= 0)
        ranks[a, b] = self.ranks(tokens[a, b], tokens[a, b + 1])
        done, place = np.empty((len(matrix), width), tokens.dtype), np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ready = best == NO_RANK
            done[rows[ready]] = tokens[ready]
            rows, tokens, ranks, at, best = (x[~ready] for x in (rows, tokens, ranks, at, best))
            own = np.arange(len(rows))
            source = np.minimum(place + (place > at[:, None]), width - 1)  # the last column is always free
            tokens, ranks = np.take_along_axis(tokens, source, 1), np.take_along_axis(ranks, source, 1)
            tokens[own, at] = self.joined[best]
            for shift in (-1, 0):
                i = np.maximum(at + shift, 0)
                left, right = tokens[own, i], tokens[own, i + 1]
                ranks[own, i] = np.where(right >= 0, self.ranks(left, right), NO_RANK)
        count = (done >= 0).sum(axis=1).tolist()
        return [row[:n] for row, n in zip(done.tolist(), count, strict=True)]


class Lexicon:
    """A minimal acyclic transducer in one piece of memory.

    An arc is found by its state and byte in ``arcs`` (state * 256 + byte, ascending) and leads to
    ``targets``; ``skipped`` counts the words that come before those behind it, so the sum along a
    path is the word's number. ``ids`` from ``starts[number]`` on are its tokens.
    """

    NAMES = ("arcs", "targets", "skipped", "final", "starts", "ids")

    def __init__(self, packed: bytes) -> None:
        """Map packed arrays into memory; the file behind them has no name and goes with the process."""
        with tempfile.TemporaryFile() as f:
            f.write(packed)
            f.flush()
            memory = np.asarray(np.memmap(f, np.int32, "r"))
        ends = len(self.NAMES) + np.cumsum(memory[:len(self.NAMES)])
        for name, part in zip(self.NAMES, np.split(memory[:ends[-1]], [len(self.NAMES), *ends[:-1]])[1:], strict=True):
            setattr(self, name, part)

    @staticmethod
    def pack(*arrays: list[int]) -> bytes:
        """The arrays in the order of ``NAMES``, behind their lengths."""
        return b"".join(np.array(a, np.int32).tobytes() for a in ([*map(len, arrays)], *arrays))

    def numbers(self, matrix: np.ndarray) -> np.ndarray:
        """The number of the word in every row of ``byte_matrix``, -1 for words that the lexicon doesn't have."""
        state, number = np.zeros(len(matrix), np.int64), np.zeros(len(matrix), np.int64)
        going = np.arange(len(matrix) if len(self.arcs) else 0)
        found = np.full(len(matrix), -1)
        for column in matrix.T:
            ended = column[going] == 0
            stop = going[ended]
            found[stop] = np.where(self.final[state[stop]] == 1, number[stop], -1)
            going = going[~ended]
            if not len(going):
                return found
            code = state[going] * 256 + column[going]
            arc = np.searchsorted(self.arcs, code).clip(max=len(self.arcs) - 1)
            hit = self.arcs[arc] == code
            going, arc = going[hit], arc[hit]
            number[going] += self.skipped[arc]
            state[going] = self.targets[arc]
        found[going] = np.where(self.final[state[going]] == 1, number[going], -1)
        return found

    def tokens(self, number: int) -> list[int]:
        return self.ids[self.starts[number]:self.starts[number + 1]].tolist()


def compile_lexicon(words: Iterable[str], vocabulary: Vocabulary) -> bytes:
    """Build the packed transducer from words in byte order; equal endings are shared as soon as they are complete.

    Words of more than ``SHORT_WORD`` bytes are left out.
    """
    entries = sorted({e for w in words if 0 < len(e := w.encode()) <= SHORT_WORD and b"\0" not in e})
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []
    sizes: list[int] = []

    def settle(node: list) -> int:
        """The number of a finished state: that of an equal one if there is one."""
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            sizes.append(node[0] + sum(sizes[t] for _, t in node[1]))
        return known[key]

    path: list[list] = [[False, [], b""]]
    for i, entry in enumerate([*entries, b""]):
        shared = len(os.path.commonprefix([entry, entries[i - 1] if i else b""]))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((node[2], settle(node)))
        path += [[False, [], byte] for byte in entry[shared:]]
        path[-1][0] |= bool(entry)
    root = settle(path[0])
    order = [root, *(s for s in range(len(arcs)) if s != root)]
    place = {s: i for i, s in enumerate(order)}
    codes, targets, skipped = [], [], []
    for number, s in enumerate(order):
        passed = int(arcs[s][0])
        for byte, t in arcs[s][1]:
            codes.append(number * 256 + byte)
            targets.append(place[t])
            skipped.append(passed)
            passed += sizes[t]
    tokens = Merger(vocabulary)(byte_matrix(entries)) if entries else []
    return Lexicon.pack(codes, targets, skipped, [int(arcs[s][0]) for s in order], np.cumsum([0, *map(len, tokens)]).tolist(), [i for t in tokens for i in t])


class Encoder:
    """Encodes texts in one task: the lexicon first, merges for the rest, recent words remembered."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.vocabulary, self.lexicon, self.merge = vocabulary, lexicon, Merger(vocabulary)
        self.split = Words()
        self.cut = re.compile("|".join(map(re.escape, vocabulary.special))) if vocabulary.special else None
        self.token = {i: t for t, i in (vocabulary.ids | vocabulary.special).items()}
        self.remembered: dict[str, tuple[bytes, str]] = {}

    def learn(self, words: set[str]) -> None:
        """Encode words and remember them."""
        coded = {w: w.encode("utf-8", "replace") for w in words}
        short = [w for w, b in coded.items() if len(b) <= SHORT_WORD and b"\0" not in b]
        ids = {w: [self.vocabulary.ids[t] for t in merge(w, self.vocabulary)] for w in words.difference(short)}
        if short:
            matrix = byte_matrix([coded[w] for w in short])
            numbers = self.lexicon.numbers(matrix)
            ids |= {short[i]: self.lexicon.tokens(numbers[i]) for i in np.flatnonzero(numbers >= 0)}
            unseen = np.flatnonzero(numbers < 0)
            ids |= zip([short[i] for i in unseen], self.merge(matrix[unseen]), strict=True)
        for word, found in ids.items():
            self.remembered[word] = struct.pack(f"<{len(found)}I", *found), " ".join([self.token[i] for i in found])

    def words(self, text: str) -> list[str]:
        """The words of a text; the strings of special tokens stand in it as one word each."""
        if not self.cut or not self.cut.search(text):
            return self.split(text)
        found, at = [], 0
        for m in self.cut.finditer(text):
            found += [*self.split(text[at:m.start()]), SPECIAL + m[0]]
            at = m.end()
        return found + self.split(text[at:])

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its token ids as little-endian 32-bit integers, and the decoded text: the tokens with spaces between."""
        split = [self.words(t) for t in texts]
        if len(self.remembered) >= CACHED_WORDS:
            self.remembered.clear()
        self.remembered |= {SPECIAL + t: (struct.pack("<I", i), t) for t, i in self.vocabulary.special.items()}
        self.learn(set().union(*split).difference(self.remembered))
        for words in split:
            pairs = [*map(self.remembered.__getitem__, words)]
            yield b"".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs])


def frequent_words(documents: DataFrame, size: int = 50_000, at_once: int = 300_000) -> list[str]:
    """The words that occur most in all texts; ties go to the smaller word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = Words(), Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for piece in pieces(batches):
            for text in piece.column("text").to_pylist():
                seen.update(split(text or ""))
            if len(seen) > at_once:
                yield batch()
                seen.clear()
        yield batch()

    counts = documents.select("text").mapInArrow(count, "word string, n long").where(F.length("word") <= 64)
    counts = saved(counts.groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    # How many words there are of each frequency tells from which one on they are enough, so that only these come here.
    bar, words = 0, 0
    for n, of_n in counts.groupBy("n").count().orderBy(F.desc("n")).limit(size).collect():
        bar, words = n, words + of_n
        if words >= size:
            break
    return [r["word"] for r in counts.where(F.col("n") >= bar).orderBy(F.desc("n"), "word").limit(size).collect()]


def encoded(documents: DataFrame, vocabulary: Vocabulary, lexicon: bytes, digests: bool = False) -> DataFrame:
    """Token ids and decoded text of every row: doc_id, n_tokens, ids (binary), decoded.

    With ``digests``, SHA-256 values stand for the last two: ids_sha256, decoded_sha256. Null counts
    as empty text and gives no tokens. The strings of special tokens become those tokens.
    """
    session = documents.sparkSession.sparkContext
    shared = session.broadcast((vocabulary, lexicon))
    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packed = shared.value
        encoder = Encoder(words, Lexicon(packed))
        for piece in pieces(batches):
            n, ids, texts = [], [], []
            for a, b in encoder.encode([t or "" for t in piece.column("text").to_pylist()]):
                n.append(len(a) // 4)
                ids.append(hashlib.sha256(a).hexdigest() if digests else a)
                texts.append(hashlib.sha256(b.encode()).hexdigest() if digests else b)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string() if digests else pa.binary()), pa.array(texts, pa.string())], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, {names[2]} {'string' if digests else 'binary'}, {names[3]} string")


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None, digests: bool = True) -> DataFrame:
    """Encode and decode all documents with the folder's word-level vocabulary and a lexicon of their own words.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded(documents, vocabulary, compile_lexicon(frequent_words(documents), vocabulary), digests)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded text."""
    return encode_documents(table(spark, data_dir, "documents"))
