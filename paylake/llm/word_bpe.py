"""Encoding texts to token ids with a word-level BPE vocabulary, and decoding them.

The vocabulary is a tokenizer file in the common JSON format: lower-cased NFC text,
split into words by a pattern, each word's bytes merged by ranked pairs, the last
part of a word marked by an end-of-word suffix.

A word is held as a row of parts beside a row with the rank of each adjacent pair.
The least rank is found by scanning, its boundary deleted, and only the two
neighbouring ranks refreshed.  Words of like length are handled together as the rows
of arrays.  Very long words take a heap, since scanning them would cost the square of
their length.  Words already encoded are remembered per process.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylake.llm.texthash import slices

SHORT_WORD = 64
REMEMBERED = 500_000
NO_RANK = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Vocabulary:
    """The parts of a tokenizer file that encoding and decoding need."""

    def __init__(self, file_text: str):
        self.file_text = file_text
        spec = json.loads(file_text)
        model = spec["model"]
        ids = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.suffix = model["end_of_word_suffix"] or ""
        self.pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.size = max(*ids.values(), *self.special.values()) + 1
        self.inner = [ids[c] for c in byte_characters()]
        self.last = [ids[c + self.suffix] for c in byte_characters()]
        self.ranks = {ids[a] * self.size + ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = np.array([ids[a + b] for a, b in model["merges"]], np.int32)
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.pair_ranks = np.array([self.ranks[pair] for pair in self.pairs.tolist()], np.int32)
        self.tokens = [""] * self.size
        for token, i in (*ids.items(), *self.special.items()):
            self.tokens[i] = token

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizers library's reading of the file, loaded when a text needs it."""
        return Tokenizer.from_str(self.file_text)

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of each word."""
        found = {}
        raw = sorted(((word.encode(), word) for word in words), key=lambda pair: len(pair[0]))
        while raw and len(raw[-1][0]) > SHORT_WORD:
            text, word = raw.pop()
            found[word] = array("I", self._heap(self._parts(text))).tobytes()
        for start in range(0, len(raw), 4096):
            block = raw[start : start + 4096]
            width = len(block[-1][0])
            sizes = np.array([len(text) for text, _ in block])
            letters = np.frombuffer(b"".join(text.ljust(width, b"\0") for text, _ in block), np.uint8).reshape(-1, width)
            parts = np.array(self.inner, np.int32)[letters]
            rows = np.arange(len(block))
            parts[rows, sizes - 1] = np.array(self.last, np.int32)[letters[rows, sizes - 1]]
            parts[np.arange(width) >= sizes[:, None]] = -1
            for row, ids in self._scan(parts):
                found[block[row][1]] = ids
        return found

    def _parts(self, text: bytes) -> list[int]:
        return [self.inner[b] for b in text[:-1]] + [self.last[text[-1]]]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def _scan(self, parts: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Merges one pair in every row until none is left; gives (row, packed ids)."""
        rows = np.arange(len(parts))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            n, width = parts.shape
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(n, int)
            least = ranks[np.arange(n), at] if width > 1 else np.full(n, NO_RANK)
            done = least == NO_RANK
            if done.any():
                sizes = (parts[done] >= 0).sum(axis=1).tolist()
                packed = parts[done].astype("<u4")
                for row, size, ids in zip(rows[done].tolist(), sizes, packed, strict=True):
                    yield row, ids[:size].tobytes()
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
                if not len(rows):
                    return
            each = np.arange(len(rows))
            parts[each, at] = self.merged[least]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            left, right = at > 0, at < width - 2
            ranks[each[left], at[left] - 1] = self._rank(parts[each[left], at[left] - 1], parts[each[left], at[left]])
            ranks[each[right], at[right]] = self._rank(parts[each[right], at[right]], parts[each[right], at[right] + 1])

    def _heap(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, for words too long to scan."""
        n, size = len(parts), self.size
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = right[i]
            if j < n and (rank := self.ranks.get(parts[i] * size + parts[j])) is not None:
                heapq.heappush(queue, (rank, i, parts[i], parts[j]))

        for i in range(n - 1):
            offer(i)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = right[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            right[i] = right[j]
            if right[j] < n:
                left[right[j]] = i
            offer(i)
            if left[i] >= 0:
                offer(left[i])
        return [p for p in parts if p >= 0]


class Encoder:
    """Encodes whole texts, remembering the pieces between blanks, which no word crosses."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(vocabulary.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split
        self.pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.letters = 0

    def _words(self, piece: str) -> list[str]:
        """The words of a piece, normalised."""
        if piece.isascii():
            return self.pattern.findall(piece.lower())
        if any(unicodedata.category(c) == "Cn" for c in piece):
            # Characters that Python's tables lack may be letters in the library's.
            library = self.vocabulary.library
            text = library.normalizer.normalize_str(piece)
            return [text[start:end] for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)]
        # Lower case letter by letter: a capital sigma has one small form, also at a word's end.
        return self.pattern.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())

    def _learn(self, pieces: list[str]) -> None:
        split = []
        for piece in pieces:
            self.letters += len(piece)
            split.append(self._words(piece))
        self.known.update(self.vocabulary.encode_words(list(set().union(*split).difference(self.known))))
        known = self.known
        self.pieces.update(
            (piece, known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words]))
            for piece, words in zip(pieces, split, strict=True)
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        special = self.vocabulary.special
        split = []
        for text in texts:
            if any(token in text for token in special):
                parts = self.special(text)
                split.append([w for p in parts for w in ((p,) if p in special else p.replace("\n", " ").split(" "))])
            else:
                split.append(text.replace("\n", " ").split(" "))
        if len(self.pieces) > REMEMBERED or self.letters > 32 * REMEMBERED:
            self.pieces, self.known, self.letters = {}, {}, 0
        for token, i in special.items():
            self.pieces[token] = array("I", [i]).tobytes()
        if new := set().union(*split).difference(self.pieces):
            self._learn(list(new))
        pieces = self.pieces
        return [b"".join([pieces[piece] for piece in text]) for text in split]


_encoders: dict[int, Encoder] = {}


def load_vocabulary(spark: SparkSession, path: str):
    """The file at ``path``, read once and sent to the executors; it has a fixed size of a few MB."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoder(shared) -> Encoder:
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(Vocabulary(shared.value))
    return _encoders[key]


def encode(docs: DataFrame, vocabulary) -> DataFrame:
    """``docs`` with ``token_ids``: its text's ids as packed little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids.  A null text is encoded
    as an empty one.  A column named ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for piece, _ in slices([batch], "text"):
                ids = encoder.encode([text or "" for text in piece["text"].to_pylist()])
                columns = [*piece.columns, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*piece.schema.names, "token_ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{schema}, token_ids binary")


def decode(encoded: DataFrame, vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: the vocabulary's tokens of ``token_ids``, joined by blanks.

    Special tokens are written out.  Null ids give an empty text.  A column named
    ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(vocabulary).vocabulary.tokens
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                piece = batch.slice(start, 512)
                texts = [" ".join([tokens[i] for i in array("I", ids.as_py() or b"")]) for ids in piece["token_ids"]]
                columns = [*piece.columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*piece.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{schema}, decoded string")


def token_count(column: str = "token_ids"):
    """Number of ids in a packed column."""
    return (F.octet_length(column) / 4).cast("long")
