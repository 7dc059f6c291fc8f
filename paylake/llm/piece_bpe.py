"""Encoding texts to token ids with a merge-type piece vocabulary, and decoding them.

The vocabulary is a sentencepiece model file of the BPE type with byte fallback.  A text's
symbols are its characters at first.  An agenda holds every adjacent pair that makes a piece,
the best score first and the leftmost of equal ones; the pair taken from it becomes one
symbol, which forms new pairs with its neighbours.  Characters without a piece become bytes.

No piece holds a blank after another character, so texts are cut before blanks, and each word
is encoded once and remembered per process.  The sentencepiece library encodes the new words of
each Arrow batch as well, and texts with a word on which it differs are marked.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from paylake.llm.texthash import slices

BLANK = "▁"  # stands for a space within pieces
SPACED = re.compile(f"{BLANK}+[^{BLANK}]*").findall
REMEMBERED = 200_000


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("paylake-each-byte", _each_byte)


class Pieces:
    """The pieces of a model file, and the parts of texts encoded so far."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        scores: dict[str, float] = {}
        self.bytes = [0] * 256
        self.raw: list[bytes] = []
        for i in range(len(self.library)):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.raw.append(bytes([int(piece[1:-1], 16)]))
            elif self.library.is_control(i):
                self.raw.append(b"")
            elif self.library.is_unknown(i):
                self.raw.append(b" \xe2\x81\x87 ")
            else:
                self.ids[piece] = i
                scores[piece] = self.library.get_score(i)
                self.raw.append(piece.replace(BLANK, " ").encode())
        self.led = {i for piece, i in self.ids.items() if piece.startswith(BLANK)}
        long = [piece for piece in self.ids if len(piece) > 1]
        if self.library.normalize("a") != f"{BLANK}a" or not any(self.bytes) or any(BLANK in piece.lstrip(BLANK) for piece in long):
            raise ValueError("not a vocabulary with byte fallback and with blanks at the start of texts and pieces only")
        # The best score has rank 0; pieces of equal score share a rank.
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: places[scores[piece]] for piece in long}
        # A word can also be cut after its letters, unless a piece goes on with another character there.
        mixed = any(re.search(r"[^\W\d_][\W\d_]", piece) for piece in long)
        self.parts = re.compile(".+" if mixed else r"[\W\d_]*[^\W\d_]+|[\W\d_]+", re.DOTALL).findall
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.words: dict[str, bytes] = {}  # by what follows the first blank
        self.older: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.letters = 0

    def merge(self, part: str) -> bytes:
        """Packed ids of one part."""
        symbols, rank = list(part), self.ranks.get
        n = len(symbols)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is a pair's rank and, in the lower 32 bits, the place of its first symbol.
        agenda = [at << 32 | i for i in range(n - 1) if (at := rank(symbols[i] + symbols[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            i = entry & 0xFFFFFFFF
            j = right[i]
            if not symbols[i] or j >= n or rank(pair := symbols[i] + symbols[j]) != entry >> 32:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = pair, ""
            right[i] = after = right[j]
            if after < n:
                left[after] = i
                if (at := rank(pair + symbols[after])) is not None:
                    heapq.heappush(agenda, at << 32 | i)
            if (before := left[i]) >= 0 and (at := rank(symbols[before] + pair)) is not None:
                heapq.heappush(agenda, at << 32 | before)
        found = array("I")
        for symbol in filter(None, symbols):
            i = self.ids.get(symbol)
            if i is None:
                found.extend([self.bytes[b] for b in symbol.encode()])
            else:
                found.append(i)
        return found.tobytes()

    def _learn(self, new: list[str]) -> None:
        """Encode words not met lately, and note those that the library encodes differently."""
        known = self.known
        for word in new:
            parts = self.parts(BLANK + word)
            for part in parts:
                if part not in known:
                    known[part] = self.merge(part)
            self.words[word] = b"".join([known[part] for part in parts])
        new = [word for word in new if word]  # a blank alone has nothing to merge, and the library gives "" no blank
        for word, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            if array("I", ids).tobytes() != self.words[word]:
                self.differing.add(word)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Packed ids of each text, begin and end included, and whether the library agrees on all its words."""
        if len(self.words) > REMEMBERED or self.letters > 32 * REMEMBERED:
            self.older, self.words, self.known, self.letters = self.words, {}, {}, 0  # common words come back
        split = [
            [word[1:] for word in SPACED(text)] if 2 * BLANK in text else text.split(BLANK)[1:]
            for text in self.library.normalize(texts)
        ]
        words, new = self.words, []
        for word in set().union(*split).difference(words):
            self.letters += len(word)
            if word in self.older:
                words[word] = self.older[word]
            else:
                new.append(word)
        self._learn(new)
        packed = [b"".join([self.begin, *[words[word] for word in text], self.end]) for text in split]
        return packed, [not self.differing or self.differing.isdisjoint(text) for text in split]

    def decode(self, packed: bytes) -> str:
        raw, ids = self.raw, array("I", packed)
        text = b"".join([raw[i] for i in ids])
        if next((i for i in ids if raw[i]), None) in self.led:
            text = text.removeprefix(b" ")  # put before every text by the encoder
        return text.decode(errors="paylake-each-byte")


_loaded: dict[int, Pieces] = {}


def load_pieces(spark: SparkSession, path: str):
    """The model file at ``path``, read once and sent to the executors; it has a fixed size of under 1 MB."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _pieces(shared) -> Pieces:
    key = hash(shared.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Pieces(shared.value)
    return _loaded[key]


def _with_columns(rows: DataFrame, source: str, made: dict[str, str], make) -> DataFrame:
    """``rows`` with columns made from another, one run of rows of bounded size at a time."""
    rows = rows.drop(*made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _ in slices(batches, source):
            yield pa.RecordBatch.from_arrays([*piece.columns, *make(piece[source].to_pylist())], [*piece.schema.names, *made])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields} | made
    return rows.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


def encode(docs: DataFrame, pieces) -> DataFrame:
    """``docs`` with ``token_ids``, its text's ids as packed little-endian unsigned 32-bit integers, and ``agrees``.

    ``agrees`` says whether the sentencepiece library gives the same ids for all words.  Every text begins and
    ends with the model's begin and end ids, an empty one too; a null text is encoded as an empty
    one.  Rows stay as they are, repeated ones included.  Columns with those names are replaced.
    """

    def ids(texts: list[str | None]) -> list[pa.Array]:
        own, texts = _pieces(pieces), [text or "" for text in texts]
        packed, agrees = own.encode(texts)
        return [pa.array(packed, pa.binary()), pa.array(agrees, pa.bool_())]

    return _with_columns(docs, "text", {"token_ids": "binary", "agrees": "boolean"}, ids)


def decode(encoded: DataFrame, pieces) -> DataFrame:
    """``encoded`` with ``decoded``: the text of ``token_ids`` without begin and end.

    Bytes that form no character become U+FFFD each; null ids give an empty text.  A column
    named ``decoded`` is replaced.
    """

    def texts(packed: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([_pieces(pieces).decode(ids or b"") for ids in packed], pa.string())]

    return _with_columns(encoded, "token_ids", {"decoded": "string"}, texts)
