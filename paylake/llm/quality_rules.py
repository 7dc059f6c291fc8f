"""Quality rules: how far a text's letters and common words diverge from those of its language.

Every language gets a reference: the shares of character classes (small letters,
capitals, digits, sentence marks, other symbols, blanks, letters beyond ASCII) and
of its commonest words, counted over all documents of that language.  A document
is rejected when the Jensen-Shannon distance of its own shares from the nearest
reference, among those of its own and of the largest languages, is too large.  Short documents are judged by fewer tests, since their
shares are mostly chance.  Basic length and repetition rules come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.components import stored
from paylake.llm.texthash import BLANK, CONTINUATION, Texts, slices, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SMALL, CAPITAL, DIGIT, MARK, SYMBOL, SPACE, WIDE = range(7)
CLASSES = np.full(256, SYMBOL, np.uint8)
CLASSES[list(b"abcdefghijklmnopqrstuvwxyz")] = SMALL
CLASSES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = CAPITAL
CLASSES[list(b"0123456789")] = DIGIT
CLASSES[list(b".,;:'\"?!()-")] = MARK
CLASSES[BLANK] = SPACE
CLASSES[128:] = WIDE

# References of so many of the largest languages are tried on every text, whose language may be wrong or missing.
SHARED_LANGUAGES = 32

CHAR_ROWS = "lang string, kind string, item long, n long"
VERDICT_ROWS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "char_distance double, word_distance double"
)


def class_counts(texts: Texts) -> np.ndarray:
    """Characters of each class, one row per text."""
    classes = CLASSES[texts.data]
    whole = ~CONTINUATION[texts.data]
    return np.stack([texts.count((classes == k) & whole) for k in range(7)], axis=1)


def language_counts(docs: DataFrame) -> DataFrame:
    """(lang, kind, item, n): characters per class and occurrences per word hash, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            langs = batch["lang"].dictionary_encode()
            codes = langs.indices.to_numpy(zero_copy_only=False)
            chars = class_counts(texts)
            owner = np.repeat(codes, texts.words[2])
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                words, n = np.unique(texts.word_hashes[owner == code], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * (7 + len(words)),
                    "kind": ["char"] * 7 + ["word"] * len(words),
                    "item": np.concatenate([np.arange(7), words.view(np.int64)]),
                    "n": np.concatenate([chars[codes == code].sum(axis=0), n]),
                })

    counted = docs.select("text", "lang").where("lang IS NOT NULL").mapInArrow(count, CHAR_ROWS)
    return counted.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))


class Reference:
    """Shares of character classes and common words of one language."""

    def __init__(self, lang: str, chars: np.ndarray, words: np.ndarray, shares: np.ndarray):
        self.lang, self.chars, self.words, self.shares = lang, chars, words, shares


def references(docs: DataFrame, common_words: int = 60) -> list[Reference]:
    """One reference for each language, the largest first.

    At most ``common_words + 7`` numbers a language reach the driver, whatever the corpus's size.
    """
    rank = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    counted = stored(language_counts(docs), "quality-rules")
    totals = counted.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    # Each task ranks its own words first, so that only the commonest of them are shuffled.
    top = (
        counted.withColumn("place", F.row_number().over(rank))
        .where(F.col("place") <= common_words)
        .join(totals, ["lang", "kind"])
    )
    found: dict[str, dict[str, dict[int, float]]] = {}
    sizes: dict[str, int] = {}
    for row in top.collect():
        if row.kind == "char":
            sizes[row.lang] = row.total
        found.setdefault(row.lang, {"char": {}, "word": {}})[row.kind][row.item] = row.n / max(row.total, 1)
    out = []
    for lang, kinds in sorted(found.items(), key=lambda item: (-sizes[item[0]], item[0])):
        words = np.array(sorted(kinds["word"]), np.int64).view(np.uint64)
        order = np.argsort(words)
        shares = np.array([kinds["word"][k] for k in sorted(kinds["word"])], float)
        chars = np.array([kinds["char"].get(k, 0.0) for k in range(7)])
        out.append(Reference(lang, chars, words[order], shares[order]))
    return out


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of p from q."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _distances(texts: Texts, langs: np.ndarray, known: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Distances of characters and of words from the language whose sum of both is least.

    A text is compared with the references of the largest languages and of its own.
    """
    if not known:
        return np.zeros(len(texts)), np.zeros(len(texts))
    chars = class_counts(texts).astype(float)
    chars /= np.maximum(chars.sum(axis=1, keepdims=True), 1)
    counts = texts.words[2]
    owner = np.repeat(np.arange(len(texts)), counts)
    both = []
    present = set(langs)
    for size_rank, ref in enumerate(known):
        if size_rank >= SHARED_LANGUAGES and ref.lang not in present:
            continue
        k = len(ref.words)
        place = np.minimum(np.searchsorted(ref.words, texts.word_hashes), max(k - 1, 0))
        place = np.where(ref.words[place] == texts.word_hashes, place, k) if k else np.zeros(len(owner), int)
        shares = np.bincount(owner * (k + 1) + place, minlength=len(texts) * (k + 1)).reshape(-1, k + 1)
        shares = shares / np.maximum(counts[:, None], 1)
        words = js_distance(shares, np.append(ref.shares, 1 - ref.shares.sum()))
        pair = np.array((js_distance(chars, ref.chars), words))
        if size_rank >= SHARED_LANGUAGES:
            pair[:, langs != ref.lang] = np.inf
        both.append(pair)
    both = np.array(both)
    nearest = both.sum(axis=1).argmin(axis=0)
    rows = np.arange(len(texts))
    return both[nearest, 0, rows], both[nearest, 1, rows]


def repeated_words(texts: Texts, width: int = 8) -> np.ndarray:
    """Words of each text that lie in a window of ``width`` words found twice or more in it."""
    counts = texts.words[2]
    found, first = windows(texts.word_hashes, counts, width)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    key = found + owner[first] * np.uint64(0xD1B54A32D192ED03)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + width, -1)
    covered = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
    ends = np.append(0, np.cumsum(counts))
    return np.diff(covered[ends])


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the same text."""
    starts, ends, counts = texts.runs(texts.data != 10)
    blanks = np.append(0, np.cumsum(BLANK[texts.data]))
    worded = blanks[ends] - blanks[starts] < ends - starts
    owner = np.repeat(np.arange(len(texts)), counts)[worded]
    pairs = np.stack([owner.astype(np.uint64), texts.hashes(starts[worded], ends[worded])], axis=1)
    distinct = np.unique(pairs, axis=0)[:, 0].astype(np.int64)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measure(docs: DataFrame, known: list[Reference]) -> DataFrame:
    """``docs`` with the columns of VERDICT_ROWS; columns of those names are replaced."""
    fields = [f.strip().split(" ")[0] for f in VERDICT_ROWS.split(",")]
    kept = docs.drop(*fields)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            n_words = texts.words[2]
            chars, words = _distances(texts, batch["lang"].to_numpy(zero_copy_only=False), known)
            values = [
                n_words,
                texts.count(~BLANK[texts.data] & ~CONTINUATION[texts.data]),
                texts.count(SYMBOLS[texts.data]),
                repeated_lines(texts),
                repeated_words(texts),
                chars,
                words,
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, values)], [*batch.schema.names, *fields])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), VERDICT_ROWS])
    return kept.mapInArrow(judge, schema)


def quality_rules(
    docs: DataFrame,
    known: list[Reference] | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    char_limit: tuple[float, float] = (0.1, 1.2),
    word_limit: tuple[float, float] = (0.15, 2.2),
    word_test_from: int = 50,
) -> DataFrame:
    """``docs`` (text, lang, any others) with measurements, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` per cent of the words in repeated windows of eight.
    ``kept``: not failed, characters near the nearest language reference and, from
    ``word_test_from`` words on, common words near it as well.  A limit (a, b) allows
    n words a distance of a + b / sqrt(n), because the shares of a short text stray
    further by chance.  A null text counts as empty and so fails.  Without any
    reference (no language named at all) the base rules alone decide.
    """
    known = references(docs) if known is None else known
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    stray = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = (F.col("char_distance") <= char_limit[0] + char_limit[1] * stray) & (
        (F.col("n_words") < word_test_from) | (F.col("word_distance") <= word_limit[0] + word_limit[1] * stray)
    )
    return measure(docs, known).withColumn("base_failed", failed).withColumn("kept", ~failed & near)
