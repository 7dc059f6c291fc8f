"""Documents that quote benchmark passages, found by spaced-seed hashing.

A mask laid over nine consecutive words keeps six of them and ignores three; the hash of
the kept words is the same for a passage in which an ignored word was replaced.  The
hashes of all benchmark windows are joined with those of the documents.  Around each hit
the words are then compared one by one, and a document counts as contaminated if enough
of them agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import stored
from paylake.llm.membership import bitmap, marked
from paylake.llm.texthash import BASE, Texts, mix, slices

MASKS = ("110110101", "111001011", "101011101")
SPAN = len(MASKS[0])


def seeds(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: its hashes, and the number of the word (among all texts') each begins with."""
    words, counts = texts.word_hashes, texts.words[2]
    n = len(words) - SPAN + 1
    if n <= 0:
        return
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.flatnonzero(owner[:n] == owner[SPAN - 1 :])
    for number, mask in enumerate(MASKS):
        found = np.full(n, number + 1, np.uint64)
        for j, keep in enumerate(mask):
            if keep == "1":
                found = (found + words[j : j + n]) * np.uint64(BASE)
        yield mix(found[first]), first


def seed_table(texts: DataFrame, key: str, bits=None) -> DataFrame:
    """(seed, key, place) of every window of ``texts`` (key, text), or of those in a broadcast bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in slices(batches, "text"):
            ids = batch[key].to_numpy(zero_copy_only=False)
            counts = found.words[2]
            owner = np.repeat(np.arange(len(counts)), counts)
            start = np.cumsum(counts) - counts
            for hashes, first in seeds(found):
                if bits is not None:
                    keep = marked(bits.value, hashes)
                    hashes, first = hashes[keep], first[keep]
                rows = [hashes.view(np.int64), ids[owner[first]].astype(np.int64), first - start[owner[first]]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["seed", key, "place"])

    return texts.mapInArrow(run, f"seed long, {key} long, place long")


def _agreement(text: np.ndarray, item: np.ndarray, shift: int, length: int) -> float:
    """Largest share of equal words in any ``length`` places of ``item`` laid ``shift`` words into ``text``."""
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    length = min(length, len(item))
    if high - low < length:
        return 0.0
    equal = np.append(0, np.cumsum(item[low:high] == text[low + shift : high + shift]))
    return float((equal[length:] - equal[:-length]).max() / length)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap_words: int = 13, min_agreement: float = 0.8
) -> DataFrame:
    """(doc_id, item_ids): the documents of ``docs`` (doc_id, text) that quote items of ``benchmark`` (item_id, text).

    A quote is ``overlap_words`` words in a row (or a whole shorter item) of which
    ``min_agreement`` are equal, letter case aside.  Items of fewer than nine words are too
    short to tell from chance and are not searched for.  Null texts quote nothing.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.lower("text").alias("text"))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.lower("text").alias("text"))
    wanted = stored(seed_table(items, "item_id"), "decontaminate")
    bits = texts.sparkSession.sparkContext.broadcast(bitmap(wanted, F.col("seed")))
    hits = seed_table(texts, "doc_id", bits).join(wanted.withColumnRenamed("place", "item_place"), "seed")
    laid = stored(hits.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "decontaminate")
    quoted = laid.join(items.withColumnRenamed("text", "item"), "item_id")
    found = quoted.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("laid"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text"):
            bounds = np.append(0, np.cumsum(words.words[2]))
            ids, quotes = [], []
            for row, laid_items in enumerate(batch["laid"].to_pylist()):
                text = words.word_hashes[bounds[row] : bounds[row + 1]]
                item_words = {x["item_id"]: x["item"] for x in laid_items}
                hashed = {i: Texts(pa.array([item])).word_hashes for i, item in item_words.items()}
                quote = {
                    x["item_id"] for x in laid_items
                    if _agreement(text, hashed[x["item_id"]], x["shift"], overlap_words) >= min_agreement
                }
                if quote:
                    ids.append(batch["doc_id"][row].as_py())
                    quotes.append(sorted(quote))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(quotes, pa.list_(pa.int64()))], ["doc_id", "item_ids"])

    return texts.join(found, "doc_id").mapInArrow(verify, "doc_id long, item_ids array<long>")
