"""Removal of long passages that occur more than once, byte for byte, by a sparse suffix array.

A suffix per byte would need many times the corpus's own size.  So suffixes start only at
anchors: of the 64-byte strings within every 200 bytes, the one with the least hash.  Equal
passages have equal anchors, whatever surrounds them.  An anchor's context is all that any
200-byte string around it can cover.

1. Anchors are counted by context.  A context met twice is repeated as a whole.
2. Contexts met once whose leading 64 bytes occur in others are partly repeated at most.
   Their suffixes are dealt out by sampled splitters on the leading bytes and sorted, so
   that all suffixes with the same lead lie together, and the 200-byte strings around them
   are compared.
3. Every document collects the repeated stretches around its anchors and loses them.

Between these steps only hashes and the few contexts of step 2 are shuffled; documents are
read again instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import stored
from paylake.llm.membership import bitmap, marked
from paylake.llm.texthash import BASE, Texts, grouped, mix, powers, slices

LENGTH = 200
LEAD = 64
BEFORE = LENGTH - LEAD  # bytes that a string around an anchor can have before it
CONTEXT = BEFORE + LENGTH
PLACE_BITS = 31
# Contexts with the same lead that one task compares; beyond that, Spark counts their strings.
GROUP_ROWS = 20_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


class Anchors:
    """Anchors of a run of texts: text, place, context bounds (all within the run's bytes) and hashes."""

    def __init__(self, texts: Texts):
        n = len(texts.data)
        self.at = np.zeros(0, np.int64)
        if n >= LENGTH:
            leads = texts.rolling(LEAD)
            keep = np.uint64((1 << 64) - (1 << PLACE_BITS))
            least = _sliding_least((leads & keep) | np.arange(len(leads), dtype=np.uint64), BEFORE + 1)
            inside = np.zeros(n + 1, np.int64)
            long = np.diff(texts.offsets) >= LENGTH
            np.add.at(inside, texts.offsets[:-1][long], 1)
            np.add.at(inside, texts.offsets[1:][long] - LENGTH + 1, -1)
            place = (least[np.cumsum(inside)[: len(least)] > 0] & ~keep).astype(np.int64)
            self.at = place[np.append(True, place[1:] != place[:-1])] if len(place) else self.at
        self.text = np.searchsorted(texts.offsets, self.at, "right") - 1
        self.start = np.maximum(self.at - BEFORE, texts.offsets[self.text])
        self.end = np.minimum(self.at + LENGTH, texts.offsets[self.text + 1])
        self.lead = leads[self.at] if len(self.at) else np.zeros(0, np.uint64)
        # Equal bytes on both sides, and as many of them before the anchor.
        self.context = mix(texts.hashes(self.start, self.end) + (self.at - self.start).astype(np.uint64))
        self.place = self.at - texts.offsets[self.text]


def _anchor_key(doc_id, place, context):
    return context ^ (doc_id << 24) ^ place


def _scan(docs: DataFrame, schema: str, rows) -> DataFrame:
    """``rows(batch, texts, anchors, doc ids)`` for every run of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            anchors = Anchors(texts)
            yield rows(texts, anchors, batch["doc_id"].to_numpy(zero_copy_only=False)[anchors.text])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        name: pa.array(x.view(np.int64) if isinstance(x, np.ndarray) and x.dtype == np.uint64 else x) for name, x in columns.items()
    })


def _contexts(docs: DataFrame) -> DataFrame:
    """(lead, context, n, doc_id, place): every distinct context, how often it occurs and where once."""

    def rows(texts, anchors, ids):
        return _batch(lead=anchors.lead, context=anchors.context, doc_id=ids, place=anchors.place)

    found = _scan(docs, "lead long, context long, doc_id long, place long", rows)
    return found.groupBy("lead", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first")
    ).select("lead", "context", "n", "first.*")


def _strings(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 200-byte strings around each context's anchor, and which of them exist."""
    before = table["before"].to_numpy()
    texts = Texts(table["bytes"].combine_chunks())
    sizes = np.diff(texts.offsets)
    grid = np.zeros((len(before), CONTEXT), np.uint64)
    row = np.repeat(np.arange(len(before)), sizes)
    column = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], sizes) + (BEFORE - before)[row]
    grid[row, column] = texts.data + np.uint64(1)
    sums = np.zeros((len(before), CONTEXT + 1), np.uint64)
    np.cumsum(grid * powers(BASE, CONTEXT), axis=1, out=sums[:, 1:])
    hashes = sums[:, LENGTH:] - sums[:, : BEFORE + 1]  # only ever compared at the same column
    start = np.arange(BEFORE + 1)
    exists = (start >= BEFORE - before[:, None]) & (start + LENGTH <= (BEFORE - before + sizes)[:, None])
    lead = table["lead"].to_numpy().view(np.uint64)
    return mix(hashes + mix(lead[:, None] + start.astype(np.uint64))), exists


def _stretches(table: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
    """(context, low, high): repeated stretches, counted from the anchor, of the contexts with repeated strings."""
    edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, low = np.nonzero(edge == 1)
    high = np.nonzero(edge == -1)[1] - 1 + LENGTH
    return _batch(context=table["context"].to_numpy()[row], low=low - BEFORE, high=high - BEFORE)


def _partly_repeated(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(context, low, high) of contexts that occur once but share their lead with others."""
    leads = contexts.groupBy("lead").agg(F.count("*").alias("group")).where("group > 1")
    wanted = stored(contexts.join(leads, "lead"), "repeated-spans")
    key = F.col("context").bitwiseXOR(F.shiftleft("doc_id", 24)).bitwiseXOR(F.col("place"))
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(wanted, key))

    def rows(texts, anchors, ids):
        keys = _anchor_key(ids.astype(np.int64), anchors.place, anchors.context.view(np.int64))
        pick = np.flatnonzero(marked(bits.value, keys.view(np.uint64)))
        start, end, data = anchors.start[pick], anchors.end[pick], texts.data.tobytes()
        return _batch(
            context=anchors.context[pick], doc_id=ids[pick], place=anchors.place[pick],
            before=anchors.at[pick] - start,
            bytes=pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()),
        )

    found = _scan(docs, "context long, doc_id long, place long, before long, bytes binary", rows)
    suffixes = found.join(wanted, ["context", "doc_id", "place"]).select(
        "lead", "context", "n", "group", "before", "bytes", F.expr("substring(bytes, before + 1)").alias("suffix")
    )
    suffixes = stored(suffixes, "repeated-spans")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["lead"]):
            hashes, exists = _strings(table)
            flat = np.flatnonzero(exists)
            order = flat[np.argsort(hashes.ravel()[flat])]
            same = hashes.ravel()[order][1:] == hashes.ravel()[order][:-1]
            repeated = np.zeros(exists.size, bool)
            repeated[order[1:][same]] = True
            repeated[order[:-1][same]] = True
            once = (table["n"].to_numpy() == 1)[:, None]
            yield _stretches(table, repeated.reshape(exists.shape) & once)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                table = pa.Table.from_batches([batch.slice(start, 1024)])
                hashes, exists = _strings(table)
                row, column = np.nonzero(exists)
                context, n = table["context"].to_numpy()[row], table["n"].to_numpy()[row]
                yield _batch(string=hashes[row, column], context=context, n=n, low=column - BEFORE)

    lead = F.substring("suffix", 1, LEAD)
    usual = suffixes.where(F.col("group") <= GROUP_ROWS).repartitionByRange(lead)
    usual = usual.sortWithinPartitions("suffix").drop("suffix").mapInArrow(compare, "context long, low long, high long")
    # A lead shared by more contexts than a task should hold: count the strings themselves.
    spelled = suffixes.where(F.col("group") > GROUP_ROWS).drop("suffix")
    spelled = spelled.mapInArrow(spell, "string long, context long, n long, low long")
    twice = spelled.groupBy("string").agg(F.count("*").alias("met")).where("met > 1")
    return usual.union(spelled.where("n = 1").join(twice, "string").select("context", "low", F.col("low") + LENGTH))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of stretches, in bytes, that repeated 200-byte strings cover; they may overlap."""
    contexts = stored(_contexts(docs), "repeated-spans")
    whole = contexts.where("n > 1").select("context", F.lit(-BEFORE).cast("long").alias("low"), F.lit(LENGTH).cast("long").alias("high"))
    found = stored(whole.union(_partly_repeated(docs, contexts)), "repeated-spans")
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(found, F.col("context")))

    def rows(texts, anchors, ids):
        pick = marked(bits.value, anchors.context)
        sizes = np.diff(texts.offsets)[anchors.text[pick]]
        return _batch(context=anchors.context[pick], doc_id=ids[pick], place=anchors.place[pick], size=sizes)

    anchors = _scan(docs, "context long, doc_id long, place long, size long", rows)
    return anchors.join(found, "context").select(
        "doc_id",
        F.greatest(F.col("place") + F.col("low"), F.lit(0)).alias("start"),
        F.least(F.col("place") + F.col("high"), F.col("size")).alias("end"),
    )


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``docs`` (doc_id, text).

    ``removed`` lists the maximal stretches (start, end) taken out, in bytes; every byte in
    them lies in a 200-byte string that starts at another place too, in the same document or
    another.  ``kept`` is the rest of the text as bytes, since a cut may fall within a
    character.  A null text is empty; texts under 200 bytes stay whole.  doc_id is unique.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            data, removed, kept = texts.data.tobytes(), [], []
            for row, spans in enumerate(batch["spans"].to_pylist()):
                begin, end = int(texts.offsets[row]), int(texts.offsets[row + 1])
                merged: list[list[int]] = []
                for start, stop in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], stop)
                    else:
                        merged.append([start, stop])
                cuts = [begin, *(begin + x for span in merged for x in span), end]
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(texts.offsets)),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, schema)
