"""Near-duplicate documents by BagMinHash signatures of word shingles.

A text is the multiset of its five-word shingles.  Its signature has one register
per hash function; each shingle throws points of a Poisson process at the
registers, at a rate equal to its count, and a register keeps the earliest.  Two
texts agree in a register with a probability equal to their weighted Jaccard
similarity.  Counts are cut into levels (0, 1], (1, 2], (2, 4], ..., each with a
process of its own, so that a shingle found a thousand times needs ten streams and
not a thousand.

Exact copies are joined first.  Signatures are cut into bands; texts that share a
band form a bucket.  A bucket never becomes pairs: it gives the links of its maximum
spanning tree by estimated similarity, which keeps together whatever any threshold
keeps together.  Large buckets are split over tasks that share some members.  The
multisets of linked texts are then compared exactly, and the links that pass are
followed to groups.

A link that fails may have hidden a better one.  Texts still apart from others of a
bucket are therefore compared exactly with the whole bucket, inside the tasks, which
give only the links that join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.config import setting
from paylake.llm.components import components, stored
from paylake.llm.texthash import Texts, group_bounds, grouped, mix, slices, windows

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 20, 5
REGISTERS = BANDS * BAND_ROWS
# Rows of a bucket that one task links; a larger bucket is dealt over several such parts.
PART_ROWS = 512
SHARED_ROWS = 16
# Shingles of a bucket that one task searches for further partners; the texts of a larger bucket are dealt over several.
SEARCH_SHINGLES = 1 << 19
# Texts go to the Python workers in batches of this size; Spark's own default can take a few hundred MB of an executor.
BATCH_BYTES = "4m"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, count), sorted; a text of one to four words is one shingle."""
    counts = texts.words[2]
    found, first = windows(texts.word_hashes, counts, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(counts)), counts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    starts, ends, _ = texts.words
    last = np.cumsum(counts) - 1
    whole = texts.hashes(starts[last[short] - counts[short] + 1], ends[last[short]])
    owners = np.concatenate([owner[first], short])
    hashes = np.concatenate([found, whole])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    return owners[at], hashes[at], np.diff(np.append(at, len(hashes)))


def _uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)).astype(float) + 1) * 2.0**-53


def bag_signatures(owners: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Earliest arrival per text and register; infinite for texts without elements."""
    depth = np.ceil(np.log2(weights)).astype(int)  # levels above the first that a weight reaches
    row = np.repeat(np.arange(len(hashes)), depth + 1)
    level = np.arange(len(row)) - np.repeat(np.cumsum(depth + 1) - depth - 1, depth + 1)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    rate = np.where(level == 0, 1, low)
    owner, weight = owners[row], weights[row]
    state = mix(hashes[row] + level.astype(np.uint64) * GOLDEN)
    total = np.bincount(owners, weights, minlength=texts)
    horizon = REGISTERS / np.maximum(total, 1) * (np.log(REGISTERS) + 3)
    signature = np.full((texts, REGISTERS), np.inf)
    pending = total > 0
    while pending.any():
        live = np.flatnonzero(pending[owner])
        now, at = state[live], np.zeros(len(live))
        while len(live):
            now = mix(now + GOLDEN)
            at = at - np.log(_uniform(now)) / rate[live]
            soon = at < horizon[owner[live]]
            live, now, at = live[soon], now[soon], at[soon]
            place = mix(now ^ GOLDEN)
            # A point above the weight belongs to the level but not to this element.
            inside = low[live] + rate[live] * _uniform(place) <= weight[live]
            register = (mix(place) % np.uint64(REGISTERS)).astype(int)
            np.minimum.at(signature, (owner[live][inside], register[inside]), at[inside])
        # An empty register may have its first point later: look twice as far for those texts.
        pending &= np.isinf(signature).any(axis=1)
        horizon = np.where(pending, horizon * 2, horizon)
    return signature


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, sketch, bands, size): digest of the text, 16 bits per register, a hash per band, number of shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            owners, hashes, counts = shingles(texts)
            signature = bag_signatures(owners, hashes, counts, len(texts)).view(np.uint64)
            sketch = (mix(signature) >> np.uint64(48)).astype(np.uint16)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS)).copy()
            for r in range(BAND_ROWS):
                bands = mix(bands + signature[:, r::BAND_ROWS])
            filled = texts.words[2] > 0
            bands = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(filled * BANDS)), pa.int32()), pa.array(bands[filled].ravel().view(np.int64))
            )
            rows = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(2 * REGISTERS), len(texts), [None, pa.py_buffer(np.ascontiguousarray(sketch))]
            )
            sizes = pa.array(np.bincount(owners, counts, minlength=len(texts)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], rows.cast(pa.binary()), bands, sizes],
                ["doc_id", "digest", "sketch", "bands", "size"],
            )

    texts = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"))
    return texts.mapInArrow(sign, "doc_id long, digest binary, sketch binary, bands array<long>, size long")


def spanning_links(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, row) and their estimated similarities of a maximum spanning tree, by Prim's method."""
    n = len(sketches)
    best, via = np.full(n, -1.0), np.zeros(n, int)
    outside = np.ones(n, bool)
    links, scores, new = np.zeros((n - 1, 2), int), np.zeros(n - 1), 0
    for step in range(n - 1):
        outside[new] = False
        same = (sketches == sketches[new]).mean(axis=1)
        closer = same > best
        best[closer], via[closer] = same[closer], new
        new = int(np.argmax(np.where(outside, best, -1)))
        links[step], scores[step] = (via[new], new), best[new]
    return links, scores


def candidate_links(signed: DataFrame, min_estimate: float) -> DataFrame:
    """Distinct pairs (u, v), u < v, from the spanning trees of all buckets."""
    banded = signed.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS)
    members = banded.join(sizes, "bucket").select(
        "doc_id", "bucket", F.pmod(F.xxhash64("doc_id", "bucket"), parts).alias("part"), "n"
    )
    # The parts of a large bucket are tied together by members that all of them hold.
    spread = members.where(F.col("n") > PART_ROWS).withColumn("parts", parts)
    chance = F.pmod(F.xxhash64("bucket", "doc_id"), F.col("n")) < SHARED_ROWS
    first = sizes.where(F.col("n") > PART_ROWS).select(F.col("first").alias("doc_id"), "bucket", parts.alias("parts"))
    shared = spread.where(chance).select("doc_id", "bucket", "parts").union(first)
    shared = shared.select("doc_id", "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = members.select("doc_id", "bucket", "part").union(shared).join(signed.select("doc_id", "sketch"), "doc_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["bucket", "part"]):
            bounds = group_bounds(table, ["bucket", "part"])
            ids = table["doc_id"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            found = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if end - start > 1:
                    links, scores = spanning_links(sketches[start:end])
                    found.append(ids[start + links[scores >= min_estimate]])
            pairs = np.sort(np.concatenate(found), axis=1) if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

    dealt = rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return dealt.mapInArrow(link, "u long, v long").where("u < v").distinct()


def _overlap(left: Texts, right: Texts) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of each pair of texts."""
    a, b = shingles(left), shingles(right)
    owner = np.concatenate([a[0], b[0]])
    hashes, counts = np.concatenate([a[1], b[1]]), np.concatenate([a[2], b[2]])
    order = np.lexsort((hashes, owner))
    owner, hashes, counts = owner[order], hashes[order], counts[order]
    both = np.flatnonzero((owner[1:] == owner[:-1]) & (hashes[1:] == hashes[:-1]))
    common = np.bincount(owner[both], np.minimum(counts[both], counts[both + 1]), minlength=len(left))
    total = np.bincount(owner, counts, minlength=len(left))
    return common / np.maximum(total - common, 1)


def verified(pairs: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (u, v) whose texts are at least ``min_similarity`` alike, with that ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text_u"):
            alike = _overlap(texts, Texts(batch["text_v"]))
            keep = pa.array(alike >= min_similarity)
            rows = [batch["u"], batch["v"], pa.array(alike)]
            yield pa.RecordBatch.from_arrays(rows, ["u", "v", "similarity"]).filter(keep)

    texts = docs.select("doc_id", "text")
    linked = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    texts = texts.join(linked, "doc_id", "left_semi")
    u, v = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "uv")
    return pairs.join(u, "u").join(v, "v").mapInArrow(compare, "u long, v long, similarity double")


def crowded_buckets(signed: DataFrame) -> DataFrame:
    """(doc_id, bucket, size) of buckets of three texts or more; the one link of a smaller bucket has been tested."""
    banded = signed.select("doc_id", F.explode("bands").alias("bucket"), "size")
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 2")
    return banded.join(crowded, "bucket").select("doc_id", "bucket", "size")


def divided_buckets(crowded: DataFrame, alike: DataFrame) -> DataFrame:
    """(doc_id, bucket, root, home, parts, places) of buckets whose texts the links ``alike`` leave in several groups.

    ``root`` names the text's group and ``home`` the largest group of the bucket.  The
    bucket's texts fill ``parts`` tasks, those outside ``home`` alone ``places`` tasks.
    """
    known = components(alike).withColumnRenamed("node", "doc_id")
    members = crowded.join(known, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    largest = F.max(F.struct("n", "root", "size"))
    divided = groups.groupBy("bucket").agg(largest.alias("most"), F.sum("size").alias("size"), F.count("*").alias("groups"))
    divided = divided.where("groups > 1").select(
        "bucket",
        F.col("most.root").alias("home"),
        F.ceil(F.col("size") / SEARCH_SHINGLES).alias("parts"),
        F.ceil((F.col("size") - F.col("most.size")) / SEARCH_SHINGLES).alias("places"),
    )
    return members.drop("size").join(divided, "bucket")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): a hash for each shingle of the text, and another each time that it comes again."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            owners, hashes, counts = shingles(texts)
            again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = mix(np.repeat(hashes, counts) + again.astype(np.uint64) * GOLDEN)
            ends = np.cumsum(np.bincount(owners, counts, minlength=len(texts)).astype(np.int64))
            sets = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, shingles array<long>")


def joining_links(sets: pa.ListArray, roots: np.ndarray, seeks: np.ndarray, min_similarity: float) -> Iterator[tuple[int, int]]:
    """Links (row, row) of texts at least ``min_similarity`` alike, each of which joins two of the groups ``roots``.

    Rows that seek are compared with all rows that do not.
    """
    sizes = np.diff(sets.offsets.to_numpy())
    names, ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    held, seekers = np.flatnonzero(~seeks), np.flatnonzero(seeks)
    inside = np.repeat(~seeks, sizes)
    # The held rows of each shingle, one shingle after the other.
    order = np.argsort(ids[inside], kind="stable")
    rows = np.repeat(np.arange(len(held), dtype=np.int32), sizes[held])[order]
    bounds = np.append(0, np.cumsum(np.bincount(ids[inside], minlength=len(names))))
    starts = np.append(0, np.cumsum(sizes))
    group = np.unique(roots, return_inverse=True)[1]
    for seeker in seekers.tolist():
        if (group[held] == group[seeker]).all():
            continue
        own = ids[starts[seeker] : starts[seeker + 1]]
        met = [rows[a:b] for a, b in zip(bounds[own].tolist(), bounds[own + 1].tolist(), strict=True)]
        common = np.bincount(np.concatenate(met), minlength=len(held))
        alike = np.flatnonzero(common / (sizes[held] + sizes[seeker] - common) >= min_similarity)
        for other in held[alike].tolist():
            if group[other] != group[seeker]:
                yield seeker, other
                group[group == group[other]] = group[seeker]


def further_links(divided: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """(u, v): links that join the groups of a bucket, found by comparing its texts outside the largest group with all.

    A task compares texts itself and gives only links that join two groups, so that
    a large bucket of texts just below the threshold never becomes pairs.
    """
    part, place = (F.pmod(F.xxhash64("doc_id", "bucket"), F.col(n)) for n in ("parts", "places"))
    every_part, every_place = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("parts", "places"))
    held = divided.select("doc_id", "bucket", "root", F.lit(False).alias("seeks"), part.alias("part"), every_place.alias("place"))
    outside = divided.where("root != home")
    seekers = outside.select("doc_id", "bucket", "root", F.lit(True).alias("seeks"), every_part.alias("part"), place.alias("place"))
    texts = docs.join(divided.select("doc_id").distinct(), "doc_id", "left_semi")
    members = held.union(seekers).join(shingle_sets(texts), "doc_id")
    keys = ["bucket", "part", "place"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, keys):
            bounds = group_bounds(table, keys)
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                rows = table.slice(start, end - start)
                ids, roots, seeks = (rows[name].to_numpy() for name in ("doc_id", "root", "seeks"))
                links = list(joining_links(rows["shingles"].combine_chunks(), roots, seeks, min_similarity))
                if links:
                    pairs = np.sort(ids[np.array(links)], axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "u long, v long").distinct()


def linked(signed: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """Links (u, v) that connect all texts of ``signed`` which a chain of alike texts of common buckets connects."""
    # Four standard deviations of the estimate below the threshold; the exact test follows.
    min_estimate = min_similarity - 4 * (min_similarity * (1 - min_similarity) / REGISTERS) ** 0.5
    likely = candidate_links(signed, min_estimate)
    alike = stored(verified(likely, docs, min_similarity).select("u", "v"), "near-duplicates")
    divided = stored(divided_buckets(crowded_buckets(signed), alike), "near-duplicates")
    return alike.union(stored(further_links(divided, docs, min_similarity), "near-duplicates"))


def near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, group_id, copy_of, kept) for every document of ``docs`` (doc_id, text).

    ``group_id`` is the least doc_id among the documents that a chain of texts at
    least ``min_similarity`` alike connects; ``copy_of`` the least doc_id with
    exactly the same text; ``kept`` marks the one document of each group to keep.
    Null and empty texts are copies of each other; a text of blanks alone is like
    its exact copies only.  Rows with a null doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL")
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        signed = stored(signatures(docs), "near-duplicates")
        copies = signed.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
        members = stored(signed.select("doc_id", "digest").join(copies, "digest").select("doc_id", "copy_of"), "near-duplicates")
        distinct = signed.join(members.where("doc_id = copy_of"), "doc_id", "left_semi")
        links = linked(distinct, docs, min_similarity)
    groups = components(links)
    return (
        members.join(groups.withColumnRenamed("node", "copy_of"), "copy_of", "left")
        .withColumn("group_id", F.coalesce("root", "copy_of"))
        .select("doc_id", "group_id", "copy_of", (F.col("doc_id") == F.col("group_id")).alias("kept"))
    )
