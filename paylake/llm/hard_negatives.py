"""Hard negatives for training embeddings: rows of other labels that score nearly like a positive.

An exact search for the largest inner products.  Rows are dealt to blocks by length (the
norm of their vector), and every anchor visits every block.  Within a block, buckets of
rows of like length are taken from the longest down.  The score an anchor still has to
beat, divided by both lengths, is the least cosine a row may have, and that bounds each
coordinate of the row.  For the anchor's largest coordinates (its focus), sorted lists give
the rows inside those bounds, and only rows found in all of them are scored exactly.
Anchors whose bounds leave most of a bucket are scored against it with one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.components import stored
from paylake.llm.texthash import group_bounds, grouped

BLOCK_ROWS = 65_536
BUCKET_ROWS = 2_048
ANCHORS_AT_ONCE = 256
FOCUS = 4
LARGEST = 1 << 24  # components are held to this size, so that no score leaves 64 bits
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def usable(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(vec_id, label, vector, length) of the rows with an id, a label and only finite components.

    Each component x becomes floor(scale * x).  Of several rows with one id, the one with the
    least label and vector counts.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    held = F.transform(whole, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull()).where(~broken)
    one = good.groupBy("vec_id").agg(F.min(F.struct("label", held.alias("vector"))).alias("row")).select("vec_id", "row.*")
    return one.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((len(sizes), int(sizes.max(initial=0))))
    found[np.arange(found.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return found


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, as exact integers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return a @ b.T  # whole numbers below 2 ** 53 are exact in any order
    return a.astype(np.int64) @ b.astype(np.int64).T


@dataclass
class Bucket:
    """Rows of like length: sorted lists of each coordinate of their unit vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float

    def __post_init__(self):
        lengths = np.sqrt((self.vectors**2).sum(axis=1, keepdims=True))
        unit = (self.vectors / np.maximum(lengths, 1e-300)).T
        self.order = unit.argsort(axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(unit, self.order, axis=1)

    def candidates(self, unit: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """For anchors (unit vectors) and the least cosine each needs: which to score against the whole
        bucket, and (anchor, rows inside the bounds of all focus coordinates) of the others."""
        everything, few = cosines <= 0, []
        width = min(unit.shape[1], len(self.sorted))
        if not width:
            return np.ones(len(unit), bool), few
        focus = np.argsort(-np.abs(unit[:, :width]), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        cap = np.arccos(np.clip(cosines, -1, 1))[:, None]
        low = np.cos(np.minimum(own + cap, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - cap, 0)) + 1e-9
        for i in np.flatnonzero(~everything & (cosines <= 1 + 1e-9)):
            inside = [
                self.order[f, np.searchsorted(self.sorted[f], a) : np.searchsorted(self.sorted[f], b, "right")]
                for f, a, b in zip(focus[i], low[i], high[i], strict=True)
            ]
            inside.sort(key=len)
            if 4 * len(inside[0]) > len(self.ids):
                everything[i] = True
                continue
            met = np.zeros(len(self.ids), np.int8)
            for rows in inside:
                met[rows] += 1
            few.append((i, np.flatnonzero(met == len(inside))))
        return everything, few


def best(groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties by smaller id, in that order."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < count]


def _search(buckets: list[Bucket], anchors: pa.Table, same_label: bool, count: int) -> pa.Table:
    """The ``count`` best rows of a block for every wanted range of scores of each anchor."""
    vectors, labels, ids = _matrix(anchors["vector"]), anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
    wanted = anchors["wanted"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), np.diff(wanted.offsets.to_numpy()))
    ranges = {name: wanted.flatten().field(name) for name in ("positive_id", "positive_score", "least", "most")}
    least, most = (ranges[name].to_numpy() for name in ("least", "most"))
    bar = least.copy()  # what a row has to reach, for each range
    lengths = np.sqrt((vectors**2).sum(axis=1))
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    held = np.zeros((3, 0), np.int64)  # range, row id, score
    for bucket in buckets:
        needed = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(needed, owner, bar)
        cosines = needed / np.maximum(lengths * bucket.longest, 1e-300)
        everything, few = bucket.candidates(unit, cosines)
        pairs = [(np.full(len(rows), i), rows, _scores(vectors[i : i + 1], bucket.vectors[rows])[0]) for i, rows in few]
        if (dense := np.flatnonzero(everything)).size:
            scores = _scores(vectors[dense], bucket.vectors)
            i, rows = np.nonzero(scores >= needed[dense, None])
            pairs.append((dense[i], rows, scores[i, rows]))
        if not pairs:
            continue
        anchor, row, score = (np.concatenate(column) for column in zip(*pairs, strict=True))
        fits = ((labels[anchor] == bucket.labels[row]) == same_label) & (ids[anchor] != bucket.ids[row])
        anchor, row, score = anchor[fits], bucket.ids[row[fits]], score[fits].astype(np.int64)
        # Each pair is offered to every range of its anchor.
        first = np.searchsorted(owner, np.arange(len(ids) + 1))
        times = np.diff(first)[anchor]
        at = np.repeat(np.arange(len(anchor)), times)
        target = first[anchor[at]] + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        inside = (score[at] >= bar[target]) & (score[at] <= most[target])
        held = np.hstack([held, np.stack([target[inside], row[at[inside]], score[at[inside]]])])
        held = held[:, best(held[0], held[1], held[2], count)]
        full = np.bincount(held[0], minlength=len(owner)) == count
        last = np.searchsorted(held[0], np.arange(len(owner)), "right") - 1
        bar[full] = held[2, last[full]]
    found = pa.array(held[0])
    return pa.table({
        "anchor_id": ids[owner[held[0]]], "positive_id": ranges["positive_id"].take(found),
        "positive_score": ranges["positive_score"].take(found), "found_id": held[1], "score": held[2],
    })


def _block(rows: pa.Table, bucket_rows: int) -> list[Bucket]:
    rows = rows.sort_by([("length", "descending")])
    buckets = []
    for start in range(0, rows.num_rows, bucket_rows):
        part = rows.slice(start, bucket_rows)
        vectors = _matrix(part["vector"])
        buckets.append(Bucket(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors, part["length"][0].as_py()))
    return buckets


def search(blocks: DataFrame, anchors: DataFrame, count: int, same_label: bool, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The rows with the ``count`` highest scores in each wanted range of every anchor, with ``rank`` from 1.

    ``blocks``: (vec_id, label, vector, length, block).  ``anchors``: (vec_id, label, vector, length,
    wanted), where wanted lists (positive_id, positive_score, least, most).  Rows of the anchor's own
    label, or only those of others, are searched; the anchor itself is not found.
    """
    last = blocks.agg(F.max("block")).first()[0] or 0
    parts = F.lit(max(1, anchors.count() // ANCHORS_AT_ONCE))
    # Anchors follow the rows of each block in groups of a bounded size.
    visits = anchors.withColumn("part", (F.pmod(F.xxhash64("vec_id"), parts) + 1).cast("int"))
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    own = blocks.withColumns({"part": F.lit(0), "wanted": F.lit(None).cast(anchors.schema["wanted"].dataType)})
    dealt = own.unionByName(visits).repartition(blocks.sparkSession.sparkContext.defaultParallelism * 4, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, buckets = None, []
        for table in grouped(batches, ["block", "part"]):
            bounds = group_bounds(table, ["block", "part"])
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                group = table.slice(start, end - start)
                if group["part"][0].as_py() == 0:
                    block, buckets = group["block"][0], _block(group, bucket_rows)
                elif group["block"][0] == block:
                    yield from _search(buckets, group, same_label, count).to_batches()

    found = dealt.sortWithinPartitions("block", "part").mapInArrow(run, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    block_rows: int = BLOCK_ROWS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors of ``rows``.

    ``rows`` is the result of ``usable``.  An anchor's positives are the best other rows of its label.
    For each, the best rows of other labels are returned that score from ``low`` to ``high`` percent
    of the positive, which is none if the positive's score is negative.  Ties go to the smaller id.  Vectors of different sizes are compared as if
    the shorter ended in zeros.  Anchors without a positive have no rows.
    """
    rows = stored(rows, "hard-negatives")
    count = rows.count()
    blocks = max(count // block_rows + 1, min(rows.sparkSession.sparkContext.defaultParallelism, count // bucket_rows + 1))
    ranged = rows.repartitionByRange(blocks, F.desc("length"), "vec_id")
    ranged = stored(ranged.withColumn("block", F.spark_partition_id()), "hard-negatives")
    anchors = rows.where(is_anchor)

    def wanted(positive_id: Column, positive_score: Column, least: Column, most: Column) -> Column:
        names = ("positive_id", "positive_score", "least", "most")
        values = (positive_id, positive_score, least, most)
        return F.struct(*(v.cast("long").alias(n) for n, v in zip(names, values, strict=True)))

    any_score = F.array(wanted(F.lit(None), F.lit(None), F.lit(-(2**62)), F.lit(2**62)))
    near = search(ranged, anchors.withColumn("wanted", any_score), positives, True, bucket_rows)
    score = F.col("score")
    band = wanted(F.col("found_id"), score, F.expr(f"(score * {low} + 99) div 100"), F.expr(f"score * {high} div 100"))
    bands = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(band).alias("wanted"))
    bands = stored(anchors.join(bands, "vec_id"), "hard-negatives")
    found = search(ranged, bands, negatives, False, bucket_rows)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
