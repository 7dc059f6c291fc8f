"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  Each starts in a shard given by its id; then,
round by round, linked documents ask to move to the shard that holds most of their
group.  As many may move from one shard to another as come the other way, and more
where the shard has room.  Documents without links fill what is left, so that in the
end no shard has more than one row more than another.  A group larger than a shard
spreads over as few shards as it can fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.components import stored

CHUNK_ROWS = 10_000


def numbered(rows: DataFrame, key: Column, count: int, name: str) -> DataFrame:
    """``rows`` with ``name``, gapless from 0 within each value of ``key``.

    Rows are numbered in chunks of about CHUNK_ROWS, each starting where those before
    it end, so that no task sorts a whole key.
    """
    chunks = max(1, count // CHUNK_ROWS)
    rows = rows.withColumns({"_key": key, "_chunk": F.pmod(F.xxhash64("doc_id"), F.lit(chunks))})
    sizes = rows.groupBy("_key", "_chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_key").orderBy("_chunk")) - F.col("n")
    starts = sizes.select("_key", "_chunk", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy("_key", "_chunk").orderBy("doc_id"))
    return (
        rows.withColumn("_place", place)
        .join(starts, ["_key", "_chunk"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_key", "_chunk", "_start", "_place")
    )


def propagate(linked: DataFrame, shards: int, capacity: float, rounds: int) -> DataFrame:
    """``linked`` (doc_id, link, shard) after ``rounds`` of moves towards the shards of most neighbours."""
    for turn in range(rounds):
        held = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
        # A shard that its group has filled takes no more; the rest gathers elsewhere.
        filled = F.col("n") >= 0.9 * capacity
        goal = held.where(~filled).groupBy("link").agg(
            F.max_by("shard", F.struct("n", F.xxhash64("link", "shard"))).alias("goal")
        )
        full = held.where(filled).select("link", "shard", F.lit(True).alias("settled"))
        wishes = (
            linked.join(goal, "link", "left")
            .join(full, ["link", "shard"], "left")
            .withColumn("goal", F.when(F.col("settled"), F.col("shard")).otherwise(F.coalesce("goal", "shard")))
            .drop("settled")
        )
        flows = wishes.groupBy("shard", "goal").agg(F.count("*").alias("n")).collect()  # at most shards ** 2 numbers
        flow = {(row.shard, row.goal): row.n for row in flows}
        load = [sum(n for (s, _), n in flow.items() if s == shard) for shard in range(shards)]
        asked = [sum(n for (s, g), n in flow.items() if g == shard != s) for shard in range(shards)]
        shares = [F.lit(0.0)] * (shards * shards)
        for (s, g), n in flow.items():
            if s != g:
                room = max(capacity - load[g], 0) * n / asked[g]
                shares[s * shards + g] = F.lit(float(min(1.0, (min(n, flow.get((g, s), 0)) + room) / n)))
        share = F.element_at(F.array(*shares), (F.col("shard") * shards + F.col("goal") + 1).cast("int"))
        chance = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        moved = F.when(chance < share, F.col("goal")).otherwise(F.col("shard"))
        linked = stored(wishes.select("doc_id", "link", moved.alias("shard")), "sharding")
    return linked


def assign_shards(docs: DataFrame, shards: int = 40, rounds: int = 4) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 length plus 16 bytes of overhead; a null text counts as
    empty.  Shard row counts differ by one at most.  ``slot`` is gapless from 0 within a
    shard.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("link"),
    )
    rows = stored(rows, "sharding")
    count = rows.count()
    groups = rows.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link")
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    linked = rows.join(groups, "link", "left_semi").select("doc_id", "link", start.alias("shard"))
    linked = propagate(linked, shards, count / shards, rounds)

    quota = [count // shards + (shard < count % shards) for shard in range(shards)]
    quotas = F.array(*map(F.lit, quota))
    wanted = numbered(linked.select("doc_id", "shard"), F.col("shard"), count, "place")
    settled = stored(wanted.where(F.col("place") < F.element_at(quotas, F.col("shard") + 1)).drop("place"), "sharding")
    taken = {row.shard: row.n for row in settled.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    ends, total = [], 0
    for shard in range(shards):
        total += quota[shard] - taken.get(shard, 0)
        ends.append(total)
    free = numbered(rows.join(settled, "doc_id", "left_anti"), F.lit(0), count, "place")
    bounds = F.array(*(F.lit(end).cast("long") for end in ends))
    filling = F.size(F.filter(bounds, lambda end: end <= F.col("place"))).cast("int")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    placed = free.withColumn("shard", filling).select(columns).union(rows.join(settled, "doc_id").select(columns))
    return numbered(placed, F.col("shard"), count, "slot").select(*columns, "slot")
