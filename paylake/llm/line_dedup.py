"""Removal of lines that are nearly equal to an earlier line, by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity; two sets of which at least
``similarity`` of all words are common must share a word among the rarest few of each, the
prefix.  Lines meet at their prefix words only.  There the word's place in both lines bounds
how long the other line may be, and parity bits over groups of words bound from below how many
words differ; this discards most pairs.  The rest are compared exactly.

A prefix word that is itself very common would gather too many lines.  Such a word counts
only together with the next two common words, which similar lines must share as well.

In a large group a line is first compared with a few earlier lines.  Lines that stay without
a match are then compared with all earlier ones inside the group's task, which returns the
matches and never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import stored
from paylake.llm.membership import bitmap, marked
from paylake.llm.texthash import CONTINUATION, Texts, group_bounds, grouped, mix, slices

COUNTER_BITS = 20
COUNTERS = 1 << COUNTER_BITS
# Words met more rarely than this in a task's share of the corpus pass for rare ones.
COUNTED_FROM = 3
WORD_BITS = 38
SIZE_BITS = 12
PLACE_BITS = 10
# Below a row's key proper: the line's number of distinct words and the place of the key's word among them.
LOW_BITS = SIZE_BITS + PLACE_BITS
TOP_SIZE = (1 << SIZE_BITS) - 1
SMALL_GROUP = 512
# Partners of a line in a large group that are compared at first; lines with more and no match get all.
FIRST_PARTNERS = 4
# Words of a line are told apart by this many parity bits where whole groups are compared.
PARITY_BITS = 512
# Lines of at least this many words have 128 parity bits in the join and not just 64.
WIDE_SIZE = 48


class Lines:
    """The lines with at least ``min_words`` words, or ``min_chars`` characters if given, of a run of texts."""

    def __init__(self, texts: Texts, min_words: int, min_chars: int | None = None):
        word_starts, word_ends, counts = texts.words
        breaks = np.flatnonzero(texts.data == 10)
        first = np.unique(np.concatenate([np.searchsorted(word_starts, breaks), np.cumsum(counts) - counts]))
        first = first[first < len(word_starts)]
        last = np.append(first[1:], len(word_starts))
        long = last - first >= max(min_words, 1)
        if min_chars is not None:
            starts, ends = word_starts[first], word_ends[last - 1]
            if len(few := np.flatnonzero(~long & (ends - starts >= min_chars))):
                chars = np.append(0, np.cumsum(~CONTINUATION[texts.data]))
                long[few] = chars[ends[few]] - chars[starts[few]] >= min_chars
        self.first, self.last = first[long], last[long]
        begin = word_starts[self.first]
        self.text = np.searchsorted(texts.offsets, begin, "right") - 1
        self.number = np.searchsorted(breaks, begin) - np.searchsorted(breaks, texts.offsets[self.text])
        self.hash = texts.hashes(begin, word_ends[self.last - 1])

    def keep(self, chosen: np.ndarray) -> None:
        """Leave out all lines but the chosen ones."""
        for name in ("first", "last", "text", "number", "hash"):
            setattr(self, name, getattr(self, name)[chosen])

    def word_sets(self, texts: Texts, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of (line numbers, bounds, words, classes): distinct words of each line, the rarest first."""
        for low in range(0, len(self.first), 1 << 17):
            sizes = (self.last - self.first)[low : low + (1 << 17)]
            line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
            at = np.arange(len(line)) + np.repeat(self.first[low : low + len(sizes)] - np.cumsum(sizes) + sizes, sizes)
            hashes = texts.word_hashes[at]
            key = line << np.uint64(46) | rarity[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(WORD_BITS) | hashes >> np.uint64(26)
            key.sort()
            key = key[np.append(True, key[1:] != key[:-1])]
            bounds = np.searchsorted(key, np.arange(len(sizes) + 1, dtype=np.uint64) << np.uint64(46))
            words = key & np.uint64((1 << WORD_BITS) - 1)
            yield low + np.arange(len(sizes)), bounds, words, key >> np.uint64(WORD_BITS) & np.uint64(255)


def _scan(docs: DataFrame, schema: str, min_words: int, rows) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch, texts in slices(batches, "text"):
            lines = Lines(texts, min_words)
            yield from rows(texts, lines, batch["doc_id"].to_numpy(zero_copy_only=False)[lines.text], seen)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _fresh(seen: dict[int, int], hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each line is new to ``seen`` or was met in documents with larger ids only."""
    fresh = np.zeros(len(hashes), bool)
    for i, (line, doc_id) in enumerate(zip(hashes.tolist(), ids.tolist(), strict=True)):
        if line not in seen or doc_id < seen[line]:
            seen[line] = doc_id
            fresh[i] = True
    return fresh


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def occurrences(docs: DataFrame, min_words: int, min_chars: int) -> DataFrame:
    """(line, doc_id, number) of every line, and with a null doc_id (counter, null, words counted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch, texts in slices(batches, "text"):
            lines = Lines(texts, min_words, min_chars)
            np.add.at(counts, (texts.word_hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)[lines.text]
            yield _batch(line=lines.hash, doc_id=ids.astype(np.int64), number=lines.number)
        met = np.flatnonzero(counts >= COUNTED_FROM)
        yield pa.RecordBatch.from_pydict({"line": met, "doc_id": pa.nulls(len(met), pa.int64()), "number": counts[met]})

    return docs.select("doc_id", "text").mapInArrow(run, "line long, doc_id long, number long")


def word_rarity(found: DataFrame) -> tuple[np.ndarray, int]:
    """A class from 0 (rare) to 255 for each of a fixed number of counters, and the class from which words are very common."""
    counted = found.where("doc_id IS NULL").groupBy("line").agg(F.sum("number").alias("n")).toArrow()
    counts = np.zeros(COUNTERS)
    counts[counted["line"].to_numpy()] = counted["n"].to_numpy()
    classes = np.minimum(255, np.log2(counts + 1) * 6).astype(np.uint8)
    return classes, int(np.log2(counts.sum() / 1000 + 2) * 6)


PREFIX_ROWS = "key long, line long, parity long, high long, doc_id long, number long"


def prefixes(docs: DataFrame, rarity, common: int, similarity: float, min_words: int) -> DataFrame:
    """(key, line, parity, high, doc_id, number): a row for each prefix word of each line.

    The low bits of ``key`` hold the line's number of distinct words and the place of the prefix
    word among them.  ``parity`` covers all words, ``high`` half of them, in long lines only.  A
    task gives a line again only if it meets it in a document with a smaller id, so the least
    (doc_id, number) is the line's first.
    """

    def rows(texts, lines, ids, seen):
        new = _fresh(seen, lines.hash, ids)
        lines.keep(new)
        ids = ids[new]
        for number, bounds, words, classes in lines.word_sets(texts, rarity.value):
            sizes = np.diff(bounds)
            common_words = np.ceil(similarity * sizes - 1e-9).astype(int)
            prefix = sizes - common_words + 1
            row = np.repeat(np.arange(len(sizes)), prefix)
            place = np.arange(len(row)) - np.repeat(np.cumsum(prefix) - prefix, prefix) + bounds[row]
            rare = classes[place] < common
            keys, owner, places = [mix(words[place[rare]])], [row[rare]], [(place - bounds[row])[rare]]
            for line in np.unique(row[~rare]).tolist():
                start, end = int(bounds[line]), int(bounds[line] + prefix[line])
                depth = min(3, int(common_words[line]))
                held = words[start : end + depth - 1].tolist()
                begin = int(np.searchsorted(classes[start:end], common))
                groups = [c for i in range(begin, end - start) for c in combinations(held[i + 1 :], depth - 1) for c in [(held[i], *c)]]
                mixed = np.zeros(len(groups), np.uint64)
                for part in np.array(groups, np.uint64).T:
                    mixed = mix(mixed + part + np.uint64(1))
                keys.append(mixed)
                owner.append(np.full(len(groups), line))
                places.append(np.zeros(len(groups), np.int64))
            keys, owner, places = np.concatenate(keys), np.concatenate(owner), np.concatenate(places)
            bit = np.uint64(1) << (words & np.uint64(63))
            upper = np.where(words & np.uint64(64), bit, np.uint64(0))
            parity, high = (np.bitwise_xor.reduceat(x, bounds[:-1]) if len(sizes) else x for x in (bit, upper))
            high[sizes < WIDE_SIZE] = 0
            low = np.minimum(sizes, TOP_SIZE)[owner] << PLACE_BITS | np.minimum(places, (1 << PLACE_BITS) - 1)
            keys = keys >> np.uint64(LOW_BITS) << np.uint64(LOW_BITS) | low.astype(np.uint64)
            at = number[owner]
            first = {"doc_id": ids[at].astype(np.int64), "number": lines.number[at]}
            yield _batch(key=keys, line=lines.hash[at], parity=parity[owner], high=high[owner], **first)

    return _scan(docs, PREFIX_ROWS, min_words, rows)


class Prefixes:
    """What the rows of a table say about their lines, to tell which pairs may be similar."""

    def __init__(self, table: pa.Table, similarity: float):
        key = table["key"].to_numpy()
        self.size = key >> PLACE_BITS & TOP_SIZE
        self.parity, self.high = (table[x].to_numpy().view(np.uint64) for x in ("parity", "high"))
        self.share = (1 - similarity) / (1 + similarity)
        # If the word at this place is the first that two lines share, only the words from there on
        # can be common to both, which bounds the other line's size.
        rest = self.size - (key & ((1 << PLACE_BITS) - 1))
        self.longest = rest * (1 + similarity) / similarity - self.size + 1e-6
        self.longest[self.size == TOP_SIZE] = np.inf
        self.size = np.where(self.size == TOP_SIZE, 0, self.size)  # an open size fits every bound

    def alike(self, a, b) -> np.ndarray:
        """Whether rows ``a`` and ``b`` of one group may be of similar lines."""
        size_a, size_b = self.size[a], self.size[b]
        parity, high = self.parity[a] ^ self.parity[b], self.high[a] ^ self.high[b]
        wide = np.minimum(size_a, size_b) >= WIDE_SIZE
        differing = np.bitwise_count(np.where(wide, parity ^ high, parity)) + np.where(wide, np.bitwise_count(high), 0)
        near = (size_a <= self.longest[b]) & (size_b <= self.longest[a])
        return near & ((differing <= (size_a + size_b) * self.share + 1e-6) | (size_a == 0) | (size_b == 0))


def _by_group(rows: DataFrame) -> DataFrame:
    """``rows`` with ``group``, the key proper; each group in one task, earlier lines first."""
    dealt = rows.withColumn("group", F.shiftright("key", LOW_BITS)).repartition("group")
    return dealt.sortWithinPartitions("group", "doc_id", "number", "line")


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of rows sorted by ``key``, with ``group``: each line once, where it comes first, in that order.

    Most keys belong to one row only and are left out before anything else is done.
    """
    low = np.int64(LOW_BITS)
    keyed = (batch.append_column("group", pa.array(batch["key"].to_numpy() >> low)) for batch in batches)
    for table in grouped(keyed, ["group"]):
        bounds = group_bounds(table, ["group"])
        sizes = np.diff(bounds)
        table = table.take(np.flatnonzero(np.repeat(sizes > 1, sizes)))
        group, line, doc_id, number = (table[name].to_numpy() for name in ("group", "line", "doc_id", "number"))
        order = np.lexsort((number, doc_id, line, group))
        new = np.ones(len(order), bool)
        new[1:] = (line[order][1:] != line[order][:-1]) | (group[order][1:] != group[order][:-1])
        order = order[new]
        yield table.take(order[np.lexsort((line[order], number[order], doc_id[order], group[order]))])


def _partners(table: pa.Table, similarity: float) -> tuple[np.ndarray, ...]:
    """(later row, earlier row, whether partners were left out) of lines that may be similar.

    Last come the rows of all groups in which any line has further partners.
    """
    rows = Prefixes(table, similarity)
    bounds = group_bounds(table, ["group"])
    sizes = np.diff(bounds)
    group = np.repeat(np.arange(len(sizes)), sizes)
    # By size, a line's longer partners come right after it, up to the longest that fits.
    order = np.lexsort((rows.size, group))
    size, last = rows.size[order], np.repeat(bounds[1:], sizes)
    longest = rows.longest[order]
    longest[size == 0] = np.inf
    found = []
    row = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
    for step in range(1, SMALL_GROUP):
        row = row[row + step < last[row]]
        row = row[size[row + step] <= longest[row]]
        if not len(row):
            break
        one, other = order[row], order[row + step]
        near = rows.alike(one, other)
        found.append(np.stack([np.minimum(one, other)[near], np.maximum(one, other)[near]], axis=1))
    met, crowded = np.zeros(len(group), int), np.zeros(len(group), bool)
    for start, end in zip(bounds[:-1][sizes > SMALL_GROUP].tolist(), bounds[1:][sizes > SMALL_GROUP].tolist(), strict=True):
        for one in range(start, end - 1):
            later = one + 1 + np.flatnonzero(met[one + 1 : end] < FIRST_PARTNERS)
            if not len(later):
                break
            later = later[rows.alike(one, later)]
            met[later] += 1
            found.append(np.stack([np.full(len(later), one), later], axis=1))
        crowded[start:end] = (met[start:end] >= FIRST_PARTNERS).any()
    earlier, later = np.concatenate(found).T if found else np.zeros((2, 0), np.int64)
    return later, earlier, met[later] >= FIRST_PARTNERS, np.flatnonzero(crowded)


def candidates(rows: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Distinct (a, b, more), and the crowded groups' members (key, line, doc_id, number).

    ``a`` and an earlier line ``b`` may be similar; ``more`` if ``a`` has further partners, all of
    which are in its crowded groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meeting(batches):
            line = table["line"].to_numpy()
            later, earlier, more, crowd = _partners(table, similarity)
            none = pa.nulls(len(later), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (line[later], line[earlier], more)), none, none, none], names)
            none = pa.nulls(len(crowd), pa.int64())
            places = [pa.array(table[name].to_numpy()[crowd]) for name in names[3:]]
            yield pa.RecordBatch.from_arrays([pa.array(line[crowd]), none, none.cast(pa.bool_()), *places], names)

    names = ["a", "b", "more", "key", "doc_id", "number"]
    schema = "a long, b long, more boolean, key long, doc_id long, number long"
    dealt = rows.repartition(F.shiftright("key", LOW_BITS)).sortWithinPartitions("key")
    found = stored(dealt.mapInArrow(run, schema), "line-dedup")
    pairs = found.where("b IS NOT NULL").groupBy("a", "b").agg(F.bool_or("more").alias("more"))
    members = found.where("b IS NULL").select("key", F.col("a").alias("line"), "doc_id", "number")
    return pairs, members


def _word_sets(wanted: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    """(line, words): the distinct words, in ascending order, of the lines in ``wanted`` (line)."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(wanted, F.col("line")))
    none = np.zeros(COUNTERS, np.uint8)

    def rows(texts, lines, ids, seen):
        lines.keep(np.flatnonzero(marked(bits.value, lines.hash)))
        lines.keep(_fresh(seen, lines.hash, np.zeros(len(lines.hash), int)))
        for number, bounds, words, _ in lines.word_sets(texts, none):
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(lines.hash[number].view(np.int64)), sets], ["line", "words"])

    sets = _scan(docs, "line long, words array<long>", min_words, rows).join(wanted, "line", "left_semi")
    return stored(sets.groupBy("line").agg(F.first("words").alias("words")), "line-dedup")


def _similar(pairs: DataFrame, docs: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """The pairs (a, b) whose word sets are similar indeed."""
    sets = _word_sets(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), docs, min_words)
    a, b = (sets.select(F.col("line").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    both = F.size(F.array_intersect("words_a", "words_b"))
    alike = both >= similarity * (F.size("words_a") + F.size("words_b") - both) - 1e-9
    return pairs.join(a, "a").join(b, "b").where(alike).select("a", "b")


def _parities(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """PARITY_BITS bits for each set of words: whether an odd number of its words fall on the bit."""
    found = np.zeros((len(bounds) - 1, PARITY_BITS // 64), np.uint64)
    for low in range(0, len(found), 4096):
        part = bounds[low : low + 4097]
        row = np.repeat(np.arange(len(part) - 1), np.diff(part))
        cells = np.bincount(row * PARITY_BITS + words[part[0] : part[-1]] % PARITY_BITS, minlength=(len(part) - 1) * PARITY_BITS)
        found[low : low + 4096] = np.packbits((cells & 1).astype(bool)).view(np.uint64).reshape(-1, PARITY_BITS // 64)
    return found


def _matches(words: np.ndarray, bounds: np.ndarray, wanted: np.ndarray, similarity: float) -> list[int]:
    """Those of the sets numbered ``wanted`` that are similar to a set before them."""
    sizes, parity = np.diff(bounds), _parities(words, bounds)
    found = []
    for i in wanted.tolist():
        differing = (sizes[:i] + sizes[i]) * (1 - similarity) / (1 + similarity) + 1e-9
        near = np.flatnonzero(np.bitwise_count(parity[:i] ^ parity[i]).sum(axis=1) <= differing)
        own = set(words[bounds[i] : bounds[i + 1]].tolist())
        for j in near.tolist():
            both = len(own.intersection(words[bounds[j] : bounds[j + 1]].tolist()))
            if both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9:
                found.append(i)
                break
    return found


def matched_in_groups(members: DataFrame, unmatched: DataFrame, docs: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """(line): the lines of ``unmatched`` (line) that are similar to any earlier line of their crowded groups."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["group"]):
            sets = table["words"].combine_chunks()
            ends, words = np.append(0, np.cumsum(sets.value_lengths().to_numpy())), sets.flatten().to_numpy()
            line, open_lines = table["line"].to_numpy(), table["open"].to_numpy()
            bounds = group_bounds(table, ["group"])
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                found = _matches(words, ends[start : end + 1], np.flatnonzero(open_lines[start:end]), similarity)
                yield pa.RecordBatch.from_pydict({"line": line[start:end][np.array(found, int)]})

    members = members.join(unmatched.withColumn("open", F.lit(True)), "line", "left").fillna(False, ["open"])
    members = members.withColumn("group", F.shiftright("key", LOW_BITS))
    members = stored(members.join(members.where("open").select("group").distinct(), "group", "left_semi"), "line-dedup")
    sets = _word_sets(members.select("line").distinct(), docs, min_words)
    return _by_group(members.join(sets, "line")).mapInArrow(compare, "line long").distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 5, min_chars: int = 40) -> DataFrame:
    """(doc_id, numbers): the lines, counted from 0, that are similar to an earlier line.

    Earlier means in a document with a smaller doc_id, or above in the same one.  Of rows with the
    same doc_id, equal lines at the same place don't count as copies.  Rows without a doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL")
    found = stored(occurrences(docs, min_words, min_chars), "line-dedup")
    lines = found.where("doc_id IS NOT NULL")
    firsts = lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.select("line", "first", "n"), "line-dedup")

    classes, common = word_rarity(found)
    rarity = docs.sparkSession.sparkContext.broadcast(classes)
    rows = prefixes(docs, rarity, common, similarity, min_words)
    pairs, members = candidates(rows, similarity)
    pairs = stored(pairs, "line-dedup")
    later = stored(_similar(pairs, docs, similarity, min_words).select(F.col("a").alias("line")).distinct(), "line-dedup")
    # Lines with more partners than were compared, none of them similar.
    rest = stored(pairs.where("more").select(F.col("a").alias("line")).distinct().join(later, "line", "left_anti"), "line-dedup")
    if not rest.isEmpty():
        later = later.union(stored(matched_in_groups(members, rest, docs, similarity, min_words), "line-dedup")).distinct()

    drop = firsts.join(later.withColumn("matched", F.lit(True)), "line", "left").where("matched OR n > 1")
    here = F.struct("doc_id", "number")
    gone = lines.join(drop, "line").where(F.coalesce("matched", F.lit(False)) | (here > F.col("first")))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_list("number")).alias("numbers"))


def dedup_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` (doc_id, text, any others) without the lines similar to an earlier one, and ``removed_lines``.

    Two lines are similar if at least ``similarity`` of their distinct words are common
    to both.  Lines of fewer than ``min_words`` words are removed only as exact copies, and
    only from ``min_chars`` characters on, as in scripts without blanks; shorter ones recur
    by chance and always stay.  ``removed_lines`` lists the lines taken out, counted from 0;
    a column of that name is replaced.  A null text stays null.
    """
    gone = repeated_lines(docs, similarity, min_words, min_chars).withColumnRenamed("numbers", "removed_lines")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.array_contains("removed_lines", i.cast("long")))
    joined = docs.drop("removed_lines").join(gone, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
