"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  Within a group, two neighbours at a time become one node, level by
level, until one is left; the groups' last nodes then give the root in the same way.  Spark
sorts the leaves, and subtrees of up to 2 ** height of them are built side by side; their
tops are the leaves of the next pass.  Proofs come back down the same way.

A parent keeps a copy of its hash state from before each child.  A changed child is folded
in by resuming the state before it with the new digest and the siblings on its right, so
the siblings on its left are never hashed again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.components import stored

HEIGHT = 10
PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of the values in turn: ``-`` for null, else UTF-8 length, ``:`` and value."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Parent:
    """The children of a node, and the hash state before each of them."""

    children: list[str]
    states: list = field(default_factory=list)
    digest: str = ""

    def __post_init__(self):
        state = hashlib.sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The node's digest if the child at ``slot`` were ``child``."""
        state = self.states[slot].copy()
        state.update(child.encode())
        for sibling in self.children[slot + 1 :]:
            state.update(sibling.encode())
        return state.hexdigest()


def subtree(nodes: list[str], levels: int | None) -> tuple[list[list[Parent]], str]:
    """(parents of each level, top) over ``nodes``: ``levels`` levels, or as many as leave one node."""
    built: list[list[Parent]] = []
    while len(built) < levels if levels is not None else len(nodes) > 1:
        built.append([Parent(nodes[i : i + 2]) for i in range(0, len(nodes), 2)])
        nodes = [parent.digest for parent in built[-1]]
    return built, nodes[0]


def _levels(table: pa.Table, height: int) -> int | None:
    """A subtree that has neighbours goes up all its levels; the only one of its tree stops at one node."""
    return height if table["size"][0].as_py() > 1 << height else None


def _path(built: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    return [(level[place >> depth + 1], place >> depth & 1) for depth, level in enumerate(built)]


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows``, stored, with ``place``, gapless from 0 in the order of ``order`` within each tree, and ``size``.

    Rows are sorted by ranges, so that a large tree lies in many tasks; only the number of
    rows of each tree in each range is summed up.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    # The identifier holds the range's number in its upper bits and the row's position in the lower 33.
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("_at", 33)
    runs = ranged.groupBy(tree, part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(tree).orderBy("_part")) - F.col("_n")
    starts = runs.select(tree, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(Window.partitionBy(tree)).alias("size"))
    placed = ranged.withColumn("_part", part).join(starts, [tree, "_part"])
    return placed.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The tops of all subtrees of (tree, place, size, node), as the nodes of the next pass."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        first = table.slice(0, 1)
        _, top = subtree(table["node"].to_pylist(), _levels(table, height))
        size = (first["size"][0].as_py() - 1 >> height) + 1
        return pa.table({"tree": first["tree"], "place": [first["place"][0].as_py() >> height], "size": [size], "node": [top]})

    nodes = nodes.select("tree", "place", "size", "node", F.shiftright("place", height).alias("subtree"))
    return nodes.groupBy("tree", "subtree").applyInArrow(build, "tree string, place long, size long, node string")


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """(tree, place, path, root) of ``nodes``, given those of their subtrees' tops."""

    def descend(table: pa.Table, tops: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        built, _ = subtree(table["node"].to_pylist(), _levels(table, height))
        upper, root = tops["path"][0].as_py(), tops["root"][0].as_py()
        paths = []
        for place in range(table.num_rows):
            own = []
            for parent, slot in _path(built, place):
                siblings = parent.children[:slot], parent.children[slot + 1 :]
                own.append(dict(zip(("left", "right"), ("".join(s) or None for s in siblings), strict=True)))
            paths.append(own + upper)
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": table["tree"], "place": table["place"], "path": pa.array(paths, kind), "root": [root] * len(paths)})

    nodes = nodes.select("tree", "place", "size", "node", F.shiftright("place", height).alias("subtree"))
    above = above.select("tree", F.col("place").alias("subtree"), "path", "root")
    return (
        nodes.groupBy("tree", "subtree")
        .cogroup(above.groupBy("tree", "subtree"))
        .applyInArrow(descend, f"tree string, place long, path {PATH}, root string")
    )


def _passes(leaves: DataFrame, height: int) -> list[DataFrame]:
    """``leaves`` (tree, place, size, node) and the nodes of every pass above, up to one node for each tree."""
    passes = [leaves]
    while passes[-1].where("size > 1").limit(1).count():
        passes.append(stored(_tops(passes[-1], height), "manifest"))
    return passes


def manifest(rows: DataFrame, group: str, key: str, leaf: str, changed: str, height: int = HEIGHT) -> DataFrame:
    """``rows`` with subroot, root, proof_sha256, folded_root and verified.

    ``leaf`` and ``changed`` name columns with the digest of each row and the digest to fold
    in its place, to test the proof.  Leaves ascend by ``key`` within a ``group`` (nulls first,
    equal keys by digest; rows repeated in full each have a place), groups by name, a null group
    first.  ``proof_sha256`` is the hash of the siblings on the way up.  ``verified`` says
    whether ``changed`` folds to the root.  An empty table gives no rows.  Other columns stay,
    apart from those with the names above.
    """
    made = ["subroot", "root", "proof_sha256", "folded_root", "verified"]
    kept = [c for c in rows.columns if c not in made]
    own = rows.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        F.col(leaf).alias("node"),
        F.col(changed).alias("changed"),
    )
    leaves = numbered(own, "tree", "key", "node")
    passes = _passes(leaves, height)
    subroots = passes[-1].select("tree", "node")
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "tree", "name")
    upper = _passes(groups, height)
    paths = upper[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))
    for nodes in upper[-2::-1]:
        paths = _paths(nodes, paths, height)
    # The way from a group's subroot to the root is where the ways of all its nodes end.
    paths = groups.join(paths, ["tree", "place"]).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root")
    subroots = stored(paths.join(subroots.withColumnRenamed("node", "subroot"), "tree"), "manifest")
    paths = subroots.drop("subroot")
    for nodes in passes[-2:0:-1]:
        paths = _paths(nodes, paths, height)
    return _proofs(leaves, paths.join(subroots.select("tree", "subroot"), "tree"), kept, height)


def _proofs(leaves: DataFrame, above: DataFrame, kept: list[str], height: int) -> DataFrame:
    """Every leaf folded up to the root, through its subtree and the path above that."""

    def fold(table: pa.Table, tops: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        built, _ = subtree(table["node"].to_pylist(), _levels(table, height))
        upper = []
        for step in tops["path"][0].as_py():
            sides = [[side[i : i + 64] for i in range(0, len(side), 64)] for side in (step["left"] or "", step["right"] or "")]
            upper.append((Parent([*sides[0], "", *sides[1]]), len(sides[0])))
        beyond = "".join("".join(parent.children) for parent, _ in upper)
        proofs, folded = [], []
        for place, node in enumerate(table["changed"].to_pylist()):
            siblings = hashlib.sha256()
            for parent, slot in _path(built, place):
                siblings.update("".join(parent.children[:slot] + parent.children[slot + 1 :]).encode())
                node = parent.fold(slot, node)
            for parent, slot in upper:
                node = parent.fold(slot, node)
            siblings.update(beyond.encode())
            proofs.append(siblings.hexdigest())
            folded.append(node)
        n = table.num_rows
        result = {"row": table["row"], "subroot": [tops["subroot"][0].as_py()] * n, "root": [tops["root"][0].as_py()] * n}
        return pa.table(result | {"proof_sha256": proofs, "folded_root": folded})

    row = leaves.schema["row"].dataType.simpleString()
    leaves = leaves.withColumn("subtree", F.shiftright("place", height))
    above = above.select("tree", F.col("place").alias("subtree"), "path", "root", "subroot")
    proofs = (
        leaves.groupBy("tree", "subtree")
        .cogroup(above.groupBy("tree", "subtree"))
        .applyInArrow(fold, f"row {row}, subroot string, root string, proof_sha256 string, folded_root string")
    )
    return proofs.select(
        *(F.col("row")[name].alias(name) for name in kept),
        "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
