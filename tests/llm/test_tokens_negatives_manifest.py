"""Piece encoding, hard negatives and the manifest against plain restatements; all rows here are made up."""

import hashlib
import os
import random
from array import array

import pytest
from pyspark.sql import functions as F

from paylake.llm import hard_negatives, manifest, piece_bpe

TEXTS = [
    "", None, " ", "  two  blanks ", "line\nnext\r\n\ttab", "é ½ ² 가각 中文字", "a▁b <s> </s> <0x41> <unk>", "\x00 ​ 𝒳 �",
    "same text", "same text", "word " * 60_000, "unbroken" * 500,
]


def test_pieces_equal_those_of_the_sentencepiece_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    shared = piece_bpe.load_pieces(spark, path)
    rng = random.Random(3)
    letters = [" ", "  ", "\n", "\t", "▁", "the", "in", "é", "中", "1", "ing", ".", " ", "ß", "http"]
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string, agrees string")
    found = piece_bpe.decode(piece_bpe.encode(docs, shared), shared).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert list(array("I", r.token_ids)) == ids
        assert (r.decoded, r.agrees) == (library.decode(ids), True)
    own = piece_bpe.Pieces(shared.value)
    own.merge = lambda part: bytes(4)  # a wrong encoder is noticed
    assert own.encode(["two words", ""])[1] == [False, True]
    assert piece_bpe.encode(docs.where("false"), shared).count() == 0


def vectors(count, size, seed):
    """Crowded, repeated, empty, broken and very long vectors."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = []
    for i in range(count):
        near = rng.choice(centres)
        length = rng.choice([0.05, 0.2, 0.2, 1.0])
        rows.append((i, i % 3, [length * (x + rng.gauss(0, 0.15)) for x in near]))
    rows[7] = (7, 1, rows[10][2])
    rows[11] = (11, 2, rows[10][2])
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None, *[1.0] * (size - 1)], [float("inf")] * size, [0.5], [300.0] * size]
    rows += [(count + i, i % 3, v) for i, v in enumerate(odd)]
    return [*rows, (count + 20, None, [0.1] * size), (None, 1, [0.1] * size), rows[5], rows[10]]


def plain_negatives(rows, is_anchor, positives, negatives):
    whole = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and abs(x) < float("inf") for x in v):
            whole[i] = label, [int(256 * x // 1) for x in v]
    found = set()
    for i in filter(is_anchor, whole):
        label, own = whole[i]
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), j, other) for j, (other, v) in whole.items() if j != i)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            hard = [(j, -n) for n, j, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            found |= {(i, positive, rank, j, -p, n) for rank, (j, n) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize(("block_rows", "bucket_rows"), [(65_536, 2_048), (90, 16)])
def test_hard_negatives_equal_a_plain_search(spark, block_rows, bucket_rows):
    rows = vectors(500, 12, 1)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    sizes = {"block_rows": block_rows, "bucket_rows": bucket_rows}
    found = hard_negatives.hard_negatives(hard_negatives.usable(table), F.col("vec_id") % 5 == 0, **sizes).collect()
    want = plain_negatives(rows, lambda i: i % 5 == 0, 5, 10)
    assert len(found) == len(want) > 1000
    assert {tuple(r) for r in found} == want
    assert hard_negatives.hard_negatives(hard_negatives.usable(table.where("false")), F.lit(True)).count() == 0


def test_coordinate_bounds_leave_few_rows_for_close_matches():
    import numpy as np

    rng = np.random.default_rng(5)
    rows = rng.normal(size=(2000, 16))
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000), rows, 1.0)
    unit = rows[:50] / np.sqrt((rows[:50] ** 2).sum(axis=1, keepdims=True))
    everything, few = bucket.candidates(unit, np.full(50, 0.98))
    assert len(few) + everything.sum() == 50 and len(few) > 40
    assert all(i in found for i, found in few) and np.mean([len(found) for _, found in few]) < 100


def plain_tree(nodes):
    """(top, siblings of each node on its way up)."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for j, own in enumerate(owners[i : i + 2]):
                for leaf in own:
                    proofs[leaf] += run[:j] + run[j + 1 :]
            above.append(hashlib.sha256("".join(run).encode()).hexdigest())
            above_owners.append(sum(owners[i : i + 2], []))
        nodes, owners = above, above_owners
    return nodes[0], proofs


@pytest.mark.parametrize("height", [10, 2])
def test_manifest_equals_a_plain_tree(spark, height):
    rows = [(i * 7 % 101, f"l{i % 2}" if i % 9 else None, f"text {i}") for i in range(101)] + [(500, "", "é"), (None, "l0", None), (3, "l1", "x"), (3, "l1", "x")]
    table = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, lang string, text string, root string")
    table = table.withColumn("leaf", manifest.row_digest("doc_id", "text")).repartition(5)
    changed = F.when(F.col("doc_id") % 4 == 0, manifest.row_digest(F.lit(-1), "text")).otherwise(F.col("leaf"))
    found = manifest.manifest(table.withColumn("changed", changed), "lang", "doc_id", "leaf", "changed", height).collect()

    def digest(doc_id, text):
        values = [None if v is None else str(v).encode() for v in (doc_id, text)]
        return hashlib.sha256(b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in values)).hexdigest()

    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((-1 if doc_id is None else doc_id, digest(doc_id, text)))
    names = sorted(groups, key=lambda lang: "" if lang is None else "=" + lang)
    trees = {lang: plain_tree([leaf for _, leaf in sorted(groups[lang])]) for lang in names}
    root, upper = plain_tree([trees[lang][0] for lang in names])
    want = []
    for lang, above in zip(names, upper, strict=True):
        for (doc_id, leaf), own in zip(sorted(groups[lang]), trees[lang][1], strict=True):
            proof = hashlib.sha256("".join(own + above).encode()).hexdigest()
            want.append((doc_id, lang or "", leaf, trees[lang][0], root, proof, doc_id < 0 or doc_id % 4 > 0))
    got = [(-1 if r.doc_id is None else r.doc_id, r.lang or "", r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found]
    assert sorted(got) == sorted(want)
    assert all(r.verified == (r.folded_root == root) for r in found)
    empty = table.withColumn("changed", F.col("leaf")).where("false")
    assert manifest.manifest(empty, "lang", "doc_id", "leaf", "changed").count() == 0
