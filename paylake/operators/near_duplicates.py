"""Near-duplicate documents by MinHash locality-sensitive hashing on word shingles.

Each document becomes the set of its 3-token shingles (tokens as in the term
rules, stop words kept), hashed into a sparse binary vector.  Documents with
equal sets are taken together.  Spark ML's MinHashLSH gives every set its
min-hashes; only sets sharing a bucket become candidate pairs, and each
candidate's Jaccard similarity is then computed exactly from the two sets.
No all-pairs comparison is made.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.config import shared_root
from paylake.functions import token_array

SHINGLE_TOKENS = 3
HASH_SPACE = 1 << 26
# Min-hashes that two sets must share to meet in a table.
TABLE_HASHES = 4


def shingles(docs: DataFrame, width: int = SHINGLE_TOKENS) -> DataFrame:
    """(file, shingles) for documents with at least ``width`` tokens."""
    toks = docs.select("file", token_array("text").alias("t"))
    expr = F.expr(
        f"transform(sequence(0, size(t) - {width}), i -> concat_ws(' ', "
        + ", ".join(f"get(t, i + {j})" for j in range(width))
        + "))"
    )
    # The guard keeps the expression safe wherever the optimizer evaluates it.
    guarded = F.when(F.size("t") >= width, F.array_distinct(expr))
    return toks.select("file", guarded.alias("shingles")).where(F.col("shingles").isNotNull())


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(file, set, shingles): the hashed shingles of a document and a digest that names their set."""
    hashed = shingles(docs).select("file", F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s))).alias("shingles"))
    digest = F.unhex(F.md5(F.concat_ws(",", F.col("shingles").cast("array<string>"))))
    return hashed.select("file", digest.alias("set"), "shingles")


def candidates(sets: DataFrame, min_similarity: float, hash_tables: int = 24, seed: int = 7) -> DataFrame:
    """Pairs (u, v), u < v, of the (set, shingles) that share a bucket of min-hashes."""
    tf = HashingTF(inputCol="shingles", outputCol="features", numFeatures=HASH_SPACE, binary=True)
    vec = tf.transform(sets)
    model = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=hash_tables * TABLE_HASHES, seed=seed).fit(vec)
    tables = [
        F.xxhash64(F.lit(t), *(F.col("hashes")[t * TABLE_HASHES + i] for i in range(TABLE_HASHES))) for t in range(hash_tables)
    ]
    buckets = model.transform(vec).select("set", F.size("shingles").alias("n"), F.explode(F.array(*tables)).alias("bucket"))
    u, v = (buckets.select("bucket", F.col("set").alias(x), F.col("n").alias(f"n_{x}")) for x in "uv")
    # Sets of very different sizes cannot be alike enough.
    near = (F.col("u") < F.col("v")) & (F.least("n_u", "n_v") >= F.greatest("n_u", "n_v") * min_similarity)
    return u.join(v, "bucket").where(near).select("u", "v").distinct()


def near_duplicates(
    docs: DataFrame,
    min_similarity: float = 0.8,
    hash_tables: int = 24,
    seed: int = 7,
) -> DataFrame:
    """Pairs (file_a < file_b) with Jaccard similarity of shingle sets >= ``min_similarity``.

    Each of the ``hash_tables`` tables buckets by TABLE_HASHES min-hashes together, so a pair of
    similarity J is a candidate with probability 1 - (1 - J^4)^hash_tables (>= 0.99999999 at
    J = 0.9 for 24 tables, 0.18 at J = 0.3); the reported similarity is the exact Jaccard.
    Files with the same shingles are compared with others once, as one set.
    """
    shared_root(docs.sparkSession)
    # Checkpointing cuts lineage: the shingle sets feed both sides of every
    # join, and no hashing runs on documents filtered out above.
    hashed = shingle_sets(docs).checkpoint()
    members = hashed.select("file", "set").distinct()
    sets = hashed.select("set", "shingles").dropDuplicates(["set"]).checkpoint()

    u, v = (sets.select(F.col("set").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "uv")
    common = F.size(F.array_intersect("s_u", "s_v"))
    similarity = common / (F.size("s_u") + F.size("s_v") - common)
    alike = candidates(sets, min_similarity, hash_tables, seed).join(u, "u").join(v, "v").select("u", "v", similarity.alias("similarity"))

    a, b = (members.select(F.col("set").alias(x), F.col("file").alias(f"file_{x}")) for x in "uv")
    linked = alike.where(F.col("similarity") >= min_similarity).join(a, "u").join(b, "v").where("file_u != file_v")
    copies = a.join(b, F.col("u") == F.col("v")).where("file_u < file_v").withColumn("similarity", F.lit(1.0))
    return linked.unionByName(copies).select(
        F.least("file_u", "file_v").alias("file_a"), F.greatest("file_u", "file_v").alias("file_b"), "similarity"
    )
