"""The persisted TF-IDF index: documents, vocabulary and postings as Parquet tables.

Postings are range-partitioned and sorted by term before writing, so a
search that needs a handful of terms reads only the row groups whose term
statistics can hold them (Parquet predicate pushdown on ``term``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import retrieval
from paylake.sources.tables import read_parquet_or_none

PARTS = ("documents", "vocabulary", "postings", "stop_words")


@dataclass(frozen=True)
class SearchIndex:
    documents: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    stop_words: tuple[str, ...]


class EmptyCorpusError(ValueError):
    """Raised when an index is built over a corpus with no documents."""


def build_index(files: DataFrame, stop_words: Sequence[str] | None = None) -> SearchIndex:
    """Ingest the policy files and compute vocabulary and postings (lazy)."""
    stop = tuple(retrieval._stop(stop_words))
    docs = retrieval.ingest_docs(files)
    terms = retrieval.doc_terms(docs, stop)
    vocab = retrieval.vocabulary(docs, terms)
    return SearchIndex(docs, vocab, retrieval.postings(terms, vocab), stop)


def require_documents(index: SearchIndex) -> None:
    """An index over nothing is an error, since it would answer every question with nothing."""
    if index.documents.isEmpty():
        raise EmptyCorpusError("the policy corpus has no documents; refusing to build an empty index")


def write_index(index: SearchIndex, index_dir: str, postings_files: int | None = None) -> None:
    """Persist the index; the stop list is stored with it so searches tokenise the same way."""
    spark = index.documents.sparkSession
    require_documents(index)
    index.documents.sortWithinPartitions("file").write.mode("overwrite").parquet(f"{index_dir}/documents")
    index.vocabulary.write.mode("overwrite").parquet(f"{index_dir}/vocabulary")
    post = index.postings
    post = post.repartitionByRange(postings_files, "term") if postings_files else post.repartitionByRange("term")
    post.sortWithinPartitions("term").write.mode("overwrite").parquet(f"{index_dir}/postings")
    spark.createDataFrame([(w,) for w in index.stop_words], "word string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{index_dir}/stop_words")


def load_index(spark: SparkSession, index_dir: str) -> SearchIndex:
    """Read a stored index; raises AnalysisException when any part is missing."""
    docs = spark.read.parquet(f"{index_dir}/documents")
    vocab = spark.read.parquet(f"{index_dir}/vocabulary")
    post = spark.read.parquet(f"{index_dir}/postings")
    stop = spark.read.parquet(f"{index_dir}/stop_words")
    # The stop list is bounded (a few hundred words); it is the one part read to the driver.
    words = tuple(r.word for r in stop.collect())
    return SearchIndex(docs, vocab, post, words)


def load_or_build(
    spark: SparkSession, files: DataFrame, index_dir: str, stop_words: Sequence[str] | None = None
) -> SearchIndex:
    """The stored index if present; otherwise build it from ``files``, store it, and read it back."""
    # The stop list is written last; other errors in reading are raised and leave the index as it is.
    if read_parquet_or_none(spark, f"{index_dir}/stop_words") is None:
        write_index(build_index(files, stop_words), index_dir)
    return load_index(spark, index_dir)


def index_size(index: SearchIndex) -> DataFrame:
    """One row: documents, terms, postings with positive weight."""
    d = index.documents.agg(F.count(F.lit(1)).alias("documents"))
    t = index.vocabulary.agg(F.count(F.lit(1)).alias("terms"))
    p = index.postings.agg(F.count_if(F.col("weight") > 0).alias("postings"))
    return d.crossJoin(t).crossJoin(p)


def search(index: SearchIndex, questions: DataFrame, k: int = 2) -> tuple[DataFrame, DataFrame]:
    """Top-k hits and answers for a table of (question_id, question) against the index."""
    qv = retrieval.query_vectors(questions, index.vocabulary, index.stop_words)
    hits = retrieval.top_k(retrieval.scores(qv, index.postings), k)
    return hits, retrieval.answers(questions, hits, index.documents)


def search_quality(index: SearchIndex, searches: DataFrame, k: int = 10) -> DataFrame:
    """One row: how often the file that a searcher opened is among the first results.

    ``searches`` has (question, opened_file); those that opened nothing are left out.  Each
    question is searched once, however often it was asked.  A search that finds nothing, or
    whose file is not among the ``k`` best, counts as 0 in the mean reciprocal rank.
    """
    judged = searches.where(F.col("opened_file").isNotNull()).groupBy("question", "opened_file").agg(F.count("*").alias("n"))
    questions = judged.where(F.col("question").isNotNull()).select(F.col("question").alias("question_id"), "question").distinct()
    vectors = retrieval.query_vectors(questions, index.vocabulary, index.stop_words)
    hits = retrieval.best_documents(vectors, index.postings, k, questions.count(), index.documents.count())
    own = hits.select(F.col("question_id").alias("question"), F.col("file").alias("opened_file"), "rank")
    ranked = judged.join(own, ["question", "opened_file"], "left")

    def within(rank: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("rank") <= rank, F.col("n")).otherwise(0)), F.lit(0))

    return ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("searches"),
        within(1).alias("found_first"),
        within(2).alias("found_top2"),
        within(k).alias(f"found_top{k}"),
        (F.sum(F.coalesce(F.col("n") / F.col("rank"), F.lit(0.0))) / F.sum("n")).alias("mean_reciprocal_rank"),
    )
