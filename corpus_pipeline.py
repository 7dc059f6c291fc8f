"""Prepares a training corpus from raw documents: quality rules, line and document de-duplication,
benchmark decontamination and tokenising.

``STAGES`` lists the steps.  Each takes (spark, docs, tables_dir) and works on all documents
the step before it kept; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import setting
from paylake.llm import word_bpe
from paylake.llm.components import stored
from paylake.llm.decontaminate import contaminated
from paylake.llm.jobs import vocabulary
from paylake.llm.line_dedup import dedup_lines
from paylake.llm.near_duplicates import BATCH_BYTES, near_duplicates
from paylake.llm.quality_rules import quality_rules


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules(docs).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines similar to an earlier one; a document that loses all its lines goes."""
    left = dedup_lines(docs).where("removed_lines IS NULL OR text RLIKE '[^\\\\s]'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.join(contaminated(docs, benchmark), "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens, decoded) of every document."""
    shared = vocabulary(spark)
    # Stored in between: otherwise each task keeps two Python workers, each with a vocabulary of its own.
    encoded = stored(word_bpe.encode(docs.select("doc_id", "text"), shared).drop("text"), "corpus-token-ids")
    return word_bpe.decode(encoded, shared).withColumn("n_tokens", word_bpe.token_count())


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontaminate", drop_contaminated),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    # Python workers stay from stage to stage, and keep the memory that large batches of texts once took.
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
