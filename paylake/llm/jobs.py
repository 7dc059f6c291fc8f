"""Jobs that apply the operators to whole tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import run_dir
from paylake.llm import hard_negatives, html_text, manifest, piece_bpe, quality_rules, repeated_spans, sharding, url_filter, warc, word_bpe
from paylake.llm.decontaminate import contaminated
from paylake.llm.line_dedup import dedup_lines
from paylake.llm.near_duplicates import near_duplicates

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    found = url_filter.filter_urls(pages, URL_RULES, url_filter.labelled_urls(spark))
    return found.select("page_id", "host", "path", "rule", "verdict", "block_odds")


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, base rules and verdict."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.quality_rules(docs).drop("text", "lang")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40 and its place there; row counts are even."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives with equal payloads stored once, then read back."""
    path = run_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(_table(spark, tables_dir, "pages")), path)
    return warc.resolve(warc.read_archives(spark, path)).drop("url")


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vocabulary(spark: SparkSession):
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return word_bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of ids and of the decoded text."""
    shared = vocabulary(spark)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = word_bpe.encode(docs, shared).drop("text")
    return word_bpe.decode(encoded, shared).select(
        "doc_id",
        word_bpe.token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that quote benchmark items, with those items."""
    return contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated passages: bytes, runs removed and a digest of the rest."""
    cut = repeated_spans.remove_repeated(_table(spark, tables_dir, "documents"))
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier line of the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "text", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines")


def piece_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, and whether the sentencepiece library gives the same ids."""
    pieces = piece_bpe.load_pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = piece_bpe.encode(docs, pieces).drop("text")
    return piece_bpe.decode(encoded, pieces).select(
        "doc_id",
        word_bpe.token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels are moved on by one, as label noise."""
    rows = _table(spark, tables_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(hard_negatives.usable(rows.withColumn("label", noisy)), F.col("vec_id") % 100 == 0)


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest, proof and place under one root; a seventh are tampered with to show that it is noticed."""
    docs = _table(spark, tables_dir, "documents")
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaf = manifest.row_digest("doc_id", "source", "lang", "n_chars", "text")
    changed = manifest.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).alias("changed"))
    rows = rows.withColumn("changed", F.coalesce("changed", "leaf"))
    return manifest.manifest(rows, "lang", "doc_id", "leaf", "changed").drop("lang", "changed")
