"""TF-IDF policy search as Spark joins and aggregates.

The index is three tables: documents (file, title, text), vocabulary
(term, df, idf) and postings (file, term, weight).  Questions are a table too,
so one job answers any number of them: question vectors join the postings on
``term`` and a grouped sum gives every (question, document) dot product.  No
vocabulary or matrix is ever collected; the join and aggregate partition on
term and on (question, document).

Formulas: idf = ln((1 + N) / (1 + df)) + 1 with N the number of documents
(documents without terms included); a document's weights are raw counts times
idf, scaled to unit length.  Sums of squares and dot products are exact
decimal sums, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import default_stop_words, strip_ws, token_array

NO_MATCH_ANSWER = "No matching policy found."
ANSWER_CHARS = 900
MIN_QUESTION_CHARS = 3
# Documents and questions that one task compares.
DOCUMENTS_AT_ONCE = 8192
QUESTIONS_AT_ONCE = 65_536


def ingest_docs(files: DataFrame) -> DataFrame:
    """Markdown files only ('.md', case-sensitive): file, title from the stem, stripped text."""
    md = files.where(F.col("file").endswith(".md"))
    title = F.translate(F.regexp_replace("file", r"\.md$", ""), "_", " ")
    return md.select("file", title.alias("title"), strip_ws("text").alias("text"))


def _stop(stop_words: Sequence[str] | None) -> list[str]:
    return list(default_stop_words() if stop_words is None else stop_words)


def term_counts(df: DataFrame, key: str, text: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(key, term, count) for every non-stop term of ``text``; no stemming."""
    stop = _stop(stop_words)
    terms = df.select(key, F.explode(token_array(text)).alias("term"))
    if stop:
        terms = terms.where(~F.col("term").isin(stop))
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def doc_terms(docs: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(file, term, count) per document over its text (not its title)."""
    return term_counts(docs, "file", "text", stop_words)


def vocabulary(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, df, idf) with the smoothed idf; N counts every document."""
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return df.crossJoin(n_docs).select("term", "df", idf.alias("idf"))


# Sums of squares and dot products go through this decimal type: exact and
# independent of the order rows arrive in, so weights and scores are
# bit-for-bit repeatable across runs and partitionings.
_EXACT = "decimal(38,18)"


def _exact_sum(c: Column) -> Column:
    return F.sum(c.cast(_EXACT)).cast("double")


def exact_dot(a: Column, b: Column) -> Column:
    """Sum of products, repeatable in any order of rows."""
    return _exact_sum(a * b)


def _unit_length(weighted: DataFrame, key: str) -> DataFrame:
    """Divide each raw weight by the L2 norm of its ``key``'s vector."""
    w = Window.partitionBy(key)
    norm = F.sqrt(F.sum((F.col("raw") * F.col("raw")).cast(_EXACT)).over(w).cast("double"))
    return weighted.withColumn("weight", F.col("raw") / norm).drop("raw")


def postings(terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """(file, term, weight): count x idf, scaled to unit length per document."""
    raw = terms.join(vocab.select("term", "idf"), "term").select(
        "file", "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    return _unit_length(raw, "file")


def query_vectors(
    questions: DataFrame, vocab: DataFrame, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """(question_id, term, weight) with corpus idf; terms the corpus lacks drop out before scaling."""
    counts = term_counts(questions, "question_id", "question", stop_words)
    raw = counts.join(vocab.select("term", "idf"), "term").select(
        "question_id", "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    return _unit_length(raw, "question_id")


def scores(qvec: DataFrame, post: DataFrame) -> DataFrame:
    """(question_id, file, score) for every pair sharing a term: the dot product of unit vectors.

    The join on term is followed by a partial aggregate on (question, file),
    so each task sums its own products before the shuffle.
    """
    q = qvec.select("question_id", "term", F.col("weight").alias("wq"))
    d = post.select("file", "term", F.col("weight").alias("wd"))
    return q.join(d, "term").groupBy("question_id", "file").agg(exact_dot(F.col("wq"), F.col("wd")).alias("score"))


def top_k(scored: DataFrame, k: int = 2) -> DataFrame:
    """Ranks 1..k per question by score rounded to 6 places, ties by file descending.

    ``scored`` holds documents that share a term with the question, however small the score.

    ``row_number() <= k`` plans with a WindowGroupLimit, so each task keeps at
    most k rows per question before the shuffle.
    """
    order = Window.partitionBy("question_id").orderBy(F.round("score", 6).desc(), F.col("file").desc())
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("question_id", "rank", "file", "score")
    )


def _rounded_exactly(products: np.ndarray) -> int:
    """Millionths of the sum of ``products``, added and rounded as ``scores`` and ``top_k`` do."""
    total = sum(Decimal(repr(p)).quantize(Decimal("1e-18"), ROUND_HALF_UP) for p in products.tolist())
    return int(Decimal(repr(float(total))).quantize(Decimal("1e-6"), ROUND_HALF_UP).scaleb(6))


def _best_of_block(k: int):
    """Function from the vectors of some questions and some documents to each question's k best documents."""

    def best(questions: pa.Table, documents: pa.Table) -> pa.Table:
        files = documents["file"].combine_chunks().dictionary_encode()
        order = pc.sort_indices(files.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        terms = documents["term"].combine_chunks().dictionary_encode()
        by_term = np.argsort(terms.indices.to_numpy(), kind="stable")
        owner = place[files.indices.to_numpy()][by_term]
        weight = documents["weight"].to_numpy()[by_term]
        starts = np.searchsorted(terms.indices.to_numpy()[by_term], np.arange(len(terms.dictionary) + 1))

        known = pc.index_in(questions["term"], value_set=terms.dictionary)
        asked = questions.append_column("known", known).filter(pc.is_valid(known))
        ids = asked["question_id"].combine_chunks().dictionary_encode()
        by_question = np.argsort(ids.indices.to_numpy(), kind="stable")
        ends = np.cumsum(np.bincount(ids.indices.to_numpy(), minlength=len(ids.dictionary)))
        known, asked_weight = (asked[c].to_numpy()[by_question] for c in ("known", "weight"))

        n, common, found = len(order), {}, []
        for question, end in enumerate(ends.tolist()):
            held = range(ends[question - 1] if question else 0, end)
            score = np.zeros(n)
            for i in held:
                at = slice(starts[known[i]], starts[known[i] + 1])
                if at.stop - at.start > n // 8:  # a term of many documents: one weight for each document is faster
                    if known[i] not in common:
                        common[known[i]] = np.zeros(n)
                        common[known[i]][owner[at]] = weight[at]
                    score += asked_weight[i] * common[known[i]]
                else:
                    score[owner[at]] += asked_weight[i] * weight[at]
            millionths = score * 1e6
            rounded = np.floor(millionths + 0.5).astype(np.int64)
            # Where the order of adding could decide how a score is rounded, it is added exactly.
            for doc in np.flatnonzero(np.abs(millionths - np.floor(millionths) - 0.5) < 1e-6):
                at = [(i, starts[known[i]] + np.flatnonzero(owner[starts[known[i]] : starts[known[i] + 1]] == doc)) for i in held]
                rounded[doc] = _rounded_exactly(np.concatenate([asked_weight[i] * weight[rows] for i, rows in at]))
            # Higher scores first, then later file names.
            key = np.where(score > 0, rounded * n + np.arange(n), -1)
            top = np.argpartition(key, n - k)[n - k :] if n > k else np.arange(n)
            top = top[key[top] >= 0]
            found.append((np.full(len(top), question), top, rounded[top]))
        question, top, rounded = (np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else [()] * 3))
        columns = [ids.dictionary.take(pa.array(question)), files.dictionary.take(pa.array(order[top])), pa.array(rounded)]
        return pa.table(columns, ["question_id", "file", "millionths"])

    return best


def best_documents(qvec: DataFrame, post: DataFrame, k: int, questions: int, documents: int) -> DataFrame:
    """(question_id, rank, file) as ``top_k`` of ``scores`` gives them, for very many questions.

    ``scores`` has a row for every question and document that share a term.  Here each task compares
    a block of questions with a block of documents and returns only the k best of the block.
    ``questions`` and ``documents`` are their numbers, by which the blocks are cut.
    """
    q_blocks, d_blocks = 1 + questions // QUESTIONS_AT_ONCE, 1 + documents // DOCUMENTS_AT_ONCE

    def dealt(df: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select(key, "term", "weight", block.alias(own), every.alias(other))

    asked = dealt(qvec, "question_id", "q_block", q_blocks, "d_block", d_blocks).groupBy("q_block", "d_block")
    held = dealt(post, "file", "d_block", d_blocks, "q_block", q_blocks).groupBy("q_block", "d_block")
    id_type = qvec.schema["question_id"].dataType.simpleString()
    found = asked.cogroup(held).applyInArrow(_best_of_block(k), f"question_id {id_type}, file string, millionths long")
    order = Window.partitionBy("question_id").orderBy(F.desc("millionths"), F.desc("file"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("question_id", "rank", "file")


def answerable(questions: DataFrame, min_chars: int = MIN_QUESTION_CHARS) -> DataFrame:
    """Questions whose stripped text has at least ``min_chars`` characters."""
    return questions.where(F.length(strip_ws("question")) >= min_chars)


def answers(questions: DataFrame, hits: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per answerable question: best file and score, answer text, hit count."""
    per_q = hits.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min_by(F.struct("file", "score"), F.col("rank")).alias("best"),
    )
    best = per_q.select(
        "question_id", "hits", F.col("best.file").alias("best_file"), F.col("best.score").alias("best_score")
    )
    text = docs.select(F.col("file").alias("best_file"), F.col("text"))
    out = answerable(questions).select("question_id").join(best, "question_id", "left").join(text, "best_file", "left")
    answer: Column = F.coalesce(F.substring("text", 1, ANSWER_CHARS), F.lit(NO_MATCH_ANSWER))
    return out.select(
        "question_id",
        "best_file",
        "best_score",
        answer.alias("answer"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )


def sources(questions: DataFrame, hits: DataFrame, docs: DataFrame, k: int = 2) -> DataFrame:
    """Exactly k documents with title, text and score for every answerable question, or the whole smaller corpus.

    First come the ``hits``.  A question with fewer than k of them has met every document that
    shares a term with it, so the places left go to the highest other file names, with score
    0.  Those are among the k highest of the corpus, the only names read to the driver.
    """
    highest = [r.file for r in docs.select("file").orderBy(F.desc("file")).limit(k).collect()]
    found = hits.groupBy("question_id").agg(F.sort_array(F.collect_list(F.struct("rank", "file", "score"))).alias("hits"))
    found = answerable(questions).select("question_id").join(found, "question_id", "left")
    own = F.coalesce(F.transform("hits", lambda h: F.struct(h["file"].alias("file"), h["score"].alias("score"))), F.array())
    names = F.coalesce(F.transform("hits", lambda h: h["file"]), F.array().cast("array<string>"))
    rest = F.array_except(F.array(*map(F.lit, highest)).cast("array<string>"), names)
    filled = F.transform(rest, lambda file: F.struct(file.alias("file"), F.lit(0.0).alias("score")))
    places = found.select("question_id", F.posexplode(F.slice(F.concat(own, filled), 1, k)).alias("place", "source"))
    ranked = places.select("question_id", (F.col("place") + 1).alias("rank"), "source.file", "source.score")
    return ranked.join(docs, "file").select("question_id", "rank", "file", "title", "text", "score")


def top_terms(terms: DataFrame, k: int = 50) -> DataFrame:
    """The k most widespread terms: df desc, occurrences desc, term asc; with rank."""
    per = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("occurrences"))
    order = [F.col("df").desc(), F.col("occurrences").desc(), F.col("term").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "df", "occurrences")


def exact_duplicates(files: DataFrame) -> DataFrame:
    """Files whose stripped text is shared with another file: file, group_file, copies.

    Texts are grouped by a SHA-256 digest of the stripped text with its
    length, with a partial aggregate, so a large group of copies (empty texts,
    say) is combined map-side; members then join back to their group row.
    """
    keyed = files.select("file", F.sha2(strip_ws("text"), 256).alias("digest"), F.length(strip_ws("text")).alias("n"))
    groups = (
        keyed.groupBy("digest", "n")
        .agg(F.min("file").alias("group_file"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    return keyed.join(groups, ["digest", "n"]).select("file", "group_file", "copies")
