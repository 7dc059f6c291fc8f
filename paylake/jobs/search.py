"""Policy-document jobs: ingest, terms, TF-IDF index, search, answers and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.config import run_dir
from paylake.functions import default_stop_words
from paylake.jobs import _common as c
from paylake.operators import near_duplicates, retrieval
from paylake.plans import search_index
from paylake.plans.search_service import PolicySearch
from paylake.sources.tables import read_table


def _index(spark: SparkSession, tables_dir: str) -> search_index.SearchIndex:
    return search_index.build_index(c.policy_docs(spark, tables_dir))


def docs_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown policy files with stripped text and a title from the file stem."""
    return retrieval.ingest_docs(c.policy_docs(spark, tables_dir))


def doc_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop terms and their counts per policy document."""
    return retrieval.doc_terms(retrieval.ingest_docs(c.policy_docs(spark, tables_dir)))


def tfidf_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF postings: smoothed idf times count, unit length per document."""
    index = _index(spark, tables_dir)
    search_index.require_documents(index)
    return index.postings


def query_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question weighted with the corpus idf and scaled to unit length."""
    idx = _index(spark, tables_dir)
    return retrieval.query_vectors(c.policy_questions(spark, tables_dir), idx.vocabulary, idx.stop_words)


def cosine_topk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every question, the two most similar documents by cosine similarity."""
    hits, _ = search_index.search(_index(spark, tables_dir), c.policy_questions(spark, tables_dir), k=2)
    return hits


def policy_answer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answerable question with its best document's opening text, or a fixed fallback."""
    _, answers = search_index.search(_index(spark, tables_dir), c.policy_questions(spark, tables_dir), k=2)
    return answers


def policy_index_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the index, then report its size from the stored tables."""
    index_dir = f"{run_dir(spark, 'policy_index')}/index"
    idx = search_index.load_or_build(spark, c.policy_docs(spark, tables_dir), index_dir)
    return search_index.index_size(idx)


def index_persist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the index and show the vocabulary as read back."""
    index_dir = f"{run_dir(spark, 'index_persist')}/index"
    return search_index.load_or_build(spark, c.policy_docs(spark, tables_dir), index_dir).vocabulary


def policy_search_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers for every question from the search service over a stored index."""
    index_dir = f"{run_dir(spark, 'policy_search')}/index"
    search_index.load_or_build(spark, c.policy_docs(spark, tables_dir), index_dir)
    return PolicySearch(spark, index_dir).answers(c.policy_questions(spark, tables_dir))


def policy_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every answerable question its two source documents with title, text and score."""
    index, questions = _index(spark, tables_dir), c.policy_questions(spark, tables_dir)
    hits, _ = search_index.search(index, questions, k=2)
    return retrieval.sources(questions, hits, index.documents, k=2)


def search_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often logged searches find the file that was then opened among their first ten results."""
    return search_index.search_quality(_index(spark, tables_dir), read_table(spark, tables_dir, "policy_searches"))


def term_document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most widespread non-stop terms with document frequency and occurrences."""
    return retrieval.top_terms(doc_terms_job(spark, tables_dir), k=50)


def duplicate_policy_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy files whose stripped text is an exact copy of another file's."""
    return retrieval.exact_duplicates(c.policy_docs(spark, tables_dir))


def near_duplicate_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of documents with highly similar 3-token shingle sets (MinHash LSH)."""
    return near_duplicates.near_duplicates(retrieval.ingest_docs(c.policy_docs(spark, tables_dir)))


# SQL stating what the search jobs return (DuckDB dialect), with the same default stop list.

_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in default_stop_words())

POLICY_INDEX_CTE = (
    """
WITH docs AS (
  SELECT file, regexp_replace(file, '\\.md$', '') AS stem,
         regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS text
  FROM policy_docs WHERE suffix(file, '.md')
),
ingested AS (SELECT file, replace(stem, '_', ' ') AS title, text FROM docs),
terms AS (
  SELECT file, term, count(*) AS count
  FROM (SELECT file, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) AS term FROM docs) t
  WHERE term NOT IN ("""
    + _STOP_LIST
    + """)
  GROUP BY file, term
),
n AS (SELECT count(*) AS n_docs FROM docs),
vocab AS (
  SELECT term, count(*) AS df, ln((1 + max(n_docs)) / (1 + count(*))) + 1 AS idf
  FROM terms CROSS JOIN n GROUP BY term
),
post AS (
  SELECT file, term, raw / sqrt(CAST(sum(CAST(raw * raw AS DECIMAL(38, 18))) OVER (PARTITION BY file) AS DOUBLE)) AS weight
  FROM (SELECT file, term, count * idf AS raw FROM terms JOIN vocab USING (term)) r
),
qterms AS (
  SELECT question_id, term, count(*) AS count
  FROM (SELECT question_id, unnest(regexp_extract_all(lower(question), '[\\p{L}\\p{N}_]{2,}')) AS term
        FROM policy_questions) t
  WHERE term NOT IN ("""
    + _STOP_LIST
    + """)
  GROUP BY question_id, term
),
qvec AS (
  SELECT question_id, term, raw / sqrt(CAST(sum(CAST(raw * raw AS DECIMAL(38, 18))) OVER (PARTITION BY question_id) AS DOUBLE)) AS weight
  FROM (SELECT question_id, term, count * idf AS raw FROM qterms JOIN vocab USING (term)) r
),
scored AS (
  SELECT question_id, file, CAST(sum(CAST(q.weight * p.weight AS DECIMAL(38, 18))) AS DOUBLE) AS score
  FROM qvec q JOIN post p USING (term) GROUP BY question_id, file
),
ranked AS (
  SELECT question_id, CAST(rank AS INTEGER) AS rank, file, score FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, file DESC) AS rank
    FROM scored WHERE score > 0) s
  WHERE rank <= 2
)
"""
)

DOCS_INGEST_SQL = POLICY_INDEX_CTE + "SELECT file, title, text FROM ingested"
DOC_TERMS_SQL = POLICY_INDEX_CTE + "SELECT file, term, count FROM terms"
TFIDF_INDEX_SQL = POLICY_INDEX_CTE + "SELECT file, term, weight FROM post"
INDEX_PERSIST_SQL = POLICY_INDEX_CTE + "SELECT term, df, idf FROM vocab"
QUERY_VECTORS_SQL = POLICY_INDEX_CTE + "SELECT question_id, term, weight FROM qvec"
COSINE_TOPK_SQL = POLICY_INDEX_CTE + "SELECT question_id, rank, file, score FROM ranked"
POLICY_INDEX_BUILD_SQL = POLICY_INDEX_CTE + """
SELECT (SELECT count(*) FROM docs) AS documents, (SELECT count(*) FROM vocab) AS terms,
       (SELECT count(*) FROM post WHERE weight > 0) AS postings
"""
POLICY_ANSWER_SQL = POLICY_INDEX_CTE + """
SELECT q.question_id, b.file AS best_file, b.score AS best_score,
       coalesce(substring(i.text, 1, 900), 'No matching policy found.') AS answer,
       coalesce(h.hits, 0) AS hits
FROM policy_questions q
LEFT JOIN (SELECT * FROM ranked WHERE rank = 1) b ON b.question_id = q.question_id
LEFT JOIN (SELECT question_id, count(*) AS hits FROM ranked GROUP BY question_id) h ON h.question_id = q.question_id
LEFT JOIN ingested i ON i.file = b.file
WHERE length(regexp_replace(q.question, '^\\s+|\\s+$', '', 'g')) >= 3
"""
POLICY_SOURCES_SQL = POLICY_INDEX_CTE + """
SELECT question_id, rank, file, title, text, score FROM (
  SELECT q.question_id, i.file, i.title, i.text, coalesce(s.score, 0) AS score,
         CAST(row_number() OVER (PARTITION BY q.question_id
              ORDER BY s.score IS NULL, round(s.score, 6) DESC, i.file DESC) AS INTEGER) AS rank
  FROM policy_questions q CROSS JOIN ingested i
  LEFT JOIN scored s ON s.question_id = q.question_id AND s.file = i.file
  WHERE length(regexp_replace(q.question, '^\\s+|\\s+$', '', 'g')) >= 3)
WHERE rank <= 2
"""
_JUDGED = "(SELECT search_id AS question_id, question, opened_file FROM policy_searches WHERE opened_file IS NOT NULL)"
SEARCH_QUALITY_SQL = POLICY_INDEX_CTE.replace("policy_questions", _JUDGED) + f"""
SELECT count(*) AS searches, count(*) FILTER (WHERE r.rank = 1) AS found_first,
       count(*) FILTER (WHERE r.rank <= 2) AS found_top2, count(*) FILTER (WHERE r.rank <= 10) AS found_top10,
       avg(CASE WHEN r.rank <= 10 THEN 1.0 / r.rank ELSE 0 END) AS mean_reciprocal_rank
FROM {_JUDGED} q LEFT JOIN (
  SELECT question_id, file, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, file DESC) AS rank
  FROM scored) r ON r.question_id = q.question_id AND r.file = q.opened_file
"""
TERM_DOCUMENT_FREQUENCY_SQL = POLICY_INDEX_CTE + """
SELECT CAST(row_number() OVER (ORDER BY df DESC, occurrences DESC, term) AS INTEGER) AS rank, term, df, occurrences
FROM (SELECT term, count(*) AS df, sum(count) AS occurrences FROM terms GROUP BY term) t
ORDER BY rank LIMIT 50
"""
DUPLICATE_POLICY_DOCS_SQL = """
WITH d AS (SELECT file, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS t FROM policy_docs)
SELECT file, min(file) OVER (PARTITION BY t) AS group_file, count(*) OVER (PARTITION BY t) AS copies
FROM d QUALIFY count(*) OVER (PARTITION BY t) >= 2
"""
