import math
import statistics
import time

import pytest
from pyspark.sql import functions as F

from paylake import schemas
from paylake.functions import default_stop_words
from paylake.jobs import search
from paylake.operators import near_duplicates, retrieval
from paylake.plans import search_index
from paylake.plans.search_service import PolicySearch
from tests.conftest import assert_same, duck

CASES = [
    ("docs_ingest_job", "DOCS_INGEST_SQL", False),
    ("doc_terms_job", "DOC_TERMS_SQL", False),
    ("tfidf_index_job", "TFIDF_INDEX_SQL", False),
    ("index_persist_job", "INDEX_PERSIST_SQL", False),
    ("query_vectors_job", "QUERY_VECTORS_SQL", False),
    ("cosine_topk_job", "COSINE_TOPK_SQL", False),
    ("policy_answer_job", "POLICY_ANSWER_SQL", False),
    ("policy_search_service_job", "POLICY_ANSWER_SQL", False),
    ("policy_sources_job", "POLICY_SOURCES_SQL", False),
    ("search_quality_job", "SEARCH_QUALITY_SQL", False),
    ("policy_index_build_job", "POLICY_INDEX_BUILD_SQL", False),
    ("term_document_frequency_job", "TERM_DOCUMENT_FREQUENCY_SQL", True),
    ("duplicate_policy_docs_job", "DUPLICATE_POLICY_DOCS_SQL", False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    df = getattr(search, job)(spark, tables_dir)
    assert_same(df, duck(tables_dir), getattr(search, sql), ordered)


def test_stop_list_is_sparks_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(default_stop_words()) == StopWordsRemover.loadDefaultStopWords("english")


def _files(spark, rows):
    return spark.createDataFrame(rows, schemas.POLICY_DOCS)


def test_tokens_and_edge_documents(spark):
    rows = [
        ("a_b.md", "  Café fraud_alerts FRAUD x 42 \n"),
        ("only_stop.md", "the and of it"),
        ("same_1.md", "wire transfer review"),
        ("same_2.md", "wire transfer review"),
        ("notes.txt", "ignored"),
        ("upper.MD", "ignored too"),
    ]
    docs = retrieval.ingest_docs(_files(spark, rows))
    assert {r.file: r.title for r in docs.collect()} == {
        "a_b.md": "a b",
        "only_stop.md": "only stop",
        "same_1.md": "same 1",
        "same_2.md": "same 2",
    }
    terms = {(r.file, r.term): r["count"] for r in retrieval.doc_terms(docs).collect()}
    assert terms[("a_b.md", "café")] == 1 and terms[("a_b.md", "fraud_alerts")] == 1
    assert terms[("a_b.md", "fraud")] == 1 and terms[("a_b.md", "42")] == 1
    assert not any(f == "only_stop.md" for f, _ in terms)
    idx = search_index.build_index(_files(spark, rows))
    norms = {}
    for r in idx.postings.collect():
        norms[r.file] = norms.get(r.file, 0.0) + r.weight**2
    assert all(math.isclose(v, 1.0) for v in norms.values())
    # N counts the stop-word-only document: idf of a term in one of four documents.
    vocab = {r.term: (r.df, r.idf) for r in idx.vocabulary.collect()}
    assert vocab["café"] == (1, math.log(5 / 2) + 1)
    # Upper-casing a document does not change its terms.
    upper = retrieval.doc_terms(retrieval.ingest_docs(_files(spark, [("a_b.md", "  CAFÉ FRAUD_ALERTS FRAUD X 42 \n")])))
    assert {(r.term, r["count"]) for r in upper.collect()} == {(t, n) for (f, t), n in terms.items() if f == "a_b.md"}


def test_topk_ties_fallback_and_large_k(spark):
    rows = [("same_1.md", "wire transfer review"), ("same_2.md", "wire transfer review"), ("other.md", "cash desk " + "x" * 1000)]
    idx = search_index.build_index(_files(spark, rows))
    qs = spark.createDataFrame(
        [(1, "wire review?"), (2, "unknown words"), (3, "ab"), (4, None), (5, "cash")], schemas.POLICY_QUESTIONS
    )
    hits, answers = search_index.search(idx, qs, k=10)
    h = sorted((r.question_id, r.rank, r.file) for r in hits.collect())
    assert h == [(1, 1, "same_2.md"), (1, 2, "same_1.md"), (5, 1, "other.md")]
    a = {r.question_id: r for r in answers.collect()}
    assert set(a) == {1, 2, 5}
    assert a[2].answer == retrieval.NO_MATCH_ANSWER and a[2].hits == 0 and a[2].best_file is None
    assert len(a[5].answer) == 900 and a[1].hits == 2


def test_empty_corpus_is_an_error(spark, tmp_path):
    with pytest.raises(search_index.EmptyCorpusError):
        search_index.write_index(search_index.build_index(_files(spark, [])), str(tmp_path / "idx"))


def test_stored_index_is_reused_and_service_answers(spark, sf01, tmp_path):
    index_dir = str(tmp_path / "idx")
    files = spark.read.parquet(f"{sf01}/policy_docs.parquet")
    built = search_index.load_or_build(spark, files, index_dir)
    n = built.vocabulary.count()
    # A second call reads the stored tables, even when given no documents at all.
    again = search_index.load_or_build(spark, files.limit(0), index_dir)
    assert again.vocabulary.count() == n
    svc = PolicySearch(spark, index_dir)
    questions = spark.read.parquet(f"{sf01}/policy_questions.parquet")
    _, batch_answers = search_index.search(built, questions)
    want = {r.question_id: r for r in batch_answers.collect()}
    for r in questions.collect()[:5]:
        got = svc.ask(r.question)
        if r.question_id in want:
            assert (got.best_file, got.answer, len(got.sources)) == (want[r.question_id].best_file, want[r.question_id].answer, want[r.question_id].hits)
        else:
            assert got is None


def test_a_question_is_answered_within_a_second(spark, sf01, tmp_path):
    index_dir = str(tmp_path / "idx")
    search_index.load_or_build(spark, spark.read.parquet(f"{sf01}/policy_docs.parquet"), index_dir)
    svc = PolicySearch(spark, index_dir)
    svc.ask("a first question opens the index")
    took = []
    for r in spark.read.parquet(f"{sf01}/policy_questions.parquet").collect()[:5]:
        start = time.perf_counter()
        svc.ask(r.question)
        took.append(time.perf_counter() - start)
    assert statistics.median(took) < 1


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_brute_force(spark, sf01):
    docs = retrieval.ingest_docs(spark.read.parquet(f"{sf01}/policy_docs.parquet"))
    sets = {r.file: set(r.shingles) for r in near_duplicates.shingles(docs).collect()}
    truth = {}
    files = sorted(sets)
    for i, a in enumerate(files):
        for b in files[i + 1 :]:
            truth[(a, b)] = _jaccard(sets[a], sets[b])
    got = {(r.file_a, r.file_b): r.similarity for r in near_duplicates.near_duplicates(docs).collect()}
    for pair, j in truth.items():
        if j >= 0.9:
            assert pair in got
    for pair, s in got.items():
        assert truth[pair] >= 0.7 and abs(truth[pair] - s) <= 0.1


def test_copies_are_paired_without_comparing_each(spark):
    words = [f"w{i}" for i in range(60)]
    texts = {"a": " ".join(words), "b": " ".join([*words, "end"]), "c": " ".join(words[::-1])}
    rows = [(f"{name}{i:02}", text) for name, text in texts.items() for i in range(20)]
    docs = spark.createDataFrame(rows, "file string, text string")
    sets = near_duplicates.shingle_sets(docs).select("set", "shingles").dropDuplicates(["set"])
    assert sets.count() == 3 and near_duplicates.candidates(sets, 0.8).count() == 1
    found = near_duplicates.near_duplicates(docs).collect()
    files = sorted(file for file, _ in rows)
    alike = {(a, b): 1.0 if a[0] == b[0] else 58 / 59 for a in files for b in files if a < b and (a[0] == b[0] or "c" not in a + b)}
    assert len(found) == len(alike) and {(r.file_a, r.file_b): r.similarity for r in found} == alike


def test_weights_and_scores_do_not_depend_on_partitioning(spark, sf01):
    files = spark.read.parquet(f"{sf01}/policy_docs.parquet")
    questions = spark.read.parquet(f"{sf01}/policy_questions.parquet")
    runs = []
    for parts in (1, 7):
        idx = search_index.build_index(files.repartition(parts))
        hits, _ = search_index.search(idx, questions.repartition(parts))
        runs.append((sorted(map(tuple, idx.postings.collect())), sorted(map(tuple, hits.collect()))))
    assert runs[0] == runs[1]


def test_best_documents_are_the_top_of_all_scores(spark, sf01, monkeypatch):
    monkeypatch.setattr(retrieval, "DOCUMENTS_AT_ONCE", 12)
    monkeypatch.setattr(retrieval, "QUESTIONS_AT_ONCE", 60)
    files = spark.read.parquet(f"{sf01}/policy_docs.parquet")
    copies = files.unionByName(files.withColumn("file", F.concat(F.lit("copy_"), "file")))
    index = search_index.build_index(copies)
    asked = spark.read.parquet(f"{sf01}/policy_questions.parquet")
    vectors = retrieval.query_vectors(asked, index.vocabulary, index.stop_words)
    wanted = retrieval.top_k(retrieval.scores(vectors, index.postings), 7).drop("score")
    found = retrieval.best_documents(vectors, index.postings, 7, asked.count(), copies.count())
    assert sorted(map(tuple, found.collect())) == sorted((r.question_id, r.rank, r.file) for r in wanted.collect())


def test_scores_halfway_between_two_roundings_are_added_exactly(spark):
    halves = [("a.md", "x", 0.0000005), ("a.md", "y", 0.5), ("b.md", "y", 0.500001), ("c.md", "y", 0.5000004)]
    postings = spark.createDataFrame(halves, "file string, term string, weight double")
    vectors = spark.createDataFrame([(1, "x", 1.0), (1, "y", 1.0)], "question_id long, term string, weight double")
    wanted = retrieval.top_k(retrieval.scores(vectors, postings), 3).select("question_id", "rank", "file").collect()
    assert retrieval.best_documents(vectors, postings, 3, 1, 3).collect() == wanted
    assert [r.file for r in wanted] == ["b.md", "a.md", "c.md"]


def test_search_quality_makes_no_row_for_every_question_and_document(spark):
    docs = spark.createDataFrame([(f"d{i:03}.md", f"payment limit {i}") for i in range(300)], "file string, text string")
    searches = spark.createDataFrame([(f"payment number {i}", f"d{i:03}.md") for i in range(300)], "question string, opened_file string")
    df = search_index.search_quality(search_index.build_index(docs), searches)
    with_scores = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [question_id" in line and "file" in line]
    assert not with_scores
    row = df.first()
    assert row.searches == 300 and row.found_top10 >= 10
