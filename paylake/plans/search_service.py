"""Interactive policy search: one question at a time against the stored index.

A question is tokenised by the same expressions as the corpus, which needs no Spark job for
a single row.  Three small jobs follow: the weights of its terms from the cached vocabulary,
the scores from the postings of those terms only, and the best documents.  Postings are
stored sorted by term, so a literal ``term IN (...)`` filter skips all other row groups.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import strip_ws, token_array
from paylake.operators import retrieval
from paylake.plans.search_index import load_index, search


@dataclass(frozen=True)
class Source:
    """A document that was found for a question."""

    file: str
    title: str
    text: str
    score: float


@dataclass(frozen=True)
class Answer:
    """The opening of the best document, or the fixed fallback, and all sources, the best first."""

    answer: str
    sources: list[Source]

    @property
    def best_file(self) -> str | None:
        return self.sources[0].file if self.sources else None


class PolicySearch:
    """A stored index kept open for questions; ``close`` gives up the cached vocabulary."""

    def __init__(self, spark: SparkSession, index_dir: str, k: int = 2):
        self.spark = spark
        self.k = k
        self.index = load_index(spark, index_dir)
        self.vocabulary = self.index.vocabulary.select("term", "idf").cache()

    def close(self) -> None:
        self.vocabulary.unpersist()

    def answers(self, questions: DataFrame) -> DataFrame:
        """Answers for a whole table (question_id, question), in one distributed search."""
        _, found = search(self.index, questions, self.k)
        return found

    def _weights(self, terms: list[str]) -> dict[str, float]:
        """The question's terms that the corpus knows, weighted and scaled to unit length."""
        counts = Counter(term for term in terms if term not in set(self.index.stop_words))
        if not counts:
            return {}
        known = self.vocabulary.where(F.col("term").isin(list(counts))).collect()
        raw = {r.term: counts[r.term] * r.idf for r in known}
        norm = math.sqrt(math.fsum(w * w for w in raw.values()))
        return {term: w / norm for term, w in raw.items()}

    def ask(self, question: str | None) -> Answer | None:
        """The answer to one question; None when it is rejected as too short."""
        text = F.lit(question).cast("string")
        one = self.spark.sql("SELECT 1").select(token_array(text).alias("terms"), F.length(strip_ws(text)).alias("n")).first()
        if one.n is None or one.n < retrieval.MIN_QUESTION_CHARS:
            return None
        weights = self._weights(one.terms)
        if not weights:
            return Answer(retrieval.NO_MATCH_ANSWER, [])
        of_term = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        postings = self.index.postings.where(F.col("term").isin(list(weights)))
        scored = postings.groupBy("file").agg(retrieval.exact_dot(F.col("weight"), of_term[F.col("term")]).alias("score"))
        best = scored.orderBy(F.round("score", 6).desc(), F.desc("file")).limit(self.k).collect()
        docs = {r.file: r for r in self.index.documents.where(F.col("file").isin([r.file for r in best])).collect()}
        found = [Source(r.file, docs[r.file].title, docs[r.file].text, r.score) for r in best]
        return Answer(found[0].text[: retrieval.ANSWER_CHARS], found)
