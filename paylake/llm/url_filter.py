"""URL filter: host and path rules first, then a classifier on hashed character n-grams.

The classifier is a logistic regression over the character n-grams of host and path,
hashed into a fixed number of features and fitted on a small table of labelled URLs.
``labelled_urls.txt`` holds such a table: invented addresses, blocked where their names
speak of gambling, pills, adult sites, adverts, tracking or link farms.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import run_dir

BLOCK, ALLOW = "block", "allow"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 14


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, verdict) of the table that comes with this module."""
    lines = F.explode(F.split(F.lit(Path(__file__).with_name("labelled_urls.txt").read_text().strip()), "\n"))
    parts = F.split("line", " ", 2)
    return spark.range(1).select(lines.alias("line")).select(parts[1].alias("url"), parts[0].alias("verdict"))


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host``, from the first :// on, and ``path``, without query and fragment; both may be empty."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return urls.withColumns({
        "host": F.translate(host, CAPITALS, SMALL),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    })


def _grams(column: str, mark: str, sizes: range) -> list[Column]:
    """Arrays of the column's n-grams, framed by ^ and $, digits made equal."""
    text = f"concat('^', regexp_replace({column}, '[0-9]+', '0'), '$')"
    return [
        F.expr(
            f"transform(sequence(1, greatest(length({text}) - {n - 1}, 1)), i -> concat('{mark}', substring({text}, i, {n})))"
        )
        for n in sizes
    ]


def with_grams(urls: DataFrame) -> DataFrame:
    """``urls`` with ``url_grams``, the distinct n-grams of host and path."""
    grams = F.concat(*_grams("host", "h", range(3, 6)), *_grams("path", "p", range(3, 5)))
    return urls.withColumn("url_grams", F.array_distinct(grams))


def fit(labelled: DataFrame) -> PipelineModel:
    """A classifier from (url, verdict); the table should be small, as it is read once per step of the fit."""
    rows = with_grams(with_host_and_path(labelled)).withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    hashing = HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(
        featuresCol="url_features", probabilityCol="url_odds", rawPredictionCol="url_raw", predictionCol="url_class",
        regParam=0.02, maxIter=30,
    ).fit(hashing.transform(rows).select("url_features", "label").coalesce(1).cache())
    # A model as fitted carries a training summary with the session, which cannot always be sent to tasks.
    path = run_dir(labelled.sparkSession, "url-classifier")
    PipelineModel([hashing, model]).write().save(path)
    return PipelineModel.load(path)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (host/path prefix) that fits ``host`` and ``path``, else null.

    A rule's host covers its subdomains.  Of rules equally long, the first in
    alphabetical order wins.  The rules become one expression, so their list should
    stay within some hundreds.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        host, slash, path = rule.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.when(inside & F.col("path").startswith(slash + path), rule).otherwise(found)
    return found


def filter_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_odds``.

    ``verdict`` is that of the fitting rule, else ``block`` where the classifier's
    ``block_odds`` reach ``threshold``.  A null URL, or one without ://, has an empty
    host and path, which no rule fits and which is allowed.  Columns of these names are
    replaced.
    """
    model = fit(labelled)
    named = with_grams(with_host_and_path(urls)).withColumn("rule", matching_rule(rules))
    scored = model.transform(named).withColumn("block_odds", vector_to_array("url_odds")[1])
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None))
    by_model = F.when((F.col("host") != "") & (F.col("block_odds") >= threshold), BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce(by_rule, by_model)).drop(
        "url_grams", "url_features", "url_raw", "url_odds", "url_class"
    )
