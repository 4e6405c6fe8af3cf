"""Web address filter: written rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.frames import lowered

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self) -> Column:
        return (F.concat(F.lit("."), F.col("host")).endswith("." + self.host)) & F.col("path").startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return lowered(host), path


def with_rules(pages: DataFrame, rules: list[UrlRule], url_col: str = "url") -> DataFrame:
    """``pages`` with host, path and the longest fitting rule and its verdict, null where none fits."""
    host, path = split_url(F.col(url_col))
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    found = pages.withColumns({"host": host, "path": path})
    none = F.lit(None).cast("string")
    return found.withColumns(
        {
            "rule": F.coalesce(*(F.when(r.fits(), F.lit(r.host + r.path)) for r in longest_first), none),
            "rule_verdict": F.coalesce(*(F.when(r.fits(), F.lit(r.verdict)) for r in longest_first), none),
        }
    )


def _ngrams(column: str, mark: str) -> Column:
    """All runs of 3 to 5 characters of ``column``, ends marked, each led by ``mark``."""
    text = F.concat(F.lit("^"), F.col(column), F.lit("$"))
    runs = [
        F.when(
            F.length(text) >= n,
            F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))),
        ).otherwise(F.array().cast("array<string>"))
        for n in (3, 4, 5)
    ]
    return F.concat(*runs)


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("ngrams", F.concat(_ngrams("host", "h"), _ngrams("path", "p")))


class UrlClassifier:
    """Says allow or block for a (host, path)."""

    def __init__(self, features: int = 1 << 16, regularisation: float = 1e-3, iterations: int = 30):
        self._steps = [
            HashingTF(numFeatures=features, binary=True, inputCol="ngrams", outputCol="features"),
            LogisticRegression(maxIter=iterations, regParam=regularisation, probabilityCol="chances"),
        ]
        self._model = None
        self._only = ALLOW

    def fit(self, labelled: DataFrame) -> UrlClassifier:
        """Learn from (host, path, verdict). With one verdict only, that is always the answer; with no rows, allow."""
        labelled = labelled.select("host", "path", "verdict").where(F.col("verdict").isin(ALLOW, BLOCK))
        verdicts = sorted(r[0] for r in labelled.select("verdict").distinct().collect())
        self._model, self._only = None, (verdicts or [ALLOW])[0]
        if len(verdicts) == 2:
            data = _with_ngrams(labelled).withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
            self._model = Pipeline(stages=self._steps).fit(data)
        return self

    def judge(self, urls: DataFrame, name: str = "learned_verdict") -> DataFrame:
        """``urls`` with the classifier's verdict in column ``name``."""
        if self._model is None:
            return urls.withColumn(name, F.lit(self._only))
        blocked = vector_to_array(F.col("chances"))[1] >= 0.5
        scored = self._model.transform(_with_ngrams(urls)).withColumn(name, F.when(blocked, BLOCK).otherwise(ALLOW))
        return scored.select(*urls.columns, name)


def judged_urls(
    pages: DataFrame,
    rules: list[UrlRule],
    labelled: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: (id, host, path, rule, verdict).

    The longest fitting rule decides; where none fits, the classifier trained
    on ``labelled`` (url, verdict) does. Rows are judged one by one, so repeated
    rows and ids stay as they are.
    """
    host, path = split_url(F.col("url"))
    model = UrlClassifier().fit(labelled.select(host.alias("host"), path.alias("path"), "verdict"))
    ruled = with_rules(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), rules)
    judged = model.judge(ruled.select("id", "host", "path", "rule", "rule_verdict"))
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("rule_verdict", "learned_verdict").alias("verdict")
    )
