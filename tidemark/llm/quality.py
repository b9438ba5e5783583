"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root is a rule,
a conjunction of bounds on statistics. A lasso logistic regression keeps and
weighs few of the rules. What remains is compiled into one Spark column
expression, so that scoring runs no Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labels import labelled_documents
from tidemark.llm.tables import materialize

TREES, DEPTH, SEED = 20, 3, 7
LASSO = 0.001


def _share_of(text: Column, pattern: str) -> Column:
    """The share of a text's characters that runs of ``pattern`` make up."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


#: Statistics by name, each a function of the text, its words and its lines; all are 0 for an empty text.
STATISTICS: dict[str, Callable[[Column, Column, Column], Column]] = {
    "characters": lambda t, w, l: F.length(t),
    "words": lambda t, w, l: F.size(w),
    "word_length": lambda t, w, l: F.length(t) / F.size(w),
    "distinct_words": lambda t, w, l: F.size(F.array_distinct(w)) / F.size(w),
    "distinct_growth": lambda t, w, l: F.size(F.array_distinct(w)) / F.sqrt(F.size(w)),  # long texts repeat more words
    "lines": lambda t, w, l: F.size(l),
    "line_length": lambda t, w, l: F.length(t) / F.size(l),
    "distinct_lines": lambda t, w, l: F.size(F.array_distinct(l)) / F.size(l),
    "capitals": lambda t, w, l: _share_of(t, r"[A-ZÀ-ÖØ-Þ]+"),
    "digits": lambda t, w, l: _share_of(t, r"[0-9]+"),
    "stops": lambda t, w, l: _share_of(t, r"[.,;:]+"),
    "bars": lambda t, w, l: _share_of(t, r"[|]+"),
    "signs": lambda t, w, l: _share_of(t, r"[!-+\-/<-@\[-`{-~]+"),
}


def text_statistics(text: Column) -> Column:
    """The values of ``STATISTICS`` for a text, as an array of doubles."""
    whole = F.coalesce(text, F.lit(""))
    # The transform binds the split text once for all statistics.
    parts = F.struct(whole.alias("t"), F.split(whole, r"\s+").alias("w"), F.split(whole, "\n").alias("l"))
    return F.transform(F.array(parts), lambda p: F.array(*(
        f(p["t"], p["w"], p["l"]).cast("double") for f in STATISTICS.values())))[0]


@dataclass(frozen=True)
class Rule:
    """True where every named statistic lies above its lower and not above its upper bound."""

    bounds: tuple[tuple[int, float, float], ...]

    def holds(self, statistics: Column) -> Column:
        tests = [statistics[i] > low for i, low, _ in self.bounds if low > float("-inf")]
        tests += [statistics[i] <= high for i, _, high in self.bounds if high < float("inf")]
        out = tests[0]
        for test in tests[1:]:
            out &= test
        return out

    def __str__(self) -> str:
        names = list(STATISTICS)
        return " and ".join(f"{low:g} < {names[i]} <= {high:g}" for i, low, high in self.bounds)


def tree_rules(description: str) -> list[Rule]:
    """The rules of all paths that start at a root, from the text form of a fitted forest."""
    rules, path = {}, []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not test:
            continue
        depth, index, sign, value = len(test[1]), int(test[2]), test[3], float(test[4])
        path = [p for p in path if p[0] < depth] + [(depth, index, sign, value)]
        bounds: dict[int, tuple[float, float]] = {}
        for _, i, s, v in path:
            low, high = bounds.get(i, (float("-inf"), float("inf")))
            bounds[i] = (max(low, v), high) if s == ">" else (low, min(high, v))
        rules[Rule(tuple((i, *b) for i, b in sorted(bounds.items())))] = None
    return list(rules)


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules and an intercept; without rules every text gets the share of good ones."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """The probability that a text is good, from 0 to 1, as a column expression."""
        def odds(statistics: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.rules:
                total += F.when(rule.holds(statistics), weight).otherwise(0.0)
            return total

        return F.transform(F.array(text_statistics(text)), lambda s: 1 / (1 + F.exp(-odds(s))))[0]


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text") -> QualityModel:
    """Fit the rule ensemble on a bounded sample of labelled documents."""
    sample = labelled_documents(docs, labels, label_col, id_col, text_col)
    rows = materialize(sample.select(F.col("label").cast("double").alias("label"), text_statistics(F.col("text")).alias("statistics")), "quality-sample")
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = seen.get(1.0, 0), seen.get(0.0, 0)
    if not good or not bad:
        return QualityModel((), math.log((good + 0.5) / (bad + 0.5)))
    few = rows.coalesce(4).withColumn("features", array_to_vector("statistics")).persist()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=SEED).fit(few)
    rules = tree_rules(forest.toDebugString)
    held = few.select("label", array_to_vector(F.array(*(r.holds(F.col("statistics")).cast("double") for r in rules))).alias("features")).persist()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False).fit(held)
    few.unpersist()
    held.unpersist()
    weights = lasso.coefficients.toArray().tolist()
    return QualityModel(tuple((r, w) for r, w in zip(rules, weights) if abs(w) > 1e-6), float(lasso.intercept))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that score below ``threshold``; all columns stay as they are."""
    return docs.where(fit_quality(docs, labels, id_col=id_col, text_col=text_col).score(docs[text_col]) >= threshold)
