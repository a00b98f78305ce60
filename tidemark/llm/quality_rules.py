"""Text quality by a sparse ensemble of rules.

Small decision trees are grown on simple statistics of labelled texts. Every
path in them is a rule, a conjunction of thresholds; a logistic model with an
L1 penalty then picks the few rules worth a weight. What remains is compiled
into one Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

STATISTICS = [
    "words", "word_length", "distinct_words", "doubled_words", "distinct_lines",
    "upper", "digits", "stops", "symbols", "commonest_symbol",
]
# Labelled texts used for fitting; of more, those with the smallest hashed ids.
TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:?'\"-"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_DIGIT & ~_STOP & ~((_BYTES >= 97) & (_BYTES <= 122))


def text_statistics(text: pd.Series) -> pd.DataFrame:
    """The statistics of UTF-8 texts; shares are of words, lines or bytes, and all are 0 for texts without words."""
    rows = []
    for value in text:
        words = value.split() if value else []
        if not words:
            rows.append((0.0,) * len(STATISTICS))
            continue
        counts = np.bincount(np.frombuffer(value, np.uint8), minlength=256)
        n, size = len(words), len(value)
        lines = [line for line in value.split(b"\n") if line]
        symbols = counts[_SYMBOL]
        rows.append((
            float(n), (size - n) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
            counts[_UPPER].sum() / size, counts[_DIGIT].sum() / size, counts[_STOP].sum() / size,
            symbols.sum() / size, symbols.max() / size,
        ))
    return pd.DataFrame(rows, columns=STATISTICS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``statistics`` of its ``text``."""
    statistics = F.pandas_udf(text_statistics, ", ".join(f"{name} double" for name in STATISTICS))
    return docs.withColumn("statistics", statistics(F.col("text").cast("binary")))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a set of (statistic, above or not, threshold)."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, statistics: str = "statistics") -> Column:
        """Probability of good quality as a column expression."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(condition(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def condition(rule, statistics: str = "statistics") -> Column:
    """A rule as a boolean column over the statistics."""
    parts = [F.col(statistics)[name] > limit if above else F.col(statistics)[name] <= limit for name, above, limit in rule]
    return reduce(lambda a, b: a & b, parts)


def tree_rules(model) -> list[tuple[tuple[str, bool, float], ...]]:
    """Every path of a forest's trees that starts at a root, each once."""
    found = {}

    def walk(node, path: tuple) -> None:
        if path:
            found.setdefault(tuple(sorted(path)))
        if node.getClass().getSimpleName() == "InternalNode":
            name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, False, limit)))
            walk(node.rightChild(), (*path, (name, True, limit)))

    for tree in model.trees:
        walk(tree._call_java("rootNode"), ())
    return list(found)


def fit_rules(docs: DataFrame, labels: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit the rule ensemble to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``.

    At most ``rows`` labelled documents are used. Labels that are NULL, other
    than 0 and 1, or without a document are ignored. If only one class is
    left the model always answers with it, and without any label with 1.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # At most ``rows`` short rows are sent to the scan of the texts.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = materialize(with_statistics(known).select("label", "statistics").repartition(8))
    share = known.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return RuleModel(-20.0 if share == 0.0 else 20.0, ())
    assembled = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(known.select("label", "statistics.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(assembled)
    rules = tree_rules(forest)
    held = F.array(*[condition(rule).cast("double") for rule in rules])
    indicators = known.select("label", array_to_vector(held).alias("features"))
    logistic = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(indicators)
    weighted = [(float(w), rule) for w, rule in zip(logistic.coefficients.toArray(), rules) if w]
    return RuleModel(float(logistic.intercept), tuple(weighted))
