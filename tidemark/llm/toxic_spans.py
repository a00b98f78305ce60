"""Toxic spans of texts, tagged by a linear-chain conditional random field.

Labels are given for whole documents, so words are labelled first: words and word
beginnings that occur in toxic documents far more often than chance allows mark
the toxic words of those documents. On these tokens a chain of two states, clean
and toxic, is fitted. Several tasks fit it on their share of the sample, and the
average of their weights starts the next round.

Every text is then tagged whole. The forward-backward marginals give each word its
probability of being toxic. Runs of toxic words are spans; the largest probability
and the expected share of toxic words give the document's score, since a long text
may hold a harmless word that looks toxic. A line break is always clean, so lines
are independent and all lines of a batch advance together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

TOKEN = re.compile(r"[^\W\d_]+|\n")
# Labelled texts used for fitting; of more, those with the smallest hashed ids.
TRAINING_ROWS = 10_000
# Tasks that fit a share each, rounds of averaging, and steps of each task in a round.
SHARES, ROUNDS, STEPS = 8, 2, 25
PENALTY = 0.02
# For fitting, lines are broken after so many words, which keeps all lines short and loses no word.
LINE_WORDS = 100
# Characters that are tagged at a time, unless one text has more.
TAGGED_CHARS = 4_000_000
# Odds (natural logarithm) of a line break to be toxic.
NEVER = -60.0
SPANS = "most double, share double, spans array<struct<start int, end int, probability double>>"


def word_features(word: str) -> list[str]:
    """The word, its beginnings and its ending, each marked by kind."""
    word = word.lower()
    return [f"={word}", *(f"<{word[:n]}" for n in range(3, min(len(word), 8))), f">{word[-3:]}"]


def _leaned(x: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of a state from those of its neighbour; ``moves[s, t]`` is the weight of both together."""
    odds = np.exp(np.clip(x, NEVER, -NEVER))
    return np.log((odds * moves[1, 1] + moves[0, 1]) / (odds * moves[1, 0] + moves[0, 0]))


def chain_odds(own: np.ndarray, breaks: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the toxic state given the words up to each one, and given the words after it.

    ``own`` holds each word's own log odds, ``breaks`` the places of the line
    breaks, the first and the last place among them. The sum of both results is
    the log odds given the whole line.
    """
    past, future = np.full(len(own), NEVER), np.zeros(len(own))
    lengths = np.diff(breaks) - 1
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = breaks[:-1][order] + 1, lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, lines in enumerate(active):
        at = starts[:lines] + step
        past[at] = own[at] + _leaned(past[at - 1], moves)
    for step in range(len(active) - 1, -1, -1):
        at = starts[: active[step]] + step
        future[at] = _leaned(own[at + 1] + future[at + 1], moves.T)
    return past, future


@dataclass(frozen=True)
class SpanModel:
    """Weights of word features, of any word and of neighbouring states, and how marginals make a document's score."""

    features: dict[str, float]
    bias: float
    moves: tuple[float, float, float]
    document: tuple[float, ...] = (0.0, 0.0, 0.0)

    def own_odds(self, word: str) -> float:
        return NEVER if word == "\n" else self.bias + sum(self.features.get(f, 0.0) for f in word_features(word))

    def toxicity(self, tagged: str | Column) -> Column:
        """Score of a document, 0 to 1, from its column of ``toxic_spans``; 0 for texts without words."""
        tagged = F.col(tagged) if isinstance(tagged, str) else tagged
        start, *weights = map(F.lit, self.document)
        odds = sum((w * x for w, x in zip(weights, evidence(tagged))), start)
        return F.when(tagged["most"] > 0, 1 / (1 + F.exp(-odds))).otherwise(F.lit(0.0))


def evidence(tagged: Column) -> tuple[Column, Column]:
    """What a document's score rests on: its most toxic word, and the share of toxic words on a logarithmic scale."""
    return tagged["most"], F.log10(tagged["share"] + 0.0005) + 3


def _moves(weights: np.ndarray) -> np.ndarray:
    """Weights of clean-toxic, toxic-clean and toxic-toxic neighbours as a table; clean-clean weighs 1."""
    return np.exp(np.array([[0.0, weights[0]], [weights[1], weights[2]]]))


class _Odds(dict):
    """Word -> its own log odds, remembered for up to ``limit`` words."""

    def __init__(self, model: SpanModel, limit: int = 400_000):
        super().__init__()
        self.model, self.limit = model, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.model.own_odds(word)
        return value


def _spans(text: str, likely: np.ndarray, limit: float) -> list[tuple[int, int, float]]:
    """Runs of words at or above ``limit`` as (start, end, largest probability)."""
    spans, open_run = [], False
    for match, p in zip(TOKEN.finditer(text), likely.tolist()):
        if p >= limit:
            if open_run:
                start, _, most = spans.pop()
                spans.append((start, match.end(), max(most, p)))
            else:
                spans.append((*match.span(), p))
        open_run = p >= limit
    return spans


def in_parts(batches: Iterator[pd.Series], size: int = TAGGED_CHARS) -> Iterator[pd.Series]:
    """The texts of all batches in parts of about ``size`` characters."""
    for texts in batches:
        part = texts.str.len().fillna(0).cumsum() // size
        for _, texts_of_part in texts.groupby(part.to_numpy()):
            yield texts_of_part


def toxic_spans(text: str | Column, model: SpanModel, limit: float = 0.5) -> Column:
    """A struct of ``most``, the largest probability of a word, ``share``, the expected share of toxic words, and ``spans``.

    Spans have their offsets in code points (end exclusive) and a probability of
    ``limit`` or more. A text without words has 0, 0 and no span, and so has NULL.
    """
    moves = _moves(np.array(model.moves))

    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds = _Odds(model)
        for texts in in_parts(batches):
            words, ends = ["\n"], [1]
            for text in texts:
                if text:
                    words += TOKEN.findall(text)
                words.append("\n")
                ends.append(len(words))
            own = np.fromiter(map(odds.__getitem__, words), float, len(words))
            past, future = chain_odds(own, np.flatnonzero(own == NEVER), moves)
            likely = 1 / (1 + np.exp(-(past + future)))
            likely[own == NEVER] = 0.0
            starts = np.array(ends[:-1], np.int64)
            most = np.maximum.reduceat(likely, starts) if len(starts) else np.zeros(0)
            counted = np.add.reduceat(own != NEVER, starts, dtype=float) if len(starts) else np.zeros(0)
            expected = np.add.reduceat(likely, starts) if len(starts) else np.zeros(0)
            spans = [
                _spans(text, likely[a:b], limit) if p >= limit else []
                for text, p, a, b in zip(texts, most, ends, ends[1:])
            ]
            yield pd.DataFrame({"most": most, "share": expected / np.maximum(counted, 1), "spans": spans})

    return F.pandas_udf(tag, SPANS)(F.col(text) if isinstance(text, str) else text)


def _marks(known: DataFrame) -> set[str]:
    """Words and word beginnings that stand in toxic documents more often than chance explains.

    Copies of a document say nothing new: a word counts once with the same two neighbours.
    """

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = ["", *TOKEN.findall(text.lower()), ""]
                near = [xxhash.xxh3_64_intdigest(f"{a} {b}") >> 1 for a, b in zip(words, words[2:])]
                yield pd.DataFrame({"word": words[1:-1], "near": near, "toxic": toxic})

    def features(words: pd.Series) -> pd.Series:
        return words.map(lambda word: [f for f in word_features(word)[:-1] if len(f) > 4])

    places = known.select("text", "toxic").mapInPandas(placed, "word string, near bigint, toxic int").filter(F.col("word") != "\n")
    words = places.groupBy("word", "near").agg(F.avg("toxic").alias("toxic")).groupBy("word").agg(F.sum("toxic").alias("k"), F.count(F.lit(1)).alias("n"))
    held = materialize(words).select("k", "n", F.explode(F.pandas_udf(features, "array<string>")("word")).alias("feature"))
    counts = materialize(held.groupBy("feature").agg(F.sum("k").alias("k"), F.sum("n").alias("n")).filter("n > 3"))
    different = counts.count()
    base = known.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:
        return set()
    share = F.col("k") / F.col("n")
    # Chernoff's bound on the probability of k or more of n, made small enough for as many tries as there are features.
    surprise = F.col("n") * (
        share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(F.lit(0.0))
    )
    strong = counts.filter((share > 0.8) & (surprise > float(np.log(max(different, 2)))))
    return {row.feature for row in strong.select("feature").collect()}


def is_marked(word: str, marks: set[str]) -> bool:
    return not marks.isdisjoint(word_features(word)[:-1])


def fit_share(texts: list[str], tags: list[np.ndarray], model: SpanModel, steps: int = STEPS) -> tuple[SpanModel, np.ndarray]:
    """``model`` improved on tagged texts by gradient steps, and how many toxic words had each feature."""
    words, tagged = ["\n"], [np.zeros(1, bool)]
    for text, tag in zip(texts, tags):
        found = TOKEN.findall(text)
        for start in range(0, len(found), LINE_WORDS):
            words += [*found[start : start + LINE_WORDS], "\n"]
            tagged += [tag[start : start + LINE_WORDS], np.zeros(1, bool)]
    tagged = np.concatenate(tagged).astype(float)
    ids, different = pd.factorize(np.array(words, dtype=object))
    numbers = {feature: i for i, feature in enumerate(model.features)}
    pairs = [(i, numbers[f]) for i, word in enumerate(different) for f in word_features(word) if f in numbers]
    word_of, feature_of = np.array(pairs, np.int64).reshape(-1, 2).T
    is_break = different[ids] == "\n"
    breaks, inner = np.flatnonzero(is_break), ~is_break
    size = len(numbers)
    weights = np.array([*model.features.values(), model.bias, *model.moves])
    both = tagged[:-1] * tagged[1:]
    observed = np.array([(tagged[1:] - both).sum(), (tagged[:-1] - both).sum(), both.sum()])
    slope, scale = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, steps + 1):
        own = (np.bincount(word_of, weights[feature_of], len(different)) + weights[size])[ids]
        own[is_break] = NEVER
        moves = _moves(weights[size + 1 :])
        past, future = chain_odds(own, breaks, moves)
        likely = 1 / (1 + np.exp(-(past + future)))
        missing = np.where(inner, tagged - likely, 0.0)
        left, right = np.exp(past[:-1]), np.exp(np.maximum(own + future, NEVER)[1:])
        table = np.array([right * moves[0, 1], left * moves[1, 0], left * right * moves[1, 1]])
        expected = (table / (moves[0, 0] + table.sum(axis=0))).sum(axis=1)
        by_word = np.bincount(ids, missing, len(different))
        gradient = np.concatenate((np.bincount(feature_of, by_word[word_of], size), [missing.sum()], observed - expected))
        gradient -= PENALTY * weights
        slope = 0.8 * slope + 0.2 * gradient
        scale = 0.95 * scale + 0.05 * gradient**2
        weights = weights + 0.3 * (slope / (1 - 0.8**step)) / (np.sqrt(scale / (1 - 0.95**step)) + 1e-6)
    seen = np.bincount(feature_of, np.bincount(ids, tagged, len(different))[word_of], size)
    fitted = SpanModel(dict(zip(numbers, weights[:size].tolist())), float(weights[size]), tuple(weights[size + 1 :].tolist()))
    return fitted, seen


def fit_spans(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SpanModel:
    """Fit the tagger to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most ``rows`` labelled documents are used, with their whole texts. Labels
    that are NULL, other than 0 and 1, or without a document are ignored, as are
    toxic documents without a word typical of toxic ones. Without such words no
    text is toxic.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # At most ``rows`` short rows are sent to the scan of the texts.
    known = docs.select("doc_id", "text").filter("text <> ''").join(F.broadcast(chosen), "doc_id")
    known = materialize(known.repartition(SHARES, F.xxhash64("doc_id")).sortWithinPartitions("doc_id", "text", "toxic"))
    marks = _marks(known)

    def tagged(frames: Iterator[pd.DataFrame]) -> tuple[list[str], list[np.ndarray]]:
        texts, tags = [], []
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = TOKEN.findall(text)
                toxic_words = {word for word in set(words) if is_marked(word, marks)} if toxic else set()
                tag = np.fromiter((word in toxic_words for word in words), bool, len(words))
                if tag.any() or not toxic:
                    texts.append(text)
                    tags.append(tag)
        return texts, tags

    if not marks:
        return SpanModel({}, NEVER, (0.0, 0.0, 0.0))

    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted({f for word in set(TOKEN.findall(text)) if is_marked(word, marks) for f in word_features(word)}))

    # Only toxic words of the sample have features with a weight.
    of_toxic = known.filter("toxic = 1").select(F.explode(F.pandas_udf(features, "array<string>")("text")).alias("feature"))
    features_used = sorted(row.feature for row in of_toxic.distinct().collect())
    model = SpanModel(dict.fromkeys(features_used, 0.0), -4.0, (0.0, 0.0, 0.0))

    for _ in range(ROUNDS):
        start = model

        def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            texts, tags = tagged(frames)
            if texts:
                fitted, seen = fit_share(texts, tags, start)
                size = float(sum(map(len, tags)))
                weights = [*fitted.features.values(), fitted.bias, *fitted.moves]
                share = [*(seen + 0.1), *[size] * 4]
                yield pd.DataFrame({"at": range(len(weights)), "weight": np.multiply(weights, share), "share": share})

        parts = known.select("text", "toxic").mapInPandas(fit, "at int, weight double, share double")
        mean = parts.groupBy("at").agg((F.sum("weight") / F.sum("share")).alias("w")).orderBy("at").toPandas()["w"].tolist()
        model = SpanModel(dict(zip(features_used, mean)), mean[len(features_used)], tuple(mean[len(features_used) + 1 :]))
    measured = known.withColumn("t", toxic_spans("text", model)).select("toxic", F.array(*evidence(F.col("t"))).alias("e"))
    measured = materialize(measured.select(F.col("toxic").cast("double").alias("label"), array_to_vector("e").alias("features")))
    scored = LogisticRegression(regParam=0.001, standardization=False, maxIter=50).fit(measured)
    return replace(model, document=(float(scored.intercept), *map(float, scored.coefficients)))
