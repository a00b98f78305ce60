"""Class-based bigram language model with exchange clustering.

A word's probability is that of its class after the previous word's class, times
its share of its own class. Every training word is clustered by what comes before
it: in each sweep all words move at once to the class whose usual predecessors
explain theirs best, as the exchange algorithm does one word at a time, until the
likelihood no longer rises. A sweep needs only the table of class pairs, so words
stay where they are and nothing but that table reaches the driver.

The first clustering knows a previous word by its ending only; the second knows
every one by the class that the first found. Tasks hold the classes of frequent
words; those of all other words are joined to the places where they occur. Only a
word that training never saw keeps the class of its ending.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import text_words
from tidemark.session import materialize

CLASSES = 32
SWEEPS = 6
# Words whose class each task holds at most; the others are joined.
FREQUENT = 100_000
# Stands for the end of a text; no word holds white space.
END = b"\n"
# Tokens that a task counts at a time, and texts that it splits at a time.
FLUSH = 4_000_000
TEXTS = 2000


class Predecessors(dict):
    """Word -> its class as a predecessor; a word without one has the class of its last two letters."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word[-2:]) % CLASSES


def split_texts(texts: pa.BinaryArray) -> Iterator[pa.ListArray]:
    """The tokens of each text, some texts at a time; the end token is an empty string here."""
    for start in range(0, len(texts), TEXTS):
        part = pc.fill_null(texts.slice(start, TEXTS), b"").view(pa.string())
        part = pc.ascii_trim_whitespace(pc.ascii_lower(part))
        # White space after the last word leaves an empty string behind it, as an empty text does by itself.
        closed = pc.binary_join_element_wise(part, "", " ")
        yield pc.ascii_split_whitespace(pc.if_else(pc.equal(part, ""), part, closed))


def numbered(parts: list[pa.Array]) -> tuple[np.ndarray, pa.BinaryArray]:
    """Each token as its place in the list of different words, and that list."""
    encoded = pa.chunked_array(parts, pa.string()).dictionary_encode().combine_chunks()
    words = encoded.dictionary
    words = pc.if_else(pc.equal(words, ""), END.decode(), words)
    return encoded.indices.to_numpy().astype(np.int64), words.view(pa.binary())


def numbered_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.BinaryArray]]:
    """Each token and the one before it, as places in the list of different words, for many texts at a time.

    Every text ends with the end token, which so comes before the first word of the next.
    """
    held, size = [], 0
    for batch in batches:
        for lists in split_texts(batch.column(0)):
            held.append(lists.flatten())
            size += len(held[-1])
            if size > FLUSH:
                tokens, words = numbered(held)
                yield tokens, np.roll(tokens, 1), words
                held, size = [], 0
    if held:
        tokens, words = numbered(held)
        yield tokens, np.roll(tokens, 1), words


def pair_counts(tokens: np.ndarray, others: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of a token and a number below ``size``, and how often each occurs."""
    pairs, counts = np.unique(tokens * size + others, return_counts=True)
    return *np.divmod(pairs, size), counts


def count_words(docs: DataFrame, classes: DataFrame | None = None, frequent: int = FREQUENT) -> DataFrame:
    """``word``, ``n``, ``before`` and ``contexts``, how often each class came before it, over all texts and their ends.

    A context is one number, the count times ``CLASSES`` plus the class. The class
    of a previous word, and ``before`` of the word itself, is the ``c`` that
    ``classes`` has for it; without ``classes`` that of its ending, and NULL.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    known = None if classes is None else {bytes(r.word): r.c for r in frequent_words(classes, frequent).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def classes_of(words: pa.BinaryArray) -> np.ndarray:
        """Class of each word, -1 where this task does not hold it."""
        words = words.to_pylist()
        held = map(Predecessors().__getitem__, words) if shared.value is None else map(shared.value.get, words, repeat(-1))
        return np.fromiter(held, np.int64, len(words))

    def after_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, previous, words in numbered_tokens(batches):
            c = classes_of(words)[previous]
            at, c, n = pair_counts(tokens[c >= 0], c[c >= 0], CLASSES)
            columns = [words.take(pa.array(at)), pa.array(c.astype(np.int32)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "c", "n"])

    def after_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, previous, words in numbered_tokens(batches):
            other = classes_of(words)[previous] < 0
            at, before, n = pair_counts(tokens[other], previous[other], len(words))
            columns = [words.take(pa.array(at)), words.take(pa.array(before)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["next", "word", "n"])

    pairs = texts.mapInArrow(after_held, "word binary, c int, n bigint").withColumn("before", F.lit(None).cast("int"))
    if classes is not None:
        others = texts.mapInArrow(after_others, "next binary, word binary, n bigint").join(classes.select("word", "c"), "word")
        pairs = pairs.unionByName(others.select(F.col("next").alias("word"), "c", "n"), allowMissingColumns=True)
        pairs = pairs.unionByName(classes.select("word", F.col("c").alias("before")), allowMissingColumns=True)
    # Dealt by word alone, both groupings need one shuffle; each task has already added up its own pairs.
    pairs = pairs.repartition("word").groupBy("word", "c").agg(F.sum("n").alias("n"), F.max("before").alias("before"))
    contexts = F.collect_list(F.col("n") * CLASSES + F.col("c")).alias("contexts")
    return pairs.groupBy("word").agg(F.sum("n").alias("n"), F.max("before").alias("before"), contexts)


def context_table(contexts: pa.ListArray) -> np.ndarray:
    """Counts by predecessor class, one row for each word."""
    sizes = np.diff(contexts.offsets.to_numpy())
    count, c = np.divmod(contexts.flatten().to_numpy(), CLASSES)
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes) * CLASSES + c, count, len(sizes) * CLASSES).reshape(-1, CLASSES)


def chosen_classes(words: pa.BinaryArray, contexts: np.ndarray, table: np.ndarray | None) -> np.ndarray:
    """Class of each word: the one whose predecessors explain the word's best; before the first sweep, by ending."""
    if table is None:
        return np.fromiter(map(Predecessors().__getitem__, words.to_pylist()), np.int64, len(words))
    smooth = table + 0.5
    return (contexts @ np.log(smooth / smooth.sum(axis=0))).argmax(axis=1)


def class_pairs(words: DataFrame, table: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each other one, and the number of different words of each, once words have moved."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1, CLASSES))
        for batch in batches:
            contexts = context_table(batch.column("contexts"))
            member = np.eye(CLASSES)[chosen_classes(batch.column("word"), contexts, table)]
            total[:CLASSES] += contexts.T @ member
            total[CLASSES] += member.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "n": total.ravel().astype(np.int64)})

    parts = words.select("word", "contexts").mapInArrow(partial, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    found = parts.orderBy("at").toPandas()["n"].to_numpy(float)
    found = found.reshape(-1, CLASSES) if len(found) else np.zeros((CLASSES + 1, CLASSES))
    return found[:CLASSES], found[CLASSES]


def likelihood(table: np.ndarray) -> float:
    """Log-likelihood of the class sequence, less what does not depend on the classes."""

    def entropy(x: np.ndarray) -> float:
        return float((x * np.log(np.maximum(x, 1))).sum())

    return entropy(table) - entropy(table.sum(axis=0))


def cluster(words: DataFrame, sweeps: int = SWEEPS) -> np.ndarray | None:
    """The table of class pairs by which all words choose their class, after at most ``sweeps`` sweeps."""
    table = None
    for _ in range(sweeps):
        moved, _ = class_pairs(words, table)
        if table is not None and likelihood(moved) - likelihood(table) <= 1e-4 * abs(likelihood(table)):
            break
        table = moved
    return table


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the most frequent words: all those above a frequency that the counts of counts give."""
    step = F.floor(F.log("n") * 20).cast("int")
    sizes = words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect()
    within = [row.step for row, total in zip(sizes, np.cumsum([row.n for row in sizes])) if total <= most]
    return words.filter(step >= F.lit(min(within))) if within else words.limit(0)


def with_classes(words: DataFrame, table: np.ndarray | None) -> DataFrame:
    """``word``, ``n``, ``before`` and its class ``c``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = chosen_classes(batch.column("word"), context_table(batch.column("contexts")), table)
            columns = [*batch.columns[:3], pa.array(classes.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "before", "c"])

    return words.select("word", "n", "before", "contexts").mapInArrow(choose, "word binary, n bigint, before int, c int")


MEASURES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score_texts(docs: DataFrame, training: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` without its text, with the log10 probability of each text under a model of the ``training`` texts.

    Words are split at ASCII white space, with A-Z lower-cased; each text ends
    with an end token. Adds ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single-word probabilities with
    half a count added) and ``score`` (the class model, which keeps half a count of
    every class for unseen words). A NULL or empty text is an end token alone.
    Without training texts every token is unknown. Repeated ids are scored row by
    row; other columns are kept, but for those named like the added ones.
    """
    first = materialize(count_words(training))
    counted = materialize(count_words(training, materialize(with_classes(first, cluster(first))), frequent))
    choice = cluster(counted)
    words = materialize(with_classes(counted, choice))
    pairs, different = class_pairs(counted, choice)

    total, distinct = pairs.sum(), different.sum()
    base_scale = float(np.log10(total + 0.5 * (distinct + 1)))
    moves = np.log10((pairs + 0.5) / (pairs + 0.5).sum(axis=1, keepdims=True))
    # log10 of a word's share of its class is log10(n + 0.5) less this.
    moves -= np.log10(pairs.sum(axis=0) + 0.5 * (different + 1))
    # The last column is for words that training never saw.
    moves = np.column_stack([moves, np.log10(0.5 * (10**moves).sum(axis=1))])

    known = frequent_words(words, frequent).collect()
    # The last entry is for words that tasks do not hold.
    tables = docs.sparkSession.sparkContext.broadcast((
        {bytes(r.word): i for i, r in enumerate(known)},
        np.array([*(r.before for r in known), 0], np.uint8), np.array([*(r.c for r in known), CLASSES], np.uint8),
        np.array([*(math.log10(r.n + 0.5) for r in known), 0.0]),
    ))

    def measure(texts: pd.Series) -> pd.DataFrame:
        numbers, befores, classes, logs = tables.value
        ending = Predecessors()
        rows = []
        for text in texts:
            tokens = [*text_words(text), END]
            ids = np.fromiter(map(numbers.get, tokens, repeat(-1)), np.int64, len(tokens))
            places = np.flatnonzero(ids < 0)
            others = [tokens[i] for i in places]
            before = befores[ids]
            before[places] = [ending[word] for word in others]
            rows.append((len(tokens), len(tokens) - len(others), logs[ids].sum(), before.tobytes(), classes[ids].tobytes(), others))
        return pd.DataFrame(rows, columns=["n_tokens", "n_held", "own", "before", "c", "others"])

    schema = "n_tokens bigint, n_held bigint, own double, before binary, c binary, others array<binary>"
    kept = [name for name in docs.columns if name not in (*MEASURES, "text")]
    texts = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("none"), *kept).alias("kept"),
        F.pandas_udf(measure, schema)(F.col("text").cast("binary")).alias("m"),
    ))

    def class_moves(befores: pd.Series, classes: pd.Series, joined: pd.Series) -> pd.Series:
        """Log10 probability of each text's classes, once the joined words have theirs."""
        sums = []
        for before, c, found in zip(befores, classes, joined):
            before, c = np.frombuffer(before, np.uint8).copy(), np.frombuffer(c, np.uint8).copy()
            if found is not None:
                at, both = np.divmod(found, CLASSES * CLASSES)
                places = np.flatnonzero(c == CLASSES)[at]
                before[places], c[places] = np.divmod(both, CLASSES)
            # The end token, last of all, also comes before the first word.
            sums.append(moves[np.roll(before, 1), c].sum())
        return pd.Series(sums, dtype=float)

    others = (
        texts.select("row", F.posexplode("m.others").alias("at", "word")).join(words, "word").groupBy("row").agg(
            F.sum(F.log10(F.col("n") + 0.5)).alias("own"), F.count("n").alias("n_known"),
            F.collect_list((F.col("at").cast("bigint") * CLASSES + F.col("before")) * CLASSES + F.col("c")).alias("found"),
        )
    )
    n_known = F.col("m.n_held") + F.coalesce("o.n_known", F.lit(0))
    own = F.col("m.own") + F.coalesce("o.own", F.lit(0.0))
    return texts.alias("t").join(others.alias("o"), "row", "left").select(
        *(F.col("kept")[name].alias(name) for name in kept),
        F.col("m.n_tokens").alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (own + (F.col("m.n_tokens") - n_known) * math.log10(0.5) - F.col("m.n_tokens") * base_scale).alias("base_score"),
        (own + F.pandas_udf(class_moves, "double")("m.before", "m.c", "o.found")).alias("score"),
    )
