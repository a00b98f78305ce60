"""Spelling variants: words one edit apart, grouped under their most frequent form.

Near words are found by finite-state composition. The vocabulary becomes a
minimised acceptor, in which equal remainders of words are one state. Composed
with a transducer that makes exactly one edit, and with the acceptor again, it
accepts the pairs of near words.

One edit leaves the first or the second half of a word as it was. Words are
therefore dealt to tasks by the half they share, which fixes the state the
composition starts or ends in, and each task enumerates the pairs of its own
words. What is left of very long words, or of very many that share a half, is
divided again in the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
# Words that one acceptor holds at most, unless they differ in one or two letters only.
GROUP_WORDS = 20_000
# Letters that an acceptor follows at most; longer parts are divided again.
PART_LETTERS = 200
# Different words that a task counts, and pairs that it gathers, before it hands them on.
FLUSH = 400_000


def count_letter_runs(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each match of ``pattern`` occurs in ``text``, with A-Z lower-cased.

    A NULL or empty text holds no word. Other columns are ignored.
    """
    run = re.compile(pattern)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                # Bytes lower-case A-Z alone.
                counts.update(run.findall(text.lower().decode()) if text else ())
                if len(counts) > FLUSH:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    words = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(partial, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimised acceptors of words of equal length that share their states.

    A state is the table of its arcs, letter to next state, and is stored once.
    State 0 ends a word.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str]) -> int:
        """The state that accepts exactly ``words``: sorted, different, of one length."""
        if not words[0]:
            return 0
        arcs, start = [], 0
        for at in range(1, len(words) + 1):
            if at == len(words) or words[at][0] != words[start][0]:
                arcs.append((words[start][0], self.add([word[1:] for word in words[start:at]])))
                start = at
        key = tuple(arcs)
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(dict(arcs))
        return self._known[key]

    def common(self, one: int, other: int) -> list[str]:
        """Words that both states accept."""
        if not one and not other:
            return [""]
        key = (one, other) if one < other else (other, one)
        if key not in self._common:
            right = self.arcs[other]
            self._common[key] = [
                letter + rest
                for letter, state in self.arcs[one].items() if letter in right
                for rest in self.common(state, right[letter])
            ]
        return self._common[key]

    def replaced(self, state: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one letter."""
        arcs = list(self.arcs[state].items())
        for at, (letter, after) in enumerate(arcs):
            for other, after_other in arcs[:at]:
                for rest in self.common(after, after_other):
                    yield before + letter + rest, before + other + rest
            yield from self.replaced(after, before + letter)

    def inserted(self, short: int, long: int, at_end: bool, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of a word of ``short`` and one of ``long`` that has one more letter.

        A letter next to an equal one could be inserted on either side of it; only
        the last place counts. ``at_end`` allows a letter after the whole word.
        """
        arcs = self.arcs[short]
        for letter, after in self.arcs[long].items():
            if after or at_end:
                for rest in self.common(short, after):
                    if not rest.startswith(letter):
                        yield before + rest, before + letter + rest
            if letter in arcs:
                yield from self.inserted(arcs[letter], after, at_end, before + letter)


def near_in_group(words: dict[str, tuple[str, int]], size: int, inner: bool) -> Iterator[tuple[str, str, int]]:
    """Near words of one group as (word, near word, its n), both ways round.

    ``words`` maps the part that is not shared to the whole word and its n; parts
    are ``size`` letters long, or one more for words that only take part as the
    longer ones. ``inner`` parts are followed by the shared half.
    """
    short = sorted(part for part in words if len(part) == size)
    long = sorted(part for part in words if len(part) > size)
    if not short:
        return
    acceptor = Acceptor()
    start = acceptor.add(short)
    pairs = [acceptor.replaced(start)]
    if long:
        pairs.append(acceptor.inserted(start, acceptor.add(long), not inner))
    for found in pairs:
        for a, b in found:
            (a, n_a), (b, n_b) = words[a], words[b]
            yield a, b, n_b
            yield b, a, n_a


def _halved(parts: DataFrame) -> DataFrame:
    """Every part under the first and under the second half that it may share with a near one."""
    first = F.floor(F.col("size") / 2).cast("int")
    rest = F.col("size") - first

    def half(side: str, shared: Column, part: Column, size: Column, inner: Column) -> Column:
        key = F.concat("key", F.col("size").cast("string"), F.lit(side), shared)
        key = F.when(F.length(key) > 64, F.sha2(key, 256)).otherwise(key)
        return F.struct(key.alias("key"), part.alias("part"), size.alias("size"), inner.alias("inner"))

    length = F.length("part")
    both = F.array(
        half("<", F.substring("part", F.lit(1), first), F.substring("part", first + 1, length), rest, F.col("inner")),
        half(">", F.substring("part", length - rest + 1, rest), F.substring("part", F.lit(1), length - rest), first, F.lit(True)),
    )
    return parts.select("word", "n", F.explode(both).alias("h")).select("word", "n", "h.*").filter("size > 0")


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``near``, ``near_n`` for all ``words`` (``word`` once each, ``n``) that are one edit apart, both ways."""
    # A word meets words of its own length or one letter more, and those with one letter less.
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    whole = words.select("word", "n", F.lit("").alias("key"), F.col("word").alias("part"), sizes, F.lit(False).alias("inner"))
    parts, ready = _halved(whole.filter("size > 0")), None
    while True:
        groups = parts.filter("size > 1").groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max("size").alias("longest"))
        long = (F.col("longest") > PART_LETTERS) & (F.col("members") > 1)
        crowded = materialize(groups.filter(long | (F.col("members") > group_words)).select("key"))
        if crowded.isEmpty():
            ready = parts if ready is None else ready.unionByName(parts)
            break
        small = parts.join(crowded, "key", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        parts = _halved(parts.join(crowded, "key", "left_semi"))

    def composed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["word", "near", "near_n"]
        group, now, found = {}, None, []
        for frame in frames:
            for key, size, inner, part, word, n in frame.itertuples(index=False, name=None):
                if (key, size, inner) != now:
                    if len(group) > 1:
                        found += near_in_group(group, *now[1:])
                    group, now = {}, (key, size, inner)
                    if len(found) > FLUSH:
                        yield pd.DataFrame(found, columns=columns)
                        found = []
                group[part] = word, n
        if len(group) > 1:
            found += near_in_group(group, *now[1:])
        yield pd.DataFrame(found, columns=columns)

    dealt = ready.select("key", "size", "inner", "part", "word", "n").repartition("key").sortWithinPartitions("key")
    return dealt.mapInPandas(composed, "word string, near string, near_n bigint")


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from each word ends. Links must not form a circle."""
    roots = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(further, "root", "left"))
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.filter("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 5, group_words: int = GROUP_WORDS) -> DataFrame:
    """Every word of ``words`` (``word``, ``n``) with the form that it is a variant of.

    Two words are near if one inserted, deleted or replaced character makes them
    equal. A word's ``form`` is its most frequent near word (of equally frequent
    ones the first in code-point order) if that occurs at least ``ratio`` times as
    often, else NULL; ``ratio`` is 2 or more. ``root`` is the last word when forms
    are followed, the word itself if it has none. Also returned are ``n``,
    ``n_near`` (number of near words) and ``form_n``. Words given several times
    count together; NULL and empty words are left out.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = materialize(words.filter("word <> ''").groupBy("word").agg(F.sum("n").cast("bigint").alias("n")))
    near = near_words(words, group_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    is_form = -F.col("best.order") >= ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n"),
    ))
    roots = last_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
