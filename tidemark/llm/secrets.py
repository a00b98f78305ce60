"""Secrets in text by a trigram index and regular expressions.

Each rule is a regular expression. From its parsed form follow the trigrams that
every match must contain, as alternatives of trigrams that occur together. The index lists,
for each of those trigrams, the documents that hold it; intersecting the lists
gives the documents worth searching, and only these are matched against the
rule. A rule without mandatory trigrams is matched against every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int, kind:string, rank:int, end:int>>"


# A part of a pattern that would give more alternatives than this is taken as unknown text.
MOST_ALTERNATIVES = 16
UNKNOWN = "\0"


def _texts(parsed) -> set[str]:
    """Lower-case texts, one of which every match of a parsed pattern is; ``UNKNOWN`` stands for any text."""
    texts = {""}
    for kind, value in parsed:
        if kind is syntax.LITERAL and value < 128:
            part = {chr(value).lower()}
        elif kind is syntax.IN and all(k is syntax.LITERAL and c < 128 for k, c in value):
            part = {chr(c).lower() for _, c in value}
        elif kind is syntax.SUBPATTERN:
            part = _texts(value[-1])
        elif kind is syntax.BRANCH:
            part = set().union(*map(_texts, value[1]))
        elif kind is syntax.MAX_REPEAT and value[:2] == (0, 1):
            part = {""} | _texts(value[2])
        elif kind is syntax.MAX_REPEAT and value[0] > 0:
            part = {text + UNKNOWN for text in _texts(value[2])}
        elif kind is syntax.AT:
            part = {""}
        else:
            part = {UNKNOWN}
        if len(texts) * len(part) > MOST_ALTERNATIVES:
            part = {UNKNOWN}
        texts = {before + after for before in texts for after in part}
        if len(texts) > MOST_ALTERNATIVES:
            return {UNKNOWN}
    return texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group whose length counts and the least length.

    A pattern that Python cannot parse gets no index query. Character classes may not be nested.
    """

    kind: str
    pattern: str
    group: int
    least: int

    def queries(self) -> list[list[str]]:
        """The index query: alternatives of trigrams that must all occur; none if a match may hold no known trigram."""
        try:
            texts = _texts(syntax.parse(self.pattern))
        except re.error:
            return []
        found = {frozenset(text[i : i + 3] for i in range(len(text) - 2) if UNKNOWN not in text[i : i + 3]) for text in texts}
        return sorted(sorted(query) for query in found if not any(other < query for other in found)) if all(found) else []


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits holds no fixed text.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
)


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule in a text, in code points, leftmost first and without overlap.

    The text between the matches and the matches themselves alternate, so
    their running lengths give every position.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = found if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        at = done["at"] + F.length(part["gap"])
        end = at + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(at.alias("start"), F.lit(rule.kind).alias("kind"), F.lit(rank).alias("rank"), end.alias("end"))
        long_enough = F.coalesce(F.length(part["counted"]) >= rule.least, F.lit(False))
        spans = F.when(long_enough, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done["spans"])


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``ranks``: the indexed rules whose trigrams a document holds."""
    queries = [(rank, alternative) for rank, rule in enumerate(rules) for alternative in rule.queries()]
    if not queries:
        return docs.select("doc_id", F.array().cast("array<int>").alias("ranks")).filter(F.lit(False))
    trigrams = sorted({t for _, query in queries for t in query})
    lower = F.lower("text")
    present = F.filter(
        F.array(*[F.when(lower.contains(t), F.lit(i)) for i, t in enumerate(trigrams)]), lambda i: i.isNotNull()
    )
    postings = docs.select("doc_id", F.explode(present).alias("trigram"))
    asked = F.create_map(*[
        x for i, t in enumerate(trigrams)
        for x in (F.lit(i), F.array(*[F.lit(q) for q, (_, query) in enumerate(queries) if t in query]))
    ])
    needed = F.array(*[F.lit(len(query)) for _, query in queries])
    rank_of = F.array(*[F.lit(rank) for rank, _ in queries])
    return (
        postings.select("doc_id", "trigram", F.explode(F.element_at(asked, F.col("trigram"))).alias("query"))
        .groupBy("doc_id", "query").agg(F.collect_set("trigram").alias("held"))
        .filter(F.size("held") == F.get(needed, F.col("query")))
        .groupBy("doc_id").agg(F.collect_set(F.get(rank_of, F.col("query"))).alias("ranks"))
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, kind, rank, end) in code points, by start, then in the order of the rules.

    A NULL or empty text has no secrets. Rows that repeat a ``doc_id`` or have
    none are searched one by one like all others; every other column is kept.
    """
    indexed = candidates(docs.select("doc_id", "text"), rules)
    # The given columns stay inside one, so that none can clash with those of the index.
    joined = docs.select(F.struct("*").alias("row")).join(indexed, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    text = F.coalesce("row.text", F.lit(""))
    spans = []
    for rank, rule in enumerate(rules):
        worth = F.array_contains("ranks", rank) if rule.queries() else text.rlike(rule.pattern)
        spans.append(F.when(F.coalesce(worth, F.lit(False)), matches(text, rule, rank)).otherwise(F.array().cast(SPANS)))
    ordered = F.array_sort(F.concat(*spans), lambda a, b: F.when(
        (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["rank"] < b["rank"])), -1
    ).otherwise(F.when((a["start"] == b["start"]) & (a["rank"] == b["rank"]), 0).otherwise(1)))
    return joined.select(*(F.col("row")[name].alias(name) for name in docs.columns if name != "secrets"), ordered.alias("secrets"))


def masked(text: str | Column, secrets: str | Column) -> Column:
    """The text with every secret replaced by its kind in angle brackets; overlapping secrets become one."""
    text = F.col(text) if isinstance(text, str) else text
    secrets = F.col(secrets) if isinstance(secrets, str) else secrets
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        out = F.when(fresh, F.concat(done["out"], between, F.lit("<"), span["kind"], F.lit(">"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    replaced = F.aggregate(secrets, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, replaced).otherwise(text)
