"""Toxic spans: the chain against all its paths, and a tagger fitted on made-up documents."""

from itertools import product

import numpy as np
import pytest

from tidemark.llm.queries import fold
from tidemark.llm.toxic_spans import NEVER, SpanModel, chain_odds, fit_spans, toxic_spans


def test_marginals_equal_sums_over_all_paths():
    rng = np.random.default_rng(5)
    moves = np.exp(rng.normal(size=(2, 2)))
    moves[0, 0] = 1.0
    own = rng.normal(size=14)
    breaks = np.array([0, 1, 7, 9, 13])  # an empty line, and lines of five, one and three words
    own[breaks] = NEVER
    past, future = chain_odds(own, breaks, moves)
    got = 1 / (1 + np.exp(-(past + future)))
    for a, b in zip(breaks, breaks[1:]):
        total, toxic = 0.0, np.zeros(b - a - 1)
        for states in product((0, 1), repeat=b - a - 1):
            path = (0, *states, 0)
            weight = np.exp(sum(own[a + 1 : b] * np.array(states))) * np.prod([moves[s, t] for s, t in zip(path, path[1:])])
            total += weight
            toxic += weight * np.array(states)
        assert np.allclose(got[a + 1 : b], toxic / total)


def made_up_documents(spark, count=600):
    """Invented sentences; every third one has words from an invented list of slurs."""
    rng = np.random.default_rng(1)
    plain = [f"{a}{b}" for a in ("lor", "ips", "dol", "amet", "con") for b in ("em", "um", "or", "it", "ad", "is")]
    slurs = [f"grobz{end}" for end in ("a", "ik", "ot", "um")]
    rows, labels = [], []
    for i in range(count):
        words = list(rng.choice(plain, 40))
        if i % 3 == 0:
            for at in rng.choice(40, 3, replace=False):
                words[at] = str(rng.choice(slurs))
        rows.append((i, " ".join(words[:20]) + ".\n" + " ".join(words[20:])))
        labels.append((i, int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_tags_slurs_and_odd_texts(spark):
    docs, labels = made_up_documents(spark)
    model = fit_spans(docs, labels.filter("doc_id % 5 > 0"))
    texts = [None, "", "\n\n", "grobzik", "Lorem é😀 Grobzot grobza ipsum", "lorem dolad. " * 20_000 + "grobzum", "lorem ipsum"]
    odd = spark.createDataFrame([(i if i % 2 else None, text, i) for i, text in enumerate(texts)], "doc_id int, text string, tagged int")
    found = odd.withColumn("t", toxic_spans("text", model)).withColumn("score", model.toxicity("t")).orderBy("tagged").collect()
    assert [r.text for r in found] == texts
    assert [[(s.start, s.end) for s in r.t.spans] for r in found] == [[], [], [], [(0, 7)], [(9, 23)], [(260_000, 260_007)], []]
    assert [r.score for r in found[:3]] == [0.0] * 3 and found[3].score > 0.7 and found[4].score > 0.7 and found[6].score < 0.1
    held_out = docs.join(labels, "doc_id").filter("doc_id % 5 = 0").withColumn("s", model.toxicity(toxic_spans("text", model)))
    assert held_out.filter((model.toxicity(toxic_spans("text", model)) >= 0.7) != (held_out.toxic == 1)).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, None), (9, 1)]])
def test_without_toxic_words_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id bigint, text string")
    model = fit_spans(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert isinstance(model, SpanModel)
    assert [r.s < 0.5 for r in docs.select(model.toxicity(toxic_spans("text", model)).alias("s")).collect()] == [True] * 3
    assert docs.limit(0).select(toxic_spans("text", model)).count() == 0


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = fit_spans(docs, labels.filter(fold(3) != 1))
    scored = docs.select("doc_id", model.toxicity(toxic_spans("text", model)).alias("s")).join(labels.filter(fold(3) == 1), "doc_id").collect()
    toxic = [r for r in scored if r.toxic]
    assert sum(r.s >= 0.7 for r in toxic) / len(toxic) > 0.8
    assert sum(r.s >= 0.7 for r in scored if not r.toxic) <= 2
