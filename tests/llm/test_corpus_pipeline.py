"""The stages of the training-text pipeline, one after another on made-up documents."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def tables(spark, tmp_path):
    """Invented documents with repeated rows, missing ids and texts, junk, near copies and a made-up credential."""
    rng = random.Random(2)

    def prose(size):
        return ". ".join(" ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(9)).capitalize() for _ in range(size))

    texts = [(i, prose(12)) for i in range(60)]
    junk = [(i, "$$ %% ## !! " * rng.randint(20, 60)) for i in range(100, 160)]
    long = texts[0][1]
    odd = [
        (1, texts[1][1]), (1, texts[1][1]),            # the same row three times
        (None, texts[2][1]), (None, "Only here. " + prose(12)),
        (70, long + " one more word"), (71, texts[3][1].replace(" ", "\n")),
        (72, prose(12) + " password = hunter2hunter2"), (73, None), (74, ""),
    ]
    rows = [(i, t, "en", "web", len(t) if t is not None else None) for i, t in texts + junk + odd]
    labels = [(i, 1, 0) for i in range(40)] + [(i, 0, 0) for i in range(100, 140)] + [(None, 1, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), texts


def test_each_stage_keeps_what_it_should(spark, tables):
    root, texts = tables
    docs, after = spark.read.parquet(f"{root}/documents.parquet"), {}
    for number, (name, stage) in enumerate(P.STAGES):
        stage(spark, docs, root).write.parquet(f"{root}/stage{number}")
        docs = spark.read.parquet(f"{root}/stage{number}")
        after[name] = docs.collect()
        if name != "packing":
            assert docs.schema.simpleString() == spark.read.parquet(f"{root}/documents.parquet").schema.simpleString()
    good = [r for r in after["quality"] if r.text]
    assert len(good) == 60 + 7 and not any("$$" in r.text for r in good)
    exact = [r for r in after["exact duplicates"] if r.text]
    assert len(exact) == 60 + 3 and len({"".join(r.text.split()) for r in exact}) == len(exact)
    near = [r for r in after["near duplicates"] if r.text]
    assert len(near) == 60 + 2 and sum(texts[0][1] in r.text for r in near) == 1
    secrets = [r for r in after["secrets"] if r.text]
    assert len(secrets) == len(near) and not any("hunter2" in r.text for r in secrets)
    assert sum("<assign>" in r.text for r in secrets) == 1 and all(r.n_chars == len(r.text) for r in secrets)
    pieces = after["packing"]
    assert sum(p.start == 0 for p in pieces) == len(after["secrets"])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
