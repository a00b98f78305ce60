"""Prepare a document table for language-model training.

Each stage takes the documents that the stage before it left and returns them
with its own decisions applied; the last one returns packed training
sequences. ``run`` writes every stage's result to the cluster's shared folder
before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_dups import exact_duplicates
from tidemark.llm.near_dups import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.quality_rules import fit_rules, with_statistics
from tidemark.llm.queries import table, tokenizer_file
from tidemark.llm.secrets import find_secrets, masked
from tidemark.session import materialize, run_folder

# Least score of a document that stays.
GOOD = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a number of its own, ``row``: its id, where that is given and not repeated.

    Other rows are written down with their new numbers, so that a lost executor cannot change them.
    """
    doc = F.struct(*docs.columns).alias("doc")
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    unclear = materialize(ids.filter("n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("id")))
    if unclear.isEmpty():
        return docs.select(F.col("doc_id").alias("row"), doc)
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    below = min(docs.agg(F.min("doc_id")).first()[0] or 0, 0) - 1
    fresh = docs.join(unclear, same, "left_semi").select((below - F.monotonically_increasing_id()).alias("row"), doc)
    return docs.join(unclear, same, "left_anti").select(F.col("doc_id").alias("row"), doc).unionByName(materialize(fresh))


def _distinct(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of each group that ``find`` sees in the texts; ids may be missing or repeated."""
    rows = _numbered(docs)
    kept = find(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))).filter("kept")
    return rows.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept, learned from the labelled ones among them.

    Each row is judged by its own text; a missing one counts as empty. Without any label all stay.
    """
    model = fit_rules(docs, table(spark, sf_dir, "labels"))
    return with_statistics(docs).filter(model.score() >= GOOD).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of texts that are equal but for white space; missing and empty texts are one group."""
    return _distinct(docs, exact_duplicates)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates; a text without words is no duplicate."""
    return _distinct(docs, near_duplicates)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind; ``n_chars`` follows the new text.

    A missing text stays missing, with no length.
    """
    found = find_secrets(docs).withColumn("text", masked("text", "secrets"))
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4,096; an empty text is its end token."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. An empty table gives an empty result."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
