"""Named jobs over the text tables: ``(spark, root) -> DataFrame``, ``root`` being the folder that holds them.

Each applies one operation of this package to its whole table and adds the
digests and counts that make results easy to compare.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.class_model import score_texts
from tidemark.llm.exact_dups import exact_duplicates
from tidemark.llm.line_runs import drop_repeated_runs
from tidemark.llm.near_dups import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.quality_rules import fit_rules, with_statistics
from tidemark.llm.secrets import find_secrets
from tidemark.llm.sentence_pieces import codec, read_model, token_ids
from tidemark.llm.toxic_spans import fit_spans, toxic_spans
from tidemark.llm.whitening import whiten
from tidemark.llm.word_pieces import token_count
from tidemark.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays for its text."""
    return exact_duplicates(table(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    docs = table(spark, root, "documents")
    path = tokenizer_file("piece_bpe_32k.model", tokenizers)
    model = read_model(docs, path)

    def digests(ids: pd.Series) -> pd.DataFrame:
        decode = codec(model).decode
        return pd.DataFrame(
            [
                (len(x), hashlib.sha256(x.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decode(x).encode()).hexdigest())
                for x in map(np.asarray, ids)
            ],
            columns=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    digest = F.pandas_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digest(token_ids("text", model)).alias("d")).select("doc_id", "d.*")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences: where every piece lies."""
    return pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), keep_ids=False)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    base = ("assign", "access", "hex")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document holds."""
    return drop_repeated_runs(table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Greedy word-piece token count of every document."""
    docs = table(spark, root, "documents")
    model = read_model(docs, tokenizer_file("piece_bpe_32k.model", tokenizers))
    return docs.select("doc_id", token_count("text", model).alias("n_tokens"))


def fold(parts: int = 5) -> Column:
    """Number of the part, 0 to ``parts`` - 1, that a document falls into by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit_rules(docs, table(spark, root, "labels").filter(fold() != 0))
    scored = with_statistics(docs).select("doc_id", (fold() == 0).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a class model of all documents outside the held-out fifth."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return score_texts(docs.select("doc_id", (fold() == 1).alias("held_out"), "text"), docs.filter(fold() != 1))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted on the distinct vectors."""
    whitened = whiten(table(spark, root, "embeddings"))
    # The exact sum has more digits than a long from about ten million distinct vectors on.
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document with its toxic spans, learned from the labels outside the held-out third."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit_spans(docs, table(spark, root, "labels").filter(fold(3) != 1))
    tagged = docs.withColumn("tagged", toxic_spans("text", model))
    scored = tagged.select("doc_id", (fold(3) == 1).alias("held_out"), model.toxicity("tagged").alias("score"), F.col("tagged.spans").alias("spans"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
