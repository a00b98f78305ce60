"""Exact duplicates by sorting document contents.

Texts are range-partitioned by sampled splitters over their first normalized
bytes (a digest splits texts that start alike), sorted inside each partition,
and equal neighbours, compared in full, form one group. A salt in the key
spreads the copies of a popular text over several partitions; the parts
are then joined by digest, on one short row per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
SALTS = 64


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when identical after deleting ASCII white space; NULL
    counts as empty. Of equal texts the row with the longest original text
    stays, of those the one with the smallest ``doc_id``. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A NULL ``doc_id`` sorts after every other; rows that repeat an id and are
    chosen to stay are all marked ``kept``. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.length(text).alias("size"), F.translate(text, WHITE_SPACE, "").alias("body"))
    keyed = keyed.select(
        "*",
        F.substring("body", 1, 8).alias("head"),
        F.xxhash64("body").alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    )
    dealt = keyed.repartitionByRange("head", "digest", "salt")
    equal = Window.partitionBy("head", "digest", "salt", "body")
    best_first = [F.col("size").desc(), F.col("doc_id").asc_nulls_last()]
    parts = materialize(
        dealt.select(
            "doc_id", "salt", "size", "body",
            F.row_number().over(equal.orderBy(*best_first)).alias("place"),
            F.count(F.lit(1)).over(equal).alias("part_size"),
        ).select("doc_id", "salt", "size", "place", "part_size", F.sha2("body", 256).alias("text_sha256"))
    )
    # One row per text and salt from here on, so the parts of a popular text stay few.
    same = Window.partitionBy("text_sha256")
    groups = parts.filter("place = 1").select(
        "text_sha256", "salt",
        F.first("doc_id").over(same.orderBy(*best_first).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("keep_id"),
        F.sum("part_size").over(same).alias("group_size"),
    )
    return parts.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
