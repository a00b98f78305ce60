"""Remove runs of lines that repeat earlier text, by hashes of short line sequences.

Blank lines do not count. From each line the shortest sequence with enough words
is taken, once forwards and once backwards. Every run worth deleting is covered
by such sequences, and they are the same wherever the run occurs, so a line goes
exactly when one of its sequences has occurred before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

# Fewest words of a run worth deleting; a single line of this length is one.
MIN_WORDS = 25


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the runs of lines that occurred before; adds ``n_lines`` and ``n_dropped``.

    Earlier means a smaller ``doc_id``, or a smaller line number in the same
    text. Lines are equal when they are after trimming spaces. A text that
    only repeats others becomes empty; a NULL text stays NULL with no lines. Rows
    that agree in ``doc_id`` and text count as one document and keep or lose
    the same lines; a row without id comes before all others. Blank lines may
    differ between a run and its repeat; those between deleted lines go too.
    Other columns are kept.
    """
    base = docs.withColumn("_doc", F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("digest")))
    lines = F.split("text", "\n", -1)
    parts = F.transform(lines, lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(F.trim(x)).alias("h"), F.size(F.filter(F.split(x, " "), lambda word: word != "")).alias("w"),
    ))
    full = F.filter(parts, lambda part: part["w"] > 0)
    texts = base.select("_doc", full.alias("parts")).dropDuplicates(["_doc"])
    numbered = texts.select("_doc", F.posexplode("parts").alias("place", "part")).select("_doc", "place", "part.*")
    in_order = Window.partitionBy("_doc").orderBy("place")
    counted = numbered.withColumn("through", F.sum("w").over(in_order)).withColumn("before", F.col("through") - F.col("w"))
    # A line belongs to a sequence while the lines between it and the start hold too few words.
    ahead = Window.partitionBy("_doc").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("_doc").orderBy("through").rangeBetween(1 - min_words, 0)

    def sequence(frame):
        return F.struct(
            F.xxhash64(F.collect_list("h").over(frame)).alias("mark"), F.sum("w").over(frame).alias("words"),
            F.min("place").over(frame).alias("first"), F.max("place").over(frame).alias("last"),
        )

    marks = (
        counted.select("_doc", sequence(ahead).alias("ahead"), sequence(back).alias("back"))
        .select("_doc", F.explode(F.array_distinct(F.array("ahead", "back"))).alias("it")).select("_doc", "it.*")
        .filter(F.col("words") >= min_words).drop("words")
    )
    # Written out so that the join below can split the rows of a very common line.
    seen = materialize(
        marks.groupBy("mark").agg(F.min(F.struct("_doc", "first")).alias("source"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    later = marks.join(seen, "mark").filter((F.col("_doc") != F.col("source._doc")) | (F.col("first") != F.col("source.first")))
    places = later.groupBy("_doc").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("places"))
    gone = places.join(texts, "_doc").select("_doc", F.explode("places").alias("place"), F.col("parts.line").alias("at"))
    here, following = F.get("at", F.col("place")), F.get("at", F.col("place") + 1)
    next_gone = F.lead("place").over(in_order) == F.col("place") + 1
    dropped = (
        gone.select("_doc", F.sequence(here, F.when(next_gone, following - 1).otherwise(here)).alias("lines"))
        .groupBy("_doc").agg(F.flatten(F.collect_list("lines")).alias("_dropped"))
    )
    joined = base.join(dropped, "_doc", "left")
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.transform(F.array_except(every, F.col("_dropped")), lambda i: F.get(lines, i))
    return joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)),
        "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
    }).drop("_doc", "_dropped")
