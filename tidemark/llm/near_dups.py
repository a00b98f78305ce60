"""Near-duplicate groups of documents by b-bit MinHash.

Every text becomes a set of five-word shingles. The minima of 240 hash
functions are used twice: groups of five form 48 band keys that bring similar
documents into a common bucket, and the two lowest bits of each minimum are
packed into a 60-byte sketch. Bit counts over two sketches, corrected for
chance agreement, discard most candidate pairs before the rest are confirmed
on their full shingle sets.

A pair at the similarity limit of 0.75 shares no bucket with a probability of
about two in a million. Documents with equal sets count once. Two passes whose
work is linear in a bucket's size compare each document with one hub: first the
member that shares most buckets with others, as an original does among its
edited copies, then the one with most links. What a bucket still holds apart is
compared completely, so that no link depends on luck: first the sketches, whose
similar pairs only say which groups belong in one district, then the full sets
of each district. Both steps take blocks of bounded size, compare inside a task and
return no more links than it takes to connect the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import U64, shingle_set
from tidemark.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 48, 5
MINIMA = BANDS * ROWS
LOW_BITS = 2
SKETCH_LONGS = -(-MINIMA // 64)
# Least estimated similarity worth an exact comparison: six standard errors below the limit.
ESTIMATE_MARGIN = 0.2
# Sketches, and bytes of full sets, on either side of a block that one task compares.
BLOCK_SKETCHES = 2000
BLOCK_BYTES = 3_000_000
# Shingles that are compared at a time.
COLUMNS = 1024
# Links that a task gathers before it hands them on.
FLUSH = 100_000
# Links between documents for each task that follows them.
TASK_LINKS = 100_000
Columns = dict[str, np.ndarray]

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**63, MINIMA, dtype=U64) * U64(2) + U64(1)
_SHIFTS = _rng.integers(0, 2**63, MINIMA, dtype=U64)
_BAND_FACTORS = _rng.integers(0, 2**63, (BANDS, ROWS), dtype=U64) * U64(2) + U64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a shingle set."""
    out = np.full(MINIMA, U64(2**64 - 1))
    for i in range(0, len(shingles), 128):
        np.minimum(out, (shingles[i : i + 128, None] * _FACTORS + _SHIFTS).min(axis=0), out=out)
    return out


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band, different between bands."""
    rows = low.reshape(BANDS, ROWS)
    keys = ((rows ^ (rows >> U64(32))) * _BAND_FACTORS).sum(axis=1, dtype=U64)
    return (keys ^ (keys >> U64(29))).view(np.int64)


def sketch(low: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima as bit planes: first every lowest bit, then every second one."""
    planes = []
    for bit in range(LOW_BITS):
        # High bits of the product are the random ones; take the "low" bits from there.
        bits = ((low >> U64(40 + bit)) & U64(1)).astype(np.uint8)
        packed = np.packbits(np.pad(bits, (0, SKETCH_LONGS * 64 - MINIMA)))
        planes.append(packed.view(np.int64))
    return np.concatenate(planes)


PROFILE = "n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>"


def profile_texts(text: pd.Series) -> pd.DataFrame:
    """Set size, set digest, band keys and sketch of each text."""
    rows = []
    for value in text:
        shingles = shingle_set(value, SHINGLE_WORDS)
        if len(shingles):
            low = minima(shingles)
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(low), sketch(low)))
        else:
            rows.append((0, None, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "sketch"])


def shingle_bytes(text: pd.Series) -> pd.Series:
    """The full shingle set of each text as packed sorted hashes."""
    return text.map(lambda value: shingle_set(value, SHINGLE_WORDS).tobytes(), na_action=None)


def common_shingles(left: pd.Series, right: pd.Series) -> pd.Series:
    """Number of hashes that two packed shingle sets share."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a, U64), np.frombuffer(b, U64)
        short, long = (a, b) if len(a) <= len(b) else (b, a)
        at = np.minimum(np.searchsorted(long, short), len(long) - 1)
        out.append(int((long[at] == short).sum()))
    return pd.Series(out, dtype="int64")


def estimated_similarity(a: str | Column, b: str | Column) -> Column:
    """Similarity of two sketches from their differing bits, corrected for chance agreement."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    differing = sum(
        F.bit_count(
            F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
            .bitwiseOR(F.get(a, F.lit(SKETCH_LONGS + i)).bitwiseXOR(F.get(b, F.lit(SKETCH_LONGS + i))))
        )
        for i in range(SKETCH_LONGS)
    )
    chance = 1 / 2**LOW_BITS
    return ((F.lit(MINIMA) - differing) / F.lit(float(MINIMA)) - F.lit(chance)) / F.lit(1 - chance)


def similar_sketches(x: Columns, y: Columns, least: float, percent: int) -> Iterator[np.ndarray]:
    """For each row of ``x`` which rows of ``y`` may be similar, by sketch and set size."""
    ys, y_sizes = np.stack(y["sketch"]), y["n_shingles"]
    most = MINIMA * (1 - 2.0**-LOW_BITS) * (1 - least)
    for one, size in zip(x["sketch"], x["n_shingles"]):
        bits = ys ^ one
        differing = np.bitwise_count(bits[:, :SKETCH_LONGS] | bits[:, SKETCH_LONGS:]).sum(axis=1)
        sized = 100 * np.minimum(size, y_sizes) >= percent * np.maximum(size, y_sizes)
        yield (differing <= most) & sized


def similar_sets(x: Columns, y: Columns, percent: int) -> Iterator[np.ndarray]:
    """For each row of ``x`` which rows of ``y`` are similar, by their full shingle sets."""
    sets = [np.frombuffer(value, U64) for value in [*x["shingles"], *y["shingles"]]]
    left = len(x["shingles"])
    sizes = np.array([len(one) for one in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    # Only shingles on both sides count.
    on_left, on_right = (np.bincount(column[side], minlength=column.max() + 1) > 0 for side in (owner < left, owner >= left))
    number = np.cumsum(on_left & on_right) - 1
    shared = (on_left & on_right)[column]
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((left, len(sets) - left), np.float32)
    for start in range(0, int(number[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds[:left] @ holds[left:].T
    union = sizes[:left, None] + sizes[None, left:] - common
    yield from 100 * common.astype(float) >= percent * union.astype(float)


def connecting_links(x: Columns, y: Columns, similar: Iterator[np.ndarray]) -> list[tuple[int, int]]:
    """As few labels of similar rows, in pairs, as connect all of them."""
    links = []
    labels, numbers = np.unique(np.concatenate((x["label"], y["label"])), return_inverse=True)
    x_groups, y_groups = numbers[: len(x["label"])], numbers[len(x["label"]) :]
    merged = np.arange(len(labels))
    for group, alike in zip(x_groups.tolist(), similar):
        own = merged[group]
        found = np.flatnonzero(alike & (merged[y_groups] != own))
        if len(found):
            others, first = np.unique(merged[y_groups[found]], return_index=True)
            links += [(int(labels[group]), other) for other in labels[y_groups[found[first]]].tolist()]
            merged[np.isin(merged, others)] = own
    return links


def consecutive(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[Columns]:
    """The columns of every run of rows with equal whole numbers as ``key``."""
    waiting, last = [], None
    for frame in frames:
        if not len(frame):
            continue
        columns = {name: frame[name].to_numpy() for name in frame}
        keys = np.stack([columns[name] for name in key], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(frame)]
        for start, end in zip(cuts, cuts[1:]):
            now = tuple(keys[start].tolist())
            if waiting and now != last:
                yield {name: np.concatenate([part[name] for part in waiting]) for name in waiting[0]}
                waiting = []
            waiting.append({name: values[start:end] for name, values in columns.items()})
            last = now
    if waiting:
        yield {name: np.concatenate([part[name] for part in waiting]) for name in waiting[0]}


def block_links(rows: DataFrame, key: str, weight: Column, limit: int, columns: list[str],
                similar: Callable[[Columns, Columns], Iterator[np.ndarray]]) -> DataFrame:
    """Pairs ``a``, ``b`` of labels that connect all similar rows with a common ``key``.

    Rows outside the largest label of a key are compared with all its rows, in
    blocks whose two sides weigh about ``limit`` each.
    """
    parts = rows.groupBy(key, "label").agg(F.sum(weight).alias("own"))
    main = parts.groupBy(key).agg(F.max_by("label", F.struct("own", "label")).alias("main"), F.sum("own").alias("all"), F.max("own").alias("most"))
    main = main.filter("all > most").select(
        key, "main", F.ceil((F.col("all") - F.col("most")) / limit).alias("across"), F.ceil(F.col("all") / limit).alias("down")
    )
    rows = rows.join(main, key)

    def side(left: bool, own: str, other: str) -> DataFrame:
        return rows.filter(F.col("label") != F.col("main") if left else F.lit(True)).select(
            key, F.pmod(F.xxhash64("node"), own).alias(own), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other),
            F.lit(left).alias("left"), "node", "label", *columns,
        )

    block = [key, "across", "down"]
    blocks = side(True, "across", "down").unionByName(side(False, "down", "across")).repartition(*block).sortWithinPartitions(*block)

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = []
        for rows in consecutive(frames, block):
            x, y = ({name: values[rows["left"] == left] for name, values in rows.items()} for left in (True, False))
            if len(x["node"]) and len(y["node"]):
                links += connecting_links(x, y, similar(x, y))
            if len(links) > FLUSH:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        yield pd.DataFrame(links, columns=["a", "b"])

    return blocks.mapInPandas(compared, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (columns ``a``, ``b``), which each pass reads again.

    Labels spread over links and then jump to their own label's label, so long
    chains settle in a logarithmic number of passes. Tasks are as many as the
    links call for: however many parts these come in, a few of them leave few
    files, and their labels go to each task whole.
    """
    tasks = 1 + links.count() // TASK_LINKS
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    both = both.select("l.*").coalesce(tasks)

    def held(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if tasks == 1 else table

    first = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    labels = materialize(first.select("node", F.least("node", "m").alias("label")).coalesce(tasks))
    while True:
        spread = (
            both.join(held(labels.select(F.col("node").alias("b"), "label")), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        nearer = spread.join(held(labels), "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jumped = nearer.join(held(labels.select(F.col("node").alias("via"), F.col("label").alias("far"))), "via", "left")
        step = materialize(jumped.select("node", "old", F.least("via", F.coalesce("far", "via")).alias("label")).coalesce(tasks))
        labels = step.select("node", "label")
        if step.filter(F.col("old") != F.col("label")).isEmpty():
            return labels


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document with its near-duplicate group.

    Two documents are linked when their sets of five-word shingles (A-Z
    lower-cased, words split at ASCII white space) overlap by at least
    ``percent`` of their union; groups are what links connect. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and
    ``kept`` (true for that one document).

    A text without words links with nothing, nor does a row without id: its
    ``component_id`` is NULL and it is kept. Rows that repeat an id count as
    one document. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    profile = F.pandas_udf(profile_texts, PROFILE)
    packed_set = F.pandas_udf(shingle_bytes, "binary")
    n_common = F.pandas_udf(common_shingles, "bigint")
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    profiles = materialize(docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*"))
    sets = profiles.filter(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    members = sets.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = sets.join(members.select(F.col("node").alias("doc_id"), "set_key", "copies"), ["doc_id", "set_key"])

    buckets = nodes.select(F.col("doc_id").alias("node"), "copies", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialize(buckets.join(crowded, "bucket"))

    touched = shared.select(F.col("node").alias("doc_id")).distinct()
    full = materialize(
        docs.join(touched, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), packed_set("text").alias("shingles"))
    )
    sketches = materialize(
        sets.join(touched, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "n_shingles", "sketch").dropDuplicates(["node"])
    )

    def with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        left = table.select(F.col("node").alias("a"), F.col(value).alias("_a"))
        right = table.select(F.col("node").alias("b"), F.col(value).alias("_b"))
        return pairs.join(left, "a").join(right, "b")

    def alike(a: str, b: str) -> Column:
        return estimated_similarity(a, b) >= F.lit(percent / 100 - ESTIMATE_MARGIN)

    def confirmed(pairs: DataFrame) -> DataFrame:
        union = (F.octet_length("_a") + F.octet_length("_b")) / 8 - F.col("common")
        sized = with_both(pairs.distinct(), full, "shingles").withColumn("common", n_common("_a", "_b"))
        return materialize(sized.filter(100 * F.col("common") >= percent * union).select("a", "b"))

    def unconnected(labels: DataFrame) -> DataFrame:
        """Links between similar documents that share a bucket and are not connected by ``labels``."""
        named = sketches.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        near = block_links(
            shared.select("bucket", "node").join(named, "node"), "bucket", F.lit(1), BLOCK_SKETCHES, ["n_shingles", "sketch"],
            lambda x, y: similar_sketches(x, y, percent / 100 - ESTIMATE_MARGIN, percent),
        )
        near = materialize(near.distinct())
        if near.isEmpty():
            return near
        districts = connected_components(near).select(F.col("node").alias("label"), F.col("label").alias("district"))
        rows = named.select("node", "label").join(districts, "label").join(full, "node")
        return materialize(block_links(
            rows, "district", F.octet_length("shingles"), BLOCK_BYTES, ["shingles"], lambda x, y: similar_sets(x, y, percent)
        ))

    def with_hubs(scores: DataFrame) -> DataFrame:
        """Each document with the member of its buckets that has the highest ``score``."""
        best = shared.join(scores, "node").groupBy("bucket").agg(F.max(F.struct("score", (-F.col("node")).alias("id"))).alias("hub"))
        pairs = shared.join(best, "bucket").groupBy("node").agg((-F.max("hub")["id"]).alias("hub")).filter("node <> hub")
        pairs = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        return with_both(pairs, sketches, "sketch").filter(alike("_a", "_b")).select("a", "b")

    links = confirmed(with_hubs(shared.groupBy("node").agg(F.sum("n").alias("score"))))
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("score"))
    links = links.unionByName(confirmed(with_hubs(degrees).join(links, ["a", "b"], "left_anti")))
    labels = connected_components(links)
    found = unconnected(labels)
    if not found.isEmpty():
        labels = connected_components(links.unionByName(found))

    grouped = members.join(labels, "node", "left").select("set_key", F.coalesce("label", "node").alias("component_id"))
    out = profiles.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
