"""Exact, near and line-level duplicates against brute force, on small made-up rows and the sample documents."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm import near_dups
from tidemark.llm.exact_dups import exact_duplicates
from tidemark.llm.line_runs import drop_repeated_runs
from tidemark.llm.near_dups import connected_components, near_duplicates

SCHEMA = "doc_id bigint, text string, label int, kept string, size int, node int"
SPACES = str.maketrans("", "", " \t\n\v\f\r")


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in rows], SCHEMA)


def made_up_rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    base = [rng.choice(words) for _ in range(200)]
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "one two"), (5, "One  two"), (6, "one two three"), (7, "a " * 30_000)]
    for i in range(60):  # a crowded group: each copy has a few words changed
        copy = list(base)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(200)] = rng.choice(words)
        rows.append((100 + i, " ".join(copy)))
    return rows + [(300, " ".join(base)), (301, " ".join(base) + "\n"), (302, " ".join(words))]


def groups(rows, percent=75):
    """Smallest reachable id of every document, comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_rows()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == groups(rows)


def test_edited_copies_that_only_resemble_their_original_are_linked(spark):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(250)]
    rows = [(1000, " ".join(base))]
    for i in range(600):  # made-up copies, each with five words replaced far apart from one another
        copy = list(base)
        for k in range(5):
            copy[k * 50 + rng.randrange(5, 45)] = f"new{i}-{k}"
        rows.append((i if i < 500 else 1000 + i, " ".join(copy)))
    got = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, rows)).collect()}
    assert set(got.values()) == {0} and len(got) == 601


def test_a_group_of_texts_just_below_the_limit_keeps_its_few_links(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_SKETCHES", 50)
    monkeypatch.setattr(near_dups, "BLOCK_BYTES", 100_000)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(250)]

    def edited(words, i, edits):
        copy = list(words)
        for k in range(edits):
            copy[k * (250 // edits) + rng.randrange(5, 250 // edits - 5)] = f"new{i}-{k}"
        return copy

    # Made-up texts that resemble one another by about 0.65; a few have a closer relative somewhere in the group.
    texts = [edited(base, i, 5) for i in range(200)]
    texts += [edited(texts[i * 20], f"{i}b", 3) for i in range(10)]
    rows = [(rng.randrange(10**9), " ".join(words)) for words in texts]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == groups(rows) and 150 < len({group for _, group in got.values()}) < 210


def test_near_duplicates_of_sample_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == groups([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_exact_duplicates_equal_grouping(spark):
    rows = [*made_up_rows(), (8, "onetwo"), (9, "one\ttwo"), (9, "one\ttwo")]
    by_text = defaultdict(list)
    for i, text in rows:
        by_text[(text or "").translate(SPACES)].append((-len(text or ""), i))
    want = sorted(
        (i, min(same)[1], len(same), i == min(same)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, same in by_text.items() for _, i in same
    )
    assert sorted(map(tuple, exact_duplicates(frame(spark, rows)).collect())) == want


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, drop_repeated_runs])
def test_rows_without_id_and_empty_tables(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    rows = [(None, "a b c d e f"), (None, None), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    assert operator(frame(spark, rows)).count() == len(rows)


def test_a_row_without_id_links_with_nothing(spark):
    got = near_duplicates(frame(spark, [(None, "a b c d e f"), (4, "a b c d e f"), (5, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (4, 4, True), (5, 4, False)]


def test_later_runs_go_and_first_ones_stay(spark):
    passage = "\n".join(f"line {i} of a passage that several texts have in common" for i in range(4))
    long_line = " ".join(f"word{i}" for i in range(30))
    rows = [
        (1, f"start\n{passage}\nend"), (2, f"other\n{passage}\nfinish"), (3, f"x\n{long_line}"), (4, f"{long_line}\ny\n\nz"),
        (5, "line 1 of a passage that several texts have in common"), (6, passage), (7, None), (8, ""),
    ]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_runs(frame(spark, rows)).collect()}
    assert got == {
        1: (rows[0][1], 6, 0), 2: ("other\nfinish", 6, 4), 3: (rows[2][1], 2, 0), 4: ("y\n\nz", 4, 1),
        5: (rows[4][1], 1, 0), 6: ("", 4, 4), 7: (None, 0, 0), 8: ("", 1, 0),
    }


def test_short_paragraphs_between_blank_lines_are_found(spark):
    passage = [f"paragraph {i} of a text in common" for i in range(6)]
    rows = [(1, "\n\n".join(["start", *passage, "end"])), (2, "\n\n".join(["other", *passage, "finish"])), (3, "\n".join(passage))]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_runs(frame(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other\n\n\nfinish", 11), 3: ("", 6)}


def test_runs_are_found_whatever_held_their_lines_before(spark):
    """Against a plain search for every run of 25 words or more that one earlier place holds."""
    rng = random.Random(3)
    stock = [" ".join(f"w{i}x{k}" for k in range(rng.choice([1, 4, 8, 12, 30]))) for i in range(40)]
    rows = []
    for i in range(60):
        start = rng.randrange(30)
        rows.append((i, "\n".join([*rng.choices(stock, k=3), *stock[start : start + rng.randrange(9)], f"own {i}"])))
    texts = [text.split("\n") for _, text in rows]
    want = {}
    for i, lines in enumerate(texts):
        gone = set()
        for j, source in enumerate(texts[: i + 1]):
            for a in range(len(lines)):
                for b in range(len(source) if j < i else a):
                    n = 0
                    while a + n < len(lines) and b + n < len(source) and lines[a + n] == source[b + n]:
                        n += 1
                    if sum(len(x.split()) for x in lines[a : a + n]) >= 25:
                        gone |= set(range(a, a + n))
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert {r.doc_id: r.text for r in drop_repeated_runs(frame(spark, rows)).collect()} == want


def test_components_of_few_links_leave_few_parts(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 50), (50, 45)], "a bigint, b bigint").repartition(16)
    coalesced = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesced)
    spark.conf.set(coalesced, "false")
    try:
        labels = connected_components(links)
        assert labels.rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(coalesced, before)
    assert {r.node: r.label for r in labels.collect()} == dict.fromkeys(range(21), 0) | dict.fromkeys((40, 45, 50), 40)
