"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from tidemark.llm.spelling import count_letter_runs, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words, ratio):
    forms, out = {}, {}
    for word, n in words.items():
        close = sorted((-m, other) for other, m in words.items() if near(word, other))
        form = close[0] if close and -close[0][0] >= ratio * n else (None, None)
        forms[word] = form[1]
        out[word] = [n, len(close), form[1], -form[0] if form[0] else None]
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out[word].append(root)
    return out


def made_up_words(seed, letters, longest, count):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(1, longest))): rng.choice([1, 2, 5, 5, 30, 200, 2000]) for _ in range(count)}
    return words | {"a" * n: 5**n for n in range(1, 8)}


@pytest.mark.parametrize("letters, longest, count, group_words", [("ab", 7, 300, 20_000), ("abcdé😀", 5, 900, 20), ("ab", 9, 500, 5)])
def test_equals_comparison_of_all_pairs(spark, letters, longest, count, group_words):
    words = made_up_words(count, letters, longest, count)
    rows = [(word, n, "x") for word, n in words.items()] + [(None, 3, "x"), ("", 9, "x")]
    frame = spark.createDataFrame(rows, "word string, n bigint, near string")
    got = {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in spelling_variants(frame, 5, group_words).collect()}
    assert got == plain(words, 5)


def test_very_long_words(spark):
    long = "lorem" * 1000
    words = {long: 100, long[:2000] + "x" + long[2000:]: 1, "x" + long: 2, long[:-1] + "x": 3, long + "mm": 1000, "other" * 1000: 1}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n int")).collect()
    assert {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in got} == plain(words, 5)


def test_counts_runs_of_letters(spark):
    texts = [None, "", "Été ÉTÉ été d'été", "Word2word WORD", "x" * 100_000 + " word"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in count_letter_runs(docs).collect()}
    assert got == Counter(["Été", "ÉtÉ", "été", "d", "été", "word", "word", "word", "x" * 100_000, "word"])


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants(count_letter_runs(empty)).count() == 0
    repeated = spark.createDataFrame([("abc", 1), ("abc", 2)], "word string, n int")
    assert [tuple(r) for r in spelling_variants(repeated).collect()] == [("abc", None, "abc", 3, 0, None)]
