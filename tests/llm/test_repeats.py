"""Periodic runs, against trying every period at every place."""

import random

import numpy as np

from friendmesh.llm.repeats import find_runs, periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, root = end + period - start, words[start : start + period]
            shorter = any(period % p == 0 and root == root[:p] * (period // p) for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_every_period():
    rng = random.Random(12)
    for _ in range(1500):
        words = []
        while len(words) < rng.choice([4, 30, 150]):
            root = rng.choices(range(rng.choice([1, 2, 3, 40])), k=rng.randint(1, 18))
            words += (root * rng.randint(1, 6))[: -rng.randint(1, len(root)) or None]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == every_run(words)


def test_structured_sequences_without_long_runs():
    bits = [bin(i).count("1") % 2 for i in range(1 << 12)]  # no word comes three times in a row with one period
    assert len(find_runs(np.array(bits))) == 0
    assert find_runs(np.zeros(5, np.int64)).tolist() == [] and find_runs(np.zeros(6, np.int64)).tolist() == [[0, 6, 1]]


def test_texts_keep_one_round(spark):
    rows = [
        (1, "So  it goes\non and on and on and on and ON.", "a"),
        (2, "no no no no no", "a"),
        (2, "no no no no no", "a"),
        (3, "\xa0 x" * 3, None),
        (4, None, None),
        (5, " \n", None),
        (None, "a b " * 50_000 + "c", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in periodic_runs(docs).collect()}
    assert got == {
        (1, ((3, 8, 2),), "So it goes on and ON."),
        (2, (), "no no no no no"),
        (3, (), "\xa0 x\xa0 x\xa0 x"),
        (4, (), ""),
        (5, (), ""),
        (None, ((0, 100_000, 2),), "a b c"),
    }
    assert periodic_runs(docs).count() == len(rows) and periodic_runs(docs.limit(0)).count() == 0
