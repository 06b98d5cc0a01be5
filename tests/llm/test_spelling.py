"""Spelling variants, against comparing every two words."""

import random
from collections import Counter

import pytest

from friendmesh.llm import spelling
from friendmesh.llm.spelling import common_grams, count_words, last_forms, spelling_variants, variable_grams


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts[forms[w]] if w in forms else None) for w, n in counts.items()}


@pytest.mark.parametrize("limit", [1, 1000])
def test_variants_equal_comparing_every_two_words(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "LEAST_LIMIT", limit)
    rng = random.Random(limit)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("aéb", k=rng.randint(7, 10)))
        for _ in range(6):  # words made up for the test, with slips of the pen
            at = rng.randrange(len(word))
            slip = rng.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :], word])
            if len(slip) >= 7:
                counts[slip] = rng.choice([2, 3, 30, 400, 5000])
    words = spark.createDataFrame([(w, n, n) for w, n in counts.items()], "word string, n long, near long")
    assert {tuple(r) for r in spelling_variants(words).collect()} == expected(counts)


def test_grams_that_an_edit_spares_are_found_in_the_other_word(spark):
    words = ["nations", "nationss", "stations", "rations"]
    common = common_grams(spark.createDataFrame([(w,) for w in words * 20], "word string"))
    assert common["on"] == 80 and "ra" not in common
    for word in words:
        grams, affected = variable_grams(word, common)
        assert len(grams) == len(word) + 1
        for at in range(len(word)):
            other = Counter(g for g, _ in variable_grams(word[:at] + "é" + word[at + 1 :], common)[0])
            assert sum((Counter(g for g, _ in grams) & other).values()) >= len(grams) - affected > 0


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Straßen STRAßEN, straßens? abc " * 2, 1), (2, None, 1), (3, "", 1), (None, "x" * 100_000 + " Übermut\nübermut", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    assert {tuple(r) for r in count_words(docs).collect()} == {("straßen", 4), ("straßens", 2)}
    assert {r.word for r in count_words(docs, least_count=1).collect()} == {"straßen", "straßens", "x" * 100_000, "Übermut", "übermut"}


def test_forms_are_followed_to_the_last(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)], "word string, form string")
    assert {r.root for r in last_forms(forms).collect()} == {"w9"}
    assert last_forms(forms.limit(0)).count() == 0


def test_no_words_and_short_words(spark):
    words = spark.createDataFrame([("alone", 3)], "word string, n long")
    assert spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(Exception, match="fewer than"):
        spelling_variants(words).collect()
