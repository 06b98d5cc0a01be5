import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from friendmesh.llm.components import connected_components
from friendmesh.llm.words import find_words, shingle_sets, text_slices

TEXTS = st.lists(st.none() | st.text("abA \t\n\x0b\x1cé.", max_size=30), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_words_are_those_of_the_pattern(texts, size):
    got = [[] for _ in texts]
    for begin, end, data, offsets in text_slices(pa.array(texts, pa.string()), size):
        words = find_words(data, offsets)
        for row, start, length in zip(words.row, words.start, words.length, strict=True):
            got[begin + row].append(data[start : start + length].tobytes().decode())
        assert len(shingle_sets(words, end - begin, 3)) == end - begin
    assert got == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


def sets_of(texts, size):
    (_, end, data, offsets), = text_slices(pa.array(texts))
    return [set(s.tolist()) for s in shingle_sets(find_words(data, offsets), end, size)]


def test_shingles_fold_ascii_capitals_and_treat_short_texts_as_one():
    a, b, c, d, e, f = sets_of(["One two  three four", "one TWO three\nfour", "one two", "ONE two", "", "one two three"], 3)
    assert a == b and len(a) == 2
    assert c == d and len(c) == 1
    assert e == set()
    assert f < a


def test_components_match_a_search(spark):
    links = [(9, 4), (4, 7), (7, 9), (1, 2), (2, 2), (5, None), (8, 3), (3, 11), (11, 10), (10, 12), (12, 13)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {9: 4, 4: 4, 7: 4, 1: 1, 2: 1, 8: 3, 3: 3, 11: 3, 10: 3, 12: 3, 13: 3}
    assert got.count() == 11
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
