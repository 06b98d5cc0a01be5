"""Licences, urls, benchmark leaks and near duplicates."""

import random
from pathlib import Path

import numpy as np
import pytest

from friendmesh.llm import licence_texts
from friendmesh.llm.decontamination import benchmark_leaks, without_leaks
from friendmesh.llm.licences import CUE, known_digests, scan_licences
from friendmesh.llm.near_duplicates import near_duplicates, signatures, without_near_duplicates
from friendmesh.llm.urls import Rule, judge_pages


def test_every_known_text_holds_a_cue(spark):
    texts = [*licence_texts.LICENCE_TEXTS.values(), *(text for _, text in licence_texts.long_texts())]
    texts += [form.format(name) for names in licence_texts.NOTICE_NAMES.values() for name in names for form in licence_texts.NOTICE_FORMS]
    assert spark.createDataFrame([(t,) for t in texts], "t string").where(f"not t rlike '{CUE}'").count() == 0
    assert known_digests(spark).groupBy("digest").count().where("count > 1").count() == 0


def test_licences_are_found_whatever_their_layout(spark):
    mit = licence_texts.LICENCE_TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2020 A. Person\nAll rights reserved.\n\n" + mit.upper().replace("\n", " "), 5),
        (2, "Some prose.\nReleased under the MIT licence.\nMore prose.", 5),
        (3, mit.replace("free of charge", "for a charge"), 5),
        (4, "A licence to fish is not a licence to sell.", 5),
        (5, None, None),
        (6, "", None),
        (None, "SPDX-License-Identifier: GPL-3", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence int")
    got = {(r.doc_id, r.line, r.licence) for r in scan_licences(docs).collect()}
    assert got == {(1, 0, "MIT"), (1, 4, "MIT"), (2, 2, "MIT"), (None, 0, "GPL-3.0")}
    assert scan_licences(docs.limit(0)).count() == 0


def test_long_licences_and_further_texts_are_found(spark):
    folder = Path(licence_texts.__file__).parent / "licence_files"
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    rows = [(name, (folder / f"{name}.txt").read_text("utf-8").replace("\n", "\r\n")) for name in names]
    rows.append(("short", rows[3][1].partition("END OF TERMS")[0]))
    rows.append(("own", "Do as you\nlike."))  # a licence made up for the test
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    whole = {(name, name) for name in names} | {("short", "GPL-3.0")}
    assert {(r.doc_id, r.licence) for r in scan_licences(docs).where("line = 0").collect()} == whole
    further = spark.createDataFrame([("Own-1.0", "DO AS YOU LIKE")], "licence string, text string")
    got = scan_licences(docs, further=further).where("line = 0").collect()
    assert {(r.doc_id, r.licence) for r in got} == whole | {("own", "Own-1.0")}


def test_url_rules_and_aliases(spark):
    rules = [Rule("block", "bad.com", "/"), Rule("allow", "bad.com", "/ok"), Rule("allow", "good.org", "/")]
    link = '<html><head><LINK href="{}" rel=canonical></head>'
    rows = [
        (1, "http://x.BAD.com/a?q#f", None),
        (2, "https://bad.com/okay", ""),
        (3, "http://mirror.net/a", link.format("http://x.bad.com/a?q")),
        (4, "https://www.mirror.net/a/?utm_source=z#top", None),
        (5, "http://third.net/r", '<meta http-equiv="refresh" content="0; url=//mirror.net/a">'),
        (6, "http://other.net", link.format("/home")),
        (7, "http://notbad.com/", None),
        (8, "no scheme", None),
        (9, None, None),
        (10, "http://copy.net/1", link.format("http://bad.com/okay")),
        (10, "http://copy.net/1", link.format("http://bad.com/okay")),
    ]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert len(got) == len(rows)
    by = {r.page_id: r for r in got}
    assert (by[1].host, by[1].path, by[1].rule, by[1].verdict) == ("x.bad.com", "/a", "bad.com/", "block")
    assert (by[2].rule, by[2].verdict) == ("bad.com/ok", "allow")
    assert [by[i].verdict for i in (3, 4, 5)] == ["block"] * 3 and by[3].rule is None
    assert [by[i].verdict for i in (6, 7, 8, 9, 10)] == ["allow"] * 5
    assert (by[6].path, by[8].host, by[9].host, by[9].path) == ("", "", "", "")


def test_aliases_count_that_are_no_pages_themselves(spark):
    rules = [Rule("block", "bad.com", "/"), Rule("allow", "bad.com", "/ok")]
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://mirror.net/a", link.format("http://www.bad.com/gone")),
        (2, "http://second.net/a", '<meta http-equiv="refresh" content="0; url=http://mirror.net/a">'),
        (3, "http://third.net/", link.format("http://bad.com/x")),
        (4, "http://third.net/", link.format("http://bad.com/ok/x")),
        (5, "http://fourth.net/", link.format("http://fine.org/")),
        (6, "http://bad.com/page", link.format("http://bad.com/ok/y")),
    ]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
    assert len(got) == len(rows)


@pytest.fixture(scope="module")
def edited(spark):
    """Texts with copies that differ in more and more words, made up for the test."""
    rng = random.Random(4)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(5))

    rows = []
    for length in (1, 3, 4, 12, 40, 150, 700):
        base = [word() for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12, 20):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(length)] = word()
            rows.append((len(rows), " ".join(text), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " \n", "x"), (5, rows[5][1], "x"), (None, rows[30][1], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string"), rows


def by_brute_force(rows, words, percent):
    sets, parent = [], list(range(len(rows)))
    for _, text, _ in rows:
        w = (text or "").split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(root(i), []).append(row[0])
    names = {g: min((i for i in ids if i is not None), default=None) for g, ids in groups.items()}
    return sorted((str(row[0]), len(sets[i]), str(names[root(i)])) for i, row in enumerate(rows))


@pytest.mark.parametrize("percent", [60, 80, 90, 97])
def test_similar_sets_share_a_partition_signature(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for size in (1, 2, 5, 9, 30, 200, 1500):
        base = rng.integers(0, 2**64, size, np.uint64, endpoint=False)
        for _ in range(12):
            lost, new = rng.integers(0, size * (100 - percent) // 100 + 1, 2)
            sets.append(np.unique(np.concatenate((base[lost:], rng.integers(0, 2**64, new, np.uint64, endpoint=False)))))
            rng.shuffle(base)
    marks, owner = signatures(sets, percent)
    held = [set(marks[owner == i].tolist()) for i in range(len(sets))]
    similar = 0
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if 100 * common >= percent * (len(a) + len(sets[j]) - common):
                similar += 1
                assert held[i] & held[j]
    assert similar > 100


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (1, 95), (5, 80), (1, 60)])
def test_near_duplicates_lose_no_link(edited, words, percent):
    docs, rows = edited
    got = near_duplicates(docs, words, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == by_brute_force(rows, words, percent)


def test_a_large_family_is_compared_in_blocks(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:50] + [f"own{i}"] + base[50:])) for i in range(250)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 90).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 250


def test_one_document_of_each_group_stays(edited, spark):
    docs, rows = edited
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {name for _, _, name in by_brute_force(rows, 5, 80)} == set(map(str, ids)) and len(ids) == len(set(ids))
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_wherever_they_stand(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n))

    items = [(i, prose(rng.randint(8, 60))) for i in range(300)] + [(300, prose(200)), (301, "too short"), (302, None), (None, prose(20))]
    rows = [(i, prose(rng.randint(0, 300)) + " " + items[i][1].upper().replace(" ", ", ") + "! " + prose(i)) for i in range(301)]
    rows += [(1000 + i, prose(200)) for i in range(100)] + [(2000, None), (2001, ""), (2002, "too short"), (None, items[7][1])]
    half = items[3][1].split()
    rows.append((2003, " ".join(half[: len(half) // 2])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(301)} | {(None, 7), (2002, 301)}
    assert without_leaks(docs, benchmark).count() == len(rows) - 303
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
