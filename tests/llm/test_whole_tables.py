"""The corpus jobs over whole tables, each column against plain Python."""

import posixpath
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from friendmesh.llm import chat, decontamination, mixing, near_duplicates, neighbours, quality, sharding, tokens, toxicity, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOW = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return posixpath.join(test_data_dir, request.param)


def table(folder, name):
    return pq.read_table(posixpath.join(folder, f"{name}.parquet")).to_pylist()


def crc(value):
    return zlib.crc32(str(value).encode())


def test_nearest_vectors(spark, test_data_dir):
    folder = posixpath.join(test_data_dir, "sf0.001")
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in table(folder, "embeddings") if r["embedding"]}
    vectors = {i: v for i, v in vectors.items() if np.isfinite(v).all() and v.any()}
    got = defaultdict(list)
    for r in neighbours.embedding_neighbours(spark, folder).collect():
        got[r.query_id].append((r.rank, r.score, r.vec_id))
    assert got.keys() == {i for i in vectors if i % 100 == 0}
    hits = 0
    for query, found in got.items():
        every = sorted((float(np.linalg.norm(vectors[query] - v)), i) for i, v in vectors.items() if i != query)
        found.sort()
        assert [rank for rank, _, _ in found] == list(range(1, 11)) and [f[1:] for f in found] == sorted(f[1:] for f in found)
        assert all(score == pytest.approx(np.linalg.norm(vectors[query] - vectors[i])) for _, score, i in found)
        hits += len({i for _, i in every[:10]} & {i for _, _, i in found})
    assert hits >= 9 * len(got)


def test_mixed_words(spark, folder):
    docs = table(folder, "documents")
    sizes = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs}
    totals = Counter()
    for r in docs:
        totals[r["source"]] += sizes[r["doc_id"]]
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(totals.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * totals[s]}
        target |= {s: 2 * totals[s] for s in full} if full else share
        left -= sum(2 * totals[s] for s in full)
        open_ = open_ - full if full else set()
    taken, source = Counter(), {r["doc_id"]: r["source"] for r in docs}
    rows = mixing.source_mix(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(sizes)
    for r in rows:
        own = source[r.doc_id]
        assert (r["size"], r.source_size, r.target) == (sizes[r.doc_id], totals[own], pytest.approx(target[own]))
        assert 0 <= r.taken <= 2 * r["size"]
        taken[own] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_components(spark, folder):
    sets = {}
    for r in table(folder, "documents"):
        words = [w.translate(LOW) for w in WORD.findall(r["text"] or "")]
        sets[r["doc_id"]] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    ids, root = sorted(sets, key=lambda i: len(sets[i])), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            if 100 * len(sets[a]) < 90 * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 90 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.document_components(spark, folder).collect()}
    assert got == {(i, len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "threshold"),
    [(toxicity.document_toxicity, "toxic", 4, 2, 0.3), (quality.document_quality, "quality", 3, 1, 0.5)],
)
def test_scores(spark, test_data_dir, job, label, folds, fold, threshold):
    folder = posixpath.join(test_data_dir, "sf0.01")
    rows = {r.doc_id: r for r in job(spark, folder).collect()}
    assert rows.keys() == {r["doc_id"] for r in table(folder, "documents")}
    for r in rows.values():
        assert r.held_out == (crc(r.doc_id) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)
    held = [(rows[r["doc_id"]].predicted, r[label]) for r in table(folder, "labels") if r["doc_id"] in rows and rows[r["doc_id"]].held_out]
    assert len(held) > 50 and sum(p == known for p, known in held) >= 0.9 * len(held)


def test_verdicts_by_rule(spark, folder):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    want = Counter()
    for r in table(folder, "pages"):
        host, path = "", ""
        if r["url"] and "://" in r["url"]:
            host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", r["url"].split("://", 1)[1]).groups()
            host = host.translate(LOW)
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        want[r["page_id"], host, path, rule, verdict] += 1
    got = Counter((r.page_id, r.host, r.path, r.rule, r.rule and r.verdict) for r in urls.url_verdicts(spark, folder).collect())
    assert got == want


def test_shards(spark, folder):
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in table(folder, "documents")}
    rows = sharding.document_shards(spark, folder).collect()
    slots, held = defaultdict(list), Counter({s: 0 for s in range(16)})
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(docs[r.doc_id]) + 1, zlib.crc32(docs[r.doc_id]), "bytes", None)
        slots[r.shard].append(r.slot)
        held[r.shard] += r["size"]
    assert held.keys() == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) - min(held.values()) <= 2 * max(map(len, docs.values())) + 2


def test_leaks_hold_their_items(spark, folder):
    def terms(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    docs = {r["doc_id"]: terms(r["text"]) for r in table(folder, "documents")}
    items = {r["item_id"]: terms(r["text"]) for r in table(folder, "benchmark") if r["item_id"] is not None}
    found = {(r.doc_id, r.item_id) for r in decontamination.document_leaks(spark, folder).collect()}
    triples = {i: set(zip(w, w[1:], w[2:], strict=False)) for i, w in items.items()}
    whole = {(d, i) for d, words in docs.items() for i, item in items.items() if item and f" {' '.join(item)} " in f" {' '.join(words)} "}
    assert whole <= found
    for d, i in found:
        assert len(triples[i] & set(zip(docs[d], docs[d][1:], docs[d][2:], strict=False))) >= 0.6 * len(triples[i])


def test_chats_are_legal(spark, folder):
    rows = chat.formatted_chats(spark, folder).collect()
    assert sorted(r.conv_id for r in rows) == sorted({r["conv_id"] for r in table(folder, "conversations")})
    for r in rows:
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role in re.findall(r"<\|(\w+)\|>\n", r.text)))


def test_tokens_over_the_limit(spark, folder):
    rows = tokens.document_tokens(spark, folder).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in rows) == sorted((r["doc_id"], len((r["text"] or "").encode())) for r in table(folder, "documents"))
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)
