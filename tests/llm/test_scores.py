"""Quality, toxicity and nearest neighbours."""

import random

import numpy as np

from friendmesh.llm.neighbours import nearest_neighbours
from friendmesh.llm.quality import fit_attention, good_documents, score_quality, train_quality_model
from friendmesh.llm.toxicity import build_matcher, context_score, score_toxicity, train_toxicity_model
from friendmesh.llm.words import without_accents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        wrong = [i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y]
        swapped = len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] + a[wrong[1]] == b[wrong[1]] + b[wrong[0]]
        return len(wrong) <= 1 or swapped
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b))) and len(b) - len(a) == 1


def test_matcher_finds_what_is_one_edit_away():
    terms, rng = ["idiot", "moron", "crap", "trash"], random.Random(1)
    matcher, stems = build_matcher(terms), build_matcher(terms, stems=True)
    words = {t[:i] + c + t[j:] for t in terms for i in range(len(t) + 1) for j in (i, i + 1, i + 2) for c in ("", "x", "o")} - {""}
    words |= {t[:i] + t[i + 1] + t[i] + t[i + 2 :] for t in terms for i in range(len(t) - 1)}
    words |= {"".join(rng.choice("idotmrncapsh") for _ in range(rng.randint(1, 7))) for _ in range(3000)} | {"IDIOT", "idiotic", "trashy"}
    for word in words:
        data = np.frombuffer(word.encode(), np.uint8)
        got = matcher.match(data, np.array([0]), np.array([len(data)]))[0]
        low = word.lower()
        assert got == (0 if low in terms else 1 if any(len(t) > 4 and one_edit(low, t) for t in terms) else -1), word
        begins = stems.match(data, np.array([0]), np.array([len(data)]))[0]
        assert (begins == 0) == any(low.startswith(t) for t in terms), word


def test_accents_do_not_hide_a_term():
    matcher = build_matcher(["estúpido", "crétin", "débile", "moron"])
    expected = {"estupido": 0, "ESTÚPIDO": 0, "cretin": 0, "crétin": 0, "debile": 0, "móron": 0, "mörno": 1, "débil": 1, "дебил": -1, "ñandu": -1}
    for word, edits in expected.items():
        data = without_accents(np.frombuffer(word.encode(), np.uint8))
        assert matcher.match(data, np.array([0]), np.array([len(data)]))[0] == edits, word


def test_quoting_counts_less_than_abuse():
    assert context_score('she called him "an ', '" once')[0] < context_score("he is an ", " ok")[0] < context_score("you are an ", "")[0]


def labelled(spark, texts, label):
    docs = spark.createDataFrame([(i, t, 0.5) for i, (t, _) in enumerate(texts)] + [(None, None, None), (9999, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)] + [(None, 1), (5, None)], f"doc_id long, {label} int")
    return docs, labels


def accuracy(scored, texts, threshold):
    got = {r.doc_id: r.score for r in scored.collect()}
    assert len(got) == len(texts) + 2 and all(0 <= s <= 1 for s in got.values())
    return np.mean([(got[i] >= threshold) == y for i, (_, y) in enumerate(texts)])


def test_toxicity_is_learned_with_words_that_the_lexicon_lacks(spark):
    rng = random.Random(2)
    plain = ["river", "stone", "walks", "green", "table", "often", "seven"]
    texts = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 4 == 0:  # made-up insults: a known one, a misspelled one, and a stem that only labels tell
            words[rng.randrange(30)] = rng.choice(["idiot", "idi0t", "grobl" + rng.choice("aeiou")])
        texts.append((" ".join(words), int(i % 4 == 0)))
    docs, labels = labelled(spark, texts, "toxic")
    assert accuracy(score_toxicity(docs, train_toxicity_model(docs, labels)), texts, 0.3) > 0.97
    assert score_toxicity(docs, train_toxicity_model(docs, labels.limit(0))).count() == 402


def test_quality_is_learned_from_document_labels(spark):
    rng = random.Random(3)
    texts = []
    for i in range(300):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 300))]
        if i % 3 == 0:  # deliberately corrupted in one passage, for the test
            at = rng.randrange(max(1, len(words) - 40))
            words[at : at + 40] = [w.upper() + "!!" for w in words[at : at + 40]]
        texts.append((" ".join(words), int(i % 3 != 0)))
    docs, labels = labelled(spark, texts, "quality")
    model = train_quality_model(docs, labels)
    assert accuracy(score_quality(docs, model), texts, 0.5) > 0.95
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and 190 < kept.count() < 215
    assert good_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_attention_finds_the_passage_that_decides():
    rng = np.random.default_rng(0)
    first = np.arange(0, 2001, 5)
    x = rng.normal(size=(2000, 4))
    y = (np.arange(400) % 2).astype(float)
    x[first[:-1] + rng.integers(0, 5, 400), 0] += 6 * y
    model = fit_attention(x, first, y)
    assert ((model.score(x, first) > 0.5) == y).mean() > 0.95


def brute_force(rows, queries, k):
    out = {}
    for q, v in queries.items():
        near = sorted((float(np.sqrt(((w - v) ** 2).sum())), i) for i, w in rows.items() if i != q)
        out[q] = near[:k]
    return out


def test_neighbours_are_near_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 24)) + 3 * rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)]
    x[100:130] = x[100]  # ties
    rows = {i: v.astype(np.float32).astype(float) for i, v in enumerate(x)}
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0, None] * 12), (5004, [1.0]), (None, [1.0] * 24), (7, x[7].tolist())]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows.items()] + [(*o, 1) for o in odd], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = brute_force(rows, {i: rows[i] for i in range(0, 3000, 100)}, 10)
    assert got.keys() == want.keys()
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want]) > 9
    assert [i for _, i in got[100]] == list(range(101, 111))
    few = df.where("vec_id < 4 or vec_id > 4999")
    assert nearest_neighbours(few, few).count() == 4 * 3
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
