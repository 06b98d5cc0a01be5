"""Mixing, sharding, chat formatting and the whole pipeline."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from friendmesh.llm.chat import FINAL, INSERT, MERGE, NEXT, RELABEL, START, format_chats, repair_roles
from friendmesh.llm.mixing import mix_sources, mixed_documents, source_targets, split_quotas
from friendmesh.llm.sharding import kd_tree_shards, with_slots


def corpus(spark, n=600):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        source = None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}"
        text = None if i % 41 == 0 else " ".join(f"w{i}" for _ in range(int(rng.paretovariate(1.2))))
        rows.append((i, text, rng.choice(["en", "de", None]), source, len(text or ""), "x"))
    rows += rows[:5]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string")


def test_targets_share_out_what_is_cut_off():
    assert source_targets([100, 100, 100], (5, 2, 1)) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_targets([], (5,)) == []
    assert source_targets([0, 10], (1, 1)) == pytest.approx([0, 15])


def test_quotas_are_met_by_even_shards():
    dealt = split_quotas(np.array([100, 7, 0, 1]), 6, np.random.default_rng(0))
    assert dealt.sum(0).tolist() == [100, 7, 0, 1]
    assert np.ptp(dealt.sum(1)) <= 1


def test_mix_meets_its_targets(spark):
    docs = corpus(spark)
    mix = mix_sources(docs)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda t, d: t + d["words"])
    rows = mix.select("source", "size", "source_size", "target", taken.alias("taken")).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == round(own[0].target)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), abs=8)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_are_whole_and_nearest_the_target(spark):
    long = [(i, " ".join(f"w{i}" for _ in range(100 + i)), None, f"site{i // 2}", 0, "x") for i in range(1000, 1040)]
    docs = corpus(spark)
    docs = docs.unionByName(spark.createDataFrame(long, docs.schema))
    mix = mix_sources(docs)
    drawn = mixed_documents(mix, docs.columns)
    assert drawn.columns == docs.columns
    texts = {r.text for r in docs.collect()}
    words = {}
    for r in drawn.collect():
        assert r.text in texts
        words[r.source] = words.get(r.source, 0) + len(r.text.split())
    partial = 0
    for source, own in itertools.groupby(sorted(mix.collect(), key=lambda r: str(r.source)), key=lambda r: r.source):
        own = list(own)
        cut = [(d.words, r.size) for r in own for d in r.draws if 0 < d.words < r.size]
        partial += len(cut)
        assert abs(words.get(source, 0) - round(own[0].target)) == sum(min(taken, size - taken) for taken, size in cut)
    assert partial > 10


def test_mixed_documents_lie_by_shard_as_dealt(spark):
    docs = corpus(spark)
    mix = mix_sources(docs, shards=2)
    dealt = mix.select("source", F.explode("draws").alias("d"), "size").where("d.words > 0 and 2 * d.words >= size")
    want = {(r.shard, r.source): r["count"] for r in dealt.groupBy("d.shard", "source").count().collect()}
    placed = mixed_documents(mix, docs.columns, shards=2).select("source", F.spark_partition_id().alias("part"), "doc_id").collect()
    parts = max(r.part for r in placed) + 1
    assert parts == 4  # two for each shard, by the session's four shuffle partitions
    got = {}
    for r in placed:
        got[r.part // 2, r.source] = got.get((r.part // 2, r.source), 0) + 1
    assert got == want
    ids = [r.doc_id for r in placed if r.part == 0]
    assert ids != sorted(ids)


def test_long_names_of_sources_part_like_short_ones(spark):
    rows = [(i, f"text {i:04}", "en", f"common_crawl_{i % 4}", 9) for i in range(800)] + [(i, "lost", "en", None, 4) for i in range(800, 805)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    placed = kd_tree_shards(docs, dimensions=("source",), shards=4).where("source is not null").groupBy("source").agg(F.countDistinct("shard").alias("n"), F.mode("shard").alias("most"))
    rows = placed.collect()
    assert len({r.most for r in rows}) == 4 and all(r.n <= 2 for r in rows)


def test_documents_reach_their_shard_without_joins(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a"), F.col("id").cast("int")).alias("text"))
    placed = kd_tree_shards(docs, dimensions=("doc_id",), shards=8)
    assert placed.select("shard").distinct().count() == 8
    assert "Join" not in placed._jdf.queryExecution().toString()


def test_shards_hold_equal_bytes_and_slots_have_no_gaps(spark):
    docs = corpus(spark, 3000)
    placed = with_slots(kd_tree_shards(docs, shards=5))
    rows = placed.select("shard", "slot", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect()
    assert len(rows) == docs.count()
    largest, total = max(r.n for r in rows), sum(r.n + 1 for r in rows)
    for shard in range(5):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.n + 1 for r in own) - total / 5) <= largest + 0.02 * total
    assert kd_tree_shards(docs, target_bytes=total // 3 + 1).select("shard").distinct().count() == 3
    assert kd_tree_shards(docs.limit(0), shards=4).count() == 0


def cheapest(roles):
    """Least price over all legal sequences of up to two turns more, by trying each."""
    best = float("inf")
    for n in range(1, len(roles) + 3):
        for legal in itertools.product(range(3), repeat=n):
            if any(b not in NEXT[a] for a, b in itertools.pairwise((START, *legal))) or legal[-1] != FINAL:
                continue
            # Give each turn a place, in order; places without a turn are empty insertions.
            for places in itertools.combinations_with_replacement(range(n), len(roles)):
                price = sum(RELABEL for r, p in zip(roles, places, strict=True) if r != legal[p])
                best = min(best, price + MERGE * (len(places) - len(set(places))) + INSERT * (n - len(set(places))))
    return best


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_role_repair_is_cheapest(length):
    for roles in itertools.product(range(3), repeat=length):
        assert repair_roles(list(roles))[0] == pytest.approx(cheapest(roles)), roles


def test_chats_are_rendered_in_turn(spark):
    # Turns made up for the test.
    rows = [
        (1, 1, "assistant", "hello"), (1, 0, "Human", "hi"), (1, 2, "user", "more"), (1, 3, "user", "and more"), (1, 3, "user", "and more"),
        (2, 0, None, None), (3, None, "system", "be kind"), (None, 0, "user", "lost"),
    ]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got.keys() == {1, 2, 3}
    assert got[1].text == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nmore\nand more\n<|assistant|>\n\n"
    assert got[1].repairs == ["3: merge", "4: insert assistant"] and got[1].turns == 4
    assert got[3].text.startswith("<|system|>\nbe kind\n<|user|>\n")
