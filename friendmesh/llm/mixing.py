"""Mixing sources to target weights, block by block, into output shards."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendmesh.llm.columns import set_apart

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCKS = 256
SHARDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: Sequence[int],
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> list[float]:
    """Words to take from each source, in the order of ``sizes``; ``weights`` repeat.

    Together the targets are ``total_share`` of all words.  No target exceeds
    ``most_repeats`` times its source; what is cut off is shared again by
    weight among the others, until none is above.
    """
    size = np.asarray(sizes, float)
    weight = np.resize(np.asarray(weights, float), len(size))
    most = size * most_repeats
    target, open_ = np.zeros(len(size)), size > 0
    left = min(total_share * size.sum(), most.sum())
    while open_.any():
        share = np.where(open_, left * weight / weight[open_].sum(), 0)
        full = open_ & (share >= most)
        if not full.any():
            target[open_] = share[open_]
            break
        target[full] = most[full]
        left -= most[full].sum()
        open_ &= ~full
    return target.tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks out among shards: an array of shards by sources.

    The shards form a binary tree.  At each fork the left side gets its part of
    all blocks as a draw without replacement, so its numbers by source follow
    the multivariate hypergeometric distribution, and the right side the rest.
    Every shard thus gets nearly the same number of blocks, and the sources'
    quotas are met exactly.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: int = MOST_REPEATS,
    shards: int = SHARDS,
    seed: int = 7,
) -> DataFrame:
    """``docs`` (with ``doc_id, text, source``) and what the mix draws of every document.

    Added columns: ``size`` (words), ``source_size``, ``target`` and ``draws``,
    an array with an entry for each pass over the source: ``words`` taken in
    this pass (0 if it leaves the document out), ``shard`` and ``place``
    (random order within the shard).  Columns of these names in ``docs`` are
    replaced.

    Each source is cut into ``BLOCKS`` blocks by a hash of document id and
    text.  A source's target is met by whole passes over its blocks and then by
    its first blocks; of the one document that the target falls into, the words
    up to there are counted.  Blocks go to shards by :func:`split_quotas`.

    Null or empty texts have no words, and null is a source of its own.
    Repeated rows count as documents of their own.  A rerun gives the same mix.
    Through the driver pass only the sizes of blocks, ``BLOCKS`` for a source;
    the rows of a source, however many, stay spread over all tasks.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    keyed = docs.drop("size", "source_size", "target", "draws").withColumn(
        "_order", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    block = F.pmod("_order", F.lit(BLOCKS)).cast("int")
    sizes = keyed.groupBy("source", block.alias("_block")).agg(F.sum(size).alias("words"))
    table = _deal_blocks(sizes, weights, total_share, most_repeats, shards, seed)
    placed = keyed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")) & (block == F.col("_block")))
    # Only the block that the target falls into has its documents counted up one by one.
    earlier = Window.partitionBy("_source", "_block").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("not _cut").withColumn("size", size).withColumn("_before", F.lit(0).cast("long"))
    cut = placed.where("_cut").withColumn("size", size).withColumn("_before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    draws = F.transform(
        "_draws",
        lambda draw, i: F.struct(
            F.greatest(F.lit(0).cast("long"), F.least("size", draw["words"] - F.col("_before"))).alias("words"),
            draw["shard"].alias("shard"),
            F.xxhash64("_order", i).alias("place"),
        ),
    )
    kept = [c for c in keyed.columns if c != "_order"]
    return whole.unionByName(cut).select(*[f"`{c}`" for c in kept], "size", "source_size", "target", draws.alias("draws"))


def _deal_blocks(
    sizes: DataFrame, weights: Sequence[float], total_share: float, most_repeats: int, shards: int, seed: int
) -> DataFrame:
    """What each pass takes of each block, and the shard it goes to."""
    words: dict[str | None, np.ndarray] = {}
    for r in sorted(sizes.collect(), key=lambda r: (r["source"] is None, r["source"] or "")):
        words.setdefault(r["source"], np.zeros(BLOCKS, np.int64))[r["_block"]] = r["words"]
    totals = [int(w.sum()) for w in words.values()]
    targets = source_targets(totals, weights, total_share, most_repeats)
    passes = np.arange(most_repeats)[:, None]
    taken = [  # by source: passes x blocks
        np.clip(round(target) - passes * total - (np.cumsum(w) - w), 0, w)
        for w, total, target in zip(words.values(), totals, targets, strict=True)
    ]
    rng = np.random.default_rng(seed)
    quotas = np.array([(t > 0).sum() for t in taken], np.int64)
    dealt = split_quotas(quotas, shards, rng) if len(taken) else None
    rows = []
    for i, (source, w) in enumerate(words.items()):
        to = np.full(taken[i].shape, -1)
        to[taken[i] > 0] = rng.permutation(np.repeat(np.arange(shards), dealt[:, i]))
        for b in range(BLOCKS):
            draws = [(int(t), int(shard) if t else None) for t, shard in zip(taken[i][:, b], to[:, b], strict=True)]
            cut = any(0 < t < w[b] for t, _ in draws)
            rows.append((source, b, totals[i], targets[i], cut, draws))
    schema = "_source string, _block int, source_size long, target double, _cut boolean, _draws array<struct<words:long,shard:int>>"
    return sizes.sparkSession.createDataFrame(rows, schema)


def mix_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` mixed by the default weights, with their own columns; see :func:`mix_sources` and :func:`mixed_documents`."""
    docs, restored = set_apart(docs, ["doc_id", "text", "source"])
    return restored(mixed_documents(mix_sources(docs, shards=shards), docs.columns, shards))


def mixed_documents(mix: DataFrame, columns: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """The documents of a mix: each appears, whole, once for each pass that takes it.

    The document that a source's target falls into is taken if that lands
    nearer the target than leaving it out.

    Partitions follow the mix's ``shards``: the first ones hold shard 0, in random
    order, the next ones shard 1, and so on, each shard the same number, so that files written from
    them are shards to train on.  The session's shuffle partitions, rounded
    to whole shards, set how many there are.
    """
    drawn = F.filter("draws", lambda draw: (draw["words"] > 0) & (2 * draw["words"] >= F.col("size")))
    parts = max(1, int(mix.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    # Places are even over all numbers; their upper bits tell the part of the shard.
    part = F.shiftrightunsigned("_draw.place", 33) * parts / 2**31
    placed = mix.withColumn("_draw", F.explode(drawn)).repartitionById(shards * parts, (F.col("_draw.shard") * parts + F.floor(part)).cast("int"))
    return placed.sortWithinPartitions("_draw.place").select(*[f"`{c}`" for c in columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the default mix takes of every document, all passes together, and the shard and place of each draw."""
    mix = mix_sources(spark.read.parquet(posixpath.join(tables_dir, "documents.parquet")).select("doc_id", "text", "source"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    draws = F.filter("draws", lambda draw: draw["words"] > 0).alias("draws")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", draws)
