"""Nearest neighbours by an adaptive dimension scan over inverted lists."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
# Rows that the centres of the lists are fitted to at most; every row is indexed.
FITTING_ROWS = 20_000
# Share of the lists that a query looks into.
PROBED_SHARE = 0.6
# About how many rows of a list and how many queries meet in one group.
BLOCK_ROWS, BLOCK_QUERIES = 4_000, 2_000
# A block of dimensions, and the strictness of the test that gives a candidate up: at 2.1 it is wrong about once in a thousand.
DIMENSIONS, STRICTNESS = 16, 2.1
CHUNK_ROWS = 512


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the usual length, no null, infinite or missing number, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0)


def _fit_centres(sample: np.ndarray, lists: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres by k-means on the sample."""
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = _nearest_centres(sample, centres, 1)[:, 0]
        count = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def _nearest_centres(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    far = (centres**2).sum(1) - 2 * x @ centres.T
    return np.argsort(far, axis=1, kind="stable")[:, :n]


def scan_list(ids: np.ndarray, rows: np.ndarray, turned: np.ndarray, query: np.ndarray, turned_query: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the rows that may be nearer to ``query`` than ``limit``.

    ``turned`` holds the rows after a random rotation, which makes the distance
    over the first ``d`` of ``D`` dimensions about ``d/D`` of the whole.
    Dimensions are read in blocks.  After each, a test that allows for the
    chance in the partial distance drops candidates that are too far.  The
    distances of those left are taken from the vectors as they are.
    """
    size, left = rows.shape[1], np.arange(len(ids))
    partial = np.zeros(len(ids))
    for d in range(0, size if limit < np.inf else 0, DIMENSIONS):
        end = min(d + DIMENSIONS, size)
        partial = partial + ((turned[left, d:end] - turned_query[d:end]) ** 2).sum(1)
        kept = partial <= limit**2 * end / size * (1 + STRICTNESS / math.sqrt(end) * (end < size)) ** 2 + 1e-9
        left, partial = left[kept], partial[kept]
    return ids[left], np.sqrt(((rows[left] - query) ** 2).sum(1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, probed_share: float = PROBED_SHARE, seed: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries`` (both ``vec_id, embedding``).

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the Euclidean
    distance in double precision, ties to the smaller id.  A query's own id is
    never among its neighbours.  Null, zero and non-finite vectors, those of
    another than the most common length, and null ids take no part.  Repeated
    rows count once; other columns are ignored.

    Every row is put into the inverted list of its nearest centre; centres are
    fitted to a sample of at most ``FITTING_ROWS``.  A query meets the rows of
    its nearest lists, ``probed_share`` of all, in blocks of bounded size, so a
    list that holds most rows is shared by many tasks.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    dimensions = lengths["n"] if lengths else 0

    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select("vec_id", vector.alias("embedding")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), dimensions))

    rows, asked = clean(vectors), clean(queries)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTING_ROWS).select("embedding").toPandas()["embedding"]
    n_rows, n_queries = rows.count(), asked.count()
    rng = np.random.default_rng(seed)
    points = np.array(sample.tolist()).reshape(-1, dimensions or 1)
    lists = max(1, min(1024, int(math.sqrt(n_rows)), len(points) // (20 * k)))
    centres = _fit_centres(points, lists, rng) if len(points) else np.zeros((1, dimensions or 1))
    rotation = np.linalg.qr(rng.normal(size=(centres.shape[1], centres.shape[1])))[0]
    probes = max(1, math.ceil(lists * probed_share))
    # A large list is cut into blocks, each with its own number; the sample tells the sizes near enough.
    held = np.bincount(_nearest_centres(points, centres, 1)[:, 0], minlength=lists) / max(1, len(points)) * n_rows
    blocks = np.maximum(1, np.ceil(held / BLOCK_ROWS)).astype(int)
    first = np.cumsum(blocks) - blocks
    query_blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))

    def meeting(is_row: bool):
        """Copies of vectors for the groups in which rows and queries meet."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                ids = batch.column("vec_id").to_numpy()
                x = batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1)
                near = _nearest_centres(x, centres, 1 if is_row else probes)
                if is_row:
                    block = first[near[:, 0]] + ids % blocks[near[:, 0]]
                    take = np.repeat(np.arange(len(ids)), query_blocks)
                    group = block[take] * query_blocks + np.tile(np.arange(query_blocks), len(ids))
                else:
                    take = np.repeat(np.arange(len(ids)), blocks[near].sum(1))
                    runs = blocks[near.ravel()]
                    block = np.repeat(first[near.ravel()] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                    group = block * query_blocks + ids[take] % query_blocks
                copies = [pa.array(group), pa.array(np.full(len(take), is_row)), pa.array(ids[take]), batch.column("embedding").take(pa.array(take))]
                yield pa.RecordBatch.from_arrays(copies, ["group", "is_row", "vec_id", "embedding"])

        return place

    placed = "group long, is_row boolean, vec_id long, embedding array<double>"
    met = rows.mapInArrow(meeting(True), placed).unionByName(asked.mapInArrow(meeting(False), placed))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a group follow its queries; each query keeps its ``k`` best."""
        group, waiting, best = None, {}, {}

        def found() -> pa.RecordBatch:
            hits = [(query, vec_id, score) for query, near in best.items() for score, vec_id in near]
            query, vec_id, score = zip(*hits, strict=True) if hits else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"]
            )

        for batch in batches:
            if not len(batch):
                continue
            groups, ids, is_row = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "vec_id", "is_row"))
            x = batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1)
            turned = x @ rotation
            edges = np.flatnonzero(np.diff(groups)) + 1
            for a, b in zip([0, *edges], [*edges, len(groups)], strict=True):
                if groups[a] != group:
                    yield found()
                    group, waiting, best = groups[a], {}, {}
                first_row = a + int((~is_row[a:b]).sum())
                waiting |= {int(ids[i]): (x[i], turned[i]) for i in range(a, first_row)}
                for begin in range(first_row, b, CHUNK_ROWS):
                    part = slice(begin, min(begin + CHUNK_ROWS, b))
                    for query, (vector, turned_vector) in waiting.items():
                        near = best.get(query, [])
                        limit = near[-1][0] if len(near) == k else np.inf
                        others, scores = scan_list(ids[part], x[part], turned[part], vector, turned_vector, limit)
                        new = {(s, i) for s, i in zip(scores.tolist(), others.tolist(), strict=True) if i != query}
                        if new:
                            best[query] = sorted(new.union(near))[:k]
        yield found()

    near = met.repartition("group").sortWithinPartitions("group", "is_row").mapInArrow(search, "query_id long, vec_id long, score double")
    # A query has at most k rows from each group it is in; repeated rows have equal ids and scores.
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth one."""
    vectors = spark.read.parquet(posixpath.join(tables_dir, "embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
