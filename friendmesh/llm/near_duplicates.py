"""Near duplicates: documents whose sets of word n-grams are similar.

Candidates share a partition-and-enumerate signature or, where the similarity
asked for is too low for these, one of their rarer n-grams.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendmesh.llm.columns import set_apart
from friendmesh.llm.components import connected_components
from friendmesh.llm.words import find_words, mix, shingle_sets, text_slices
from friendmesh.plans.workspace import shared

SHINGLE_WORDS = 5
# Two documents link when 100 times their common shingles are at least this many times those of either.
SIMILARITY = 80
# Partition signatures for less than this similarity are so short that unrelated documents share them, too.
PARTITION_SIMILARITY = 90
# Sizes of sets in one band differ by this factor at most.
BAND_WIDTH = 1.2
# Of so many parts in a section, signatures leave out one in turn.
PARTS = 3
# Sets that one task compares at a time.
BLOCK_SETS = 100
_SALT = np.uint64(0x632BE59BD9B4E019)


def _band_ends(largest: int) -> np.ndarray:
    """Largest set size of each band, up to the band that holds ``largest``."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_WIDTH)))
    return np.array(ends)


def set_key(shingles: np.ndarray) -> int:
    """A hash of the whole set, alike for equal sets only."""
    return int((mix(shingles ^ _SALT).sum() + np.uint64(len(shingles))).astype(np.int64))


def signatures(sets: list[np.ndarray], similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of non-empty sets, and for each the number of its set.

    Two sets as similar as ``similarity`` (in percent) always share one.  Their
    sizes lie within that factor, so both have signatures for the band of the
    larger one.  There they differ in at most ``k`` shingles.  The domain of
    shingles is cut by hash into enough sections that one holds at most one of
    the differences; as this touches one of the section's parts, the others are
    equal.  So each choice of all parts but one, in each section, is a signature.
    """
    size = np.array([len(s) for s in sets])
    if not len(size):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = _band_ends(size.max() * 100 // similarity + 1)
    own = np.searchsorted(ends, size)
    above = np.searchsorted(ends, size * 100 // similarity)
    bands = above - own + 1
    owner = np.repeat(np.arange(len(sets)), bands)
    band = np.arange(len(owner)) + np.repeat(own - np.cumsum(bands) + bands, bands)
    differing = 2 * ends[band] * (100 - similarity) // (100 + similarity)
    sections = differing // 2 + 1
    first = np.cumsum(sections) - sections

    flat = np.concatenate(sets)
    begins = np.cumsum(size) - size
    count = size[owner]
    element = np.repeat(begins[owner] - np.cumsum(count) + count, count) + np.arange(count.sum())
    x = flat[element]
    section = np.repeat(first, count) + (x % np.repeat(sections.astype(np.uint64), count)).astype(np.int64)
    part = ((x >> np.uint64(32)) * np.uint64(PARTS) >> np.uint64(32)).astype(np.int64)
    cells = np.zeros((sections.sum(), PARTS), np.uint64)
    np.add.at(cells.reshape(-1), section * PARTS + part, mix(x ^ _SALT))

    job = np.repeat(np.arange(len(owner)), sections)
    place = (band[job] << 32) + np.arange(len(job)) - first[job]
    others = cells.sum(1, keepdims=True) - cells
    # Sets of a band that may not differ at all have their whole as the only signature.
    others[differing[job] == 0] = cells[differing[job] == 0].sum(1, keepdims=True)
    left_out = np.where((differing[job] == 0)[:, None], 0, np.arange(PARTS))
    marked = mix(others ^ mix(((place[:, None] << 2) + left_out).astype(np.uint64)))
    return marked.ravel().astype(np.int64), np.repeat(owner[job], PARTS)


def counted_shingles(shingles: np.ndarray, similarity: int) -> tuple[np.ndarray, int]:
    """The shingles by which a set meets similar ones, and how many of them, the most frequent, it may do without.

    A similar set lacks at most ``lacking`` of the shingles.  So among any
    more than that it has one, and if both sets rank theirs alike, the first
    that they share has at most ``lacking`` before it in either.  Half of all
    possible shingles are enough for this; a set with too few of that half
    takes all it has and gives up none.
    """
    lacking = len(shingles) - -(-len(shingles) * similarity // 100)
    half = shingles[shingles < np.uint64(1 << 63)]
    return (half, len(half) - lacking - 1) if len(half) > lacking else (shingles, 0)


def _rare_shingles(counted: DataFrame) -> DataFrame:
    """``signature, key`` of the shingles that sets share with others, without each set's ``spare`` most frequent ones."""
    by_frequency = Window.partitionBy("key").orderBy(F.desc("sets"), "signature")
    return (
        counted.repartition("signature")
        .distinct()  # copies of a text have the same rows
        .withColumn("sets", F.count("*").over(Window.partitionBy("signature")))
        .where("sets > 1")
        .withColumn("place", F.row_number().over(by_frequency))
        .where("place > spare")
        .select("signature", "key")
    )


def linked_sets(sets: list[np.ndarray], side: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that join sets as similar as ``similarity``; sets of one ``side`` are compared with those of the other.

    With a single side all are compared.  Of links within one component only
    as many are returned as hold it together.
    """
    size = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    often = held[column] > 1  # a shingle that one set has alone is in no intersection
    row, column = row[often], np.unique(column[often], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        held_by = np.zeros((len(sets), 4096), np.float32)
        held_by[row[a:b], column[a:b] - begin] = 1
        common += held_by @ held_by.T
    similar = 100 * common >= similarity * (size[:, None] + size - common)
    if side.any() and not side.all():
        similar &= side[:, None] != side
    root = np.arange(len(sets))
    links = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in np.argwhere(np.triu(similar, 1)).tolist():
        a, b = find(i), find(j)
        if a != b:
            root[b] = a
            links.append((i, j))
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents link when the Jaccard similarity of their sets of word
    n-grams is at least ``similarity`` percent; ``component_id`` is the smallest
    id that links lead to.  A text with fewer words has its whole sequence as
    its only n-gram; null texts and texts without words link with nothing.
    Repeated rows are linked like any copies.  A null id is kept and never is a
    component's name.

    No link is lost.  From ``PARTITION_SIMILARITY`` on, similar sets are found by
    partition signatures, below it by the rarer of their shingles.

    Equal sets are one class from the start, however many documents have them.
    Classes that share a signature form families, within which sets are compared
    in blocks, so that a large family is spread over many tasks.
    """
    docs = docs.select("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                sets = shingle_sets(find_words(data, offsets), end - begin, shingle_words)
                keys = [set_key(s) if len(s) else None for s in sets]
                columns = [batch.column("doc_id").slice(begin, end - begin), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                sets = {set_key(s): s for s in shingle_sets(find_words(data, offsets), end - begin, shingle_words) if len(s)}
                marks, owner = signatures(list(sets.values()), similarity)
                keys = np.array(list(sets), np.int64)[owner]
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(keys)], ["signature", "key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                sets = {set_key(s): s for s in shingle_sets(find_words(data, offsets), end - begin, shingle_words) if len(s)}
                if sets:
                    found, spare = zip(*(counted_shingles(s, similarity) for s in sets.values()), strict=True)
                    held = [len(f) for f in found]
                    columns = [np.concatenate(found).astype(np.int64), np.repeat(list(sets), held), np.repeat(np.array(spare, np.int32), held)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "key", "spare"])

    described = shared(docs.mapInArrow(describe, "doc_id long, n_shingles long, key long"))
    if similarity >= PARTITION_SIMILARITY:
        signed = docs.select("text").mapInArrow(sign, "signature long, key long")
    else:
        signed = _rare_shingles(docs.select("text").mapInArrow(count, "signature long, key long, spare int"))
    links = signed.repartition("signature").sortWithinPartitions("signature", "key").mapInArrow(_join_bucket, "key long, other long")
    families = shared(connected_components(links).withColumnRenamed("component", "family"))
    matches = _compare_families(docs, described, families, shingle_words, similarity)
    classes = connected_components(matches).select(F.col("node").alias("key"), "component")
    placed = described.join(classes, "key", "left").withColumn("component", F.coalesce("component", "key"))
    names = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _join_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every class in a signature's bucket with the bucket's first; rows come sorted."""
    last = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        if not len(batch):
            continue
        signature, key = batch.column("signature").to_numpy(), batch.column("key").to_numpy()
        signature, key = np.concatenate((last[0], signature)), np.concatenate((last[1], key))
        begins = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
        leader = np.repeat(key[begins], np.diff(np.append(begins, len(key))))
        last = signature[-1:], leader[-1:]
        pairs = np.unique(np.stack((key, leader))[:, key != leader], axis=1)
        new = [p for p in zip(*pairs.tolist(), strict=True) if p not in seen]
        seen = set(new) if len(seen) > 100_000 else seen.union(new)
        if new:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*new, strict=True)], ["key", "other"])


def _compare_families(docs: DataFrame, described: DataFrame, families: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links between classes of a family that are as similar as ``similarity``."""
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    examples = described.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    members = families.withColumnRenamed("node", "key").join(sizes, "family").join(examples, "key")
    texts = docs.join(members, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets of classes, once for each pair of blocks in which they are compared."""
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                sets = shingle_sets(find_words(data, offsets), end - begin, shingle_words)
                family, key, blocks = (batch.column(c).slice(begin, end - begin).to_numpy() for c in ("family", "key", "blocks"))
                block = (mix(key.astype(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
                for i, s in enumerate(sets):
                    if set_key(s) != key[i]:  # another row that has this id
                        continue
                    other = np.arange(blocks[i])
                    low, high = np.minimum(other, block[i]), np.maximum(other, block[i])
                    group = mix(mix(family[i : i + 1].astype(np.uint64)) + (low * blocks[i] + high).astype(np.uint64)).astype(np.int64)
                    columns = [
                        pa.array(group),
                        pa.array(np.full(len(other), key[i])),
                        pa.array((other < block[i]).astype(np.int8)),
                        pa.array([s.astype(np.int64)] * len(other), pa.list_(pa.int64())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["group", "key", "side", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, keys, sides, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            found = linked_sets(sets, np.array(sides), similarity) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([keys[p[i]] for p in found], pa.int64()) for i in (0, 1)], ["key", "other"])

        for batch in batches:
            shingles = batch.column("shingles")
            for i, g in enumerate(batch.column("group").to_pylist()):
                if g != group:
                    yield links()
                    group, keys, sides, sets = g, [], [], []
                key = batch.column("key")[i].as_py()
                if key not in keys:  # repeated rows
                    keys.append(key)
                    sides.append(batch.column("side")[i].as_py())
                    sets.append(shingles[i].values.to_numpy().astype(np.uint64))
        yield links()

    parts = texts.select("text", "family", "key", "blocks").mapInArrow(cut, "group long, key long, side byte, shingles array<long>")
    return parts.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "key long, other long")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))
    return near_duplicates(docs, shingle_words=3, similarity=90)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id; the columns stay.

    Repeated rows leave one.  Documents without an id stay if any of them does.
    """
    missing = F.lit(-(2**63))  # groups null ids, so that one shuffle serves the join and the removal of repeats
    kept = near_duplicates(docs).where("doc_id <=> component_id").select(F.coalesce("doc_id", missing).alias("_id")).distinct()
    docs, restored = set_apart(docs, ["doc_id", "text"])
    keyed = docs.withColumn("_id", F.coalesce("doc_id", missing)).withColumn("_text", F.xxhash64("text"))
    return restored(keyed.join(kept, "_id", "left_semi").dropDuplicates(["_id", "_text"]))
