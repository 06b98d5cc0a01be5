"""Cutting a corpus into shards of equal bytes with a k-d tree over its metadata."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendmesh.llm.columns import set_apart
from friendmesh.plans.workspace import stored

SHARDS = 16
DIMENSIONS = ("source", "lang", "n_chars", "doc_id")
# A coordinate has VALUE_BITS for the metadata value, then TIE_BITS of a hash that part equal values.
VALUE_BITS, TIE_BITS = 24, 24
# Bits settled in one look at the data, and how near to the wanted bytes a cut must come to stop early.
STEP_BITS, PRECISION = 16, 0.0005
# Levels of the tree that are looked up anew from the stored points before the points are stored again.
LEVELS_KEPT = 4


@dataclass
class Node:
    """A part of the corpus that becomes ``leaves`` shards, numbered from ``shard``."""

    shard: int
    leaves: int
    size: int
    dimension: int = 0
    below: int = 0  # bytes known to lie under the cut
    cut: int = 0  # lowest coordinate of the upper side
    shift: int = 0  # the cut is known but for so many bits
    bins: int = 0  # pieces of so many bits to look at next

    def look_closer(self, bits: int) -> None:
        """Search the ``bits`` above the cut next, as many of them as one look settles."""
        self.shift = max(0, bits - STEP_BITS)
        self.bins = 1 << (bits - self.shift)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has only the end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _with_places(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``docs`` and, as ``place <column>``, the number of each string column's value among its values in order; null has none.

    The values are numbered in ranges, each going on from the one before it, so no
    task has to hold them all.  Spark broadcasts the numbers only if they are small.
    """
    if not columns:
        return docs
    named = F.explode(F.array(*[F.struct(F.lit(i).alias("_of"), F.col(c).alias("_value")) for i, c in enumerate(columns)]))
    values = docs.select(named.alias("_named")).select("_named.*").where("_value is not null").distinct()
    ranges = stored(values.repartitionByRange("_of", "_value").withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("_of").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_of", "_range").agg(F.count("*").alias("_n")).select("_of", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_of", "_range").orderBy("_value"))
    numbered = ranges.withColumn("_row", within).join(starts, ["_of", "_range"])
    # Keys of null values differ, so that a join by shuffle deals them out.
    places = stored(numbered.select("_of", F.concat(F.lit("="), "_value").alias("_key"), (F.col("_start") + F.col("_row")).alias("_place")))
    for i, c in enumerate(columns):
        key = F.coalesce(F.concat(F.lit("="), c), F.xxhash64("doc_id", "text").cast("string"))
        own = places.where(F.col("_of") == i).select("_key", F.col("_place").alias(f"place {c}"))
        docs = docs.withColumn("_key", key).join(own, "_key", "left").drop("_key")
    return docs


def kd_tree_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """``docs`` with ``shard`` (from 0), the shards holding nearly equal bytes of text.

    Every part is split at its weighted median, or at the quantile that fits
    an odd number of shards, along the dimension in which it is widest
    measured against the whole corpus.  This goes on until ``shards`` are
    reached, or shards of at most about ``target_bytes``.  Documents that are
    alike in source, language, length and age so share a shard.

    Dimensions are numeric or string columns; strings count by their place
    among the column's values.  Equal values, null included, are parted by a
    hash of id and text, so one source may fill many shards.  Only identical
    rows stay together.  Medians come from histograms that
    Spark sums up: the driver sees one row for each part, never documents.  A ``shard`` column in ``docs`` is
    replaced; other columns keep their values, whatever their names.
    """
    docs = docs.drop("shard")
    kinds = dict(docs.dtypes)
    plain, restored = set_apart(docs, ["doc_id", "text", *dimensions])
    plain = _with_places(plain, [d for d in dimensions if kinds[d] == "string"])
    values = [F.col(f"place {d}" if kinds[d] == "string" else d).cast("double") for d in dimensions]
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - TIE_BITS)
    meta = stored(plain.select(text_bytes(F.col("text")).alias("_size"), tie.alias("_tie"), F.array(*values).alias("_values")))
    ends = meta.agg(F.sum("_size"), *[f(F.col("_values")[i]) for i in range(len(values)) for f in (F.min, F.max)]).first()
    total = ends[0] or 0
    leaves = shards or max(1, math.ceil(total / (target_bytes or total or 1)))
    lows = [low or 0.0 for low in ends[1::2]]
    spans = [(high or 0.0) - low for high, low in zip(ends[2::2], lows, strict=True)]
    # Whole numbers stay as they are where they fit, so that a look at the data finds no gaps between them.
    most = 2.0**VALUE_BITS - 2
    scales = [most / s if s and (s > most or kinds[d] in ("float", "double")) else 1.0 for d, s in zip(dimensions, spans, strict=True)]

    def coordinates(values: Sequence[Column], hashed: Column) -> Column:
        scaled = [F.coalesce(((v - low) * scale + 1).cast("long"), F.lit(0)) for v, low, scale in zip(values, lows, scales, strict=True)]
        return F.array(*[F.shiftleft(s, TIE_BITS) + hashed for s in scaled])

    points = meta.select("_size", coordinates([F.col("_values")[i] for i in range(len(values))], F.col("_tie")).alias("_at"), F.lit(0).alias("shard"))
    widths = [max(1.0, span * scale) for span, scale in zip(spans, scales, strict=True)]
    tree: list[list[Node]] = []
    nodes = [Node(0, leaves, total)]
    while any(n.leaves > 1 for n in nodes):
        cuts, nodes = _split(points, nodes, widths)
        tree.append(cuts)
        points = _descend(points, cuts)
        if len(tree) % LEVELS_KEPT == 0 and any(n.leaves > 1 for n in nodes):
            points = stored(points)
    placed = plain.withColumn("_at", coordinates(values, tie)).withColumn("shard", F.lit(0))
    for cuts in tree:
        placed = _descend(placed, cuts)
    return restored(placed, "shard")


def _by_part(nodes: Sequence[Node], values: Sequence[float], kind: str, other: int = 0) -> Column:
    """The value of each row's part; ``values`` has one for each of ``nodes``, and rows of other parts get ``other``.

    A constant list is looked up by ``shard``, so no row goes through a join for it.
    """
    of = {n.shard: value for n, value in zip(nodes, values, strict=True)}
    listed = F.lit(",".join(str(of.get(part, other)) for part in range(max(of) + 1)))
    return F.coalesce(F.get(F.split(listed, ",").cast(f"array<{kind}>"), F.col("shard")), F.lit(other))


def _descend(points: DataFrame, cuts: list[Node]) -> DataFrame:
    """Move every row from its part to the half it belongs to; ``cuts`` are the parts that are cut."""
    upper = F.get("_at", _by_part(cuts, [n.dimension for n in cuts], "int")) >= _by_part(cuts, [n.cut for n in cuts], "bigint")
    further = F.when(upper, _by_part(cuts, [n.leaves // 2 for n in cuts], "int")).otherwise(0)
    return points.withColumn("shard", F.col("shard") + further)


def _split(points: DataFrame, nodes: list[Node], widths: Sequence[float]) -> tuple[list[Node], list[Node]]:
    """Split every part of more than one shard; returns the parts with their cuts, and the parts after them.

    ``widths`` are those of the whole corpus, by dimension.
    """
    dimensions = range(len(widths))
    ends = [f(F.col("_at")[i]).alias(f"{name}{i}") for i in dimensions for name, f in (("low", F.min), ("high", F.max))]
    boxes = {r["shard"]: r for r in points.groupBy("shard").agg(*ends).collect()}
    open_ = [n for n in nodes if n.leaves > 1]
    search = []
    for n in open_:
        n.dimension = n.below = n.cut = 0
        if n.shard in boxes:
            box = boxes[n.shard]
            n.dimension = max(dimensions, key=lambda i: ((box[f"high{i}"] >> TIE_BITS) - (box[f"low{i}"] >> TIE_BITS)) / widths[i])
            n.cut = box[f"low{n.dimension}"]
            n.look_closer((box[f"high{n.dimension}"] - n.cut).bit_length())
            search.append(n)
    wanted = {n.shard: n.size * (n.leaves // 2) / n.leaves for n in open_}
    while search:
        low, shift, bins = (_by_part(search, v, "bigint") for v in ([n.cut for n in search], [n.shift for n in search], [n.bins for n in search]))
        at = F.get("_at", _by_part(search, [n.dimension for n in search], "int"))
        sums = (
            points.select("shard", "_size", (at - low).alias("_above"), shift.cast("int").alias("_shift"), bins.alias("_bins"))
            .withColumn("_bin", F.expr("shiftright(_above, _shift)"))
            .where("_bin >= 0 and _bin < _bins")
            .groupBy("shard", "_bin")
            .agg(F.sum("_size").alias("_bytes"))
            .withColumn("_wanted", _by_part(search, [wanted[n.shard] - n.below for n in search], "double"))
        )
        # A part has at most 2 ** STEP_BITS sums to add up.
        so_far = F.sum("_bytes").over(Window.partitionBy("shard").orderBy("_bin"))
        reached = sums.withColumn("_to", so_far).where("_to >= _wanted and _to - _bytes < _wanted")
        found = {r["shard"]: r for r in reached.collect()}
        again = []
        for n in search:
            bin_, size = found[n.shard]["_bin"], found[n.shard]["_bytes"]
            n.cut += bin_ << n.shift
            n.below += found[n.shard]["_to"] - size
            if n.shift and size > PRECISION * n.size:
                n.look_closer(n.shift)
                again.append(n)
            elif wanted[n.shard] - n.below > size / 2:
                n.cut, n.below = n.cut + (1 << n.shift), n.below + size
        search = again
    after = [n for n in nodes if n.leaves == 1]
    for n in open_:
        left = n.leaves // 2
        after += [Node(n.shard, left, n.below), Node(n.shard + left, n.leaves - left, n.size - n.below)]
    return open_, after


def with_slots(placed: DataFrame, pieces: int = 64) -> DataFrame:
    """``placed`` (with ``doc_id, shard``) and a ``slot`` that numbers each shard's rows from 0 without gaps.

    Rows are numbered in ``pieces`` of each shard at once, which start where
    the ones before them end, so no task holds a whole shard.
    """
    rows = stored(placed.withColumn("_piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces))))
    counts = rows.groupBy("shard", "_piece").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_piece").orderBy("doc_id")
    return (
        rows.withColumn("_row", F.row_number().over(within))
        .join(starts, ["shard", "_piece"])
        .withColumn("slot", F.col("_start") + F.col("_row") - 1)
        .drop("_piece", "_row", "_start")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in sixteen shards of nearly equal bytes."""
    docs = kd_tree_shards(spark.read.parquet(posixpath.join(tables_dir, "documents.parquet")), shards=SHARDS)
    rows = docs.select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
