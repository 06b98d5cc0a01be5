"""Labelled documents for fitting classifiers: the learning fold and a bounded sample of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls into ``fold`` of ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int], rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so it is the same in every run.
    As it has at most ``rows`` ids, it is broadcast to the documents.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), *held_out))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("_label").alias("label"))
