"""Finding licence texts and licence notices in documents by canonical digest."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.llm.licence_texts import LICENCE_TEXTS, NOTICE_FORMS, NOTICE_NAMES, long_texts

# Every known text and notice holds one of these; a test keeps that true.
CUE = "(?i)licen[sc]|(?:released|distributed|available)[^a-z]+under|permission|redistribution|warranty"
# Spellings that mean the same in a licence, as regular expression and replacement.
EQUIVALENT = [
    ("sub[- ]licen[cs]e", "sublicense"),
    ("licence", "license"),
    ("non[- ]commercial", "noncommercial"),
    ("organis", "organiz"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("merchantib", "merchantab"),
    ("https://", "http://"),
]


def canonical_text(text: Column) -> Column:
    """``text`` without copyright lines, case, punctuation and spelling variants."""
    out = F.lower(text)
    out = F.regexp_replace(out, r"(?m)^\W*(?:copyright\s*(?:\(c\)|©|<|\[|\d{4})|\(c\)|©).*$", " ")
    out = F.regexp_replace(out, r"(?m)^\W*all rights reserved\W*$", " ")
    for variant, common in EQUIVALENT:
        out = F.regexp_replace(out, variant, common)
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def known_digests(spark: SparkSession, further: DataFrame | None = None) -> DataFrame:
    """``digest, licence`` of the built-in licence texts and one-line notices, and of ``further`` (licence, text)."""
    rows = [*LICENCE_TEXTS.items(), *long_texts()]
    rows += [(name, form.format(full)) for name, fulls in NOTICE_NAMES.items() for full in fulls for form in NOTICE_FORMS]
    texts = spark.createDataFrame(rows, "licence string, text string")
    if further is not None:
        texts = texts.unionByName(further.select("licence", "text").where(canonical_text(F.col("text")) != ""))
    return texts.groupBy(F.sha2(canonical_text(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", further: DataFrame | None = None
) -> DataFrame:
    """One row per licence found: the id, ``line`` and ``licence``.

    A document whose entire text is a known licence has ``line`` 0; a line
    (from 1) that is a known text or notice on its own has its number.  Case,
    punctuation, line breaks, copyright lines and equivalent spellings do not
    matter; any other difference does.  Null and empty texts hold none, other
    columns of ``docs`` are ignored, and repeated rows are reported for each.
    ``further`` (licence, text) adds texts to the built-in ones.  The digests
    of built-in texts are a fixed short list, so they are broadcast.
    """
    cue = CUE if further is None else r"[\p{L}\p{N}]"
    text = F.col("_text")
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct((i + 1).alias("line"), line.alias("piece"))),
        lambda piece: piece["piece"].rlike(cue),
    )
    whole = F.array(F.struct(F.lit(0).alias("line"), text.alias("piece")))
    pieces = (
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .where(text.rlike(cue))
        .select("_id", F.inline(F.when(F.instr(text, "\n") > 0, F.concat(whole, lines)).otherwise(whole)))
        .select("_id", "line", F.sha2(canonical_text(F.col("piece")), 256).alias("digest"))
    )
    known = known_digests(docs.sparkSession, further)
    found = pieces.join(F.broadcast(known) if further is None else known, "digest")
    return found.select(F.col("_id").alias(id_column), "line", "licence")


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return scan_licences(spark.read.parquet(posixpath.join(tables_dir, "documents.parquet")))
