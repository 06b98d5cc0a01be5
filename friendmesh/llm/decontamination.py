"""Finding benchmark items in training documents with a BM25 index and block-max bounds."""

from __future__ import annotations

import math
import posixpath
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.llm.words import TERM_BYTES, find_words, fold_accents, mix, text_slices

# A passage is two neighbouring segments of this many words; longer items are indexed in pieces of as many.
SEGMENT_WORDS = 64
# Items of fewer words have too few triples to compare, and are looked for word by word.
LEAST_WORDS = 8
# Items of fewer words still say too little to tell a leak from chance, unless they are a whole text.
LEAST_INSIDE = 4
# Pieces in a block share an upper bound; so many blocks are looked at together.
BLOCK_PIECES, INDEX_BLOCKS = 16, 16
# Items that one pass over the documents looks for at most.
PASS_ITEMS = 20_000
K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach, and of the word triples of question and answer it must hold.
SCORE_SHARE, OVERLAP = 0.6, 0.7
# Last part of an item's words that is taken for the answer.
ANSWER_SHARE = 0.25


@dataclass
class IndexPart:
    """Up to ``BLOCK_PIECES * INDEX_BLOCKS`` pieces of items, indexed by word."""

    terms: np.ndarray  # sorted word hashes
    weights: np.ndarray  # BM25 weight by term and piece
    bounds: np.ndarray  # largest weight by term and block
    least: np.ndarray  # score that each piece asks for
    block_least: np.ndarray  # the smallest of a block
    items: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def build_index(items: Sequence[tuple[int, str]]) -> list[IndexPart]:
    """The index of ``(item_id, text)``; words are weighted by their rarity among the items."""
    pieces = []
    for item, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        words = find_words(fold_accents(data), np.array([0, len(data)]), TERM_BYTES)
        count = max(1, math.ceil(len(words.key) / SEGMENT_WORDS))
        for part in np.array_split(np.arange(len(words.key)), count):
            if len(part) >= LEAST_WORDS:
                pieces.append((item, words.key[part]))
    df = Counter(k for _, keys in pieces for k in set(keys.tolist()))
    usual = np.mean([len(keys) for _, keys in pieces]) if pieces else 1
    out = []
    for begin in range(0, len(pieces), BLOCK_PIECES * INDEX_BLOCKS):
        own = pieces[begin : begin + BLOCK_PIECES * INDEX_BLOCKS]
        terms = np.unique(np.concatenate([keys for _, keys in own]))
        weights = np.zeros((len(terms), BLOCK_PIECES * math.ceil(len(own) / BLOCK_PIECES)), np.float32)
        questions, answers = [], []
        for i, (_, keys) in enumerate(own):
            found, tf = np.unique(keys, return_counts=True)
            idf = np.array([math.log(1 + (len(pieces) - df[k] + 0.5) / (df[k] + 0.5)) for k in found.tolist()])
            weights[np.searchsorted(terms, found), i] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(keys) / usual))
            cut = len(keys) - max(3, int(len(keys) * ANSWER_SHARE))
            questions.append(_triples(keys[:cut]))
            answers.append(_triples(keys[cut:]))
        least = np.where(np.arange(weights.shape[1]) < len(own), SCORE_SHARE * weights.sum(0), np.inf)
        out.append(
            IndexPart(
                terms,
                weights,
                weights.reshape(len(terms), -1, BLOCK_PIECES).max(2),
                least,
                least.reshape(-1, BLOCK_PIECES).min(1),
                np.array([item for item, _ in own]),
                questions,
                answers,
            )
        )
    return out


def _triples(keys: np.ndarray) -> np.ndarray:
    """Hashes of three words in a row."""
    if len(keys) < 3:
        return np.zeros(0, np.uint64)
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    return keys[:-2] + keys[1:-1] * a + keys[2:] * b


def find_leaks(data: np.ndarray, offsets: np.ndarray, index: Sequence[IndexPart]) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Share of the score, question and answer found, by text and item.

    For each passage the sum of its words' largest weights in a block of items
    bounds the score of all of them.  Only where the bound reaches what one of
    them asks for are scores computed, and only where the score does are
    question and answer looked for.
    """
    words = find_words(fold_accents(data), offsets, TERM_BYTES)
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    if not len(words.key):
        return found
    bounds = np.searchsorted(words.row, np.arange(len(offsets)))
    counts = -(-np.diff(bounds) // SEGMENT_WORDS)
    first = np.cumsum(counts) - counts
    segment = first[words.row] + (np.arange(len(words.row)) - bounds[words.row]) // SEGMENT_WORDS
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.append(np.searchsorted(segment, np.arange(len(text))), len(segment))
    for part in index:
        term = np.minimum(np.searchsorted(part.terms, words.key), len(part.terms) - 1)
        known = part.terms[term] == words.key
        pairs = np.unique(segment[known] * len(part.terms) + term[known])
        seg, term = pairs // len(part.terms), pairs % len(part.terms)
        edges = np.searchsorted(seg, np.arange(len(text) + 1))
        sums = np.zeros((len(text) + 1, part.bounds.shape[1]), np.float32)
        filled = np.flatnonzero(np.diff(edges))
        if len(filled):
            sums[filled] = np.add.reduceat(part.bounds[term], edges[filled])
        together = sums[:-1].copy()
        together[:-1] += sums[1:-1] * (text[1:] == text[:-1])[:, None]
        for i in np.flatnonzero((together >= part.block_least).any(1)):
            last = i + 2 if i + 1 < len(text) and text[i + 1] == text[i] else i + 1
            blocks = np.flatnonzero(together[i] >= part.block_least)
            columns = (blocks[:, None] * BLOCK_PIECES + np.arange(BLOCK_PIECES)).ravel()
            here = np.unique(term[edges[i] : edges[last]])
            scores = part.weights[here[:, None], columns].sum(0)
            hits = columns[scores >= part.least[columns]]
            if not len(hits):
                continue
            triples = _triples(words.key[begins[i] : begins[last]])
            for piece in hits.tolist():
                question, answer = (float(np.isin(side, triples).mean()) if len(side) else 1.0 for side in (part.questions[piece], part.answers[piece]))
                if question >= OVERLAP and answer >= OVERLAP:
                    share = float(part.weights[here, piece].sum() / part.least[piece] * SCORE_SHARE)
                    at = int(text[i]), int(part.items[piece])
                    found[at] = max(found.get(at, (0.0, 0.0, 0.0)), (share, question, answer))
    return found


def short_items(items: Sequence[tuple[int, str]]) -> dict[int, dict[int, list[int]]]:
    """Items of fewer than ``LEAST_WORDS`` words: by number of words, the item ids of each word sequence."""
    found: dict[int, dict[int, list[int]]] = {}
    for item, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        keys = find_words(fold_accents(data), np.array([0, len(data)]), TERM_BYTES).key
        if 0 < len(keys) < LEAST_WORDS:
            found.setdefault(len(keys), {}).setdefault(int(_sequences(keys, len(keys))[0]), []).append(item)
    return found


def _sequences(keys: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` words in a row."""
    out = np.zeros(max(0, len(keys) - length + 1), np.uint64)
    for k in range(length):
        out = mix(out + keys[k : k + len(out)])
    return out


def find_short_items(data: np.ndarray, offsets: np.ndarray, short: dict[int, dict[int, list[int]]]) -> set[tuple[int, int]]:
    """Text and item wherever a text holds all words of a short item in a row."""
    words = find_words(fold_accents(data), offsets, TERM_BYTES)
    counts = np.bincount(words.row, minlength=len(offsets) - 1)
    found = set()
    for length, known in short.items():
        hashes = _sequences(words.key, length)
        begin = np.flatnonzero(np.isin(hashes, np.fromiter(known, np.uint64, len(known))))
        begin = begin[words.row[begin] == words.row[begin + length - 1]]
        if length < LEAST_INSIDE:
            begin = begin[counts[words.row[begin]] == length]
        found |= {(int(words.row[at]), item) for at in begin for item in known[int(hashes[at])]}
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question, answer``: the items of ``benchmark`` that documents hold.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  All
    passages of every text are looked up.  ``score`` is the share of the item's
    own BM25 score that the best passage reaches; ``question`` and ``answer`` are
    the shares of their word triples found there.  Case and punctuation do not
    matter.  An item of fewer than ``LEAST_WORDS`` words is found where all its words
    stand in a row, and one of fewer than ``LEAST_INSIDE`` where they are the
    whole text.  Null and empty texts and items hold nothing.  Repeated documents
    are reported for each row, repeated items once.  An item's answer is not
    marked in the table; its last quarter is taken for it.

    The index is sent to all tasks, so it holds at most ``PASS_ITEMS`` items; a
    larger benchmark takes more passes over the documents.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    passes = max(1, math.ceil(items.count() / PASS_ITEMS * 1.1))
    out = None
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        own = [(r["item_id"], r["text"]) for r in chosen.orderBy("item_id", "text").collect()]
        leaks = _search(docs, build_index(own), short_items(own))
        out = leaks if out is None else out.unionByName(leaks)
    return out


def _search(docs: DataFrame, index: Sequence[IndexPart], short: dict[int, dict[int, list[int]]]) -> DataFrame:
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                found = find_leaks(data, offsets, index)
                if short:
                    found |= dict.fromkeys(find_short_items(data, offsets, short), (1.0, 1.0, 1.0))
                rows = pa.array([begin + row for row, _ in found], pa.int64())
                items = pa.array([item for _, item in found], pa.int64())
                values = [pa.array([v[i] for v in found.values()], pa.float64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), items, *values], ["doc_id", "item_id", "score", "question", "answer"])

    return docs.select("doc_id", "text").mapInArrow(look, "doc_id long, item_id long, score double, question double, answer double")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    docs, benchmark = (spark.read.parquet(posixpath.join(tables_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of ``benchmark``, with their columns."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")
