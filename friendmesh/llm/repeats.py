"""Periodic runs: stretches of text whose words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from friendmesh.llm.words import mix, text_slices

# A run is at least this many words long, and this many times its period.
LEAST_WORDS = 6
LEAST_ROUNDS = 4

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All periodic runs of a sequence of word numbers: rows of start, length and smallest period, by start.

    The words are taken in as a stream.  Whenever 2^k words are complete, a
    catcher is set on that block.  As further words come in, it compares the
    block with the last 2^k words at each distance q from 2^k to 2^(k+1) - 1.
    Where they agree, it goes on comparing until a square of period q is
    complete, and a third round with it.  A run of four rounds holds such a block
    wherever it starts, so none is missed.  Squares of one period that
    neighbouring catchers report belong to one run and are merged.

    All catchers of one size advance together, with one comparison of hashes for
    each word that comes in, so the work grows with n log n however the text
    repeats.  ``longest`` bounds the length of a run, if the caller knows a bound.
    """
    longest = len(words) if longest is None else longest
    runs = [np.zeros((0, 3), np.int64)]
    reach = np.zeros(len(words) + 1, np.int64)  # end of the runs found so far, at their start
    suffix = mix(words.astype(np.uint64) + np.uint64(1))  # hash of the ``size`` words from each place on
    size = 1
    while LEAST_ROUNDS * size <= longest:
        came = np.flatnonzero(suffix[size:] == np.repeat(suffix[::size], size)[: len(suffix) - size]) + size
        block = (came // size - 1) * size
        period = came - block
        for ahead in (size, np.minimum(2 * size, 2 * period - size), 2 * period - size):
            place = np.minimum(block + ahead, len(suffix) - 1)
            later = np.minimum(block + ahead + period, len(suffix) - 1)
            period = np.where((place + period == later) & (suffix[place] == suffix[later]), period, 0)
        # Where a shorter period explains the words, this one is a multiple of it.
        new = (period > 0) & (np.maximum.accumulate(reach)[block] < block + 3 * period)
        found = _merged(words, block[new], period[new], size)
        np.maximum.at(reach, found[:, 0], found[:, 0] + found[:, 1])
        runs.append(found)
        suffix = mix(suffix[:-size] * _SPREAD + suffix[size:])
        size *= 2
    every = np.concatenate(runs)
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _merged(words: np.ndarray, block: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """The runs that hold three rounds of ``period`` from each ``block`` on, each once and at full length."""
    order = np.lexsort((block, period))
    block, period = block[order], period[order]
    parts = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(block, prepend=-size) != size))
    ends = np.append(parts[1:], len(block)) - 1 if len(parts) else parts
    first, last, period = block[parts], block[ends], period[parts]

    def further(start: np.ndarray, step: int) -> np.ndarray:
        """How many words, ``size`` at most, go on with the period from ``start`` on."""
        place = start[:, None] + step * np.arange(size)
        later = place + period[:, None]
        inside = (place >= 0) & (later < len(words))
        same = inside & (words[np.where(inside, place, 0)] == words[np.where(inside, later, 0)])
        return np.argmin(np.column_stack((same, np.zeros(len(start), bool))), axis=1)

    start = first - further(first - 1, -1)
    length = last + 3 * period + further(last + 2 * period, 1) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * period)
    return np.column_stack((start, length, period))[long]


def _runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and each text with one round of every run left."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.greater(pc.binary_length(split.flatten()), 0)
    words = split.flatten().filter(filled).dictionary_encode()
    row = pc.list_parent_indices(split).filter(filled).to_numpy()
    # Each text starts with a mark of its own, so that no run reaches from one into the next.
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    numbers = np.insert(words.indices.to_numpy().astype(np.int64), bounds[:-1], len(words.dictionary) + np.arange(len(texts)))
    runs = find_runs(numbers, int(np.diff(bounds).max(initial=0)))
    marks = bounds[:-1] + np.arange(len(texts))
    owner = np.searchsorted(marks, runs[:, 0], "right") - 1

    dropped = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.delete(np.cumsum(dropped)[:-1] == 0, marks)
    cuts = np.searchsorted(row[kept], np.arange(len(texts) + 1)).astype(np.int32)
    left = words.filter(pa.array(kept)).dictionary_decode()
    fields = [pa.array(runs[:, 0] - marks[owner] - 1), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    found = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    firsts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(firsts, found), pc.binary_join(pa.ListArray.from_arrays(cuts, left), " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``docs`` (doc_id, text).

    Words are what white space (ASCII) leaves apart, numbered from 0, and are
    compared exactly.  A run is a stretch of words with smallest period q, of
    at least 6 words and 4 rounds, that cannot be made longer on either side.
    ``runs`` lists start, length and period of each, by start, then period.
    ``text`` keeps the first round of every run and all words outside, joined by
    single spaces; a word goes if any run holds it beyond its first round.

    Null and empty texts have no runs and an empty ``text``.  Repeated rows stay;
    other columns are ignored.  Texts are worked on a few megabytes at a time, and
    a longer text by itself.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, end, _, _ in text_slices(texts):
                ids = batch.column("doc_id").slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, *_runs_of_texts(texts.slice(first, end - first))], ["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start:bigint,length:bigint,period:bigint>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, runs array<{run}>, text string")
