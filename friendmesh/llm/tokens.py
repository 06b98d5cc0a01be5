"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.llm.words import text_slices

# Tokenizer of the registered counts, and the length that its users train with.
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Bytes of text that are encoded together; a longer text is a batch of its own.
BATCH_BYTES = 8 << 20
# Pieces whose lengths a Python worker remembers, some 100 MB.
KNOWN_PIECES = 1 << 20

# Bytes that may end a word, and those that cannot go on with it.
_LETTER = np.zeros(256, bool)
_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b"\n.,;:!?)")] = True


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text before which no token can reach across.

    Tokenizers that split texts into words first let white space only begin a
    word, and keep letters apart from marks.  So a text may be cut between a
    letter and a full stop, comma or the like, and before a space.  The
    character before the space must not be white space itself: it has to be
    visible ASCII or of two bytes from U+00C0 on.  Other places are left alone,
    which makes a piece longer but never wrong.
    """
    last, after = data[:-1], data[1:]
    visible = (last > 0x20) & (last < 0x7F)
    visible[1:] |= (last[1:] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (visible & (after == 0x20)) | (_LETTER[last] & _STOP[after])
    return cut


class PieceCounter:
    """Counts tokens piece by piece and remembers what it has counted."""

    def __init__(self, path: str) -> None:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def lengths(self, pieces: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        encodings = self.tokenizer.encode_batch(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encodings), strict=True))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text that ``offsets`` cuts out of ``data``."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        cut = safe_cuts(data)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        before = np.concatenate(([0], np.cumsum(self.lengths(coded.dictionary.to_pylist())[coded.indices.to_numpy()])))
        return np.diff(before[np.searchsorted(cuts, offsets)])


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a Python worker, which serves one task after another."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library that every
    executor can read; a relative path is looked up in the folder that the
    environment variable TOKENIZER_DIR names there.  Nothing is cut off or
    padded, and no begin, end or other token is added; special strings inside a
    text count as the library takes them by default.  Null and empty texts have
    no tokens.  Repeated rows stay; other columns are ignored.

    Texts are encoded in batches of about equal bytes, cut where no token can
    reach across, so that a very long text is never encoded in one piece and
    a piece that returns in a batch is encoded once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file))
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), batch_bytes):
                ids = batch.column("doc_id").slice(first, end - first)
                counted = [ids, pa.array(np.diff(offsets)), pa.array(counter.count(data, offsets))]
                yield pa.RecordBatch.from_arrays(counted, ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and whether each is longer than the usual context."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
