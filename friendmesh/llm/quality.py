"""Document quality by attention over passages, learned from document labels alone."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from friendmesh.llm.columns import set_apart
from friendmesh.llm.labels import in_fold, labelled_sample
from friendmesh.llm.words import Words, find_words, text_slices

PASSAGE_WORDS = 64
HELD_OUT = (3, 1)
TRAINING_DOCUMENTS = 6000
THRESHOLD = 0.5

# Classes of bytes whose shares describe a passage; UTF-8 continuation and lead bytes are letters.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence": b".,;:",
    "emphasis": b"!?",
    "bars": b"|/\\_-=~+",
    "symbols": b"#$%&*@^<>{}[]",
    "quotes": b"\"'()",
}
_CLASS = np.zeros(256, np.int64)
for _i, _bytes in enumerate(BYTE_CLASSES.values()):
    _CLASS[list(_bytes)] = _i + 1
FEATURES = len(BYTE_CLASSES) + 8


def encode_passages(words: Words, data: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of style measures for every passage, and the number of each text's first passage.

    Passages are runs of ``PASSAGE_WORDS`` words, the last one shorter.  A text
    without words is one passage of zeros.
    """
    bounds = np.searchsorted(words.row, np.arange(texts + 1))
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros((first[-1], FEATURES), np.float32)
    if not len(words.row):
        return out, first
    place = np.arange(len(words.row)) - bounds[words.row]
    passage = first[words.row] + place // PASSAGE_WORDS
    total = first[-1]
    n = np.bincount(passage, minlength=total)
    length = words.length.astype(float)
    n_bytes = np.bincount(passage, length, total)
    shown = np.maximum(n, 1)

    starts = np.repeat(words.start - np.cumsum(words.length) + words.length, words.length)
    kind = _CLASS[data[starts + np.arange(len(starts))]]
    held = np.bincount(np.repeat(passage, words.length) * (len(BYTE_CLASSES) + 1) + kind, minlength=total * (len(BYTE_CLASSES) + 1))
    shares = held.reshape(total, -1)[:, 1:] / np.maximum(n_bytes, 1)[:, None]

    # Words met before in the passage, and in the whole text.
    order = np.lexsort((np.arange(len(words.key)), words.key, words.row))
    same = (words.key[order][1:] == words.key[order][:-1]) & (words.row[order][1:] == words.row[order][:-1])
    again = np.zeros(len(order))
    again[order[1:]] = same
    near = np.zeros(len(order))
    near[order[1:]] = same & (passage[order][1:] == passage[order][:-1])
    k = len(BYTE_CLASSES)
    out[:, :k] = np.sqrt(shares)
    out[:, k] = n_bytes / shown / 8
    out[:, k + 1] = np.sqrt(np.maximum(0, np.bincount(passage, length**2, total) / shown - (n_bytes / shown) ** 2)) / 4
    out[:, k + 2] = np.bincount(passage, near, total) / shown
    out[:, k + 3] = np.bincount(passage, again, total) / shown
    out[:, k + 4] = np.bincount(passage, IS_BARE[np.minimum(words.length, 255)], total) / shown
    out[:, k + 5] = n / PASSAGE_WORDS
    out[:, k + 6] = np.repeat(np.log1p(np.diff(bounds)) / 8, counts)
    out[:, k + 7] = np.bincount(passage, _CLASS[data[words.start + words.length - 1]] > 2, total) / shown
    return out, first


# Words of one byte, counted by their length.
IS_BARE = (np.arange(256) == 1).astype(float)


@dataclass
class AttentionModel:
    """Gated attention over encoded passages.

    A passage ``x`` becomes ``h = tanh(x A)``; its weight in the document is the
    softmax of ``(tanh(h V) * sigmoid(h U)) w``; the score is the logistic
    function of the weighted mean of ``h`` with ``c`` and a constant.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document; ``first`` tells its passages."""
        return _forward(self.weights, (passages - self.mean) / self.scale, first)["p"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    starts, counts = first[:-1], np.diff(first)
    h = np.tanh(x @ w["A"] + w["a"])
    t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
    e = (t * g) @ w["w"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
    alpha = e / np.repeat(np.add.reduceat(e, starts), counts)
    z = np.add.reduceat(alpha[:, None] * h, starts)
    return {"h": h, "t": t, "g": g, "alpha": alpha, "z": z, "p": _sigmoid(z @ w["c"] + w["b"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    f, counts = _forward(w, x, first), np.diff(first)
    dp = (f["p"] - y) / len(y)
    dz = np.repeat(dp[:, None] * w["c"], counts, axis=0)
    d_alpha = (dz * f["h"]).sum(1)
    mean = np.repeat(np.add.reduceat(f["alpha"] * d_alpha, first[:-1]), counts)
    de = f["alpha"] * (d_alpha - mean)
    dt = de[:, None] * w["w"] * f["g"] * (1 - f["t"] ** 2)
    dg = de[:, None] * w["w"] * f["t"] * f["g"] * (1 - f["g"])
    dh = f["alpha"][:, None] * dz + dt @ w["V"].T + dg @ w["U"].T
    da = dh * (1 - f["h"] ** 2)
    return {
        "A": x.T @ da, "a": da.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
        "w": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ dp, "b": dp.sum(keepdims=True),
    }


def fit_attention(
    passages: np.ndarray, first: np.ndarray, labels: np.ndarray, hidden: int = 16, gates: int = 8, steps: int = 1200, seed: int = 3
) -> AttentionModel:
    """Fit the model to document labels by Adam over batches of documents.

    With no documents, or labels of one kind, the model gives that label's share
    (a half if there are none).
    """
    mean, scale = (passages.mean(0), passages.std(0) + 0.05) if len(passages) else (np.zeros(FEATURES), np.ones(FEATURES))
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    w = {
        "A": rng.normal(0, 0.3, (passages.shape[1], hidden)), "a": np.zeros(hidden),
        "V": rng.normal(0, 0.3, (hidden, gates)), "U": rng.normal(0, 0.3, (hidden, gates)), "w": rng.normal(0, 0.3, gates),
        "c": np.zeros(hidden), "b": np.array([np.log(share / (1 - share))]),
    }
    if len(np.unique(labels)) == 2:
        x = ((passages - mean) / scale).astype(np.float64)
        m = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        for step in range(1, steps + 1):
            batch = np.sort(rng.choice(len(labels), min(256, len(labels)), replace=False))
            counts = np.diff(first)[batch]
            begin = np.cumsum(counts) - counts
            rows = np.repeat(first[batch] - begin, counts) + np.arange(counts.sum())
            grads = _gradients(w, x[rows], np.append(begin, counts.sum()), labels[batch])
            rate = 0.02 * (1 - step / (steps + 1))
            for k, g in grads.items():
                g = g + 1e-4 * w[k]
                first_moment, second = 0.9 * m[k][0] + 0.1 * g, 0.99 * m[k][1] + 0.01 * g**2
                m[k] = first_moment, second
                w[k] = w[k] - rate * (first_moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text, label`` to ``label, passages``: the passage measures of a text in one row."""
    for batch in batches:
        labels = batch.column("label")
        for begin, end, data, offsets in text_slices(batch.column("text")):
            passages, first = encode_passages(find_words(data, offsets), data, end - begin)
            lists = pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(passages.ravel(), pa.float32()))
            yield pa.RecordBatch.from_arrays([labels.slice(begin, end - begin), lists], ["label", "passages"])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", held_out: tuple[int, int] = HELD_OUT, rows: int = TRAINING_DOCUMENTS
) -> AttentionModel:
    """Learn ``label`` from at most ``rows`` labelled documents outside the ``held_out`` fold."""
    sample = labelled_sample(docs, labels, label, held_out, rows)
    table = sample.mapInArrow(_encoded, "label double, passages array<float>").toArrow()
    table = table.sort_by("label")  # the order of arrival must not matter
    bags = [np.asarray(p, np.float32).reshape(-1, FEATURES) for p in table.column("passages").to_numpy(zero_copy_only=False)]
    order = sorted(range(len(bags)), key=lambda i: (table.column("label")[i].as_py(), bags[i].tobytes()))
    first = np.concatenate(([0], np.cumsum([len(bags[i]) for i in order]))).astype(int)
    passages = np.concatenate([bags[i] for i in order]) if bags else np.zeros((0, FEATURES), np.float32)
    return fit_attention(passages, first, np.array([table.column("label")[i].as_py() for i in order]))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``score``: the probability of good quality, judged by the whole text.

    Null and empty texts are scored as a passage without words.  A ``score``
    column in ``docs`` is replaced; repeated rows score alike.
    """
    docs = docs.drop("score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                passages, first = encode_passages(find_words(data, offsets), data, end - begin)
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(passages, first))], [*names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and the verdict at one half."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(posixpath.join(tables_dir, "labels.parquet")))
    return score_quality(docs, model).select(
        "doc_id",
        in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model fitted to ``labels`` does not reject, with their columns."""
    model = train_quality_model(docs, labels)
    docs, restored = set_apart(docs, ["doc_id", "text"])
    return restored(score_quality(docs, model).where(F.col("score") >= THRESHOLD))
