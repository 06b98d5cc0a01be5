"""Toxicity of documents: abusive terms, misspelled ones too, weighed by their context."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from friendmesh.llm.labels import in_fold, labelled_sample
from friendmesh.llm.words import LOWER, NO_LETTER, TERM_BYTES, find_words, text_slices, without_accents
from friendmesh.plans.workspace import shared

HELD_OUT = (4, 2)
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
CONTEXT_WORDS = 6
# Terms of fewer letters must be spelled exactly, as too many other words are one edit away.
FUZZY_LETTERS = 5
# Word beginnings that the labels add to the lexicon: how many at most, in how many toxic documents, and how surely.
STEMS, STEM_LETTERS, STEM_DOCUMENTS, STEM_PRECISION = 200, 3, 5, 0.85

# Insults in English, German, French and Spanish.
LEXICON = """
idiot idiots moron morons imbecile loser losers scum trash garbage vermin filth
pathetic worthless stupid dumbass clown clowns coward disgusting degenerate
bastard bastards bitch asshole retard retarded scumbag dimwit halfwit crap
idioten trottel dummkopf abschaum versager arschloch schwachkopf widerlich erbärmlich wertlos
imbécile crétin abruti connard ordure minable débile salaud
idiota idiotas imbécil estúpido escoria basura payaso patético cabrón
""".split()

_QUOTES = re.compile('["“”„«»]')
_REPORTED = re.compile(r"\b(?:said|says|called|calls|wrote|quote[ds]?|word|term|sagte|nannte|schrieb|dit|appelé|écrit|dijo|llamó|escribió)\b", re.I)
_ADDRESSED = re.compile(r"\b(?:you|your|you're|du|dich|dein|ihr|tu|toi|vous|tú|usted|eres)\b", re.I)


@dataclass
class TermMatcher:
    """A table that reads words byte by byte and tells the terms within one edit.

    An edit is a letter too many, missing or wrong, or two neighbours swapped.

    It is the deterministic form of the lexicon's trie intersected with
    Levenshtein automata: a state is a set of trie nodes with the edits spent
    on the way there and, between two swapped letters, the one still to come.  State 0 is dead, state 1 the start.
    """

    classes: np.ndarray  # class of each byte; 0 is any byte that no term has
    steps: np.ndarray  # next state by state and class
    edits: np.ndarray  # edits to the nearest term if the word ends here; -1: none

    def match(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Edits to the nearest term for each word; -1 where none is near."""
        found = np.full(len(start), -1, np.int8)
        alive, state, place = np.arange(len(start)), np.ones(len(start), np.int64), 0
        while len(alive):
            ended = length[alive] == place
            found[alive[ended]] = self.edits[state[ended]]
            alive, state = alive[~ended], state[~ended]
            state = self.steps[state, self.classes[data[start[alive] + place]]]
            alive, state = alive[state > 0], state[state > 0]
            place += 1
        return found


def build_matcher(terms: Sequence[str], stems: bool = False) -> TermMatcher:
    """The matcher for ``terms``, or for words that begin with them if they are ``stems``.

    Capitals in texts count as small letters.  Terms are matched without their
    accents, in texts that :func:`without_accents` has read.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for term in terms:
        node = 0
        letters = without_accents(np.frombuffer(term.encode(), np.uint8))
        for byte in letters[letters != NO_LETTER].tolist():
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = max(ends.get(node, 0), len(term))
    alphabet = sorted({byte for c in children for byte in c})
    classes = np.zeros(256, np.int64)
    classes[alphabet] = np.arange(1, len(alphabet) + 1)
    classes = classes[LOWER]
    classes[NO_LETTER] = len(alphabet) + 1
    # A spot is a node and the letter that a swap still owes, -1 for none.
    Spot = tuple[int, int]

    def closed(spots: dict[Spot, int]) -> frozenset[tuple[Spot, int]]:
        """Add the nodes reached by leaving out a letter of the term."""
        out = dict(spots)
        for (node, _), spent in spots.items():
            if spent == 0:
                for child in children[node].values():
                    out.setdefault((child, -1), 1)
        return frozenset(out.items())

    def step(state: frozenset[tuple[Spot, int]], byte: int) -> frozenset[tuple[Spot, int]]:
        out: dict[Spot, int] = {}

        def reach(node: int, owed: int, spent: int) -> None:
            if spent <= 1:
                out[node, owed] = min(out.get((node, owed), 1), spent)

        for (node, owed), spent in state:
            if owed >= 0:
                if byte == owed:
                    reach(node, -1, spent)
                continue
            if stems and node in ends:
                reach(node, -1, spent)
            reach(node, -1, spent + 1)
            for b, child in children[node].items():
                reach(child, -1, spent + (b != byte))
                if b != byte and byte in children[child]:
                    reach(children[child][byte], b, spent + 1)
        return closed(out)

    start = closed({(0, -1): 0})
    number = {frozenset(): 0, start: 1}
    rows, queue = [[0] * (len(alphabet) + 1)], [start]
    for state in queue:  # grows while new states are found
        row = []
        for byte in [-1, *alphabet]:
            after = step(state, byte)
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row.append(number[after])
        rows.append(row)
    edits = np.full(len(number), -1, np.int8)
    for state, i in number.items():
        near = [spent for (node, owed), spent in state if owed < 0 and node in ends and (spent == 0 or ends[node] >= FUZZY_LETTERS)]
        edits[i] = min(near, default=-1)
    # What is no letter leaves every state as it is.
    return TermMatcher(classes, np.column_stack([rows, np.arange(len(rows))]), edits)


def context_score(before: str, after: str) -> tuple[float, bool]:
    """How much a term counts as abuse between the words before and after it, and whether it is quoted.

    A term inside quotation marks or after a word of reporting counts less,
    one near a form of address more.
    """
    quoted = len(_QUOTES.findall(before)) % 2 == 1 and bool(_QUOTES.search(after))
    reported = bool(_REPORTED.search(before))
    addressed = bool(_ADDRESSED.search(before) or _ADDRESSED.search(after))
    return (0.2 if quoted else 1.0) * (0.5 if reported else 1.0) * (1.5 if addressed else 1.0), quoted or reported


MEASURES = 12


def toxicity_measures(matchers: Sequence[TermMatcher], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: what its abusive terms come to, by matcher, spelling and context."""
    plain = without_accents(data)
    words = find_words(data, offsets, TERM_BYTES)
    out = np.zeros((len(offsets) - 1, MEASURES))
    for k, matcher in enumerate(matchers):
        edits = matcher.match(plain, words.start, words.length)
        own = out[:, 5 * k : 5 * k + 5]  # exact, misspelled, cited; scores of the exact and of the misspelled
        for i in np.flatnonzero(edits >= 0):
            row = words.row[i]
            begin = max(words.start[max(0, i - CONTEXT_WORDS)], offsets[row])
            last = min(i + CONTEXT_WORDS, len(words.start) - 1)
            stop = min(words.start[last] + words.length[last] + 1, offsets[row + 1])
            here, end = words.start[i], words.start[i] + words.length[i]
            score, cited = context_score(data[begin:here].tobytes().decode(errors="ignore"), data[end:stop].tobytes().decode(errors="ignore"))
            own[row, 2 if cited else edits[i]] += 1
            own[row, 3 + edits[i]] += score
    exact = out[:, 3] + out[:, 8]
    out[:, 10] = exact > 0
    out[:, 11] = np.sqrt(exact / np.maximum(np.bincount(words.row, minlength=len(out)), 1))
    out[:, :10] = np.log1p(out[:, :10])
    return out


def learn_stems(sample: DataFrame) -> list[str]:
    """Beginnings of words that labelled texts (``text, label``) show to be abusive.

    A beginning counts if it stands in at least ``STEM_DOCUMENTS`` different
    toxic texts and hardly in others.  Of those that nest, the one in most toxic
    texts stays, as long as its longer forms do not say the same.
    """
    texts = sample.dropDuplicates(["text", "label"])
    words = texts.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counted = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where(F.length("word") >= STEM_LETTERS)
    longest = F.least(F.length("word"), F.lit(16))
    stems = (
        counted.select("toxic", "all", F.explode(F.sequence(F.lit(STEM_LETTERS), longest)).alias("n"), "word")
        .groupBy(F.expr("left(word, n)").alias("stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .where((F.col("toxic") >= STEM_DOCUMENTS) & (F.col("toxic") >= STEM_PRECISION * F.col("all")))
        .orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem")
        .limit(50 * STEMS)
        .collect()
    )
    chosen: list[str] = []
    for r in stems:
        if len(chosen) < STEMS and not any(r["stem"].startswith(c) or c.startswith(r["stem"]) for c in chosen):
            chosen.append(r["stem"])
    return chosen


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 0.01
    for _ in range(25):
        p = _logistic(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w = w - np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
    return w


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Matchers for the lexicon and for learned stems, and the weights of what they find."""

    matchers: list[TermMatcher]
    weights: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        return _logistic(toxicity_measures(self.matchers, data, offsets) @ self.weights[:-1] + self.weights[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    held_out: tuple[int, int] = HELD_OUT,
    rows: int = TRAINING_DOCUMENTS,
    lexicon: Sequence[str] = LEXICON,
) -> ToxicityModel:
    """Learn stems and weights from at most ``rows`` labelled documents outside the ``held_out`` fold.

    ``lexicon`` lists abusive terms in small letters, with or without accents.
    """
    sample = shared(labelled_sample(docs, labels, label, held_out, rows))
    matchers = [build_matcher(lexicon), build_matcher(learn_stems(sample), stems=True)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                found = toxicity_measures(matchers, data, offsets)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), MEASURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(begin, end - begin), lists], ["label", "measures"])

    measured = sample.mapInArrow(measure, "label double, measures array<double>").toPandas()
    x = np.array(measured["measures"].tolist()).reshape(-1, MEASURES)
    y = measured["label"].to_numpy(float)
    order = np.lexsort((*x.T, y))  # the order of arrival must not matter
    return ToxicityModel(matchers, fit_logistic(x[order], y[order]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is toxic.

    Null and empty texts score as texts without any term.  A ``score`` column in
    ``docs`` is replaced; repeated rows score alike.
    """
    docs = docs.drop("score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(data, offsets))], [*names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and the verdict at the default threshold."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    model = train_toxicity_model(docs, spark.read.parquet(posixpath.join(tables_dir, "labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id",
        in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
