"""Spelling variants: words one edit apart, and the common form that a rare one stands for."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendmesh.operators.spread import salt_count, spread_join
from friendmesh.plans.workspace import shared

LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words with fewer letters have too many neighbours by chance, and rarer ones are mostly noise.
LEAST_LENGTH = 7
LEAST_COUNT = 2
# How many times as common a word must be to count as the form of another.
FORM_RATIO = 10

# Grams have from SHORTEST to LONGEST letters; one that is found in more than LEAST_LIMIT places is
# made longer.  At most DICTIONARY_GRAMS grams are that common, as the limit rises with the words.
SHORTEST, LONGEST = 2, 6
LEAST_LIMIT = 32
DICTIONARY_GRAMS = 1 << 20


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often the texts of ``docs`` hold each run of Latin letters, A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _framed(word: str) -> str:
    return "^" + word + "$" * (LONGEST - 1)


def common_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: grams found in more places than the limit, with the number of places."""
    framed = F.concat(F.lit("^"), "word", F.lit("$" * (LONGEST - 1)))
    places = F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at")
    cut = words.select(framed.alias("framed"), places).select(F.substring("framed", F.col("at"), F.lit(LONGEST)).alias("whole"))
    sizes = LONGEST - SHORTEST + 1
    n_places = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    limit = max(LEAST_LIMIT, n_places * sizes // DICTIONARY_GRAMS)
    # The longest grams are counted first, so that the shorter ones come from their counts.
    longest = cut.groupBy("whole").agg(F.count("*").alias("places"))
    prefixes = F.explode(F.array(*[F.substring("whole", 1, size) for size in range(SHORTEST, LONGEST + 1)])).alias("gram")
    counted = longest.select(prefixes, "places").groupBy("gram").agg(F.sum("places").alias("places")).where(F.col("places") > limit)
    table = counted.toArrow()
    return dict(zip(table["gram"].to_pylist(), table["places"].to_pylist(), strict=True))


def variable_grams(word: str, common: dict[str, int]) -> tuple[list[tuple[str, int]], int]:
    """The gram at every place of a word, as short as it may be without being common, and how many one edit can affect.

    The word is framed, so that its ends count as letters.  A gram depends on its own
    letters alone: an edit changes those that reach across it and no others.
    """
    framed, grams, reach = _framed(word), [], [0] * (len(word) + LONGEST + 1)
    for at in range(len(word) + 1):
        size = SHORTEST
        while size < LONGEST and framed[at : at + size] in common:
            size += 1
        grams.append((framed[at : at + size], at))
        reach[at] += 1
        reach[at + size] -= 1
    affected = covering = 0
    for place in range(len(word) + 1):
        covering += reach[place]
        if place:
            affected = max(affected, covering)
    return grams, affected


def gram_index(words: DataFrame) -> DataFrame:
    """``gram, at, places, word, n``: the lists that have to be merged to find every neighbour.

    Two words one edit apart share all grams of either that the edit does not
    affect.  So each needs only its rarest grams, one more than an edit can
    affect, and some list holds both.
    """
    common = common_grams(words)
    schema = pa.schema([("gram", pa.string()), ("at", pa.int64()), ("places", pa.int64()), ("word", pa.string()), ("n", pa.int64())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(word) < LONGEST:
                    raise ValueError(f"the word {word!r} has fewer than {LONGEST} letters")
                grams, affected = variable_grams(word, common)
                ranked = sorted((common.get(gram, 1), gram, at) for gram, at in grams)
                rows += [{"gram": gram, "at": at, "places": places, "word": word, "n": n} for places, gram, at in ranked[: affected + 1]]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return words.select("word", "n").mapInArrow(index, "gram string, at long, places long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words one inserted, deleted or replaced letter apart, in both directions.

    The lists of very common grams are spread over several tasks.
    """
    index = shared(gram_index(words)).withColumn("_salts", salt_count(F.col("places"), F.col("places")))
    other = index.select("gram", F.col("at").alias("_at"), F.col("word").alias("near"), F.col("n").alias("near_n"), "_salts")
    met = spread_join(index, other, "gram", "_salts", ["word"]).where(
        (F.col("word") < F.col("near"))
        & (F.abs(F.col("at") - F.col("_at")) <= 1)
        & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1)
    )
    pairs = met.select("word", "n", "near", "near_n").distinct()
    ends = [F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(c).alias("near_n")) for a, b, c in (("word", "near", "near_n"), ("near", "word", "n"))]
    return pairs.select(F.inline(F.array(*ends)))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (word, form): where following the forms ends.

    Every round doubles the steps taken, so a few rounds do.
    """
    roots, moved = shared(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = shared(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (word, n; each word once, of 6 letters or more).

    ``n_near`` counts the words of the table one edit away.  ``form`` is the most
    common of them (the first in code-point order among equals) if it is at
    least ``ratio`` times as common, and ``form_n`` its count; both are null
    otherwise.  ``root`` is where following the forms ends, the word itself if it
    has none.  An empty table gives an empty result; other columns are ignored.
    """
    words = shared(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("k"), F.col("near").alias("form"))).alias("_best")
    )
    enough = -F.col("_best.k") >= ratio * F.col("n")
    found = shared(
        words.join(best, "word", "left").select(
            "word",
            F.when(enough, F.col("_best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(enough, -F.col("_best.k")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
