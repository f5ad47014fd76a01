"""A quality classifier trained without hand-made labels.

Heuristic labellers vote on each document: good, bad or no opinion. They
overlap and err. Expectation-maximisation over the counts of vote patterns
estimates how accurate each one is and how common good documents are; both
follow from where labellers agree. The resulting probability per pattern is a
soft label, and a linear scorer over hashed words and word shapes is trained on
soft-labelled documents. The scorer then judges every document, also those on
which no labeller has an opinion.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import compress
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm.storage import saved
from strata.sources.tables import read_table

TRAINING_DOCUMENTS = 20_000  # at most so many documents, chosen by hash, train the scorer
FEATURES = 1 << 16
PASSES = 200
MAX_FALSE_ALARMS = 0.005  # share of good documents that a labeller may call bad

# A labeller counts one kind of fault per byte of the words. It says bad above
# the first bound, good below the second, and nothing in between.
LABELLERS = {
    "symbols": (b"#*$%&^~", 0.05, 0.01),
    "markup": (b"|<>{}=", 0.05, 0.01),
    "capitals": (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.3, 0.1),
    "exclamations": (b"!?", 0.05, 0.005),
    "stutter": (None, 0.02, 0.002),  # words that repeat the one before
}


def words_of(text: str) -> list[bytes]:
    """The words of a text as UTF-8, split at ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split()


def votes_of(words: list[bytes]) -> str:
    """One digit per labeller: 2 for good, 0 for bad, 1 for no opinion. Texts without words get no opinions."""
    data = b"".join(words)
    if not data:
        return "1" * len(LABELLERS)
    digits = []
    for signs, bad, good in LABELLERS.values():
        faults = len(data) - len(data.translate(None, signs)) if signs else sum(map(eq, words, words[1:]))
        digits.append("0" if faults > bad * len(data) else "2" if faults < good * len(data) else "1")
    return "".join(digits)


@F.pandas_udf(StringType())
def votes(texts: pd.Series) -> pd.Series:
    """``votes_of`` for a column of texts."""
    return texts.map(lambda text: votes_of(words_of(text)))


def pattern_probabilities(counts: dict[str, int]) -> dict[str, float]:
    """The probability of a good document per vote pattern, by expectation-maximisation.

    Labellers are taken as independent given the truth. Their chances of each
    vote start from the belief that they rarely call a good document bad, while
    a bad one mostly has other faults than the one they look for. The former is
    also a bound: without it, faults that never occur together would pass for
    variety among good documents.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], dtype=float)
    seen = np.array([[int(d) for d in p] for p in patterns])
    good, chance = 0.5, np.tile(np.array([[0.2, 1.0, 0.8], [0.005, 1.0, 0.995]]), (seen.shape[1], 1, 1))
    for _ in range(PASSES):
        log = np.array([np.log(1 - good), np.log(good)])[None, :] + np.stack(
            [np.log(chance[j][:, seen[:, j]]).T for j in range(seen.shape[1])]).sum(axis=0)
        log -= log.max(axis=1, keepdims=True)
        belief = np.exp(log) / np.exp(log).sum(axis=1, keepdims=True)
        mass = belief * weight[:, None]
        good = float(np.clip(mass[:, 1].sum() / weight.sum(), 1e-6, 1 - 1e-6))
        for j in range(seen.shape[1]):
            for vote in range(3):
                chance[j][:, vote] = mass[seen[:, j] == vote].sum(axis=0) + 0.1
            told = chance[j][:, [0, 2]].sum(axis=1, keepdims=True)
            chance[j] = np.where(np.array([True, False, True]), chance[j] / told, 1.0)
            chance[j][1, 0] = min(chance[j][1, 0], MAX_FALSE_ALARMS)
            chance[j][1, 2] = 1 - chance[j][1, 0]
    return dict(zip(patterns, belief[:, 1].tolist()))


# One sign per byte: capitals, other letters and digits; everything else stands for itself.
SIGNS = bytes(ord("A") if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else ord("a") if b >= 128 or chr(b).isalpha() else ord("0") if chr(b).isdigit() else b
              for b in range(256))


class ShapeBuckets(dict):
    """Feature numbers of word shapes by their signs; a shape has one sign per run of letters, capitals or digits."""

    REMEMBERED = 1 << 16

    def __missing__(self, signs: bytes) -> int:
        found = crc32(re.sub(rb"([aA0])\1+", rb"\1", signs), 1) % FEATURES
        if len(signs) <= 32 and len(self) < self.REMEMBERED:
            self[signs] = found
        return found


SHAPES = ShapeBuckets()
REPEAT = crc32(b"repeat", 2) % FEATURES  # stands for a word that repeats the one before


def features_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers in ascending order and their counts, scaled to length one."""
    counts = Counter(words)
    repeats = Counter(compress(words[1:], map(eq, words, words[1:])))
    own = np.fromiter(map(crc32, counts), dtype=np.int64, count=len(counts)) % FEATURES
    shapes = np.fromiter((SHAPES[word.translate(SIGNS)] for word in counts), dtype=np.int64, count=len(counts))
    n = np.fromiter(counts.values(), dtype=float, count=len(counts))
    again = np.array([repeats[word] for word in counts], dtype=float) if repeats else np.zeros(len(counts))
    ids, place = np.unique(np.concatenate([own, shapes, [REPEAT]]), return_inverse=True)
    sums = np.bincount(place, np.concatenate([n - again, n, [again.sum()]]))
    return ids, sums / max(np.linalg.norm(sums), 1.0)


@F.udf(VectorUDT())
def features(text: str) -> SparseVector:
    """``features_of`` as a vector, for the training sample."""
    return SparseVector(FEATURES, *features_of(words_of(text)))


def judge(weights: np.ndarray, intercept: float):
    """A column function that gives the votes and the trained score of texts in one pass."""
    def judged(text: str) -> tuple[str, float]:
        words = words_of(text)
        ids, values = features_of(words)
        return votes_of(words), float(1 / (1 + np.exp(-(weights[ids] @ values + intercept))))

    @F.pandas_udf("votes string, score double")
    def judge_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judged(text) for text in texts], columns=["votes", "score"])

    return judge_texts


def scored(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``votes``, ``weak_label``, ``score`` and ``good``.

    ``weak_label`` is the probability from the votes alone, ``score`` that of
    the trained scorer, and ``good`` whether it is at least one half. A null
    text counts as empty. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    voted = saved(rows.select("doc_id", votes("text").alias("votes")), "weak-votes")
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # at most 3 ** labellers patterns
    label = pattern_probabilities(counts)
    if not label:
        return voted.select("doc_id", "votes", *[F.lit(None).cast("double").alias(c) for c in ("weak_label", "score")], F.lit(None).cast("boolean").alias("good"))
    labels = F.create_map(*[F.lit(x) for pair in label.items() for x in pair])
    # The lowest hashes are chosen; twice the share needed is looked at, so that no task sorts many rows.
    highest = min((1 << 64) - 1, (2 * TRAINING_DOCUMENTS << 64) // sum(counts.values())) - (1 << 63)
    low = voted.where(F.xxhash64("doc_id") <= F.lit(highest))
    chosen = low.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select("doc_id").distinct()
    sample = rows.join(F.broadcast(chosen), "doc_id").select(features("text").alias("features"), labels[votes("text")].alias("p"))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight"))))
    training = saved(sample.select("features", sides.alias("side")).select("features", "side.*").where("weight > 0.001"), "weak-training")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60, tol=1e-9).fit(training)
    judged = rows.select("doc_id", judge(model.coefficients.toArray(), model.intercept)("text").alias("judged")).select("doc_id", "judged.*")
    return judged.select("doc_id", "votes", labels[F.col("votes")].alias("weak_label"), "score").withColumn("good", F.col("score") >= 0.5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weak label, score and verdict of every document."""
    return scored(read_table(spark, sf_dir, "documents"))
