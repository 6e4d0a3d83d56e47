"""Quality classifier that ranks documents by pairwise preference.

Labels say which documents are good.  Every pair of a good and a bad one is
a preference, and a Bradley-Terry model explains it: the chance that one
document is preferred to another is the logistic function of the difference
of their scores, each score being a weighted sum of the text's features.
Fitting means minimising the logistic loss over feature differences.  The
cut between good and bad is a quantile of the scores, the one that matches
the share of bad documents among the labelled ones.

Every labelled document takes part, however many there are.  A preference
depends on the two scores alone, so documents are summed up by score in the
tasks that hold them, and only these sums are paired.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrip.llm.batches import memory_returned, record_batches, text_groups
from velotrip.session import stored

# Steps of the score within which documents are summed up to be paired.  The sums
# stay few, since the penalty on large weights bounds all scores.
STEP = 1 / 64

# Sums of good documents whose pairs are looked at together.
BLOCK = 500

# Parts into which a range of scores is cut to find a quantile.
PARTS = 1000

# Strength of the penalty on large weights, for each pair.
RIDGE = 1e-3

# The chance of being good that the quantile cut is given.
CUT = 0.3

# Bytes whose share in a text is a feature.
BYTE_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "exclamations": b"!?",
    "bars": b"|",
    "symbols": b"#$%&*+=<>@^_~\\/{}[]",
    "sentence_marks": b".,;:",
    "white_space": b" \t\r\n",
}
FEATURES = [*BYTE_GROUPS, "repeated_words", "distinct_words", "word_length", "line_length"]


def text_features(text: str) -> list[float]:
    """Features of a text, each between 0 and 1; all 0 for an empty one.

    Shares are taken by their square root, so that a few odd characters in a
    text count for more than their number.
    """
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[list(group)].sum() / len(data) for group in BYTE_GROUPS.values()]
    repeated = sum(map(eq, words, words[1:])) / len(words)
    letters = len(text) - int(counts[[9, 10, 13, 32]].sum())
    return [
        *(math.sqrt(share) for share in shares),
        math.sqrt(repeated),
        # The share of distinct words falls with length; the root makes up for it.
        min(1.0, len(set(words)) / len(words) ** 0.8),
        min(1.0, letters / len(words) / 20),
        min(1.0, len(words) / (1 + text.count("\n")) / 200),
    ]


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"doc_id": pa.int64(), "features": pa.list_(pa.float64())})
        rows = (
            (doc_id, text_features(text))
            for doc_ids, texts in text_groups(batches)
            for doc_id, text in zip(doc_ids, texts, strict=True)
        )
        yield from record_batches(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(memory_returned(run), "doc_id long, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Weight of each feature, and the score at the quantile cut."""

    weights: tuple[float, ...]
    cut: float

    def score(self, features: Column) -> Column:
        """Chance of being good, ``CUT`` at the quantile cut."""
        return 1 / (1 + F.exp(self.cut - weighted_sum(features, self.weights) - math.log(CUT / (1 - CUT))))


def weighted_sum(features: Column, weights: tuple[float, ...]) -> Column:
    return sum((F.get(features, F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))


def _summed(steps: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``sums`` added up for equal rows of ``steps``."""
    order = np.lexsort(steps.T)
    steps, sums = steps[order], sums[order]
    first = np.flatnonzero(np.append(True, (steps[1:] != steps[:-1]).any(axis=1))) if len(steps) else []
    return steps[first], np.add.reduceat(sums, first) if len(steps) else sums


def sums_by_score(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents summed up by label and step of the score.

    Returns the label and step of each sum, and with it the number of
    documents, their scores, their features and the products of any two
    features, all added up.
    """
    scores = features @ weights
    one, other = np.triu_indices(features.shape[1])
    steps = np.column_stack([good, np.floor(scores / STEP)]).astype(np.int64)
    return _summed(steps, np.column_stack([np.ones(len(scores)), scores, features, features[:, one] * features[:, other]]))


def _slope_and_bend(n: int, best: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the likelihood of all preferences by the
    ``n`` weights, from the sums of good and of bad documents."""
    slope, products, crossed = np.zeros(n), np.zeros(n * (n + 1) // 2), np.zeros((n, n))
    low, many = worst[:, 1] / worst[:, 0], worst[:, 0]
    for start in range(0, len(best), BLOCK):
        some = best[start : start + BLOCK]
        missed = 1 / (1 + np.exp((some[:, 1] / some[:, 0])[:, None] - low))  # chance of the wrong order
        slope += (missed @ many) @ some[:, 2 : n + 2] - (some[:, 0] @ missed) @ worst[:, 2 : n + 2]
        weight = missed * (1 - missed)
        products += (weight @ many) @ some[:, n + 2 :] + (some[:, 0] @ weight) @ worst[:, n + 2 :]
        crossed += some[:, 2 : n + 2].T @ weight @ worst[:, 2 : n + 2]
    bend = np.zeros((n, n))
    bend[np.triu_indices(n)] = products
    return slope, bend + np.triu(bend, 1).T - crossed - crossed.T


def _fit(
    n: int,
    sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    middle: Callable[[np.ndarray, int], float],
) -> QualityModel:
    """Fit ``n`` weights to documents known by ``sums`` (see ``sums_by_score``)
    for given weights, and by ``middle``: the score halfway between the given
    number of lowest ones and the rest."""
    weights = np.zeros(n)
    for _ in range(30):  # Newton steps on the convex loss
        steps, summed = sums(weights)
        best, worst = summed[steps[:, 0] == 1], summed[steps[:, 0] == 0]
        if not len(best) or not len(worst):
            return QualityModel((0.0,) * n, -3.0 if len(best) or not len(worst) else 3.0)
        slope, bend = _slope_and_bend(n, best, worst)
        ridge = RIDGE * best[:, 0].sum() * worst[:, 0].sum()
        step = np.linalg.solve(bend + ridge * np.eye(n), slope - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    bad, known = int(worst[:, 0].sum()), int(summed[:, 0].sum())
    return QualityModel(tuple(weights.tolist()), middle(weights, min(bad, known - 1)))


def fit_preferences(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the ranking to all pairs of a good and a bad labelled document.

    Without both kinds there is no preference: all documents then score alike,
    on the side of the label that there is.
    """

    def middle(weights: np.ndarray, lowest: int) -> float:
        scores = np.sort(features @ weights)
        return float(scores[lowest - 1] + scores[lowest]) / 2

    return _fit(features.shape[1], lambda weights: sums_by_score(features, good, weights), middle)


def middle_score(scores: DataFrame, lowest: int) -> float:
    """The value halfway between the ``lowest`` smallest of ``score`` and the rest.

    The range that holds the border is cut into parts again and again, so only
    the number and the ends of each part are ever collected.
    """
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        part = F.floor((F.col("score") - low) / (high - low) * PARTS)
        ends = F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")
        parts = sorted(scores.where(F.col("score").between(low, high)).groupBy(part.alias("part")).agg(*ends).collect())
        at = 0
        while parts[at].n < lowest:
            lowest -= parts[at].n
            at += 1
        if parts[at].n == lowest:
            return (parts[at].high + parts[at + 1].low) / 2
        low, high = parts[at].low, parts[at].high
    return low


def fit_labelled(labelled: DataFrame) -> QualityModel:
    """``fit_preferences`` for a table of any size with ``features`` and ``quality``."""
    n = len(FEATURES)
    names = [f"sum_{i}" for i in range(2 + n + n * (n + 1) // 2)]
    keys = ["good", "step"]

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            steps, summed = np.zeros((0, 2), np.int64), np.zeros((0, len(names)))
            for batch in batches:
                features = batch.column("features").flatten().to_numpy().reshape(-1, n)
                more = sums_by_score(features, batch.column("good").to_numpy(zero_copy_only=False), weights)
                steps, summed = _summed(np.concatenate([steps, more[0]]), np.concatenate([summed, more[1]]))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (*steps.T, *summed.T)], [*keys, *names])

        schema = ", ".join([*(f"{key} long" for key in keys), *(f"{name} double" for name in names)])
        found = (
            labelled.select("features", (F.col("quality") == 1).alias("good"))
            .mapInArrow(run, schema)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in names))
            .toPandas()
        )
        return found[keys].to_numpy(np.int64), found[names].to_numpy(float)

    def middle(weights: np.ndarray, lowest: int) -> float:
        return middle_score(labelled.select(weighted_sum(F.col("features"), weights.tolist()).alias("score")), lowest)

    return _fit(n, sums, middle)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: int = 5) -> DataFrame:
    """Quality of every document of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a
    null in either are ignored.  Documents whose id, written as text, has a
    crc32 divisible by ``held_out`` are never learnt from; all others are.

    Returns one row per document row: ``doc_id``, ``held_out``, ``score`` (0
    to 1) and ``predicted`` (1 if the score reaches ``CUT``).  Null texts are
    scored like empty ones; a null id is not held out.  Other columns are
    ignored.
    """
    is_held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % held_out == 0, F.lit(False))
    features = stored(document_features(docs), "quality-features")
    known_labels = labels.select("doc_id", "quality").where("quality IS NOT NULL")
    labelled = stored(features.where(~is_held_out).join(known_labels, "doc_id"), "labelled-features")
    model = fit_labelled(labelled)
    return features.select("doc_id", is_held_out.alias("held_out"), model.score(F.col("features")).alias("score")).select(
        "*", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
