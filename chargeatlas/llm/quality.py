"""Document quality scoring with a Bradley-Terry model.

A document's strength is a weighted sum of its features. The probability that one document is
preferred to another is the logistic of their difference in strength. The weights are learned from
preference pairs, which only determine relative strength, so the cutoff is set at a quantile.
"""

import math
import operator
import string
import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    pmod,
    xxhash64,
)

from chargeatlas.llm.batches import logistic, apply_text_udf
from chargeatlas.llm.documents import bounded_sample, sample_class
from chargeatlas.operators.ranking import position
from chargeatlas.storage.scratch import materialize

MAX_PAIRS = 20_000

# Each byte class's fraction of the text is a feature, square-rooted as most fractions are small.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "white_space": string.whitespace,
}
FEATURES = (
    *_BYTE_CLASSES,
    "compressed_size",
    "length",
    "short_words",
    "alphabetic_words",
    "distinct_words",
    "doubled_words",
    "distinct_lines",
    "finished_lines",
)
_CLASS_MEMBERS = np.array(
    [[chr(b) in c for b in range(256)] for c in _BYTE_CLASSES.values()], int
)

# Features lie in [0, 1] and the L2 penalty bounds the weights, so strengths quantized at this
# resolution have bounded cardinality. A histogram then gives exact quantiles at any corpus size.
_STEPS_PER_UNIT = 100
_L2_PENALTY = 1e-5


def describe(text: str) -> list[float]:
    """Compute ``FEATURES`` over the full text, using surface form to stay language-agnostic."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_lengths = np.fromiter(map(len, words), int, len(words))
    return [
        *np.sqrt(_CLASS_MEMBERS @ byte_counts / len(data)),
        min(len(zlib.compress(data, 1)) / len(data), 1.0),
        1 - 1 / (1 + math.log10(len(words))),
        np.count_nonzero(word_lengths <= 3) / len(words),
        sum(map(str.isalpha, words)) / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith((".", "?", '"')) for line in lines) / len(lines),
    ]


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features`` so the texts are read only once."""
    features = apply_text_udf(describe, "array<float>", "text")
    return materialize(docs.select("doc_id", features.alias("features")))


def preferences_from_labels(
    docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0."""
    pairs = docs.sparkSession.range(max_pairs)
    for side, label in (("winner", 1), ("loser", 0)):
        sample = sample_class(docs, labels, label, max_pairs).toDF(side)
        indexed = materialize(sample.withColumn("seat", position([side]) - 1))
        join_key = pmod(xxhash64("id", lit(side)), lit(max(indexed.count(), 1)))
        pairs = (
            pairs.withColumn("seat", join_key)
            .join(broadcast(indexed), "seat")
            .drop("seat")
        )
    return pairs.select("winner", "loser")


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise mean log(1 + exp(-weights . difference)) plus an L2 penalty by Newton's method."""
    weights = np.zeros(differences.shape[1])
    penalty = _L2_PENALTY * max(len(differences), 1) * np.eye(len(weights))
    for _ in range(100):
        error_probs = logistic(-differences @ weights)
        hessian = (
            differences.T * error_probs * (1 - error_probs)
        ) @ differences + penalty
        step = np.linalg.solve(hessian, error_probs @ differences - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_weights(
    doc_features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> list[float]:
    """Fit feature weights on a sample of up to ``max_pairs`` (winner, loser) id pairs.

    Pairs with an unknown or null id are ignored. If no pairs remain, all weights are 0.
    """
    pairs = materialize(
        bounded_sample(preferences.select("winner", "loser"), max_pairs)
    )
    ids = pairs.selectExpr("explode(array(winner, loser)) AS doc_id")
    sampled_features = doc_features.join(broadcast(ids), "doc_id", "semi")
    features = dict(sampled_features.groupBy("doc_id").agg(F.min("features")).collect())
    valid_pairs = sorted(
        pair for pair in pairs.collect() if set(pair) <= features.keys()
    )
    differences = [
        np.subtract(features[winner], features[loser]) for winner, loser in valid_pairs
    ]
    return _minimise_logistic_loss(
        np.reshape(differences, (-1, len(FEATURES)))
    ).tolist()


def rank_documents(doc_features: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each ``doc_id`` with its ``strength``, rounded down to two decimal places."""
    strength = sum(col("features")[i] * weight for i, weight in enumerate(weights))
    quantized_strength = floor(strength * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
    return doc_features.select("doc_id", quantized_strength.alias("strength"))


def _aggregate_by_strength(ranked: DataFrame, *count_exprs: Column) -> np.ndarray:
    """Return a row of distinct strengths in ascending order, then one row per count expression."""
    histogram = sorted(ranked.groupBy("strength").agg(*count_exprs).collect())
    return np.reshape(histogram, (-1, 1 + len(count_exprs))).T


def find_cutoff_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents to reject that misclassifies the fewest labels.

    If several cutoffs tie, the middle one is used.
    """
    labelled = ranked.join(
        labels.select("doc_id", "label").distinct(), "doc_id", "left"
    )
    label = col("label")
    _, row_counts, positive_counts, negative_counts = _aggregate_by_strength(
        labelled, count("*"), count_if(label == 1), count_if(label == 0)
    )
    if not negative_counts.any():
        return 0.0
    gain = np.append(0, (negative_counts - positive_counts).cumsum())
    best_cutoffs = np.flatnonzero(gain == gain.max())
    return float(
        row_counts[: best_cutoffs[len(best_cutoffs) // 2]].sum() / row_counts.sum()
    )


def score_against_quantile(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add ``score``, the probability of being preferred to a document at the given quantile.

    Documents to keep score 0.5 or more. The quantile is computed exactly over all rows. If the
    cutoff falls within a group of tied strengths, the whole group is kept.
    """
    strengths, row_counts = _aggregate_by_strength(ranked, count("*"))
    is_rejected = row_counts.cumsum() <= round(quantile * row_counts.sum())
    margin = 1 / _STEPS_PER_UNIT
    max_rejected = strengths[is_rejected].max(
        initial=strengths.min(initial=math.inf) - margin
    )
    min_accepted = strengths[~is_rejected].min(
        initial=strengths.max(initial=-math.inf) + margin
    )
    cutoff = float(max_rejected + min_accepted) / 2 if len(row_counts) else 0.0
    return ranked.withColumn("score", 1 / (1 + exp(cutoff - col("strength"))))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on (doc_id, label) rows and return each row's ``doc_id``, ``strength`` and ``score``.

    The model is fitted on at most ``max_pairs`` pairs of a good (1) and a bad (0) document. The
    lowest ``quantile`` of all rows scores below 0.5; by default, the quantile that best fits the
    labels is used. Null labels and ids are ignored in training, and all rows pass if none is
    labelled bad. Null and blank texts get all-zero features and so the same score. Texts are
    never truncated. Duplicate rows are preserved, other columns are ignored, and empty input
    yields empty output.
    """
    doc_features = extract_features(docs)
    preferences = preferences_from_labels(doc_features, labels, max_pairs)
    ranked = rank_documents(
        doc_features, fit_weights(doc_features, preferences, max_pairs)
    )
    if quantile is None:
        quantile = find_cutoff_quantile(ranked, labels)
    return score_against_quantile(ranked, quantile)
