"""Toxicity scoring using the likelihood ratio of toxic and non-toxic Kneser-Ney models."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, length, lit, xxhash64

from chargeatlas.functions.columns import ColumnOrName
from chargeatlas.llm.batches import chunk_by_size
from chargeatlas.llm.documents import sample_class, sanitize_text
from chargeatlas.llm.kneser_ney import ClassModels, has_words
from chargeatlas.operators.ranking import first_per_key
from chargeatlas.operators.reshape import union_all

# Per-class limits on the number of training documents and their total characters.
MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_CHARS = 4_000_000

# The per-word log-ratio is scaled to this text length before adding the prior log-odds.
_TYPICAL_WORDS = 300
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models (None if either class had no words) and the prior log-odds."""

    models: ClassModels | None
    log_odds: float

    def log_ratio(self, text: ColumnOrName) -> Column:
        """Return the per-word log-likelihood ratio (toxic minus non-toxic) of each full text."""
        models = self.models
        if models is None:
            return lit(0.0)

        def compute_log_ratios(texts: pa.Array) -> pa.Array:
            chunks = chunk_by_size(pc.binary_length(texts), _CHUNK_BYTES)
            log_likelihoods = [models.log_likelihoods(texts[chunk]) for chunk in chunks]
            non_toxic, toxic = np.concatenate([np.empty((0, 2)), *log_likelihoods]).T
            return pa.array(toxic - non_toxic)

        return arrow_udf(compute_log_ratios, "double")(sanitize_text(text))

    def score(self, log_ratio: Column) -> Column:
        """Convert a per-word log-likelihood ratio to a toxicity probability."""
        return 1 / (1 + exp(-self.log_odds - _TYPICAL_WORDS * log_ratio))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int
) -> pa.Table:
    """Sample distinct, untruncated texts per ``label`` within the limits, in deterministic order.

    Only one text is kept per ID, so no task receives more than ``max_docs`` even with duplicate IDs.
    """
    sampled_ids = union_all(
        sample_class(docs, labels, label, max_docs).withColumn("label", lit(label))
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .filter(length("text") <= max_chars)
    )
    text_hash = xxhash64("text")
    cumulative_window = Window.partitionBy("label").orderBy(text_hash)
    return (
        first_per_key(texts, ["label", "doc_id"], [text_hash])
        .select("label", "text")
        .distinct()
        .withColumn("chars", F.sum(length("text")).over(cumulative_window))
        .filter(col("chars") <= max_chars)
        .toArrow()
        .sort_by([("label", "ascending"), ("text", "ascending")])
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Fit a model on (doc_id, label) rows, where 1 is toxic and 0 non-toxic; nulls are ignored.

    Each class is fitted on up to ``max_docs`` untruncated texts totaling at most ``max_chars``
    characters, which limits the data sent to tasks to tens of megabytes. One text is sampled per
    ID. If either class has no words, every text scores the prior probability of a toxic label,
    which is one third when there are no labels.
    """
    sample = _sample_training_texts(docs, labels, max_docs, max_chars)
    texts = sample["text"].combine_chunks()
    classes = sample["label"].to_numpy()
    n_toxic, n_non_toxic = labels.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    log_odds = math.log((n_toxic + 1) / (n_non_toxic + 2))
    has_both_classes = len(set(classes[has_words(texts)])) == 2
    return ToxicityModel(
        ClassModels(texts, classes) if has_both_classes else None, log_odds
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, per-word ``log_ratio`` and toxicity ``score`` from 0 to 1.

    Null texts and texts with no words have a log-ratio of 0 and score the prior probability.
    Texts are never truncated, and identical texts score the same. Duplicate rows are preserved,
    extra columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    log_ratios = docs.select("doc_id", model.log_ratio("text").alias("log_ratio"))
    return log_ratios.withColumn("score", model.score(col("log_ratio")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(model.log_ratio("text")) < threshold)
