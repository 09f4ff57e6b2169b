"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates their
accuracies from vote pattern counts, turning votes into probabilistic labels. These train a linear
model on hashed features, which also scores texts where the labelling functions abstain or disagree.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack
from pyspark.sql.types import StructType

from pedalcast.llm import corpus, ragged
from pedalcast.llm.heuristics import (
    LABELLING_FUNCTIONS,
    WordFeatures,
    hash_features,
    votes,
)
from pedalcast.llm.label_model import LabelModel
from pedalcast.llm.tasks import Columns, batch_to_columns, map_texts
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably

_PREDICTION_SCHEMA = "score double, kept boolean"
_EXAMPLES_PER_TASK = 2_500
# Clip posteriors: labelling functions are correlated, so assuming independence is overconfident.
_PROBABILITY_EPSILON = 1e-3
_L2_PENALTY = 1e-4
_ITERATIONS = 60


@dataclass(frozen=True)
class QualityModel:
    """A linear quality scorer and the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a quality ``score`` from 0 to 1 and a ``kept`` flag to every document.

        These overwrite any columns with the same names. Only the text is used; a text that is null
        or has no words scores 0. Rows with a null id are dropped, and the rest are deduplicated
        by id.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            word_features = WordFeatures(batch["text"])
            doc_indices, buckets, values = hash_features(
                word_features, len(self.weights)
            )
            weighted_sums = np.bincount(
                doc_indices, values * self.weights[buckets], batch.num_rows
            )
            scores = (word_features.counts > 0) / (
                1 + np.exp(-self.intercept - weighted_sums)
            )
            return batch_to_columns(batch) | {
                "score": scores,
                "kept": scores >= threshold,
            }

        prediction_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
        docs = corpus.deduplicate_by_doc_id(docs.drop(*prediction_schema.names))
        return map_texts(
            docs, score_batch, StructType([*docs.schema, *prediction_schema])
        )


def fit_quality(
    docs: DataFrame, max_examples: int = 20_000, n_buckets: int = 2**12
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most ``max_examples`` of them.

    Spark ML scales each feature by its standard deviation, which slows convergence on rarely used
    hash buckets. More buckets therefore need more examples.
    """
    texts = corpus.select_texts(docs)
    # Safe to collect: there is at most one row per possible vote pattern, whatever the corpus size.
    pattern_counts = sorted(
        map_texts(texts, _compute_votes, "votes binary")
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.frombuffer(b"".join(row.votes for row in pattern_counts), np.int8)
    counts = np.array([row["count"] for row in pattern_counts], np.int64)
    label_model = LabelModel.fit(patterns.reshape(-1, len(LABELLING_FUNCTIONS)), counts)
    if not pattern_counts:
        return QualityModel(label_model, np.zeros(n_buckets), 0.0)

    n_documents = int(counts.sum())
    sample = corpus.bounded_sample(
        texts.select("doc_id"), "doc_id", n_documents, max_examples
    )
    sample = texts.join(broadcast_if_small(sample, max_examples), "doc_id", "left_semi")
    schema = StructType().add("good", "double").add("features", VectorUDT())
    examples = checkpoint_reliably(
        map_texts(
            sample, partial(_build_training_examples, label_model, n_buckets), schema
        )
    )
    # Expand each soft label into two weighted examples, one per class. Balancing the classes keeps
    # the prior out of the coefficients, so a text with little evidence scores close to the prior.
    p_good = col("good")
    prior = float(label_model.good_share)
    weighted_labels = stack(
        lit(2), lit(1.0), p_good / prior, lit(0.0), (1 - p_good) / (1 - prior)
    )
    n_tasks = min(n_documents, max_examples) // _EXAMPLES_PER_TASK + 1
    classifier = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=_L2_PENALTY,
        maxIter=_ITERATIONS,
    ).fit(
        examples.coalesce(n_tasks).select(
            "features", weighted_labels.alias("label", "weight")
        )
    )
    return QualityModel(
        label_model, classifier.coefficients.toArray(), math.log(prior / (1 - prior))
    )


def _compute_votes(batch: pa.RecordBatch) -> Columns:
    vote_matrix = votes(WordFeatures(batch["text"]))
    return {
        "votes": ragged.to_binaries(
            vote_matrix.ravel(),
            np.arange(len(vote_matrix) + 1) * len(LABELLING_FUNCTIONS),
        )
    }


def _build_training_examples(
    labels: LabelModel, n_buckets: int, batch: pa.RecordBatch
) -> Columns:
    word_features = WordFeatures(batch["text"])
    doc_indices, buckets, values = hash_features(word_features, n_buckets)
    lengths = np.bincount(doc_indices, minlength=batch.num_rows)
    sparse_vectors = {
        "type": np.zeros(batch.num_rows, np.int8),
        "size": np.full(batch.num_rows, n_buckets, np.int32),
        "indices": ragged.to_lists(buckets, lengths),
        "values": ragged.to_lists(values, lengths),
    }
    return {
        "good": np.clip(
            labels.posterior(votes(word_features)),
            _PROBABILITY_EPSILON,
            1 - _PROBABILITY_EPSILON,
        ),
        "features": pa.record_batch(sparse_vectors).to_struct_array(),
    }
