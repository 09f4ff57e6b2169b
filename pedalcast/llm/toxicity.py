"""Toxicity scoring based on maximal-scoring segments.

Each word is scored by its log-odds of coming from toxic text. One linear scan finds all maximal
segments of these scores, so a short toxic passage is detected even in a long, clean document.

Longer texts are more likely to contain a high-scoring segment by chance. Following Karlin and
Altschul (1990), ``n`` clean words are expected to contain ``rate * n * exp(-decay * s)`` segments
scoring above ``s`` (the E-value), so the top score is Gumbel distributed. Both parameters are
fitted on clean training documents. A segment's surprise is its negative log E-value, and a
document's evidence is the sum of its positive surprises. Logistic calibration maps evidence to a
probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
)

from pedalcast.llm import corpus, ragged
from pedalcast.llm.lexicon import Lexicon, Prior
from pedalcast.llm.segments import Segment, find_maximal_segments
from pedalcast.llm.tasks import Columns, batch_to_columns, map_texts
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably

_SEGMENTS_SCHEMA = (
    "doc_id long, toxic int, n_words long, "
    "segments array<struct<start: long, end: long, log_odds: double>>"
)
_NEWTON_STEPS = 50
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class TailDistribution:
    """Segment scores in clean text: the per-word segment ``rate`` and exponential ``decay``."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the segment's negative log E-value for a clean text of ``n_words`` words."""
        return self.decay * segment["log_odds"] - log(self.rate * col("n_words"))

    def p_value(self, segment: Column) -> Column:
        """Return the probability of a segment scoring at least this in ``n_words`` clean words."""
        return -expm1(-exp(-self.surprise(segment)))

    def evidence(self) -> Column:
        """Return ``log1p`` of the total positive surprise of a row's ``segments``."""
        surprises = transform(
            "segments", lambda s: greatest(self.surprise(s), lit(0.0))
        )
        return log1p(aggregate(surprises, lit(0.0), lambda acc, x: acc + x))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: word scores, a clean-text tail distribution and a logistic calibration."""

    lexicon: Lexicon
    extremes: TailDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame, significance: float = 0.05) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``score`` (0 to 1) and toxic ``passages`` per document.

        A passage covers the word range ``[start, end)`` and has ``log_odds`` and a ``p_value`` of
        at most ``significance``. Words are runs of letters and digits. Only the text is used. Null
        or empty texts score the same as texts with no positive-scoring words. Rows with a null id
        are dropped, and the rest are deduplicated by id.
        """
        logit = self.intercept + self.slope * self.extremes.evidence()
        scored = transform(
            "segments", lambda s: s.withField("p_value", self.extremes.p_value(s))
        )
        return _segment_texts(corpus.select_texts(docs), self.lexicon).select(
            "doc_id",
            "n_words",
            (1 / (1 + exp(-logit))).alias("score"),
            F.filter(scored, lambda segment: segment["p_value"] <= significance).alias(
                "passages"
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    prior: Prior = Prior(),
) -> ToxicityModel:
    """Fit on a deterministic sample of at most ``max_labelled`` documents with a ``toxic`` label.

    Labels other than 0 and 1 are ignored. Texts are deduplicated, and treated as toxic if any
    duplicate is labelled toxic. With no labels, every document scores 0.5.
    """
    labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = checkpoint_reliably(labels.agg(F.max("toxic").cast("int").alias("toxic")))
    sample = corpus.bounded_sample(labels, "doc_id", labels.count(), max_labelled)
    labelled = checkpoint_reliably(
        corpus.select_texts(docs)
        .join(broadcast_if_small(sample, max_labelled), "doc_id")
        .groupBy(corpus.normalize_whitespace("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
    )
    lexicon = Lexicon.fit(labelled, prior)
    segmented = checkpoint_reliably(_segment_texts(labelled, lexicon))
    tail_dist = _fit_tail_distribution(segmented.filter("toxic = 0"))
    histogram = (
        segmented.groupBy(F.round(tail_dist.evidence(), 2), "toxic").count().collect()
    )
    return ToxicityModel(
        lexicon,
        tail_dist,
        *_fit_calibration_curve(*np.reshape(sorted(histogram), (-1, 3)).T),
    )


def _segment_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return map_texts(texts, partial(_find_segments, lexicon), _SEGMENTS_SCHEMA)


def _find_segments(lexicon: Lexicon, batch: pa.RecordBatch) -> Columns:
    columns = batch_to_columns(batch)
    scores, counts = lexicon.score(columns["text"], columns.get("toxic"))
    offsets = ragged.lengths_to_offsets(counts)
    segments = [[] for _ in counts]
    for doc_index in np.unique(ragged.owners(counts)[scores > 0]):
        doc_scores = scores[offsets[doc_index] : offsets[doc_index + 1]]
        prefix_sums = np.append(0, np.cumsum(doc_scores))
        starts = np.flatnonzero(doc_scores > 0)
        positives = map(
            Segment, starts, starts + 1, prefix_sums[starts], prefix_sums[starts + 1]
        )
        segments[doc_index] = [
            (s.start, s.end, s.after - s.before)
            for s in find_maximal_segments(positives)
        ]
    return columns | {"n_words": counts, "segments": segments}


def _fit_tail_distribution(clean_docs: DataFrame) -> TailDistribution:
    """Fit an exponential tail to clean segments, with one pseudo-segment of score 1 as a prior."""
    total_score = aggregate("segments", lit(0.0), lambda acc, s: acc + s["log_odds"])
    sums = clean_docs.agg(
        F.sum("n_words"), F.sum(size("segments")), F.sum(total_score)
    ).first()
    n_words, n_segments, total_score = ((value or 0) + 1 for value in sums)
    return TailDistribution(rate=n_segments / n_words, decay=n_segments / total_score)


def _fit_calibration_curve(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a ridge logistic regression's intercept and slope to a histogram by Newton's method."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (probs - labels)) + _L2_PENALTY * weights
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights.tolist()
