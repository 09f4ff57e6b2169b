"""Learn per-token log-odds of toxic versus clean text from document-level labels."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, desc, greatest, lit, log, when

from pedalcast.llm import ragged
from pedalcast.llm.tasks import WIDE_SLICE_BYTES, Columns, map_texts
from pedalcast.llm.words import ALPHANUMERIC, Words
from pedalcast.runtime import checkpoint_reliably

# Word prefixes also count as tokens, so that unseen forms of a known stem are recognised.
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_DRIFT = 1e-3
_TOKEN_COUNTS_SCHEMA = "token string, clean long, toxic long"


@dataclass(frozen=True)
class Prior:
    """Smoothing and token selection settings for the lexicon.

    The Dirichlet prior adds ``strength`` pseudo-documents to every token, split between the classes
    in proportion to their total token counts. A token indicates toxicity if its smoothed log-odds
    are at least ``least_log_odds`` and its log-likelihood ratio against being neutral is at least
    ``least_evidence``. By default, one neutral token in 100,000 reaches that ratio by chance. At
    most ``max_tokens`` are kept, in descending order of toxic document frequency.
    """

    strength: float = 1.0
    least_log_odds: float = 3.0
    least_evidence: float = 9.0
    max_tokens: int = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``tokens`` and their ``log_odds``. All other words get the negative score ``drift``.

    ``log_odds`` has three rows: leaving out one clean document containing the token, leaving out one
    toxic document, and using all documents. The first two allow leave-one-out scoring of training
    documents.
    """

    tokens: pa.Array
    log_odds: np.ndarray
    drift: float

    @classmethod
    def fit(cls, labelled_df: DataFrame, prior: Prior) -> "Lexicon":
        """Fit on the ``text`` and ``toxic`` (0 or 1) columns, counting each token once per document."""
        counts_df = checkpoint_reliably(
            map_texts(
                labelled_df, _count_tokens, _TOKEN_COUNTS_SCHEMA, WIDE_SLICE_BYTES
            )
            .groupBy("token")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        )
        n_clean, n_toxic = (
            (n or 0) + 1 for n in counts_df.groupBy().sum("clean", "toxic").first()
        )
        toxic_share = n_toxic / (n_clean + n_toxic)
        clean, toxic = col("clean"), col("toxic")
        count_variants = [
            (greatest(clean - 1, lit(0)), toxic),
            (clean, toxic - 1),
            (clean, toxic),
        ]
        selected_tokens = (
            counts_df.filter("toxic > 0")
            .withColumn(
                "odds",
                array(
                    *(_log_odds(*pair, toxic_share, prior) for pair in count_variants)
                ),
            )
            .filter(array_max("odds") > 0)
            .orderBy(desc("toxic"), "token")
            .limit(prior.max_tokens)
            .toArrow()
        )
        log_odds = (
            selected_tokens["odds"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, 3)
            .T
        )
        clean_oov_rate, toxic_oov_rate = (
            1 - selected_tokens[name].to_numpy()[log_odds[2] > 0].sum() / total
            for name, total in (("clean", n_clean), ("toxic", n_toxic))
        )
        drift = min(math.log(toxic_oov_rate / clean_oov_rate), -_MIN_DRIFT)
        return cls(selected_tokens["token"].combine_chunks(), log_odds, drift)

    def score(
        self, texts: pa.Array, labels: pa.Array | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word scores and per-text word counts. Pass ``labels`` for training texts."""
        word_counts, word_ids, token_variants = _tokens(texts)
        lookup_table = np.pad(self.log_odds, ((0, 0), (0, 1)))
        token_indices = (
            pc.index_in(variant, self.tokens).fill_null(-1).to_numpy()
            for variant in token_variants
        )
        max_log_odds = np.max(
            [lookup_table[:, indices] for indices in token_indices], axis=0
        )
        row = 2 if labels is None else np.repeat(labels.to_numpy(), word_counts)
        return (
            np.where(max_log_odds > 0, max_log_odds, self.drift)[row, word_ids],
            word_counts,
        )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return per-text word counts, vocabulary indices, and the vocabulary's word and prefix tokens."""
    words = Words(texts, ALPHANUMERIC)
    encoded_words = words.strings().dictionary_encode()
    # Trim non-ASCII quotes and dashes, which the tokeniser leaves attached to words.
    full_words = pc.utf8_trim(
        pc.utf8_lower(encoded_words.dictionary.cast(pa.string())), "“”„‘’«»¡¿…–—"
    )
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(full_words, 0, length), str(length), "-"
        )
        for length in _STEM_LENGTHS
    ]
    return words.counts, encoded_words.indices.to_numpy(), [full_words, *stems]


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    word_counts, word_ids, token_variants = _tokens(batch["text"])
    tokens = pa.concat_arrays(token_variants).dictionary_encode()
    token_ids = tokens.indices.to_numpy().reshape(len(token_variants), -1)[:, word_ids]
    sorted_keys = np.sort(ragged.owners(word_counts) << 32 | token_ids, axis=None)
    doc_indices, token_ids = np.divmod(
        sorted_keys[ragged.find_run_starts(sorted_keys)], 2**32
    )
    labels = batch["toxic"].to_numpy()[doc_indices]
    clean, toxic = (
        np.bincount(token_ids[labels == y], None, len(tokens.dictionary))
        for y in (0, 1)
    )
    return {"token": tokens.dictionary, "clean": clean, "toxic": toxic}


def _log_odds(clean: Column, toxic: Column, toxic_share: float, prior: Prior) -> Column:
    """Compute a token's posterior log-odds from its counts, or 0 if it fails either threshold."""
    classes = (toxic, toxic_share), (clean, 1 - toxic_share)
    toxic_rate, clean_rate = (
        count / weight + prior.strength for count, weight in classes
    )
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / ((clean + toxic) * weight))).otherwise(0.0)
        for count, weight in classes
    )
    log_odds = log(toxic_rate / clean_rate)
    is_significant = (log_odds >= prior.least_log_odds) & (
        log_likelihood_ratio >= prior.least_evidence
    )
    return when(is_significant, log_odds).otherwise(0.0)
