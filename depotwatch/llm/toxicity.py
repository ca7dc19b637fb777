"""A toxicity classifier regularized against identity-term bias.

Labelled data tends to mention some groups mostly in abusive text, so a naive classifier flags every mention of
them. Here each labelled sentence with an identity term is paired with its counterfactuals, the same sentence about
another group, and training penalizes any difference between their scores (counterfactual logit pairing: Garg et
al., AIES 2019).

The model is a sparse noisy-OR over words and word prefixes: each has an independent probability of making a text
toxic. A single insult is therefore enough, and surrounding non-toxic text never lowers the score. Spark counts and
selects the terms and builds the pairs; only the selected terms of a bounded sample are collected to the driver for
fitting. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    inline,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from depotwatch.llm.columns import text_or_empty
from depotwatch.llm.workers import ship_library, iter_slices
from depotwatch.operators.rows import union_all
from depotwatch.storage.tables import passing_steps

# Terms for groups of people. Terms in the same tuple can be swapped for each other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("straight", "gay", "lesbian", "bisexual", "transgender", "queer"),
    ("white", "black", "asian", "latino", "arab", "african", "european"),
    ("man", "woman"),
    ("men", "women"),
    ("citizens", "immigrants", "refugees"),
    ("young", "elderly", "disabled", "deaf", "blind"),
)
STEM_LENGTH = 5
# Critical value of the log-likelihood ratio at p = 0.001.
MIN_LIKELIHOOD_RATIO = 5.41
SLICE_BYTES = 1 << 20

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_TERMS_ARROW_TYPE = pa.list_(pa.string())

Swap = tuple[list[str], list[str], float]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        rows_per_label: Maximum number of documents sampled from each class (toxic and non-toxic).
        max_terms: Maximum number of terms selected as features for their association with toxicity.
        sparsity: L1 regularization strength, relative to the log loss summed over the sample.
        fairness: Penalty on the squared change in evidence when one identity term in one sentence is swapped.
        identity_terms: Groups of interchangeable lowercase words.
        sweeps: Maximum number of coordinate descent passes.
    """

    rows_per_label: int = 20_000
    max_terms: int = 1_000
    sparsity: float = 0.25
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    sweeps: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model. A text's evidence (its linear predictor) is ``bias`` plus the ``weights`` of its terms."""

    bias: float
    weights: Mapping[str, float]

    def score(self, text: str) -> float:
        """Return the probability that ``text`` is toxic: 1 - exp(-evidence)."""
        return -math.expm1(
            -self.bias
            - math.fsum(
                self.weights[term] for term in self.weights.keys() & extract_terms(text)
            )
        )


def extract_terms(text: str) -> set[str]:
    """Return the lowercased words of ``text``, plus prefix stems of long words so that inflected forms match.

    A stem is written ``idiot-``. If several distinct words share it, ``idiot+`` is added too, which distinguishes
    a text that uses multiple forms of a word from one that uses only one.
    """
    words = set(_WORD.findall(text.lower()))
    stems = Counter([word[:STEM_LENGTH] for word in words if len(word) > STEM_LENGTH])
    return words.union(
        [f"{stem}-" for stem in stems],
        [f"{stem}+" for stem, count in stems.items() if count > 1],
    )


def counterfactual_swaps(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[Swap]:
    """Yield the removed terms, added terms and weight of every possible identity term swap in each sentence.

    The model is linear, so terms common to both sentences cancel out. The swap weights for one mention sum to 1.
    """
    for sentence in _SENTENCE.findall(text.lower()):
        words = _WORD.findall(sentence)
        for group in identity_terms:
            for mention in set(group).intersection(words):
                original_terms = extract_terms(sentence)
                for replacement in set(group) - {mention}:
                    swapped_terms = extract_terms(
                        " ".join(
                            replacement if word == mention else word for word in words
                        )
                    )
                    yield sorted(original_terms - swapped_terms), sorted(
                        swapped_terms - original_terms
                    ), 1 / (len(group) - 1)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the full text of the ``docs`` labelled 0 or 1 in ``labels`` (columns ``doc_id, toxic``).

    Null labels and labels without a matching document are ignored. Identical texts are deduplicated and count as
    toxic if any of their labels is toxic. With only one class, or no labels, all texts get the same score.
    """
    ship_library(docs.sparkSession)
    with passing_steps(docs.sparkSession) as materialize_step:
        sample = materialize_step(
            _sample_labelled_docs(docs, labels, config.rows_per_label)
        )
        swaps = _aggregate_swaps(sample, config.identity_terms)
        swap_terms = {
            term for removed, added, _ in swaps for term in (*removed, *added)
        }
        # Swaps are per sentence, so they would miss "+" features from forms of an identity term in different sentences.
        excluded_terms = {
            f"{word[:STEM_LENGTH]}+"
            for group in config.identity_terms
            for word in group
        }
        vocabulary = sorted(
            swap_terms.union(_select_vocabulary(sample, config.max_terms))
            - excluded_terms
        )
        is_toxic, rows_by_term = _build_design_matrix(sample, vocabulary)
    swap_deltas = np.zeros((len(vocabulary), len(swaps)))
    for swap_index, (removed, added, weight) in enumerate(swaps):
        for sign, changed_terms in ((-1, removed), (1, added)):
            term_indices = np.searchsorted(
                vocabulary, sorted(set(changed_terms) - excluded_terms)
            )
            swap_deltas[term_indices, swap_index] = sign * math.sqrt(
                config.fairness * weight
            )
    bias, weights = _fit(is_toxic, rows_by_term, swap_deltas, config)
    return ToxicityModel(
        bias,
        {vocabulary[term]: float(weights[term]) for term in np.flatnonzero(weights)},
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``, and ``predicted``: 1 at or above ``threshold``, else 0.

    A null or empty text gets the model's minimum score.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    scored = docs.withColumn("score", score_udf(make_valid_utf8(text_or_empty())))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Sample the documents with the lowest id hashes in each class, returning ``digest``, ``text`` and ``toxic``."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = union_all(
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    unique_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return unique_texts.select(xxhash64("text").alias("digest"), "text", "toxic")


def _select_vocabulary(sample: DataFrame, max_terms: int) -> list[str]:
    """Select terms whose toxicity rate significantly exceeds the sample's base rate, ranked by likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for text_slice in iter_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], label)), SLICE_BYTES
                ):
                    terms = pa.array(
                        [extract_terms(text) for text in text_slice.to_pylist()],
                        _TERMS_ARROW_TYPE,
                    ).flatten()
                    unique_terms, counts = terms.value_counts().flatten()
                    yield pa.record_batch(
                        {
                            "term": unique_terms,
                            "holders": counts,
                            "toxic": pc.multiply(counts, label),
                        }
                    )

    base_rate = sample.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    partial_counts = sample.mapInArrow(
        count_terms, "term string, holders bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    doc_count = col("holders")
    toxic_count = col("toxic")
    log_ratio = sum(
        when(count > 0, count * log(count / (doc_count * prior))).otherwise(0)
        for count, prior in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    significant_terms = counts.filter(
        (log_ratio > MIN_LIKELIHOOD_RATIO) & (toxic_count > base_rate * doc_count)
    ).orderBy(log_ratio.desc(), "term")
    return [row.term for row in significant_terms.limit(max_terms).collect()]


def _aggregate_swaps(
    sample: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> list[Swap]:
    """Sum the weights of each distinct swap in the sample. The result size is bounded by the identity term pairs."""
    identity_pattern = "|".join(
        re.escape(word) for group in identity_terms for word in group
    )

    @arrow_udf("array<struct<lost array<string>, gained array<string>, weight double>>")
    def swaps_udf(texts: pa.Array) -> pa.Array:
        swaps = [
            list(counterfactual_swaps(text.as_py(), identity_terms)) for text in texts
        ]
        return pa.array(
            swaps,
            pa.list_(
                pa.struct(
                    {
                        "lost": _TERMS_ARROW_TYPE,
                        "gained": _TERMS_ARROW_TYPE,
                        "weight": pa.float64(),
                    }
                )
            ),
        )

    identity_docs = sample.filter(
        col("text").rlike(rf"(?iu)\b(?:{identity_pattern})\b")
    )
    swap_weights = (
        identity_docs.select(inline(swaps_udf("text")))
        .groupBy("lost", "gained")
        .agg(F.round(F.sum("weight"), 6))
    )
    return sorted(map(tuple, swap_weights.collect()))


def _build_design_matrix(
    sample: DataFrame, vocabulary: Sequence[str]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the labels and the indices of the rows containing each term. Collects one bit per row and term."""
    term_to_index = {term: index for index, term in enumerate(vocabulary)}
    mask_bytes = len(vocabulary) // 8 + 1

    @arrow_udf("binary")
    def term_bitmask_udf(texts: pa.Array) -> pa.Array:
        masks = (
            sum(
                1 << term_to_index[term]
                for term in term_to_index.keys() & extract_terms(text.as_py())
            )
            for text in texts
        )
        return pa.array(
            [mask.to_bytes(mask_bytes, "little") for mask in masks], pa.binary()
        )

    rows = sorted(
        sample.select(
            "digest", "toxic", term_bitmask_udf("text").alias("bits")
        ).collect()
    )
    bits = np.frombuffer(b"".join(row.bits for row in rows), np.uint8).reshape(
        len(rows), mask_bytes
    )
    rows_by_term = [
        np.flatnonzero(bits[:, index // 8] >> index % 8 & 1).astype(np.int32)
        for index in term_to_index.values()
    ]
    return np.array([row.toxic for row in rows], bool), rows_by_term


def _fit(
    is_toxic: np.ndarray,
    rows_by_term: list[np.ndarray],
    swap_deltas: np.ndarray,
    config: TrainingConfig,
) -> tuple[float, np.ndarray]:
    """Minimize ``log_loss + sparsity * sum(weights) + sum((weights @ swap_deltas)**2)`` by Newton coordinate descent.

    The bias is the weight of a term present in every row. One pseudo-row per class keeps it finite and positive.
    """
    is_toxic = np.append(is_toxic, [False, True])
    rows_by_term = [np.arange(len(is_toxic)), *rows_by_term]
    swap_deltas = np.vstack([np.zeros(swap_deltas.shape[1]), swap_deltas])
    # A non-toxic row's loss equals its evidence, so those rows only add to the linear cost of their terms.
    linear_costs = [
        np.count_nonzero(~is_toxic[rows]) + config.sparsity * bool(term)
        for term, rows in enumerate(rows_by_term)
    ]
    rows_by_term = [rows[is_toxic[rows]] for rows in rows_by_term]
    penalty_curvature = 2 * (swap_deltas**2).sum(axis=1) + 1e-9
    weights = np.zeros(len(rows_by_term))
    swap_gaps = np.zeros(swap_deltas.shape[1])
    weights[0] = -math.log1p(-is_toxic.mean())
    evidence = np.full(len(is_toxic), weights[0])
    for _ in range(config.sweeps):
        previous_weights = weights.copy()
        for term, rows in enumerate(rows_by_term):
            odds = 1 / np.expm1(np.minimum(evidence[rows], 50))
            gradient = (
                linear_costs[term] - odds.sum() + 2 * swap_deltas[term] @ swap_gaps
            )
            # The loss steepens as evidence falls, so a weight drops by at most half, or to zero once it is tiny.
            min_weight = weights[term] / 2 if term == 0 or weights[term] > 1e-3 else 0
            step = max(
                -gradient / (odds @ (1 + odds) + penalty_curvature[term]),
                min_weight - weights[term],
            )
            if step:
                weights[term] += step
                evidence[rows] += step
                swap_gaps += step * swap_deltas[term]
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return float(weights[0]), weights[1:]
