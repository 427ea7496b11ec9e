"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A logistic model gives each sentence a probability p of being toxic, and a document is toxic if any
sentence is: 1 - prod(1 - p), the noisy-or (Viola, Platt and Zhang, "Multiple Instance Boosting for
Object Detection", 2005). Training maximises the likelihood of the document labels under this
formula, which attributes a toxic label to the sentences that best explain it.

The features (`cues`) are limited to words and stems that are significantly more frequent in toxic
documents. Weights are non-negative, so benign words cannot offset toxic ones.
"""

import math
from collections.abc import Iterator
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
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from tillstream.llm import arrays
from tillstream.llm.frames import sanitized_text, scratch_tables, with_struct_fields
from tillstream.llm.sentences import Sentences, split_sentences

_BITMAP_INDEX_BITS = 20
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
# L1 penalty, which keeps the weights of spurious features at zero.
_REGULARIZATION = 0.02
# Fraction of features dropped from toxic documents at each step. Without dropout, a rare toxic word
# that only co-occurs with a common one would get no weight.
_DROPOUT_RATE = 0.5
_ZERO_PROBABILITY_LOGIT = -30.0
_BAGS_SCHEMA = "draw long, toxic boolean, sentences long, hit_sentences array<long>, hit_cues array<long>"
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<number:long,sentence:string,score:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (`cues`), their `weights`, and the logit with no features (`bias`)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4096,
    max_hits: int = 4_000_000,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Training uses a sample selected by a hash of the id: at most `max_examples` whole documents,
    containing at most `max_hits` occurrences of the top `max_features` features. Only those
    occurrences are collected to the driver. Null ids and labels are ignored, and conflicting labels
    resolve to toxic. Without examples of both classes, the model scores all text as non-toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with scratch_tables(docs.sparkSession) as store:
        examples = store(
            texts.groupBy("draw", "toxic").agg(F.max(sanitized_text()).alias("text"))
        )
        features = _select_top_features(examples, max_features)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), _ZERO_PROBABILITY_LOGIT)
        bags = store(
            examples.mapInArrow(
                lambda batches: _build_bags(batches, features), _BAGS_SCHEMA
            )
        )
        hit_counts = (
            bags.select("draw", size("hit_cues").alias("hits"))
            .toArrow()
            .sort_by("draw")
        )
        over_limit = hit_counts["draw"].filter(
            np.cumsum(hit_counts["hits"].to_numpy()) > max_hits
        )
        if len(over_limit):
            bags = bags.filter(col("draw") < over_limit[0].as_py())
        weights, bias = _fit(bags.toArrow().sort_by("draw"), len(features))
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.3
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each `text`, along with its `offending` sentences.

    `offending` lists the sentences with a `score` of at least `min_score`, each with its zero-based
    `number`. A text that is null or has no words scores 0. Rows are scored independently.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = _FeatureLookup(model.cues)
        for texts in arrays.iter_text_chunks(batches):
            sentences = split_sentences(texts)
            hit_sentences, hit_features = lookup.hits(sentences)
            weight_sums = np.bincount(
                hit_sentences, model.weights[hit_features], len(sentences.texts)
            )
            hazards = np.logaddexp(0, model.bias + weight_sums) * (
                np.diff(sentences.word_offsets) > 0
            )
            scores = -np.expm1(-arrays.row_sums(hazards, sentences.text_offsets))
            offending = _collect_offending_sentences(
                sentences, -np.expm1(-hazards), min_score
            )
            yield pa.StructArray.from_arrays(
                [scores, offending], ["score", "offending"]
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return with_struct_fields(docs, predict.asNondeterministic()(sanitized_text()))


class _FeatureLookup:
    """Feature hash lookup with a bitmap prefilter that rejects nearly all unknown features."""

    def __init__(self, features: np.ndarray):
        self._cues = features
        self._sieve = np.zeros(2**_BITMAP_INDEX_BITS, bool)
        self._sieve[features >> 64 - _BITMAP_INDEX_BITS] = True

    def hits(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) matches as two arrays."""
        hashes = sentences.features.ravel()
        num_features = len(self._cues)
        candidates = np.flatnonzero(
            self._sieve.take((hashes >> 64 - _BITMAP_INDEX_BITS).view(np.int64))
        )
        feature_idx = np.minimum(
            np.searchsorted(self._cues, hashes[candidates]), num_features - 1
        )
        word_idx = candidates // sentences.features.shape[1]
        sentence_idx = np.searchsorted(sentences.word_offsets, word_idx, "right") - 1
        pairs = (sentence_idx * num_features + feature_idx)[
            self._cues[feature_idx] == hashes[candidates]
        ]
        return np.divmod(np.unique(pairs), max(num_features, 1))


def _collect_offending_sentences(
    sentences: Sentences, scores: np.ndarray, min_score: float
) -> pa.Array:
    flagged = np.flatnonzero(scores >= min_score)
    offsets = np.searchsorted(flagged, sentences.text_offsets)
    idx_in_doc = flagged - np.repeat(sentences.text_offsets[:-1], np.diff(offsets))
    fields = [
        idx_in_doc,
        pc.utf8_trim_whitespace(sentences.texts.take(flagged)),
        scores[flagged],
    ]
    rows = pa.StructArray.from_arrays(fields, ["number", "sentence", "score"])
    return arrays.to_list_array(rows, offsets)


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxic documents, by log-likelihood ratio.

    The likelihood ratio must be at least the number of examples, because larger samples produce
    more spurious features.
    """
    num_examples, toxic_rate = examples.agg(
        count("*"), avg(col("toxic").cast("int"))
    ).first()
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.uint64)

    @arrow_udf("array<long>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            sentences = split_sentences(texts)
            bounds = sentences.word_offsets[sentences.text_offsets[1:-1]]
            sorted_hashes = [
                np.sort(hashes[hashes != 0])
                for hashes in np.split(sentences.features, bounds)
            ]
            distinct = [
                hashes[arrays.run_starts(hashes)].view(np.int64)
                for hashes in sorted_hashes
            ]
            yield pa.array(distinct, pa.list_(pa.int64()))

    toxic_count = count_if("toxic")
    doc_count = count("*")
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / (doc_count * prior)), lit(0))
        for observed, prior in (
            (toxic_count, toxic_rate),
            (doc_count - toxic_count, 1 - toxic_rate),
        )
    )
    top_features = (
        examples.select("toxic", explode(extract_features("text")).alias("cue"))
        .groupBy("cue")
        .agg(
            when(toxic_count > doc_count * toxic_rate, log_likelihood_ratio).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= math.log(num_examples))
        .orderBy(desc("evidence"), "cue")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["cue"].to_numpy().view(np.uint64))


def _build_bags(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each example's sentence count and feature matches, skipping examples with no words."""
    lookup = _FeatureLookup(features)
    for batch in batches:
        for rows in arrays.iter_row_slices(arrays.flatten_bytes(batch["text"])[1]):
            sentences = split_sentences(batch["text"][rows])
            hit_sentences, hit_features = lookup.hits(sentences)
            offsets = np.searchsorted(hit_sentences, sentences.text_offsets)
            has_words = np.sign(np.diff(sentences.word_offsets))
            sentence_counts = arrays.row_sums(has_words, sentences.text_offsets)
            columns = {
                "draw": batch["draw"][rows],
                "toxic": batch["toxic"][rows],
                "sentences": sentence_counts,
                "hit_sentences": arrays.to_list_array(hit_sentences, offsets),
                "hit_cues": arrays.to_list_array(hit_features, offsets),
            }
            yield pa.record_batch(columns).filter(sentence_counts > 0)


def _fit(bags: pa.Table, num_features: int) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, constraining the weights to be non-negative.

    A per-document leak term absorbs toxic labels that no sentence explains. Without it, those
    labels would inflate the bias and make every long document score as toxic.
    """
    is_toxic = bags["toxic"].to_numpy()
    hit_features = pc.list_flatten(bags["hit_cues"]).to_numpy()
    hit_bags = pc.list_parent_indices(bags["hit_cues"]).to_numpy()
    hit_keys = hit_bags << 32 | pc.list_flatten(bags["hit_sentences"]).to_numpy()
    keys, hit_sentences = np.unique(hit_keys, return_inverse=True)
    bag_idx = keys >> 32
    # Sentences without features all have the same logit, so only their count is needed.
    num_featureless = bags["sentences"].to_numpy() - np.bincount(
        bag_idx, minlength=len(bags)
    )
    rng = np.random.default_rng(0)
    in_negative_bag = ~is_toxic[hit_bags]

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        keep_mask = (rng.random(num_features) >= _DROPOUT_RATE)[
            hit_features
        ] | in_negative_bag
        logits = bias + np.bincount(hit_sentences, weights[hit_features] * keep_mask)
        # A hazard is -log(1 - p), so a document's noisy-or reduces to a sum of sentence hazards.
        hazards = np.logaddexp(0, logits)
        base_hazard = np.logaddexp(0, bias)
        totals = (
            np.bincount(bag_idx, hazards, len(bags))
            + num_featureless * base_hazard
            + np.exp(leak)
        )
        grad_totals = np.where(is_toxic, np.exp(-totals) / np.expm1(-totals), 1)
        grad_logits = grad_totals[bag_idx] * -np.expm1(-hazards)
        grad_bias = grad_logits.sum() + (
            grad_totals * num_featureless
        ).sum() * -np.expm1(-base_hazard)
        grad_weights = (
            np.bincount(
                hit_features, grad_logits[hit_sentences] * keep_mask, num_features
            )
            + _REGULARIZATION
        )
        return np.append(grad_weights, [grad_bias, grad_totals.sum() * np.exp(leak)])

    params = np.append(np.zeros(num_features), [-8.0, -4.0])
    lower_bounds = np.append(
        np.zeros(num_features), [_ZERO_PROBABILITY_LOGIT, _ZERO_PROBABILITY_LOGIT]
    )
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(params - _LEARNING_RATE * direction, lower_bounds)
    return params[:-2], float(params[-2])
