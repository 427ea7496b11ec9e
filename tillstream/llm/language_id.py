"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in dense per-task arrays, then sums them in Spark.
The model is a single log-probability matrix whose size depends only on the number of languages and
hash buckets. For inference, it is broadcast and multiplied by each batch's sparse n-gram counts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from tillstream.llm import arrays
from tillstream.llm.frames import sanitized_text, with_struct_fields

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
# Number of characters hashed at a time. Bounds memory usage on long texts.
_STRIDE = 2**16
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted `languages`, each with a log prior and a log-probability row."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Train a language classifier on the full `text` and the `lang` label of each row.

    Rows with a null `lang` or no letters are ignored; duplicate rows are counted each time.
    Raises ValueError if there are more than `max_languages` languages, which bounds the model size
    (0.5 MB per language). If no rows are usable, the returned model has no languages.
    """
    examples = labelled_docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    examples = examples.dropna(subset="lang")
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The labels hold more than {max_languages} languages")
    totals = (
        examples.mapInArrow(_count_ngrams, "lang string, bucket long, seen long")
        .groupBy("lang", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "seen")).alias("counts"))
        .toArrow()
        .sort_by("lang")
    )
    counts = np.zeros((len(totals), _NUM_BUCKETS + 1))
    for row, pairs in zip(counts, totals["counts"]):
        row[pairs.values.field("bucket").to_numpy()] = pairs.values.field(
            "seen"
        ).to_numpy()
    doc_counts = counts[:, _NUM_BUCKETS]
    ngram_counts = counts[:, :_NUM_BUCKETS]
    smoothed = ngram_counts + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    # Ignore unseen buckets, where smoothing would favour the language with the least training data.
    log_probabilities[:, ~ngram_counts.any(axis=0)] = 0
    languages = tuple(totals["lang"].to_pylist())
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its probability `score`.

    Texts that are null or have no letters get `und` and a score of 0, as do all texts if the model
    has no languages. Ties are broken by language name. Each row is classified independently.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    @arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            label_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if len(log_priors):
                valid = _has_letter(texts).to_numpy(zero_copy_only=False)
                posteriors = _compute_posteriors(texts, log_priors, log_probs_bc.value)[
                    :, valid
                ]
                label_ids[valid], scores[valid] = posteriors.argmax(
                    axis=0
                ), posteriors.max(axis=0)
            yield pa.StructArray.from_arrays(
                [labels[label_ids], scores], ["lang_pred", "score"]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return with_struct_fields(docs, identify.asNondeterministic()(sanitized_text()))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _iter_ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and text offsets for each chunk of `_STRIDE` characters.

    The bucket matrix has one row per n-gram length and one column per character. Texts are
    lowercased and padded with a space on each side. An n-gram that would run past the end of its
    text gets the sentinel bucket `_NUM_BUCKETS`.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = arrays.lengths_to_offsets(np.array([len(text) for text in padded]))
    joined = "".join(padded)
    for start in range(0, len(joined), _STRIDE):
        size = min(_STRIDE, len(joined) - start)
        chunk = joined[start : start + size + _LONGEST_NGRAM].ljust(
            size + _LONGEST_NGRAM
        )
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        buckets = np.empty((_LONGEST_NGRAM, size), np.uint32)
        hashes = np.ones(size, np.uint32)
        for i, row in enumerate(buckets):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[i : i + size]
            ) * _HASH_MULTIPLIER
            np.right_shift(hashes, 32 - _BUCKET_BITS, out=row)
            overrun = offsets[1:, None] - start - np.arange(1, i + 1)
            row[overrun[(overrun >= 0) & (overrun < size)]] = _NUM_BUCKETS
        yield buckets, np.clip(offsets - start, 0, size)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language and bucket as `seen`. The sentinel bucket holds the text count."""
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for lang in batch["lang"].unique():
            counts = counts_by_lang[lang.as_py()]
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts[_NUM_BUCKETS] += len(texts)
            for buckets, _ in chain.from_iterable(
                map(_iter_ngram_buckets, arrays.iter_text_chunks([texts]))
            ):
                counts[:_NUM_BUCKETS] += np.bincount(
                    buckets.ravel(), minlength=_NUM_BUCKETS
                )[:_NUM_BUCKETS]
    for lang, counts in counts_by_lang.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": [lang] * len(used), "bucket": used, "seen": counts[used]}
        )


def _compute_posteriors(
    texts: pa.Array, log_priors: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each language (rows) for each text (columns)."""
    bounds = np.arange(len(texts) + 1) * 2 * _NUM_BUCKETS
    bounds = bounds.astype(np.min_scalar_type(bounds[-1]))
    log_likelihood = np.zeros((len(log_probs), len(texts)))
    for buckets, text_offsets in _iter_ngram_buckets(texts):
        indices = np.sort(
            buckets + np.repeat(bounds[:-1], np.diff(text_offsets)), axis=None
        )
        starts = arrays.run_starts(indices)
        indices, counts = indices[starts], np.diff(starts, append=len(indices)).astype(
            np.float64
        )
        counts[indices & _NUM_BUCKETS != 0] = 0
        cols, offsets = (indices % _NUM_BUCKETS).astype(np.intp), np.searchsorted(
            indices, bounds
        )
        log_likelihood += [
            arrays.row_sums(row.take(cols) * counts, offsets) for row in log_probs
        ]

    # Each character is counted once per n-gram length, so rescale to avoid overweighting it.
    log_joint = log_priors[:, None] + log_likelihood / _LONGEST_NGRAM
    unnormalised = np.exp(log_joint - log_joint.max(axis=0))
    return unnormalised / unnormalised.sum(axis=0)
