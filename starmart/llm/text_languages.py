"""Per-language text likelihoods from a multinomial model over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lower

from starmart.llm.batches import configure_arrow_batch_size, slice_batches
from starmart.llm.expressions import null_to_empty

BUCKET_BITS = 16
# With the bucket count, this caps the size of the model collected to the driver and sent to tasks.
MAX_LANGUAGES = 256
# Smoothing weight for interpolating each language's distribution with the mean of all languages.
_BACKGROUND_WEIGHT = 0.05
# Keeps a-z and non-ASCII bytes, lowercases A-Z and maps everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TrigramModel:
    """Trigram `log_probabilities[language, bucket]`, with `languages` sorted alphabetically."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_trigram_model(labelled: DataFrame) -> TrigramModel:
    """Fit a trigram distribution of `text` per `lang`. Rows where either is null are skipped."""
    rows = labelled.select(
        lower("lang").alias("lang"), col("text").cast("binary")
    ).dropna()
    labels = labelled.select(lower("lang")).dropna().distinct().take(MAX_LANGUAGES + 1)
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"the labels name over {MAX_LANGUAGES} languages")
    configure_arrow_batch_size(labelled.sparkSession)
    partial_counts = rows.mapInArrow(
        _count_batches, "lang string, bucket bigint, count bigint"
    )
    langs, buckets, totals = (
        partial_counts.groupBy("lang", "bucket").sum("count").toArrow().columns
    )
    languages = langs.unique().sort()
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    counts[pc.index_in(langs, languages).to_numpy(), buckets.to_numpy()] = (
        totals.to_numpy()
    )

    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 2**-BUCKET_BITS) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_WEIGHT) * frequencies + _BACKGROUND_WEIGHT * background
    return TrigramModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def log_likelihoods(text: Column | str, model: TrigramModel) -> Column:
    """Return an array of the full text's log-likelihood per language; zeros if it has no letters.

    Each letter appears in three trigrams, so the sum is divided by three to count it once.
    """
    log_probs = model.log_probabilities

    def score_text(text: bytes) -> np.ndarray:
        buckets, counts = np.unique(_hash_trigrams(text), return_counts=True)
        return log_probs.take(buckets, axis=1) @ (counts / 3)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [score_text(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return arrow_udf(score_batch, "array<double>")(null_to_empty(text).cast("binary"))


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each letter. No trigram spans two words."""
    letters = np.frombuffer(
        b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    ).astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return codes[letters[1:-1] != 32] * np.uint32(2_654_435_761) >> 32 - BUCKET_BITS


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for batch in slice_batches(batches, "text"):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            buckets = _hash_trigrams(b" ".join(texts))
            counts[lang.as_py()] += np.bincount(buckets, minlength=2**BUCKET_BITS)
    for lang, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )
