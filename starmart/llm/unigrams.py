"""Baseline language-model scoring: a unigram model with add-one smoothing.

The vocabulary grows with the corpus, so it is never collected or broadcast in full. Only the most
frequent words are sent to the tasks. The rest are looked up with a join on `word`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from starmart.llm.batches import slice_batches
from starmart.llm.tokens import Tokens
from starmart.operators.joins import join_lookup
from starmart.sources.scratch import materialize

# Maximum number and length of the words sent to the tasks. Neither affects results.
FREQUENT_WORDS = 2**19
MAX_FREQUENT_WORD_BYTES = 64
# A task flushes its partial counts once it has buffered this many.
MAX_BUFFERED_WORDS = 2**20

PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, other_words array<string>"
)


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words in a corpus and their counts in the training set."""

    words: pa.Array
    trained: np.ndarray

    def places(self, tokens: Tokens) -> np.ndarray:
        """Return the index of each distinct token in `words`, or -1 if it is absent."""
        return pc.index_in(tokens.distinct, self.words).fill_null(-1).to_numpy()

    def partial_scores(
        self, tokens: Tokens, indices: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute `PARTIAL_SCORES_SCHEMA` per text: frequent-word sums and a list of other words."""
        counts = np.append(self.trained, 0)[indices]
        is_other = indices < 0
        other_positions = np.flatnonzero(is_other.take(tokens.codes))
        other_words = tokens.distinct.take(tokens.codes[other_positions])
        return {
            "n_tokens": np.diff(tokens.offsets).astype(np.int64),
            "n_known": tokens.sum_by_text((counts > 0).astype(np.int64)),
            "log_counts": tokens.sum_by_text(np.log10(counts + 1)),
            "other_words": pa.ListArray.from_arrays(
                np.searchsorted(other_positions, tokens.offsets), other_words
            ),
        }


def count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` in rows that are not `held_out` (`trained`) and in all rows (`seen`)."""
    partial_counts = texts.select("held_out", "text").mapInArrow(
        _count_batches, "word string, trained bigint, seen bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("trained", "seen")]
    # Counts are already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    return materialize(partial_counts.repartition("word").groupBy("word").agg(*sums))


def collect_frequent_words(counts: DataFrame) -> FrequentWords:
    """Collect the `count_words` words above a count threshold that admits at most `FREQUENT_WORDS`."""
    short_words = counts.filter(_is_short_word())
    frequency_bin = floor(4 * log2("seen"))
    remaining, min_bin = FREQUENT_WORDS, None
    for bin_id, n_words in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_words) >= 0:
            min_bin = bin_id
    table = (
        short_words.filter(frequency_bin >= lit(min_bin))
        .select("word", "trained")
        .toArrow()
    )
    return FrequentWords(table["word"].combine_chunks(), table["trained"].to_numpy())


def with_base_scores(
    scored: DataFrame, partial_scores: DataFrame, counts: DataFrame
) -> DataFrame:
    """Update `n_known` to include infrequent words, and add `train_tokens` and `base_score`.

    `scored` has the sum columns of `PARTIAL_SCORES_SCHEMA` and `partial_scores` has `other_words`.
    Both have a unique `row` key.
    """
    vocabulary = counts.filter("trained > 0")
    total_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("trained"), lit(0)), count("*")
    ).first()
    other_words = partial_scores.select("row", explode("other_words").alias("word"))
    # Only words too long to be sent to the tasks can be hot keys in this join.
    long_word_counts = counts.filter(~_is_short_word()).select(
        "word", col("seen").alias("_rows")
    )
    other_scores = (
        join_lookup(
            other_words,
            vocabulary,
            ["word"],
            "inner",
            census=long_word_counts,
            identity=["row"],
            by_hash=True,
        )
        .groupBy("row")
        .agg(count("*").alias("known"), F.sum(log10(col("trained") + 1)).alias("logs"))
    )
    log_counts = col("log_counts") + coalesce("logs", lit(0.0))
    return scored.join(other_scores, "row", "left").withColumns(
        {
            "n_known": col("n_known") + coalesce("known", lit(0)),
            "train_tokens": lit(total_tokens).cast("bigint"),
            "base_score": log_counts
            - col("n_tokens") * log10(lit(total_tokens + vocab_size + 1)),
        }
    )


def _is_short_word() -> Column:
    return octet_length("word") <= MAX_FREQUENT_WORD_BYTES


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "text"):
        tokens = Tokens.of(batch["text"])
        held_out = (
            batch["held_out"]
            .to_numpy(zero_copy_only=False)
            .repeat(np.diff(tokens.offsets))
        )
        total_counts = np.bincount(tokens.codes)
        train_counts = total_counts - np.bincount(
            tokens.codes[held_out], minlength=len(total_counts)
        )
        buffer.append(
            pa.record_batch(
                {"word": tokens.distinct, "trained": train_counts, "seen": total_counts}
            )
        )
        if sum(map(len, buffer)) >= MAX_BUFFERED_WORDS:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(counts)
    words = combined["word"].dictionary_encode()
    sums = {
        name: np.bincount(words.indices, combined[name]).astype(np.int64)
        for name in ("trained", "seen")
    }
    return pa.record_batch({"word": words.dictionary, **sums})
