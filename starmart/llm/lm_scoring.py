"""Document scoring with a causal self-attention language model trained on the corpus itself.

Texts are tokenized into subwords once. Training runs for one epoch, one shard at a time: each task
updates the current weights on its own rows, and Spark averages the updates (local SGD). Every pass
reads materialized token ids, so losing an executor only requires rerunning its active tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from starmart.llm import unigrams
from starmart.llm.attention import ModelConfig
from starmart.llm.batches import configure_arrow_batch_size, slice_batches
from starmart.llm.language_model import LanguageModel
from starmart.llm.tokens import BpeVocabulary, Tokens, pack_ids, unpack_ids
from starmart.sources.scratch import allocate_scratch_folder

_HELD_OUT_SPLIT = -1
_PASSTHROUGH_COLUMNS = [
    "row",
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "log_counts",
]


@dataclass(frozen=True)
class TrainingConfig:
    """Local SGD settings. Data is split into `shares` shards, and weights are averaged after each."""

    shares: int = 4
    learning_rate: float = 0.1
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    vocabulary_file: str | None = None,
    size: ModelConfig = ModelConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Compute each text's log10 probability under models trained on the rows not `held_out`.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    Returns `doc_id`, `held_out` and `n_tokens`; `n_known` (tokens seen in training), `train_tokens`
    and `base_score` for the add-one smoothed baseline; and `score` and `n_subwords` for the
    attention model.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Each row
    is treated as a separate document in training and scoring, even if its id is null or duplicated.
    A null `held_out` is treated as false. If there are no training rows, the models stay untrained.
    Other columns are ignored. `score` varies slightly with input partitioning; the baseline does not.
    """
    configure_arrow_batch_size(docs.sparkSession)
    subwords = BpeVocabulary(vocabulary_file)
    texts = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    word_counts = unigrams.count_words(texts)
    encoded = _materialize_encoded(
        texts, subwords, unigrams.collect_frequent_words(word_counts), training.shares
    )
    model = _train(encoded, subwords, size, training)

    schema = f"{encoded.select(_PASSTHROUGH_COLUMNS).schema.toDDL()}, score double, n_subwords bigint"
    scored = encoded.select(*_PASSTHROUGH_COLUMNS, "ids").mapInArrow(
        partial(_score_batches, model=model, dtype=subwords.dtype), schema
    )
    return unigrams.with_base_scores(scored, encoded, word_counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _materialize_encoded(
    texts: DataFrame,
    subwords: BpeVocabulary,
    frequent: unigrams.FrequentWords,
    num_shards: int,
) -> DataFrame:
    """Materialize subword `ids` and partial baseline scores, partitioned by training shard (`share`)."""
    schema = f"{texts.drop('text').schema.toDDL()}, {unigrams.PARTIAL_SCORES_SCHEMA}, ids binary"
    shard = (
        when(col("held_out"), _HELD_OUT_SPLIT)
        .otherwise(col("row") % num_shards)
        .cast("int")
    )
    spellings = subwords.spell(frequent.words)
    encode_fn = partial(
        _encode_batches, subwords=subwords, frequent=frequent, spellings=spellings
    )
    encoded = (
        texts.mapInArrow(encode_fn, schema)
        .withColumn("row", monotonically_increasing_id())
        .withColumn("share", shard)
    )
    scratch_path = allocate_scratch_folder(texts.sparkSession, "subwords")
    # Packed ids and rare words compress poorly, so skip compression and dictionary encoding.
    write_options = {"compression": "none", "parquet.enable.dictionary": False}
    encoded.write.options(**write_options).partitionBy("share").parquet(scratch_path)
    return texts.sparkSession.read.schema(encoded.schema).parquet(scratch_path)


def _train(
    encoded: DataFrame,
    subwords: BpeVocabulary,
    model_config: ModelConfig,
    training: TrainingConfig,
) -> LanguageModel:
    subword_counts = _count_subwords(
        encoded.filter(col("share") != _HELD_OUT_SPLIT), subwords
    )
    model = LanguageModel.untrained(
        model_config, subwords.pieces, subword_counts, training.seed
    )
    for shard in range(training.shares):
        train_fn = partial(
            _train_batches,
            model=model,
            dtype=subwords.dtype,
            learning_rate=training.learning_rate * (1 - shard / training.shares),
            seed=training.seed + shard,
        )
        updates = (
            encoded.filter(col("share") == shard)
            .select("ids")
            .mapInArrow(
                train_fn, "weight_row bigint, steps bigint, change array<float>"
            )
        )
        model = replace(model, weights=_apply_mean_update(model.weights, updates))
    return model


def _count_subwords(encoded: DataFrame, subwords: BpeVocabulary) -> np.ndarray:
    count_fn = partial(
        _count_batches, vocabulary=len(subwords.pieces), dtype=subwords.dtype
    )
    partial_counts = encoded.select("ids").mapInArrow(
        count_fn, "id bigint, count bigint"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    return np.bincount(ids.to_numpy(), totals.to_numpy(), len(subwords.pieces))


def _apply_mean_update(weights: np.ndarray, updates: DataFrame) -> np.ndarray:
    """Return the weights plus the mean of the per-task updates, weighted by step count."""
    weighted_sums = [
        F.sum(col("change")[i].cast("double") * col("steps"))
        for i in range(weights.shape[1])
    ]
    table = updates.groupBy("weight_row").agg(F.sum("steps"), *weighted_sums).toArrow()
    row_indices, steps, *totals = (column.to_numpy() for column in table.columns)
    weights = weights.copy()
    # Every task updates the output biases, so the maximum step count is the total across tasks.
    weights[row_indices] += np.column_stack(totals) / steps.max(initial=1)
    return weights


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    subwords: BpeVocabulary,
    frequent: unigrams.FrequentWords,
    spellings: pa.ListArray,
) -> Iterator[pa.RecordBatch]:
    """Encode texts as subword ids, reusing the precomputed encodings (`spellings`) of frequent words."""
    for batch in slice_batches(batches, "text"):
        tokens = Tokens.of(batch["text"])
        frequent_indices = frequent.places(tokens)
        encodings = pa.concat_arrays(
            [spellings, subwords.spell(tokens.distinct.filter(frequent_indices < 0))]
        )
        indices = np.where(
            frequent_indices < 0,
            len(spellings) + np.cumsum(frequent_indices < 0) - 1,
            frequent_indices,
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "held_out")}
            | frequent.partial_scores(tokens, frequent_indices)
            | {"ids": pack_ids(tokens, encodings.take(indices))}
        )


def _count_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary, np.int64)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(unpack_ids(batch["ids"], dtype)[0], minlength=vocabulary)
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _train_batches(
    batches: Iterator[pa.RecordBatch],
    model: LanguageModel,
    dtype: np.dtype,
    learning_rate: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    token_batches = (
        unpack_ids(batch["ids"], dtype) for batch in slice_batches(batches, "ids")
    )
    weights, steps = model.trained_weights(token_batches, learning_rate, seed)
    delta = weights - model.weights
    updated_rows = np.flatnonzero(delta.any(axis=1))
    row_deltas = pa.FixedSizeListArray.from_arrays(
        delta[updated_rows].reshape(-1), delta.shape[1]
    )
    yield pa.record_batch(
        {
            "weight_row": updated_rows,
            "steps": np.full(len(updated_rows), steps),
            "change": row_deltas.cast(pa.list_(pa.float32())),
        }
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        token_ids, lengths = unpack_ids(batch["ids"], dtype)
        yield (
            batch.drop_columns("ids")
            .append_column(
                "score", pa.array(model.log10_probabilities(token_ids, lengths))
            )
            .append_column("n_subwords", pa.array(lengths, pa.int64()))
        )
