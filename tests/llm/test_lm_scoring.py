import math
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import batches, jobs, language_model, unigrams
from starmart.llm.attention import ModelConfig, AttentionBlock
from starmart.llm.language_model import LanguageModel
from starmart.llm.lm_scoring import TrainingConfig, score_documents
from starmart.llm.tokens import BpeVocabulary, Tokens, pack_ids, unpack_ids
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_sql,
    collect_by_key,
    lower_ascii,
    make_edge_case_corpus,
    read_records,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import collect_rows

TINY_ARCHITECTURE = ModelConfig(width=4, hidden=5, classes=3, window=6, stride=2)
END_ID = 8


def make_tiny_model(config: ModelConfig = TINY_ARCHITECTURE) -> LanguageModel:
    pieces = [bytes([letter]) for letter in b"abcdefgh"] + [b""]
    model = LanguageModel.untrained(config, pieces, np.arange(9.0), seed=1)
    noise = np.random.default_rng(2).normal(0, 0.5, model.weights.shape)
    return replace(model, weights=model.weights + noise)


def reference_next_token_probabilities(
    model: LanguageModel, context: list[int]
) -> np.ndarray:
    """Compute the next-token distribution for one position with a naive forward pass."""
    dense = model.size.dense_views(model.weights[END_ID + 1 :])
    x = model.weights[context]
    attention = np.exp(x @ (x[-1] @ dense.query) + dense.distance_bias[: len(x)][::-1])
    attention_output = attention / attention.sum() @ x
    hidden = np.maximum([*x[-1], *attention_output, 1] @ dense.hidden, 0)
    exp_logits = np.exp(hidden @ dense.output + dense.output_bias)
    return (exp_logits / exp_logits.sum())[model.class_of] * np.exp(model.log_share)


def encode_texts(
    texts: list[str | None], subwords: BpeVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    tokens = Tokens.of(pa.array(texts))
    return unpack_ids(pack_ids(tokens, subwords.spell(tokens.distinct)), subwords.dtype)


@pytest.fixture(scope="module")
def subwords() -> BpeVocabulary:
    return BpeVocabulary()


def test_next_token_probabilities_sum_to_one():
    assert reference_next_token_probabilities(
        make_tiny_model(), [END_ID, 3, 1]
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("stride", [1, 2, 4, 6])
def test_batched_windows_score_each_token_once_from_preceding_context(
    monkeypatch, stride
):
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 12)
    model = make_tiny_model(replace(TINY_ARCHITECTURE, stride=stride))
    rng = np.random.default_rng(3)
    sequences = [
        [*rng.integers(0, END_ID, length), END_ID] for length in (0, 1, 23, 5, 0, 6)
    ]
    expected = []
    for ids in sequences:
        window_starts = [
            max((i // stride + 1) * stride - TINY_ARCHITECTURE.window, 0)
            for i in range(len(ids))
        ]
        contexts = [
            [END_ID, *ids][start : i + 1] for i, start in enumerate(window_starts)
        ]
        probs = [
            reference_next_token_probabilities(model, context)[token_id]
            for context, token_id in zip(contexts, ids)
        ]
        expected.append(np.log10(probs).sum())
    lengths = np.array([len(ids) for ids in sequences])
    assert model.log10_probabilities(np.hstack(sequences), lengths) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    block = AttentionBlock(TINY_ARCHITECTURE, make_tiny_model().weights)
    ids = rng.integers(0, 7, (3, 6))
    classes = rng.integers(0, 3, (3, 6))
    loss_mask = rng.random((3, 6)) < 0.8

    def compute_loss() -> float:
        return -block.log_probabilities(ids, classes, np.zeros(3, int))[loss_mask].sum()

    expected = np.zeros_like(block.weights)
    base_loss = compute_loss()
    for index in np.ndindex(expected.shape):
        block.weights[index] += 1e-7
        expected[index] = (compute_loss() - base_loss) / 1e-7
        block.weights[index] -= 1e-7
    row_indices, gradient = block.gradient(ids, classes, loss_mask)
    expected[row_indices] -= gradient
    assert np.abs(expected).max() < 1e-4


def test_training_learns_pattern_that_requires_attention():
    """Each sequence alternates two token IDs, so the next token equals the previous one."""
    rng = np.random.default_rng(5)
    config = ModelConfig(classes=9)
    pieces = [bytes([letter]) for letter in range(9)]
    model = LanguageModel.untrained(config, pieces, np.ones(9), seed=0)

    def make_sequences(count: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.tile(rng.integers(0, END_ID, (count, 2)), 16)
        ids[:, -1] = END_ID
        return ids.reshape(-1), np.full(count, 32)

    weights, _ = model.trained_weights([make_sequences(20_000)], 0.1, seed=0)
    scores = replace(model, weights=weights).log10_probabilities(*make_sequences(100))
    assert scores.mean() / 32 > 0.25 * math.log10(1 / 8)


def test_subword_encoding_round_trips_normalized_text(subwords):
    texts = [text for _, text, *_ in make_edge_case_corpus()["documents"]] + [
        "it's <|endoftext|> \U000e0001"
    ]
    flat_ids, lengths = encode_texts(texts, subwords)
    for text, (*ids, last_id) in zip(
        texts, np.split(flat_ids, np.cumsum(lengths)[:-1]), strict=True
    ):
        decoded = b"".join(subwords.pieces[token_id] for token_id in ids).decode()
        assert decoded == "".join(
            f" {word}" for word in split_on_whitespace(lower_ascii(text))
        )
        assert last_id == subwords.end not in ids


def test_baseline_matches_reference_sql_when_most_words_use_join(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr(unigrams, "FREQUENT_WORDS", 120)
    monkeypatch.setattr(batches, "SLICE_BYTES", 100_000)
    doc_ids = [doc["doc_id"] for doc in read_records(corpus_dir, "documents")]
    held_out_ids = pa.array(
        [doc_id for doc_id in doc_ids if zlib.crc32(b"%d" % doc_id) % 7 == 2],
        pa.int64(),
    )
    scored_df = jobs.score_with_language_model(spark, corpus_dir)
    views = {"held_out_ids": pa.table({"doc_id": held_out_ids})}
    assert_matches_sql(scored_df, "unigram_scores", corpus_dir, **views)
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scored_df, "score"))


def test_model_beats_subword_unigram_baseline_on_held_out_texts(
    spark, sample_dir, subwords
):
    scored_rows = collect_by_key(jobs.score_with_language_model(spark, sample_dir))
    texts_by_split = {False: [], True: []}
    for doc in read_records(sample_dir, "documents"):
        texts_by_split[scored_rows[doc["doc_id"]]["held_out"]].append(doc["text"])
    train_tokens, held_out_tokens = (
        encode_texts(texts, subwords)[0] for texts in texts_by_split.values()
    )
    counts = np.bincount(train_tokens, minlength=len(subwords.pieces)) + 0.1
    unigram_score = np.log10(counts / counts.sum())[held_out_tokens].sum()
    assert sum(row["n_subwords"] for row in scored_rows.values()) == len(
        train_tokens
    ) + len(held_out_tokens)
    assert (
        sum(row["score"] for row in scored_rows.values() if row["held_out"])
        > 0.95 * unigram_score
    )


def test_trains_on_and_scores_each_row_independently(table):
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, (1, "A b"), (1, "A b"), (None, None), (2, "a c"))
    )
    scored_df = score_documents(
        docs_df, col("doc_id") == 2, training=TrainingConfig(shares=1)
    )
    seen_logprob, end_logprob, unseen_logprob = (
        math.log10(count / (7 + 3 + 1)) for count in (3, 4, 1)
    )
    assert collect_rows(scored_df.drop("score", "n_subwords")) == [
        (1, False, 3, 3, 7, pytest.approx(2 * seen_logprob + end_logprob)),
        (1, False, 3, 3, 7, pytest.approx(2 * seen_logprob + end_logprob)),
        (2, True, 3, 2, 7, pytest.approx(seen_logprob + unseen_logprob + end_logprob)),
        (None, False, 1, 1, 7, pytest.approx(end_logprob)),
    ]


def test_scores_texts_with_empty_training_set(table):
    (row,) = score_documents(table(DOCS_SCHEMA, (1, "a b")), lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    assert -math.inf < row.score < 0
