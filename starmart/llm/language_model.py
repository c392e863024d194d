"""A subword language model built on `AttentionBlock`: windowing, class-based softmax and training.

A subword's probability is the probability of its class given the context window, times its relative
frequency within that class in the training data (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). This gives a normalized distribution over the whole vocabulary while only
requiring a softmax over a few dozen classes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.attention import ModelConfig, AttentionBlock

BATCH_TOKENS = 4_096
# Additive smoothing, so subwords unseen in training still have a nonzero probability.
_PSEUDO_COUNT = 0.1


class WindowBatch(NamedTuple):
    """A batch of context windows.

    `targets` holds the next-token ids for each window's last positions; `counted` is the loss mask.
    """

    texts: np.ndarray
    ids: np.ndarray
    targets: np.ndarray
    padding: np.ndarray
    counted: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A language model whose size depends on the vocabulary and architecture, not on the corpus.

    Texts are passed as one flat array of token ids plus their `lengths`. Each text ends with the
    end-of-sequence (EOS) token, which is the last id in the vocabulary.
    """

    size: ModelConfig
    class_of: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, size: ModelConfig, subwords: Sequence[bytes], counts: np.ndarray, seed: int
    ) -> "LanguageModel":
        """Initialize a model, binning the sorted `subwords` into classes of similar total count."""
        counts = counts + _PSEUDO_COUNT
        order = np.array(sorted(range(len(subwords)), key=subwords.__getitem__))
        cdf_midpoints = (np.cumsum(counts[order]) - counts[order] / 2) / counts.sum()
        class_of = np.empty(len(subwords), np.intp)
        class_of[order] = cdf_midpoints * size.classes
        log_share = np.log(counts / np.bincount(class_of, counts)[class_of])
        return cls(size, class_of, log_share, size.initial_weights(len(subwords), seed))

    def log10_probabilities(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's log10 probability. Windows overlap, but each token is scored once."""
        block = AttentionBlock(self.size, self.weights)
        totals = np.zeros(len(lengths))
        for batch in self._windows(token_ids, lengths, self.size.stride):
            classes = self.class_of.take(batch.targets)
            log_probs = self.log_share.take(batch.targets)
            log_probs += block.log_probabilities(batch.ids, classes, batch.padding)
            np.add.at(
                totals,
                batch.texts,
                (log_probs * batch.counted) @ np.ones(self.size.stride),
            )
        return totals / np.log(10)

    def trained_weights(
        self,
        texts: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
        seed: int,
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of AdaGrad and return the updated weights and the number of steps."""
        block = AttentionBlock(self.size, self.weights.copy())
        grad_sq_sums = np.ones_like(block.weights)
        num_steps = 0
        rng = np.random.default_rng(seed)
        for token_ids, lengths in texts:
            for batch in self._windows(token_ids, lengths, self.size.window, rng):
                classes = self.class_of.take(batch.targets)
                rows, gradient = block.gradient(batch.ids, classes, batch.counted)
                grad_sq_sums[rows] = row_sq_sums = (
                    grad_sq_sums.take(rows, axis=0) + gradient * gradient
                )
                update = learning_rate * gradient / np.sqrt(row_sq_sums)
                block.weights[rows] = block.weights.take(rows, axis=0) - update
                num_steps += 1
        return block.weights, num_steps

    def _windows(
        self,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        stride: int,
        shuffle_rng: np.random.Generator | None = None,
    ) -> Iterator[WindowBatch]:
        """Yield batches of windows whose last `stride` positions predict every token exactly once.

        The previous text's EOS token serves as the start token for predicting a text's first token.
        """
        window = self.size.window
        eos_id = len(self.class_of) - 1
        padded = np.pad(
            token_ids, (window - stride + 1, stride), constant_values=eos_id
        )
        windows = sliding_window_view(padded, window + 1)
        window_counts = -(-lengths // stride)
        text_indices = np.repeat(np.arange(len(lengths)), window_counts)
        offsets = (
            np.arange(len(text_indices))
            - (np.cumsum(window_counts) - window_counts)[text_indices]
        ) * stride
        if shuffle_rng:
            order = shuffle_rng.permutation(len(text_indices))
            text_indices, offsets = text_indices[order], offsets[order]
        starts = (np.cumsum(lengths) - lengths)[text_indices] + offsets
        remaining = lengths[text_indices] - offsets
        batch_size = max(BATCH_TOKENS // stride, 1)
        for batch_slice in (
            slice(i, i + batch_size) for i in range(0, len(text_indices), batch_size)
        ):
            ids = windows[starts[batch_slice]].astype(np.intp)
            padding = np.maximum(window - stride - offsets[batch_slice], 0)
            loss_mask = np.arange(stride) < remaining[batch_slice, None]
            yield WindowBatch(
                text_indices[batch_slice],
                ids[:, :-1],
                ids[:, -stride:],
                padding,
                loss_mask,
            )
