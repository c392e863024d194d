"""Batched word and subword tokenization. Per-word operations run once per distinct word."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# Standard byte-level BPE pre-tokenization, assuming each word has exactly one leading space.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+| "


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens. Text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Lowercase A-Z, split on ASCII whitespace and append `END_TOKEN` to each text."""
        trimmed = pc.ascii_trim_whitespace(
            pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        )
        non_empty = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        terminated = pc.binary_join_element_wise(
            non_empty, END_TOKEN, " ", null_handling="skip"
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum `token_values`, which has one entry per distinct token, over each text's tokens."""
        return np.add.reduceat(token_values.take(self.codes), self.offsets[:-1])


class BpeVocabulary:
    """A fixed byte-level BPE vocabulary. Id `i` maps to `pieces[i]`; the last id is `END_TOKEN`."""

    def __init__(self, path: str | None = None):
        """Load a BPE ranks file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        lines = sorted(
            map(bytes.split, file.read_bytes().splitlines()),
            key=lambda fields: int(fields[1]),
        )
        self.pieces = [
            *(base64.b64decode(piece) for piece, _ in lines),
            END_TOKEN.encode(),
        ]
        self.end = len(self.pieces) - 1
        self.dtype = np.dtype("<u2" if self.end < 2**16 else "<u4")

    def spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of BPE token ids."""
        space_prefixed = pa.ListArray.from_arrays(
            [0, len(words)], pc.binary_replace_slice(words, 0, 0, " ")
        )
        text = pc.binary_join(space_prefixed, "")[0].as_py()
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            self.dtype
        )
        (word_starts,) = self._opens_word.take(ids).nonzero()
        ids[word_starts[pc.binary_length(words).to_numpy() == len(END_TOKEN)]] = (
            self.end
        )
        return pa.ListArray.from_arrays(np.append(word_starts, len(ids)), ids)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(self.pieces[: self.end])}
        return tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _opens_word(self) -> np.ndarray:
        return np.array([piece.startswith(b" ") for piece in self.pieces])


def pack_ids(tokens: Tokens, spellings: pa.ListArray) -> pa.Array:
    """Serialize each text's token ids to bytes. `spellings` holds the ids of each distinct token."""
    flat_ids = spellings.take(tokens.codes).flatten()
    lengths = (
        tokens.sum_by_text(spellings.value_lengths().to_numpy())
        * flat_ids.type.byte_width
    )
    offsets = pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, flat_ids.buffers()[1]]
    )


def unpack_ids(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `pack_ids` output into a flat id array and the number of ids per text."""
    lengths = pc.binary_length(packed).to_numpy() // dtype.itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), lengths
