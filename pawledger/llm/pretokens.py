"""Split texts into pre-tokens, the units a BPE tokenizer encodes independently, so each is encoded only once.

Texts are split only where the bytes alone guarantee that the tokenizer also splits. Where that would require Unicode
tables, and around apostrophes and special tokens, adjacent pre-tokens stay merged and the tokenizer splits them itself.
"""

import os
import re
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pawledger.llm.ragged import (
    IS_SPACE,
    RaggedArray,
    byte_mask,
    hash_spans,
    sizes_to_offsets,
)

_BEFORE_PAIR, _WITHIN_PAIR = 1, 2

# Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Covers every boundary type. A tokenizer is rejected if splitting this text first changes its encoding.
_PROBE_TEXT = "It's  a\ttest,of 12345th (x)y... \n\nNew\r\n  line_2!\n'twas é.ü 3.5%"


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of guaranteed boundaries for each byte pair, indexed by ``256 * first + second``."""
    byte_class = (
        byte_mask(string.ascii_letters)
        + 2 * byte_mask(string.digits)
        + 3 * byte_mask(string.punctuation)
    )
    all_bytes = np.arange(256)
    is_visible = (byte_class > 0) | (
        (all_bytes >= 0xC2) & ~np.isin(all_bytes, _SPACE_LEAD_BYTES)
    )
    first = all_bytes[:, None]
    second = all_bytes[None, :]
    ends_space = IS_SPACE[first] & is_visible[second]
    changes_class = (
        (byte_class[first] > 0)
        & (byte_class[second] > 0)
        & (byte_class[first] != byte_class[second])
        & (first != ord("'"))
    )
    begins_space = (byte_class[first] > 0) & IS_SPACE[second]
    splits_pair = changes_class | begins_space | (ends_space & (first != ord(" ")))
    return (
        (_BEFORE_PAIR * ends_space + _WITHIN_PAIR * splits_pair)
        .astype(np.uint8)
        .ravel()
    )


_BOUNDARY_TABLE = _build_boundary_table()


class PreTokens(NamedTuple):
    """The pre-tokens of a batch of texts. Pre-token ``i`` is ``data[edges[i]:edges[i + 1]]``."""

    data: bytes
    edges: np.ndarray
    hashes: RaggedArray

    def spelled(self, indices: np.ndarray) -> list[str]:
        spans = zip(self.edges[indices].tolist(), self.edges[indices + 1].tolist())
        return [self.data[start:end].decode() for start, end in spans]


class PreTokenEncoder:
    """A tokenizer built from its JSON definition, which never pads, truncates or adds special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]

    def split(self, texts: pa.Array) -> PreTokens:
        text_bytes = RaggedArray.of_utf8(texts)
        data = text_bytes.values.tobytes()
        boundary_flags = _BOUNDARY_TABLE.take(
            (text_bytes.values[:-1].astype(np.uint16) << 8) | text_bytes.values[1:]
        )
        # Ignore byte pairs that span two texts.
        boundary_flags[
            text_bytes.offsets[
                (text_bytes.offsets > 0) & (text_bytes.offsets < len(data))
            ]
            - 1
        ] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = boundary_flags & _BEFORE_PAIR
        is_boundary[1:-1] |= boundary_flags >= _WITHIN_PAIR
        for match in chain.from_iterable(
            pattern.finditer(data) for pattern in self._added_tokens
        ):
            is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        hashes = hash_spans(text_bytes.values, boundaries[:-1], boundaries[1:])
        return PreTokens(
            data,
            boundaries,
            RaggedArray(hashes, np.searchsorted(boundaries, text_bytes.offsets)),
        )

    def encode(self, texts: list[str]) -> RaggedArray:
        """Return the token ids of each text."""
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets(np.fromiter(map(len, ids), int)),
        )


class PreTokenCache:
    """A fixed-size, direct-mapped cache from pre-token hashes to integers. A collision evicts the existing entry."""

    def __init__(self, slots: int, value_dtype: type) -> None:
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.zeros(slots, value_dtype)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (((keys >> 32) * len(self.keys)) >> 32).view(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one value per key and the indices of the cache misses, whose values are undefined."""
        slots = self._slots(keys)
        return self.values.take(slots).astype(np.int64), np.flatnonzero(
            self.keys.take(slots) != keys
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store the values that fit the cache's dtype. If several keys map to one slot, only the first is stored."""
        valid_indices = np.flatnonzero(values <= np.iinfo(self.values.dtype).max)
        slots, first_indices = np.unique(
            self._slots(keys[valid_indices]), return_index=True
        )
        self.keys[slots], self.values[slots] = (
            keys[valid_indices[first_indices]],
            values[valid_indices[first_indices]],
        )


def read_tokenizer(path: str) -> str:
    """Read the JSON definition of a ``tokenizers`` tokenizer. Executors do not need access to the file.

    Raises ``ValueError`` if the tokenizer merges across word, number, punctuation or whitespace boundaries.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encoder = encoder_for(definition)
    pretokens = encoder.split(pa.array([_PROBE_TEXT]))
    pretoken_ids = encoder.encode(
        pretokens.spelled(np.arange(len(pretokens.edges) - 1))
    )
    if not np.array_equal(pretoken_ids.values, encoder.encode([_PROBE_TEXT]).values):
        raise ValueError(
            f"{path} forms tokens across words, numbers, punctuation or white space"
        )
    return definition


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> PreTokenEncoder:
    """Return the encoder shared by all tasks in this process. It is single-threaded because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PreTokenEncoder(definition)
