"""Ragged array utilities that represent a batch of texts as flat arrays of bytes, word hashes and n-gram hashes."""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def byte_mask(characters: str) -> np.ndarray:
    """Return a boolean mask over the 256 byte values that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


IS_SPACE = byte_mask(string.whitespace)
IS_WORDLIKE = byte_mask(string.ascii_letters + string.digits) | (np.arange(256) > 127)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at ``starts[i]`` and contain ``sizes[i]`` values, ``step`` apart."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


class RaggedArray(NamedTuple):
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_utf8(cls, texts: pa.Array) -> Self:
        """Return a zero-copy view of the UTF-8 bytes of the texts, which must not be null."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed because Spark has no unsigned integers."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def with_values(self, values: np.ndarray) -> Self:
        return self._replace(values=values)

    def heads(self, sizes: np.ndarray) -> Self:
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, in the same dtype as the values."""
        totals = np.zeros(len(self.offsets) - 1, self.values.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def sets(self) -> Self:
        """Return each row's distinct values in ascending order."""
        sorted_array = self.with_values(self.values.copy())
        for row in sorted_array.rows():
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_array.values[1:] != sorted_array.values[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first)
        return RaggedArray(
            sorted_array.values[unique_indices[:-1]],
            np.searchsorted(unique_indices, self.offsets),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, chunk_counts, step=8)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS.take(
        remaining_bytes, mode="clip"
    )
    prefix_sums = np.zeros(len(chunk_starts) + 1, np.uint64)
    np.cumsum(
        mix64(chunks + remaining_bytes.view(np.uint64) * _HASH_INCREMENT),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[sizes_to_offsets(chunk_counts)])


def find_byte_runs(
    text_bytes: RaggedArray, byte_classes: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the starts (grouped by text) and ends of maximal runs of same-class bytes, skipping class 0."""
    classes = byte_classes.take(text_bytes.values)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[run_indices]
    return (
        RaggedArray(starts, np.searchsorted(starts, text_bytes.offsets)),
        boundaries[run_indices + 1],
    )


def hash_words(texts: pa.Array, byte_classes: np.ndarray) -> RaggedArray:
    """Hash the words of each text, as delimited by ``find_byte_runs``."""
    text_bytes = RaggedArray.of_utf8(texts)
    starts, ends = find_byte_runs(text_bytes, byte_classes)
    return starts.with_values(hash_spans(text_bytes.values, starts.values, ends))


def hash_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash every window of ``ngram_size`` consecutive words in each row, preserving order."""
    combined = words.values.copy()
    for shift in range(1, ngram_size):
        combined *= _HASH_INCREMENT
        combined[:-shift] += words.values[shift:]
    return words.with_values(mix64(combined)).heads(
        np.maximum(words.sizes - ngram_size + 1, 0)
    )


def shingle_sets(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return each row's sorted, distinct n-gram hashes. Short rows are padded to one shingle; empty rows have none."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(ngram_size - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    return hash_ngrams(
        RaggedArray(padded, words.offsets + sizes_to_offsets(pad_sizes)), ngram_size
    ).sets()
