"""NumPy helpers for the texts of one Arrow batch: byte buffers, tokenization, hashing and ragged ranges."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
MAX_ID = np.iinfo(np.int64).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows in ascending order. Return one row index per group and the group id of each row."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    is_first = run_start_mask(*(column[order] for column in columns))
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.cumsum(is_first) - 1
    return order[is_first], group_ids


def group_min(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minima = np.full(group_ids.max(initial=-1) + 1, MAX_ID)
    np.minimum.at(minima, group_ids, values)
    return minima


def merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each document. Both starts and ends must be ascending."""
    is_first = run_start_mask(doc_indices)
    is_first[1:] |= starts[1:] > ends[:-1]
    return doc_indices[is_first], starts[is_first], ends[np.roll(is_first, -1)]


def list_array(
    list_indices: np.ndarray, n_lists: int, values: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list array from values sorted by the index of their parent list."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def span_lists(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build one list of (start, end) structs per document, relative to the document's offset."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return list_array(doc_indices, len(offsets) - 1, spans)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes of each span. Spans must be non-empty."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = concat_ranges(1, extra_chunk_counts) * 8
    chunks = (
        windows[starts[span_ids] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)))
    return hashes


@dataclass(frozen=True)
class Words:
    """Byte spans of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of several texts, with their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a buffer from an Arrow column, treating nulls as empty texts."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def words(self) -> Words:
        """Tokenize on ASCII whitespace: space and the control characters from tab to carriage return."""
        is_word_byte = self._inside_words()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return Words(
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def single_spaced(self) -> Self:
        """Return a buffer with one entry per token from `words`, each followed by a single space."""
        words = self.words()
        offsets = lengths_to_offsets(words.ends - words.starts + 1)
        data = np.full(offsets[-1], 0x20, np.uint8)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        data[is_word_byte] = self.data[self._inside_words()]
        return TextBuffer(data, offsets)

    def _inside_words(self) -> np.ndarray:
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Remove the given byte spans, which must be non-empty, sorted, disjoint and each within one text."""
        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBuffer(self.data[keep_mask], self.offsets - removed_before)
