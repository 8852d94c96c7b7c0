"""Build word shingle sets and partition them into segments for the pigeonhole filter."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tablelens.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    Words,
    run_start_mask,
    hash_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BAND_RATIO = 1.5

# Segments per allowed token difference. A value above 1 lets each set choose which segments to probe.
SEGMENT_SURPLUS = 1.25


@dataclass(frozen=True)
class PackedSets:
    """Integer sets stored in one flat array. When built with `of`, ``repeats`` counts the duplicates dropped per set."""

    tokens: np.ndarray
    sizes: np.ndarray
    repeats: np.ndarray | None = None

    @classmethod
    def of(cls, tokens: np.ndarray, counts: np.ndarray) -> Self:
        """Build sets by deduplicating concatenated token lists. Each list is sorted in place."""
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            tokens[start:end].sort()
        set_ids = parent_indices(counts)
        is_first = run_start_mask(set_ids, tokens)
        duplicate_counts = np.bincount(set_ids[~is_first], minlength=len(counts))
        return cls(tokens[is_first], counts - duplicate_counts, duplicate_counts)

    def take(self, indices: np.ndarray) -> Self:
        return PackedSets(
            self.tokens[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )


def to_lowercase_texts(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    return TextBuffer.of(pc.ascii_lower(column))


def _shingle_windows(
    word_ids: np.ndarray, words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding windows over the word ids, the indices of those that are shingles, and shingle counts per text.

    Each text is zero-padded so that no shingle spans two texts.
    """
    starts = words.offsets[:-1] + np.arange(len(words.counts)) * width
    padded = np.zeros(len(word_ids) + (len(starts) + 1) * width, word_ids.dtype)
    padded[concat_ranges(starts, words.counts)] = word_ids
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return sliding_window_view(padded, width), concat_ranges(starts, counts), counts


def hashed_shingles(texts: TextBuffer, width: int) -> PackedSets:
    """Return each text's shingles as 64-bit hashes, which are consistent across tasks."""
    words = texts.words()
    windows, shingle_indices, counts = _shingle_windows(
        hash_spans(texts.data, words.starts, words.ends), words, width
    )
    hashes = np.zeros(len(windows), np.uint64)
    for position in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += windows[:, position]
    return PackedSets.of(mix64(hashes[shingle_indices]), counts)


def exact_shingles(texts: TextBuffer, width: int) -> PackedSets:
    """Return each text's shingles as collision-free dictionary ids, which are comparable only within this batch."""
    words = texts.words()
    boundaries = np.append(
        np.column_stack((words.starts, words.ends)).ravel(), len(texts.data)
    )
    words_and_gaps = TextBuffer(texts.data, boundaries).to_arrow()
    word_ids = words_and_gaps.dictionary_encode().indices.to_numpy()[::2] + 1
    windows, shingle_indices, counts = _shingle_windows(word_ids, words, width)
    shingle_bytes = TextBuffer(
        windows[shingle_indices].ravel().view(np.uint8),
        np.arange(len(shingle_indices) + 1) * width * word_ids.itemsize,
    )
    return PackedSets.of(
        shingle_bytes.to_arrow().dictionary_encode().indices.to_numpy().copy(), counts
    )


class SetSegments:
    """Sets hash-partitioned by token into segments, once for each size band in which they may have a match.

    A pair is compared in the band of its smaller set. A *division* is one (set, band) combination. Its
    ``need`` is one more than the largest symmetric difference allowed with a match in that band.
    """

    def __init__(self, sets: PackedSets, threshold: Fraction):
        numerator, denominator = threshold.as_integer_ratio()
        band_edges = [1]
        while band_edges[-1] < 2**31:
            band_edges.append(math.ceil(band_edges[-1] * BAND_RATIO))
        band_edges = np.array(band_edges)

        max_band = np.searchsorted(band_edges, sets.sizes, "right") - 1
        min_band = (
            np.searchsorted(
                band_edges, -(-sets.sizes * numerator // denominator), "right"
            )
            - 1
        )
        n_bands = (max_band - min_band + 1) * (sets.sizes > 0)
        self.set_of = parent_indices(n_bands)
        band = concat_ranges(min_band, n_bands)
        size = sets.sizes[self.set_of]
        band_max_size = band_edges[band + 1] - 1
        max_match_size = np.where(
            size > band_max_size, band_max_size, size * denominator // numerator
        )
        self.need = (size + max_match_size) * (denominator - numerator) // (
            denominator + numerator
        ) + 1
        self.counts = (
            (band_max_size * (denominator - numerator) // numerator + 1)
            * SEGMENT_SURPLUS
        ).astype(np.int64)
        self.division_of = parent_indices(self.counts)

        self._tokens = sets.take(self.set_of).tokens
        local_segment = (self._tokens >> 32) * np.repeat(
            self.counts.astype(np.uint64), size
        ) >> 32
        self.segment_of = local_segment.view(np.int64) + np.repeat(
            lengths_to_offsets(self.counts)[:-1], size
        )
        self._sums = mix64(
            concat_ranges((band + 1) << 40, self.counts).astype(np.uint64)
        )
        np.add.at(self._sums, self.segment_of, self._tokens)

    def subset_keys(self) -> np.ndarray:
        """Return one key per segment: a hash of its band, position and tokens."""
        return mix64(self._sums)

    def deletion_keys(self) -> np.ndarray:
        """Return one key per token: the key of its segment with that token removed."""
        return mix64(self._sums[self.segment_of] - self._tokens)

    def allocate(
        self, exact_match_cost: np.ndarray, near_match_cost: np.ndarray
    ) -> np.ndarray:
        """Greedily assign each segment a probe level of 0, 1 or 2, so that a division's levels sum to its ``need``.

        Level 1 matches sets with an identical segment, and level 2 also those that differ by one token. An
        unmatched set differs in each segment by at least its level, so it cannot meet the threshold.
        Probing for an empty subset is a last resort, because it only matches unrelated sets.
        """
        has_tokens = np.bincount(self.segment_of, minlength=len(self.division_of))[
            :, None
        ] > (0, 1)
        costs = np.where(
            has_tokens,
            np.column_stack(
                (exact_match_cost, np.maximum(exact_match_cost, near_match_cost))
            ),
            np.inf,
        ).ravel()
        cost_order = np.lexsort((costs, np.repeat(self.division_of, 2)))
        selected = cost_order[
            concat_ranges(2 * lengths_to_offsets(self.counts)[:-1], self.need)
        ]
        return np.bincount(selected // 2, minlength=len(self.division_of))
