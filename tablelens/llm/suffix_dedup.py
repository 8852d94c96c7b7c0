"""Remove substrings that occur in an earlier document, using suffix arrays built by bucket-pointer refinement.

A single suffix array over the whole corpus would shuffle many times the corpus size. Only the first
``length`` bytes of a suffix matter here, so the array is built in independent partitions:

1. Each suffix is partitioned by the minimizer (the q-gram with the smallest hash) of those bytes. Equal
   strings share a partition. Adjacent suffixes that share one are shuffled as a single text *fragment*.
2. Partition sizes are counted across the corpus. A partition with one fragment needs no further work.
   A hot partition, such as that of a boilerplate phrase, is repartitioned by each suffix's own bytes.
3. The remaining fragments are shuffled by partition. Their suffixes are bucketed by q-gram and refined
   (Schuermann and Stoye, "An incomplex algorithm for fast suffix array construction"), and adjacent
   entries in the array are compared byte for byte. Hashes are used only for partitioning, not equality.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tablelens.llm import blocks
from tablelens.llm.arrays import (
    GOLDEN_GAMMA,
    MAX_ID,
    LOW_BYTE_MASKS,
    TextBuffer,
    run_start_mask,
    group_min,
    group_rows,
    hash_spans,
    merge_spans,
    mix64,
    sliding_uint64,
    parent_indices,
    concat_ranges,
    span_lists,
)
from tablelens.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    ShuffleRequest,
    ShardReducer,
)

RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"

SUFFIXES_PER_FRAGMENT = 23
ALL_BITS = ~np.uint32(0)
HOT_PARTITION_THRESHOLD = 20_000

# Batch sizes per NumPy call, chosen to fit in the CPU caches.
CHUNK_BYTES = 2**15
FRAGMENT_BATCH_SIZE = 2**12
SUFFIX_BATCH_SIZE = 2**14


def remove_seen_strings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = HOT_PARTITION_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal byte ranges, end exclusive) and
    ``kept_bytes``, which is binary because a removal may split a multi-byte character. Partitions with
    more than ``crowded`` fragments are split to reduce skew, which does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is left unchanged. Long texts are
    never truncated. Rows with the same ID, including duplicate rows, are not deduplicated against each
    other. A null ID is treated as the largest possible ID.
    Empty input returns an empty DataFrame. Output columns overwrite those of the same name; others pass through.
    """
    if length < 1 or not 0 < crowded < 2**16 - 1:
        raise ValueError("length must be at least 1, and crowded between 1 and 65,534")
    shape = FragmentLayout(length, min(SUFFIXES_PER_FRAGMENT, (length + 1) // 2))
    record_dtype = np.dtype(
        [("part", "u4"), ("first_doc", "i8"), ("fragment", "u1", (shape.width + 1,))]
    )
    suffix_reducer = ShardReducer(
        record_dtype, np.dtype("u4"), partial(_find_seen_suffixes, shape=shape)
    )
    return (
        BlockedCorpus.of(docs, block_bytes)
        .exchange(
            lambda block: blocks.request_duplicates(block.texts, _doc_ids(block)),
            blocks.COPY_FINDING,
        )
        .exchange(
            partial(_request_partition_counts, shape=shape), blocks.make_count_reducer()
        )
        .exchange(
            partial(_request_fragment_matches, shape=shape, crowded=crowded),
            suffix_reducer,
        )
        .annotate(partial(_remove_duplicate_spans, shape=shape), RESULT_SCHEMA)
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by at least their first ``depth`` bytes.

    A suffix's bucket pointer is the first slot of its bucket. Buckets are refined in batches, each
    to full depth, and the updated pointers let later batches split in fewer passes.
    """
    q = min(8, depth)
    qgrams = (sliding_uint64(text) & LOW_BYTE_MASKS[q]).byteswap()
    suffixes = np.argsort(qgrams)
    bucket_ptr = np.full(len(text) + depth, -1)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Start a new bucket wherever the key changes, and return the slots of buckets with multiple suffixes."""
        is_first = run_start_mask(sorted_keys)
        bucket_ptr[suffixes[slots]] = np.maximum.accumulate(slots * is_first)
        return slots[~(is_first & np.roll(is_first, -1))]

    unsorted_slots = split_buckets(np.arange(len(text)), qgrams[suffixes])
    batch_ids = bucket_ptr[suffixes[unsorted_slots]] // SUFFIX_BATCH_SIZE
    for slots in np.split(
        unsorted_slots, np.flatnonzero(run_start_mask(batch_ids))[1:]
    ):
        for offset in range(q, depth, q):
            positions = suffixes[slots]
            keys = (
                bucket_ptr[positions] * (len(text) + 1) + bucket_ptr[positions + offset]
            )
            order = np.argsort(keys, kind="stable")
            suffixes[slots] = positions[order]
            slots = split_buckets(slots, keys[order])
    return suffixes


@dataclass(frozen=True)
class FragmentLayout:
    """Row layout for a fragment of up to ``span`` adjacent suffixes: the suffix count, then ``width`` text bytes."""

    length: int
    span: int

    @property
    def width(self) -> int:
        return self.length + self.span - 1

    def least_grams(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer of each ``length``-byte window: the smallest hash among its ``span`` q-grams."""
        q = self.length - self.span + 1
        chunk_hashes = mix64(sliding_uint64(data) & LOW_BYTE_MASKS[min(q, 8)])
        n_grams = len(data) - q + 1
        hashes = np.zeros(n_grams, np.uint64)
        for offset in (*range(0, q - 8, 8), max(q - 8, 0)):
            hashes *= GOLDEN_GAMMA
            hashes += chunk_hashes[offset : offset + n_grams]
        covered = 1
        while step := min(covered, self.span - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def fragments(
        self, texts: TextBuffer, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, suffix count and partition key of each fragment, skipping duplicate texts."""
        n_suffixes = max(len(texts.data) - self.length + 1, 0)
        minimizers = np.empty(n_suffixes, np.uint64)
        for start in range(0, n_suffixes, CHUNK_BYTES):
            end = start + CHUNK_BYTES
            minimizers[start:end] = self.least_grams(
                texts.data[start : end + self.length - 1]
            )
        is_first = run_start_mask(minimizers)
        is_first[texts.offsets[texts.offsets < n_suffixes]] = True
        starts = np.flatnonzero(is_first)
        doc_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts, n_suffixes)[1:],
            texts.offsets[doc_idx + 1] - self.length + 1,
        )

        # In periodic text the same minimizer keeps recurring, so a single run can produce many fragments.
        n_fragments = (
            np.maximum(-((starts - ends) // self.span), 0) * ~is_duplicate[doc_idx]
        )
        run_idx = parent_indices(n_fragments)
        starts = starts[run_idx] + concat_ranges(0, n_fragments) * self.span
        return (
            starts,
            np.minimum(ends[run_idx] - starts, self.span),
            mix64(minimizers[starts]),
        )

    def rows(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        padded = np.pad(data, (1, self.width))
        rows = sliding_window_view(padded, self.width + 1)[starts]
        rows[:, self.length :] *= np.arange(self.span) < counts[:, None]
        rows[:, 0] = counts
        return rows


def _doc_ids(block: Block) -> np.ndarray:
    return pc.fill_null(block.table["doc_id"].cast(pa.int64()), MAX_ID).to_numpy()


def _doc_ids_at(block: Block, positions: np.ndarray) -> np.ndarray:
    return _doc_ids(block)[np.searchsorted(block.texts.offsets, positions, "right") - 1]


def _group_byte_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows of a byte matrix. Like `group_rows`, but with no ordering guarantee."""
    encoded = (
        TextBuffer(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
        .to_arrow()
        .dictionary_encode()
    )
    group = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[group] = np.arange(len(rows))
    return unique_idx, group


@dataclass(frozen=True)
class _BlockState:
    """Per-block state kept between exchanges: which rows are duplicates and, later, which fragments were sent.

    Fragment starts and record indices are mostly ascending, so they are delta-encoded to compress well.
    """

    is_copy: np.ndarray
    start_steps: np.ndarray | None = None
    counts: np.ndarray | None = None
    group: np.ndarray | None = None
    is_crowded: np.ndarray | None = None
    rank_steps: np.ndarray | None = None


def _request_partition_counts(block: Block, shape: FragmentLayout) -> ShuffleRequest:
    """Request partition sizes, skipping exact duplicates of earlier texts: they are removed whole and add no matches."""
    is_duplicate = blocks.read_duplicates(block)["first"] < _doc_ids(block)
    return blocks.request_counts(
        shape.fragments(block.texts, is_duplicate)[2], memo=_BlockState(is_duplicate)
    )


@dataclass(frozen=True)
class Fragments:
    """Fragments of a block's text, as parallel arrays of start, suffix count, partition key and document ID."""

    starts: np.ndarray
    counts: np.ndarray
    parts: np.ndarray
    doc_ids: np.ndarray

    def distinct(
        self, data: np.ndarray, shape: FragmentLayout
    ) -> tuple[Self, np.ndarray]:
        """Return the distinct fragments, sorted by partition and each with its lowest doc ID, and the inverse index."""
        unique_idx, group = _group_byte_rows(shape.rows(data, self.starts, self.counts))
        order = np.argsort(self.parts[unique_idx], kind="stable")
        unique_idx = unique_idx[order]
        group = np.argsort(order).astype(np.int32)[group]
        min_doc_ids = group_min(group, self.doc_ids)
        return (
            Fragments(
                self.starts[unique_idx],
                self.counts[unique_idx],
                self.parts[unique_idx],
                min_doc_ids,
            ),
            group,
        )

    def scatter(
        self, is_hot: np.ndarray, data: np.ndarray, shape: FragmentLayout
    ) -> Self:
        """Split fragments in hot partitions into one per suffix, keyed by a hash of its first ``length`` bytes."""
        n_splits = np.where(is_hot, self.counts, 1)
        parent = parent_indices(n_splits)
        starts = self.starts[parent] + concat_ranges(0, n_splits)
        keys = self.parts[parent]
        is_split = is_hot[parent]
        keys[is_split] = hash_spans(
            data, starts[is_split], starts[is_split] + shape.length
        )
        return Fragments(
            starts,
            np.where(is_split, 1, self.counts[parent]),
            keys,
            self.doc_ids[parent],
        )


def _request_fragment_matches(
    block: Block, shape: FragmentLayout, crowded: int
) -> ShuffleRequest:
    data = block.texts.data
    is_duplicate = block.recall(_BlockState).is_copy
    starts, counts, partition_keys = shape.fragments(block.texts, is_duplicate)
    sizes = blocks.read_counts(block, partition_keys)[0][:, 0]
    starts, counts, partition_keys, sizes = (
        column[sizes > 1] for column in (starts, counts, partition_keys, sizes)
    )
    deduped, group = Fragments(
        starts, counts, partition_keys, _doc_ids_at(block, starts)
    ).distinct(data, shape)
    is_hot = np.bincount(group, sizes > crowded) > 0
    outgoing, record_idx = deduped.scatter(is_hot, data, shape).distinct(data, shape)

    start_deltas = np.diff(starts, prepend=0)
    record_idx_deltas = np.diff(record_idx, prepend=0)
    state = _BlockState(
        is_duplicate,
        start_deltas,
        counts.astype(np.uint8),
        group,
        is_hot,
        record_idx_deltas,
    )
    records = {
        "part": outgoing.parts,
        "first_doc": outgoing.doc_ids,
        "fragment": shape.rows(data, outgoing.starts, outgoing.counts),
    }
    return ShuffleRequest(outgoing.parts, records, state)


def _find_seen_suffixes(records: np.ndarray, shape: FragmentLayout) -> np.ndarray:
    """Return a bitmask per fragment, marking each suffix whose string occurs in a document before ``first_doc``."""
    unique_idx, group = _group_byte_rows(records["fragment"])
    min_doc_ids = group_min(group, records["first_doc"])
    _, partition = group_rows(records["part"][unique_idx])

    # Partitions with only one distinct fragment need no sorting.
    to_sort = np.flatnonzero(np.bincount(partition)[partition] > 1)
    to_sort = to_sort[np.argsort(partition[to_sort])]
    batch_ids = (
        np.searchsorted(partition[to_sort], partition[to_sort]) // FRAGMENT_BATCH_SIZE
    )
    masks = np.zeros(len(unique_idx), np.uint32)
    for batch in np.split(to_sort, np.flatnonzero(run_start_mask(batch_ids)))[1:]:
        masks[batch] = _sort_and_compare(
            records["fragment"][unique_idx[batch]], min_doc_ids[batch], shape
        )
    return np.where(min_doc_ids[group] < records["first_doc"], ALL_BITS, masks[group])


def _sort_and_compare(
    rows: np.ndarray, min_doc_ids: np.ndarray, shape: FragmentLayout
) -> np.ndarray:
    text = rows[:, 1:].ravel()
    suffixes = build_suffix_array(text, shape.length)
    suffixes = suffixes[(np.arange(shape.width) < rows[:, :1]).ravel()[suffixes]]
    substrings = (
        sliding_window_view(text, shape.length)[suffixes]
        .view(f"S{shape.length}")
        .ravel()
    )
    group = np.cumsum(run_start_mask(substrings)) - 1
    fragment_idx, offset = np.divmod(suffixes, shape.width)
    is_seen = (
        group_min(group, min_doc_ids[fragment_idx])[group] < min_doc_ids[fragment_idx]
    )
    return np.bincount(fragment_idx[is_seen], 1 << offset[is_seen], len(rows))


def _read_seen_masks(block: Block, doc_ids: np.ndarray) -> np.ndarray:
    """Map the reply bitmasks back to all fragments. A fragment found in an earlier doc of this block is fully seen."""

    def expand_masks(
        masks: np.ndarray, group: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        return np.where(group_min(group, ids)[group] < ids, ALL_BITS, masks[group])

    state = block.recall(_BlockState)
    group = state.group
    counts = state.counts
    is_hot = state.is_crowded
    n_splits = np.where(is_hot, group_min(group, counts.astype(np.int64)), 1)
    parent = parent_indices(n_splits)
    masks = expand_masks(
        block.replies, np.cumsum(state.rank_steps), group_min(group, doc_ids)[parent]
    )
    merged_masks = np.bincount(
        parent,
        np.where(is_hot[parent], (masks & 1) << concat_ranges(0, n_splits), masks),
    )
    return expand_masks(merged_masks.astype(np.uint32), group, doc_ids) & ~(
        ALL_BITS << counts
    )


def _remove_duplicate_spans(block: Block, shape: FragmentLayout) -> list:
    texts = block.texts
    state = block.recall(_BlockState)
    starts = np.cumsum(state.start_steps)
    masks = _read_seen_masks(block, _doc_ids_at(block, starts))

    # Runs of set bits start and end wherever a bit differs from the previous one.
    run_bounds = np.flatnonzero(
        np.unpackbits(
            (masks ^ masks << 1).astype("<u4").view(np.uint8), bitorder="little"
        )
    )
    run_bounds = starts[run_bounds // 32] + run_bounds % 32
    duplicate_docs = np.flatnonzero(state.is_copy & (texts.lengths >= shape.length))
    starts = np.sort(np.append(run_bounds[::2], texts.offsets[duplicate_docs]))
    ends = np.sort(
        np.append(
            run_bounds[1::2] + shape.length - 1, texts.offsets[duplicate_docs + 1]
        )
    )
    doc_idx, starts, ends = merge_spans(
        np.searchsorted(texts.offsets, starts, "right") - 1, starts, ends
    )
    n_removed = np.bincount(doc_idx, ends - starts, len(texts))
    removed = span_lists(doc_idx, starts, ends, texts.offsets)
    return [texts.lengths, n_removed, removed, texts.without(starts, ends).to_arrow()]
