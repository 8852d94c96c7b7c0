"""Remove repeated word sequences using recompression (Jez, "Recompression: a simple and powerful technique").

Two kinds of round alternate. One replaces each run of a symbol with a new symbol. The other splits the
alphabet into left and right symbols and replaces each left-right pair. A symbol's ID and side come from
a hash of its content, so they are consistent across tasks and no dictionary has to be shuffled.

Two occurrences of a word window compress identically except near their boundaries, so they share the
same *interior* symbols. Three shuffles then find all duplicates:

1. Anchor counts. Each window selects its longest interior symbol as an anchor, and anchors are counted
   across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. Fingerprint matching. Each remaining window is encoded as the symbols that the rounds trim from its
   ends. Encodings are equal if and only if the words are, and are counted by their hash (fingerprint).
3. Digest matching. Fingerprints use a fast hash, so crawled text could contain crafted collisions. A
   window is removed only if a cryptographic digest of its words also occurs more than once.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tablelens.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    Words,
    run_start_mask,
    group_rows,
    hash_spans,
    merge_spans,
    mix64,
    concat_ranges,
    span_lists,
)
from tablelens.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    ShuffleRequest,
    ShardReducer,
    make_count_reducer,
    read_counts,
    request_counts,
)

RESULT = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"
STRETCH_WORDS = 2**19
DIGESTS_AT_ONCE = 2**16


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including the first and those within a single document. Adds ``n_words``, ``n_removed``, ``removed``
    (zero-based word ranges, end exclusive) and ``kept_text``, in which the remaining words keep their
    trailing whitespace.

    Null text is treated as empty, and text shorter than the window is left unchanged. Long texts are
    processed in chunks and never truncated. IDs are ignored, so they may be null or non-unique; duplicate
    rows count as repeats of each other.
    Empty input returns an empty DataFrame. Output columns overwrite those of the same name; others pass through.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    return (
        BlockedCorpus.of(docs, block_bytes)
        .exchange(partial(_request_anchor_counts, window=window), make_count_reducer())
        .exchange(
            partial(_request_fingerprint_matches, window=window), make_count_reducer()
        )
        .exchange(partial(_request_digest_matches, window=window), DIGEST_MATCH)
        .annotate(partial(_remove_duplicate_spans, window=window), RESULT)
    )


@dataclass(frozen=True)
class CompressionRound:
    """A round's input symbols and their grouping: group ``g`` spans ``bounds[g]`` to ``bounds[g + 1]``."""

    names: np.ndarray
    may_join_left: np.ndarray
    may_join_right: np.ndarray
    bounds: np.ndarray


def _build_round(symbols: np.ndarray, number: int) -> CompressionRound:
    if number % 2 == 0:
        may_join_left = may_join_right = np.ones(len(symbols), bool)
        joins_next = symbols[:-1] == symbols[1:]
    else:
        may_join_left = symbols & np.uint64(1 << number // 2 % 64) != 0
        may_join_right = ~may_join_left
        joins_next = may_join_right[:-1] & may_join_left[1:]
    return CompressionRound(
        symbols,
        may_join_left,
        may_join_right,
        np.flatnonzero(np.concatenate(([True], ~joins_next, [True]))),
    )


def _hash_symbol(
    first: np.ndarray, second: np.ndarray, count: np.ndarray
) -> np.ndarray:
    return mix64((first + count.astype(np.uint64)) * GOLDEN_GAMMA + second)


class Recompression:
    """All compression rounds for the words of a batch of texts, or for a chunk of those words.

    ``starts`` holds the start of each window that lies within a single text. Window ``i`` is anchored at
    symbol occurrence ``anchor_of[i]``, whose hash is ``anchors[anchor_of[i]]``.
    """

    def __init__(self, texts: TextBuffer, window: int, words: Words | None = None):
        words = words or texts.words()
        self.window, self.rounds = window, []
        self.starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )

        # A symbol depends on words ``first`` to ``last``; it is interior to any window that contains them all.
        symbols = hash_spans(texts.data, words.starts, words.ends)
        n_words = len(words.starts)
        first = last = np.arange(n_words, dtype=np.int32)
        byte_offsets = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        selector = _AnchorSelector(n_words, window)
        selector.enter(symbols, np.diff(byte_offsets), first, last)
        while (last - first < window).any():
            round_ = _build_round(symbols, len(self.rounds))
            self.rounds.append(round_)
            heads = round_.bounds[:-1]
            tails = round_.bounds[1:] - 1
            first = np.append(np.int32(-window), first)[
                heads + ~round_.may_join_left[heads]
            ]
            last = np.append(last, np.int32(n_words + window))[
                tails + round_.may_join_right[tails]
            ]
            merged = np.flatnonzero(tails > heads)
            symbols = symbols[heads]
            byte_offsets = byte_offsets[round_.bounds]
            symbols[merged] = _hash_symbol(
                symbols[merged],
                round_.names[tails[merged]],
                tails[merged] - heads[merged],
            )
            selector.enter(
                symbols[merged],
                byte_offsets[merged + 1] - byte_offsets[merged],
                first[merged],
                last[merged],
            )

        anchor_ids = selector.winners()[self.starts]
        is_run_start = run_start_mask(anchor_ids)
        occurrences, run_to_occurrence = np.unique(
            anchor_ids[is_run_start], return_inverse=True
        )
        self.anchors = np.concatenate(selector.names)[occurrences]
        self.anchor_of = run_to_occurrence[np.cumsum(is_run_start) - 1]

    def spell(self, starts: np.ndarray) -> np.ndarray:
        """Fingerprint each window by hashing what each round trims: boundary runs or symbols that could merge outward."""
        fingerprints = np.zeros(len(starts), np.uint64)
        active = np.arange(len(starts))
        left = starts
        right = starts + self.window
        for round_ in self.rounds:
            parent = np.repeat(
                np.arange(len(round_.bounds) - 1), np.diff(round_.bounds)
            )
            head, tail = left, right - 1
            trim_left = (
                np.minimum(round_.bounds[parent[head] + 1], right) - left
            ) * round_.may_join_left[head]
            left = left + trim_left
            trim_right = (
                right - np.maximum(round_.bounds[parent[tail]], left)
            ) * round_.may_join_right[tail]
            right = right - trim_right
            partial_hash = _hash_symbol(
                fingerprints[active], round_.names[head], trim_left
            )
            fingerprints[active] = _hash_symbol(
                partial_hash, round_.names[tail], trim_right
            )
            is_nonempty = left < right
            active = active[is_nonempty]
            left = parent[left[is_nonempty]]
            right = parent[right[is_nonempty] - 1] + 1
        return fingerprints


class _AnchorSelector:
    """Selects each window's longest interior symbol, breaking ties by hash, then by round and position."""

    def __init__(self, n_words: int, window: int):
        self.window, self.names = window, []
        # Sparse table: entry [k, i] holds the best candidate that covers all 2**k windows starting from i.
        self.best = np.zeros((window.bit_length(), n_words), np.uint64)

    def enter(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> None:
        eligible = np.flatnonzero(last - first < self.window)
        symbols = symbols[eligible]
        low = np.maximum(last[eligible] - self.window + 1, 0)
        high = first[eligible] + 1
        occurrence_ids = np.arange(len(eligible), dtype=np.uint64) + np.uint64(
            sum(map(len, self.names))
        )
        priority = (
            np.minimum(sizes[eligible], 255).astype(np.uint64) << 56
            | symbols >> 40 << 32
            | occurrence_ids
        )
        level = np.frexp(high - low)[1].astype(np.int64) - 1
        for start in (low, high - (1 << level)):
            np.maximum.at(
                self.best.ravel(), level * self.best.shape[1] + start, priority
            )
        self.names.append(symbols)

    def winners(self) -> np.ndarray:
        for level in range(len(self.best) - 1, 0, -1):
            upper = self.best[level]
            lower = self.best[level - 1]
            half = 2 ** (level - 1)
            np.maximum(lower, upper, out=lower)
            np.maximum(lower[half:], upper[:-half], out=lower[half:])
        return self.best[0].astype(np.uint32)


@dataclass(frozen=True)
class _CandidateWindows:
    """Candidate duplicate windows: their delta-encoded starts (``steps``) and shuffle record indices (``group``)."""

    steps: np.ndarray
    group: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, group: np.ndarray) -> Self:
        return cls(np.diff(starts, prepend=0).astype(np.int32), group)

    def upheld(self, is_duplicate: np.ndarray) -> np.ndarray:
        return np.cumsum(self.steps, dtype=np.int32)[is_duplicate[self.group]]


def _parse_chunks(
    texts: TextBuffer, window: int
) -> Iterator[tuple[int, Recompression]]:
    """Compress overlapping chunks independently, which is safe as a window's symbols depend only on its own words."""
    words = texts.words()
    for offset in range(0, max(len(words.starts), 1), STRETCH_WORDS):
        starts, ends = (
            bounds[offset : offset + STRETCH_WORDS + window - 1]
            for bounds in (words.starts, words.ends)
        )
        yield offset, Recompression(
            texts,
            window,
            Words(starts, ends, (words.offsets - offset).clip(0, len(starts))),
        )


def _request_anchor_counts(block: Block, window: int) -> ShuffleRequest:
    return request_counts(
        np.concatenate(
            [chunk.anchors for _, chunk in _parse_chunks(block.texts, window)]
        )
    )


def _request_fingerprint_matches(block: Block, window: int) -> ShuffleRequest:
    texts, starts, fingerprints = block.texts, [], []
    # Cache the parsed chunks of a normal-sized block for the second pass; recompute them for very long texts.
    cached_chunks = (
        list(_parse_chunks(texts, window))
        if len(texts.data) <= 2 * BLOCK_BYTES
        else None
    )
    anchor_counts = read_counts(
        block,
        *(chunk.anchors for _, chunk in cached_chunks or _parse_chunks(texts, window))
    )
    for (offset, chunk), chunk_counts in zip(
        cached_chunks or _parse_chunks(texts, window), anchor_counts
    ):
        candidates = chunk.starts[(chunk_counts[:, 0] > 1)[chunk.anchor_of]]
        starts.append((offset + candidates).astype(np.int32))
        fingerprints.append(chunk.spell(candidates))
    fingerprints = np.concatenate(fingerprints)
    first_indices, group = group_rows(fingerprints)
    records = {
        "key": fingerprints[first_indices],
        "counts": _capped_counts(group)[:, None],
    }
    return ShuffleRequest(
        records["key"], records, _CandidateWindows.of(np.concatenate(starts), group)
    )


def _request_digest_matches(block: Block, window: int) -> ShuffleRequest:
    texts = block.texts
    starts = block.recall(_CandidateWindows).upheld(block.replies[:, 0] > 1)
    normalized = texts.single_spaced()
    data = memoryview(normalized.data)
    digests = np.empty((len(starts), 2), np.uint64)
    for offset in range(0, len(starts), DIGESTS_AT_ONCE):
        batch_starts = starts[offset : offset + DIGESTS_AT_ONCE]
        spans = zip(
            normalized.offsets[batch_starts].tolist(),
            normalized.offsets[batch_starts + window].tolist(),
        )
        digest_bytes = b"".join(
            [hashlib.sha256(data[start:end]).digest() for start, end in spans]
        )
        digests[offset : offset + len(batch_starts)] = np.frombuffer(
            digest_bytes, np.uint64
        ).reshape(-1, 4)[:, :2]
    first_indices, group = group_rows(*digests.T)
    records = {"digest": digests[first_indices], "count": _capped_counts(group)}
    return ShuffleRequest(
        records["digest"][:, 0], records, _CandidateWindows.of(starts, group)
    )


def _capped_counts(group: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount(group), 2).astype(np.uint8)


def _is_duplicate(records: np.ndarray) -> np.ndarray:
    _, group = group_rows(*records["digest"].T)
    return (np.bincount(group, records["count"]) > 1)[group]


DIGEST_MATCH = ShardReducer(
    np.dtype([("digest", "u8", (2,)), ("count", "u1")]), np.dtype(bool), _is_duplicate
)


def _remove_duplicate_spans(block: Block, window: int) -> list:
    texts = block.texts
    dup_starts = block.recall(_CandidateWindows).upheld(block.replies)
    words = texts.words()
    doc_idx, starts, ends = merge_spans(
        np.searchsorted(words.offsets, dup_starts, "right") - 1,
        dup_starts,
        dup_starts + window,
    )
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    kept_texts = texts.without(
        words.starts[starts], np.minimum(next_word_starts, texts.offsets[doc_idx + 1])
    )
    n_removed = np.bincount(doc_idx, ends - starts, len(texts))
    return [
        words.counts,
        n_removed,
        span_lists(doc_idx, starts, ends, words.offsets),
        kept_texts.to_arrow(),
    ]
