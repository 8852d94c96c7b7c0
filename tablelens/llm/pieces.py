"""Encode texts to SentencePiece ids with n-best segmentations, and decode ids back to text.

Every piece that matches a substring of a text is an edge in its lattice. A forward Viterbi pass computes
the best score at each position. Those scores are an exact heuristic for a backward A* search, which
therefore yields complete paths in descending score order.

The lattice splits wherever no piece can span two adjacent bytes. Each distinct *word* between these
boundaries is segmented once per batch, vectorized over thousands of words. The search only needs the
n - 1 words of a text with the smallest gap between their best and second-best scores: a path that
deviates in any other word cannot be among the n best.
"""

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    reverse,
    size,
    transform,
)
from sentencepiece import SentencePieceProcessor

from tablelens.llm.arrays import (
    TextBuffer,
    run_start_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tablelens.llm.frames import bounded_slices, chunked_arrow_udf, expand_struct

DEFAULT_MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 2**20
# A lattice uses roughly 200 times as much memory as its input words.
LATTICE_BYTES = 2**19

# SentencePiece's whitespace marker, its decoded text for unknown pieces, and their penalty below the lowest score.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10

EDIT = pa.struct({"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())})
ALTERNATIVES = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT)}))
ENCODING = (
    "ids array<int>, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model. The last entry of ``spellings`` is used for out-of-range ids.

    ``fallback`` maps each byte of an out-of-vocabulary character to an id, or to -1 to emit nothing.
    Entry ``i`` of ``trie`` is the key ``parent << 8 | byte`` of node ``i + 1``, where piece ``piece_at[i]`` ends.
    """

    ids: dict[bytes, int]
    spellings: pa.Array
    scores: np.ndarray
    fallback: np.ndarray
    fallback_score: float
    prefix: str
    trie: pd.Index
    piece_at: np.ndarray
    joins: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

        Unigram model scores are log-probabilities. BPE model scores are merge ranks, which are
        converted to log-probabilities using Zipf's law. The best path then uses the model's pieces,
        but may differ from the segmentation that BPE merges would produce.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the path of a model, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
            )
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids, piece_bytes = {}, []
        fallback = np.where(_is_utf8_continuation(np.arange(256)), -1, model.unk_id())
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                fallback[piece_bytes[-1][0]] = piece_id
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                piece_bytes.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                piece_bytes.append(piece.replace(SPACE_MARK, " ").encode())
                if not model.is_unused(piece_id):
                    ids[piece_bytes[-1]] = piece_id

        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores[list(ids.values())] = np.log(frequencies / frequencies.sum()).astype(
                np.float32
            )
        fallback_score = scores[list(ids.values())].min() - UNKNOWN_PENALTY
        prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        piece_bytes = pa.array([*piece_bytes, UNKNOWN_TEXT.encode()], pa.large_binary())
        return cls(
            ids,
            piece_bytes,
            scores,
            fallback,
            fallback_score,
            prefix,
            *_build_trie(ids),
        )

    def encode(self, docs: DataFrame, n_best: int = 4) -> DataFrame:
        """Add the best ``ids`` for ``text``, their ``score``, and up to ``n_best - 1`` ``alternatives``, best first.

        Alternatives are stored as edits to the best ids; `nbest_segmentations` expands them. Text is
        not normalised, so with byte fallback every text round-trips. Texts are never truncated, and
        null or empty texts produce no ids. Ties go to the path with the longer last piece, so
        duplicate texts get the same result regardless of batch or partition.
        Empty input gives empty output. Result columns overwrite columns of the same name; others pass through.
        """
        return self._with_encoding(
            docs, n_best, lambda texts: _encode(self, texts, n_best), ENCODING
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text, returning null for a null array.

        Control ids are dropped, null and out-of-range ids decode as unknown, and invalid UTF-8 becomes U+FFFD.
        """
        return chunked_arrow_udf(
            lambda id_lists: [_decode(self, id_lists)], "text string", SLICE_BYTES
        )(ids)["text"]

    def encode_and_check(self, docs: DataFrame, n_best: int = 4) -> DataFrame:
        """Like `encode`, but add ``n_pieces`` and ``round_trip``: whether the ids decode to the text (null as empty)."""

        def encode_batch(texts: pa.Array) -> list:
            ids, *other_columns = _encode(self, texts, n_best)
            round_trip = pc.equal(_decode(self, ids), pc.fill_null(texts, ""))
            return [
                ids,
                *other_columns,
                ids.value_lengths().cast(pa.int64()),
                round_trip,
            ]

        return self._with_encoding(
            docs, n_best, encode_batch, f"{ENCODING}, n_pieces long, round_trip boolean"
        )

    @staticmethod
    def _with_encoding(
        docs: DataFrame, n_best: int, encode_fn: Callable[[pa.Array], list], schema: str
    ) -> DataFrame:
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        return expand_struct(
            docs,
            chunked_arrow_udf(encode_fn, schema, SLICE_BYTES)(
                col("text").cast("string")
            ),
        )


def nbest_segmentations(ids: Column, alternatives: Column) -> Column:
    """Return the ids of each n-best segmentation, rebuilt from the columns added by `Vocabulary.encode`."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["end"] + 1, size(acc))
        return concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    alternative_ids = transform(
        alternatives, lambda alt: aggregate(reverse(alt["edits"]), ids, apply_edit)
    )
    return concat(array(ids), alternative_ids)


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _build_trie(ids: dict[bytes, int]) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the trie, the piece id at each node, and a mask of byte pairs that a piece or character can span."""
    prefixes = sorted(
        {piece[:length] for piece in ids for length in range(1, len(piece) + 1)}
    )
    node_by_prefix = {
        prefix: node_id for node_id, prefix in enumerate([b"", *prefixes])
    }
    is_joinable = _is_utf8_continuation(np.arange(2**16) & 0xFF)
    is_joinable[
        [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
    ] = True
    trie = pd.Index(
        [node_by_prefix[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
    )
    return (
        trie,
        np.array([ids.get(prefix, -1) for prefix in prefixes], np.int32),
        is_joinable,
    )


class Lattice:
    """Forward Viterbi pass over a batch of words. Node ``p`` follows byte ``p - 1``; node 0 starts every word.

    For each word, ``best_ids`` holds the best path, ``scores`` its score, and ``gaps`` its margin over the second best.
    """

    def __init__(self, vocabulary: Vocabulary, words: TextBuffer):
        self.vocabulary, self.words = vocabulary, words
        starts, ends, piece_ids, scores = self._edges()
        depth = concat_ranges(0, words.lengths).astype(
            np.min_scalar_type(words.lengths.max(initial=0))
        )[starts]
        self.longest = int((ends - starts).max(initial=0))
        order = np.argsort(depth, kind="stable")
        sources = (starts * (depth > 0))[order]
        ends = ends[order]
        piece_ids = piece_ids[order]
        scores = scores[order]

        self.reach = np.append(0, np.full(len(words.data), -np.inf))
        for low, high in pairwise(
            [*np.flatnonzero(run_start_mask(depth[order])).tolist(), len(order)]
        ):
            scores[low:high] += self.reach[sources[low:high]]
            np.maximum.at(self.reach, ends[low:high], scores[low:high])

        losses = np.subtract(
            self.reach[ends],
            scores,
            where=scores > -np.inf,
            out=np.full(len(ends), np.inf),
        )
        optimal_edges = np.flatnonzero(losses == 0)
        best_edge = np.full(len(self.reach), len(ends))
        np.minimum.at(best_edge, ends[optimal_edges], optimal_edges)
        losses[best_edge[best_edge < len(ends)]] = np.inf
        second_best_losses = np.full(len(self.reach), np.inf)
        np.minimum.at(second_best_losses, ends, losses)

        on_path = np.zeros(len(self.reach), bool)
        nodes = words.offsets[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = sources[best_edge[nodes]]
            nodes = nodes[nodes > 0]
        path = np.flatnonzero(on_path)
        word_indices = parent_indices(words.lengths)[path - 1]
        ids = piece_ids[best_edge[path]]
        self.best_ids = list_array(word_indices[ids >= 0], len(words), ids[ids >= 0])
        self.scores = self.reach[words.offsets[1:]]
        self.gaps = np.minimum.reduceat(
            second_best_losses[path], np.flatnonzero(run_start_mask(word_indices))
        )

    def _edges(self) -> list[np.ndarray]:
        """Return the start, end, piece id and score of every edge, traversing the trie from all positions at once."""
        vocabulary = self.vocabulary
        data = self.words.data
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[self.words.offsets] = True
        is_lead_byte = ~_is_utf8_continuation(data)
        char_index = np.cumsum(is_lead_byte, dtype=np.int32)
        has_piece = np.zeros(len(data) + 1, bool)

        edges = []
        starts = np.flatnonzero(is_lead_byte).astype(np.int32)
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            length = len(edges) + 1
            nodes = (
                vocabulary.trie.get_indexer(nodes << 8 | data[starts + (length - 1)])
                + 1
            )
            piece_ids = vocabulary.piece_at[nodes - 1]
            matches = np.flatnonzero((nodes > 0) & (piece_ids >= 0))
            match_starts = starts[matches]
            piece_ids = piece_ids[matches]
            edges.append(
                (
                    match_starts,
                    match_starts + length,
                    piece_ids,
                    vocabulary.scores[piece_ids],
                )
            )
            has_piece[
                char_index[
                    match_starts[
                        char_index[match_starts]
                        == char_index[match_starts + (length - 1)]
                    ]
                ]
            ] = True
            active = np.flatnonzero((nodes > 0) & ~is_word_end[starts + length])
            starts, nodes = starts[active], nodes[active]

        self.is_stray = ~has_piece[char_index]
        oov_positions = np.flatnonzero(self.is_stray).astype(np.int32)
        fallback_ids = vocabulary.fallback[data[oov_positions]].astype(np.int32)
        edges.append(
            (
                oov_positions,
                oov_positions + 1,
                fallback_ids,
                vocabulary.fallback_score * is_lead_byte[oov_positions],
            )
        )
        return [np.concatenate(column) for column in zip(*edges)]

    def search(self, words: list[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through ``words`` as (loss, ids per word), best first, using backward A* search.

        Partial paths are ranked by their loss relative to the forward scores. Ties go to the path
        closest to the start, which keeps the search from expanding breadth-first.
        """
        bounds = [self.words.offsets[word : word + 2].tolist() for word in words]
        tie_breaker = count()
        heap = [(0.0, len(words) - 1, bounds[-1][1], next(tie_breaker), None)]
        while heap:
            loss, index, node, _, tail = heapq.heappop(heap)
            if node > bounds[index][0]:
                for source, piece_id, edge_loss in self._arrivals(
                    bounds[index][0], node
                ):
                    heapq.heappush(
                        heap,
                        (
                            loss + edge_loss,
                            index,
                            source,
                            next(tie_breaker),
                            (index, piece_id, tail),
                        ),
                    )
            elif index:
                heapq.heappush(
                    heap,
                    (loss, index - 1, bounds[index - 1][1], next(tie_breaker), tail),
                )
            else:
                path = [[] for _ in words]
                while tail:
                    index, piece_id, tail = tail
                    path[index] += [piece_id] * (piece_id >= 0)
                yield loss, path

    def _arrivals(self, first: int, node: int) -> Iterator[tuple[int, int, float]]:
        """Yield the start, piece id and loss of each incoming edge of ``node``, in the word starting at ``first``."""
        vocabulary = self.vocabulary
        window_start = max(first, node - self.longest)
        window = self.words.data[window_start:node].tobytes()
        forward_scores = self.reach[window_start : node + 1].tolist()
        forward_scores[0] = 0.0 if window_start == first else forward_scores[0]
        for offset in range(len(window)):
            if (piece_id := vocabulary.ids.get(window[offset:])) is not None:
                yield window_start + offset, piece_id, forward_scores[-1] - (
                    forward_scores[offset] + vocabulary.scores.item(piece_id)
                )
        if self.is_stray[node - 1]:
            score = (
                0.0 if _is_utf8_continuation(window[-1]) else vocabulary.fallback_score
            )
            yield node - 1, vocabulary.fallback.item(window[-1]), forward_scores[-1] - (
                forward_scores[-2] + score
            )


def _index_words(
    vocabulary: Vocabulary, column: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words. Return the distinct words, each word's index into them, and per-text word offsets."""
    texts = TextBuffer.of(
        pc.binary_join_element_wise(
            pc.if_else(pc.equal(column, ""), "", vocabulary.prefix), column, ""
        )
    )
    is_boundary = np.ones(len(texts.data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins[
        texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
    ]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = TextBuffer(texts.data, boundaries).to_arrow().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, texts.offsets),
    )


def _segment_words(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each word's best ids, score and score gap, building one size-limited `Lattice` at a time."""

    def segment_chunk(chunk: slice) -> tuple:
        lattice = Lattice(vocabulary, TextBuffer.of(words[chunk]))
        return lattice.best_ids, lattice.scores, lattice.gaps

    ids, scores, gaps = zip(
        *map(segment_chunk, list(bounded_slices(words, LATTICE_BYTES)) or [slice(0)])
    )
    return pa.concat_arrays(ids), np.concatenate(scores), np.concatenate(gaps)


def _encode(vocabulary: Vocabulary, column: pa.Array, n_best: int) -> list:
    distinct_words, word_ids, text_offsets = _index_words(vocabulary, column)
    best_ids, word_scores, gaps = _segment_words(vocabulary, distinct_words)
    scores = np.bincount(
        parent_indices(np.diff(text_offsets)), word_scores[word_ids], len(column)
    ).astype(float)

    def select_smallest_gaps(first: int, end: int) -> np.ndarray:
        return first + np.sort(
            np.argsort(gaps[word_ids[first:end]], kind="stable")[: n_best - 1]
        )

    candidates = [
        select_smallest_gaps(*bounds) for bounds in pairwise(text_offsets.tolist())
    ]
    candidate_word_ids = np.unique(word_ids[np.concatenate(candidates)])
    lattice = Lattice(
        vocabulary, TextBuffer.of(distinct_words.take(candidate_word_ids))
    )
    ids_by_word = best_ids.take(word_ids)
    id_offsets = ids_by_word.offsets.to_numpy()
    ids = ids_by_word.values.to_numpy()

    def find_alternatives(
        first: int, positions: np.ndarray, score: float
    ) -> list[dict]:
        spans = [id_offsets[position : position + 2].tolist() for position in positions]
        best_path = [ids[low:high].tolist() for low, high in spans]
        base_offset = id_offsets.item(first)
        results = []
        for loss, path in islice(
            lattice.search(
                candidate_word_ids.searchsorted(word_ids[positions]).tolist()
            ),
            n_best if spans else 0,
        ):
            changed = [
                (span, new)
                for span, new, old in zip(spans, path, best_path)
                if new != old
            ]
            if edits := [
                {"start": low - base_offset, "end": high - base_offset, "ids": new}
                for (low, high), new in changed
            ]:
                results.append({"score": score - loss, "edits": edits})
        return results[: n_best - 1]

    alternatives = list(
        map(find_alternatives, text_offsets.tolist(), candidates, scores.tolist())
    )
    return [
        pa.ListArray.from_arrays(id_offsets[text_offsets], ids_by_word.values),
        scores,
        pa.array(alternatives, ALTERNATIVES),
    ]


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    oov_index = len(vocabulary.spellings) - 1
    piece_bytes = TextBuffer.of(
        vocabulary.spellings.take(
            np.where((ids < 0) | (ids > oov_index), oov_index, ids)
        )
    )
    bounds = piece_bytes.offsets[
        lengths_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy())
    ]
    texts = (
        str(piece_bytes.data[start:end], "utf-8", "replace")
        for start, end in pairwise(bounds)
    )
    return pa.array(
        [text.removeprefix(vocabulary.prefix) for text in texts],
        pa.string(),
        np.array(id_lists.is_null()),
    )
