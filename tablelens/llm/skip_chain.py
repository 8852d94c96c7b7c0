"""A skip-chain conditional random field (Sutton and McCallum) that labels spans of text.

Adjacent tokens are connected as in a linear-chain CRF. Skip edges also connect mentions of the same
or a similar capitalised word at any distance within a document. Loopy belief propagation then
spreads contextual evidence from one mention ("Dr. Okafor") to the others ("Okafor replied").
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import reduce
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablelens.functions.randomness import DEFAULT_SEED, random_index
from tablelens.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tablelens.operators.sampling import sample_at_most
from tablelens.runtime import materialize

Span = tuple[str, int, int]

# Character class bit flags. Whitespace other than newline has no flag set.
UPPER = 1
LOWER = 2
DIGIT = 4
CASELESS = 8
MARK = 16
# A token's shape is the bitwise OR of its character classes and these two extra flags.
INITIAL, MOSTLY_DIGITS = 32, 64
LENGTH_STEPS = (2, 3, 4, 5, 7, 9, 12, 16, 24)

N_SHAPES = 128
FEATURE_BITS = 18

# Maximum tokens considered in each direction within a run of capitalised words, or of digits and punctuation.
RUN_REACH = 8
PADDING = "\n" * 3

# Long texts are featurized in chunks: the chunk size, and the context overlap on each side.
STRETCH_CHARACTERS = 2**18
CONTEXT_CHARACTERS = 2**14

# A token whose unary scores favour the non-entity label by these log-odds is treated as a non-entity.
BEYOND_DOUBT = 9
EVIDENT = 0.8

STEM_CHARACTERS, ENDING_CHARACTERS = 6, 2
SWEEPS = 6

LEARNING_RATE = 0.8
WEIGHT_DECAY = 0.0003
EXAMPLES_PER_STEP = 16
# Initial AdaGrad accumulator value, which prevents overfitting to words seen only once.
INERTIA = 25

# Prior log-odds that a token is a non-entity, and that two linked mentions share a label.
ORDINARY_PRIOR, AGREEMENT_PRIOR = 7, 6
MARGIN = 5


def _character_class(character: str) -> int:
    if character.isspace() and character != "\n":
        return 0
    if character.isalpha():
        return (
            UPPER if character.isupper() else LOWER if character.islower() else CASELESS
        )
    return DIGIT if character.isdecimal() else LOWER if character == "_" else MARK


# Characters outside the Basic Multilingual Plane are clamped to the last entry, whose class is MARK.
CLASSES = np.array(
    [_character_class(chr(code_point)) for code_point in range(2**16)], np.uint8
)
LOWERED = np.array(
    [ord(chr(code_point).lower()[0]) for code_point in range(2**16)], np.uint16
)


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text's code points, and the start and end offsets of its word and punctuation tokens."""
    code_points = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), 0xFFFF, dtype=np.int64
    )
    classes = CLASSES.take(code_points)
    in_word = classes & (MARK - 1) > 0
    continues_word = np.concatenate(([False], in_word[:-1] & in_word[1:], [False]))[
        : len(code_points) + 1
    ]
    return (
        code_points,
        np.flatnonzero((classes > 0) & ~continues_word[:-1]),
        np.flatnonzero((classes > 0) & ~continues_word[1:]) + 1,
    )


class Tokens:
    """Word and punctuation tokens for a batch of texts, concatenated with `PADDING` around each text.

    Offsets are in code points; text ``i`` starts at ``origins[i]``.
    """

    def __init__(self, texts: Sequence[str]):
        code_points, self.starts, self.ends = _tokenize(
            PADDING + PADDING.join(texts) + PADDING
        )
        classes = CLASSES.take(code_points)
        self._lowered = LOWERED.take(code_points).view(np.uint8)
        self.words = self._hashes(self.starts, self.ends)

        is_capitalized = classes[self.starts] == UPPER
        classes[self.starts[is_capitalized]] = INITIAL
        self.shapes = np.bitwise_or.reduceat(classes, self.starts).astype(np.uint64)
        digit_counts = np.bincount(
            np.searchsorted(self.ends, np.flatnonzero(classes == DIGIT), "right"),
            minlength=len(self),
        )
        self.shapes[2 * digit_counts > self.ends - self.starts] |= MOSTLY_DIGITS

        self.origins = lengths_to_offsets(
            [len(text) + len(PADDING) for text in texts]
        ) + len(PADDING)
        first_tokens = np.searchsorted(self.starts, self.origins)
        self.is_padding = np.zeros(len(self), bool)
        self.is_padding[
            concat_ranges(
                first_tokens - len(PADDING), np.full(len(first_tokens), len(PADDING))
            )
        ] = True

    def __len__(self) -> int:
        return len(self.starts)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_spans(self._lowered, 2 * starts, 2 * ends)

    def features(self, lexicon: "Lexicon") -> list[tuple[np.ndarray, np.ndarray]]:
        """Return two (token indices, hashed features) pairs: base features for all tokens, and extra ones for runs.

        Each feature array has shape (templates, tokens).
        """
        length_bins = np.searchsorted(
            LENGTH_STEPS, np.arange(LENGTH_STEPS[-1] + 1), "right"
        ).astype(np.uint64)
        length_shapes = (
            length_bins.take(self.ends - self.starts, mode="clip") * N_SHAPES
            + self.shapes
        )
        prev_shapes = np.roll(self.shapes, 1)
        next_shapes = np.roll(self.shapes, -1)
        base_features = [np.roll(self.words, -offset) for offset in (-3, -2, -1, 0, 1)]
        base_features += [
            prev_shapes,
            next_shapes,
            length_shapes,
            _cross_features(prev_shapes, self.shapes, next_shapes),
        ]

        run_tokens, first, last = self._runs()
        shapes = self.shapes[run_tokens]
        shape_salt = mix64(
            np.where(shapes & DIGIT > 0, shapes & (DIGIT | MOSTLY_DIGITS), shapes)
        )
        run_features = self._run_features(
            run_tokens, first, last, length_shapes, lexicon
        )
        return [
            (np.arange(len(self)), _hash_features(base_features, np.uint64(0))),
            (run_tokens, _hash_features(run_features, shape_salt)),
        ]

    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of tokens in runs of capitalised or numeric words, and each one's first and last run token.

        A run continues across punctuation that directly adjoins both neighbours, as in O'Neil or 555-0147.
        """
        has_upper_or_digit = self.shapes & (INITIAL | UPPER | DIGIT) > 0
        adjoins_next = self.ends == np.roll(self.starts, -1)
        is_connector = (
            (self.shapes == MARK)
            & (self.words != self.words[0])
            & adjoins_next
            & np.roll(adjoins_next, 1)
        )
        run_tokens = np.flatnonzero(
            has_upper_or_digit
            | (
                is_connector
                & np.roll(has_upper_or_digit, 1)
                & np.roll(has_upper_or_digit, -1)
            )
        )
        is_run_start = run_start_mask(run_tokens - np.arange(len(run_tokens)))
        first, last = (
            run_tokens[is_boundary][np.cumsum(is_run_start) - 1]
            for is_boundary in (is_run_start, np.roll(is_run_start, -1))
        )
        return (
            run_tokens,
            np.maximum(first, run_tokens - RUN_REACH),
            np.minimum(last, run_tokens + RUN_REACH),
        )

    def _run_features(
        self,
        at: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        length_shapes: np.ndarray,
        lexicon: "Lexicon",
    ) -> list[np.ndarray]:
        """Build features for the token indices ``at`` from their run, its context, and each token's prefix and suffix."""
        context_indices = np.array(
            [first - 2, first - 1, first, at, last, last + 1, last + 2]
        )
        words = self.words[context_indices]
        run_position = _cross_features(at - first, last - at)
        starts, ends = self.starts[at], self.ends[at]
        prev2_class, prev_class, first_class, token_class, last_class, next_class, _ = (
            lexicon.classes_of(words)
        )
        affix_length = np.minimum(3, (ends - starts + 1) // 2)
        run_length = _cross_features(
            (self.ends[last] - self.starts[first]) * (self.shapes[first] & DIGIT > 0),
            last - first,
        )
        nearby_words = self.words.take(
            at + np.array([-4, -3, -2, -1, 1, 2, 3, 4])[:, None], mode="clip"
        )
        return [
            *words,
            *(
                run_position,
                run_length,
                _cross_features(run_length, length_shapes[first]),
                length_shapes[at - 1],
                length_shapes[at + 1],
            ),
            *(
                self._hashes(starts, starts + affix_length),
                self._hashes(ends - affix_length, ends),
            ),
            *(
                prev_class,
                first_class,
                token_class,
                last_class,
                next_class,
                _cross_features(first_class, token_class, last_class, run_position),
            ),
            _cross_features(words[0], words[1]),
            _cross_features(prev2_class, words[1]),
            _cross_features(prev2_class, words[1], run_position),
            _cross_features(prev2_class, words[1], token_class, run_position),
            _cross_features(prev2_class, words[1], length_shapes[first - 2]),
            _cross_features(prev_class, token_class, run_position),
            _cross_features(words[1], token_class, run_position),
            _cross_features(self.shapes[first], self.shapes[last], run_position),
            _cross_features((nearby_words == self.words[at]).any(axis=0)),
        ]

    def nodes(self, selection: np.ndarray | slice = slice(None)) -> "Nodes":
        starts = self.starts[selection]
        ends = self.ends[selection]
        is_mention = (self.shapes[selection] & (INITIAL | UPPER | DIGIT) > 0) & (
            ends - starts > 2
        )
        stems = np.zeros(len(starts), np.uint32)
        stems[is_mention] = (
            self._hashes(
                starts[is_mention],
                np.minimum(ends, starts + STEM_CHARACTERS)[is_mention],
            )
            | 1
        )
        text_ids = np.maximum(np.searchsorted(self.origins, starts, "right") - 1, 0)
        locations = (
            column.astype(np.int32)
            for column in (
                text_ids,
                starts - self.origins[text_ids],
                ends - self.origins[text_ids],
            )
        )
        return Nodes(
            *locations,
            self.words[selection].astype(np.uint32),
            stems,
            self.is_padding[selection],
        )

    def overlapping(self, text: int, start: int, end: int) -> slice:
        text_offset = self.origins[text]
        return slice(
            np.searchsorted(self.ends, text_offset + start, "right"),
            np.searchsorted(self.starts, text_offset + end),
        )

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Return each token's label. Spans whose kind is not in ``kinds`` get the non-entity label 0."""
        labels = np.zeros(len(self), np.int64)
        for text_id, text_spans in enumerate(spans):
            for kind, start, end in text_spans:
                labels[self.overlapping(text_id, start, end)] = (
                    kinds.index(kind) + 1 if kind in kinds else 0
                )
        return labels


@dataclass(frozen=True)
class Lexicon:
    """Gazetteers, such as lists of given names or titles. Words in the same list share feature weights."""

    hashes: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, word_lists: Sequence[Sequence[str]]) -> Self:
        """Build a case-insensitive lexicon. A word in several lists is assigned to the first."""
        tokens = Tokens([" ".join(words) for words in word_lists])
        list_ids = np.searchsorted(tokens.origins, tokens.starts, "right") * (
            tokens.shapes != MARK
        )
        hashes, first_indices = np.unique(tokens.words, return_index=True)
        return cls(hashes, list_ids[first_indices].astype(np.uint64))

    def classes_of(self, words: np.ndarray) -> np.ndarray:
        """Return the 1-based index of each word's list, or 0 for unknown words."""
        indices = np.searchsorted(self.hashes[:-1], words)
        return self.classes[indices] * (self.hashes[indices] == words)


@dataclass(frozen=True)
class Nodes:
    """Per-token data for message passing: the ``text`` index, offsets within that text, and a stem hash for mentions."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    stems: np.ndarray
    is_padding: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        return cls(
            *(
                np.concatenate([getattr(part, field.name) for part in parts])
                for field in fields(cls)
            )
        )

    def graph(self) -> "Graph":
        """Build the graph, with skip edges between identical or similar words that contain a capital or a digit.

        Similar words have the same stem and nearly the same length. Each mention is linked only to the
        next, so a word that occurs n times adds n - 1 edges.
        """
        mentions = np.flatnonzero(self.stems)
        lengths = self.ends - self.starts
        order = mentions[
            np.lexsort(
                (self.words[mentions], self.stems[mentions], self.text[mentions])
            )
        ]
        same_stem = ~run_start_mask(self.text[order], self.stems[order])[1:]
        left = order[:-1]
        right = order[1:]
        same_word = same_stem & (self.words[left] == self.words[right])
        similar_word = (
            same_stem
            & ~same_word
            & (np.abs(lengths[left] - lengths[right]) <= ENDING_CHARACTERS)
        )
        return Graph(
            self.is_padding,
            [
                (left[edge_mask], right[edge_mask])
                for edge_mask in (same_word, similar_word)
            ],
        )

    def spans(
        self, labels: np.ndarray, kinds: Sequence[str], n_texts: int
    ) -> list[list[Span]]:
        """Merge consecutive tokens with the same non-zero label into spans, grouped by text."""
        run_starts = np.flatnonzero(run_start_mask(np.append(labels, -1)))
        entity_runs = np.flatnonzero(labels[run_starts[:-1]])
        spans_by_text = [[] for _ in range(n_texts)]
        for first, last in zip(
            run_starts[entity_runs], run_starts[entity_runs + 1] - 1
        ):
            spans_by_text[self.text[first]].append(
                (
                    kinds[labels[first] - 1],
                    int(self.starts[first]),
                    int(self.ends[last]),
                )
            )
        return spans_by_text


@dataclass(frozen=True)
class Graph:
    """A linear chain of tokens, plus two types of skip edges in ``skips``."""

    is_padding: np.ndarray
    skips: list[tuple[np.ndarray, np.ndarray]]

    @property
    def edges(self) -> list[tuple]:
        """The (left, right) endpoints for each edge type, starting with the chain edges."""
        return [(slice(None, -1), slice(1, None)), *self.skips]


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF tagger. Label 0 is the non-entity label, and the others correspond to ``kinds``.

    ``weights`` has shape (feature buckets, labels). ``affinities`` holds the pairwise log-potentials,
    with shape (edge types, labels, labels).
    """

    kinds: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    affinities: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        kinds: Sequence[str],
        word_lists: Sequence[Sequence[str]] = (),
        max_fit_rows: int = 20_000,
        shards: int = 4,
        epochs: int = 4,
    ) -> Self:
        """Train on a sample of at most ``max_fit_rows`` rows with ``text`` and ``spans`` (kind, start, end).

        Each of the ``shards`` tasks trains on its own partition, and the weights are averaged (Mann et al.,
        "Efficient large-scale distributed training of conditional maximum entropy models").
        """
        examples = materialize(
            examples.select("text", "spans").filter("text IS NOT NULL")
        )
        shard = random_index(shards, DEFAULT_SEED, "shard", "text").cast("int")
        sharded_df = sample_at_most(examples, max_fit_rows, ["text"]).withColumn(
            "shard", shard
        )
        kinds, lexicon, n_labels = list(kinds), Lexicon.of(word_lists), len(kinds) + 1

        def train_shard(shard_table: pa.Table) -> pa.Table:
            model = cls.trained(
                kinds, lexicon, shard_table.sort_by("text").to_pylist(), epochs
            )
            return pa.table(
                {"parameters": [np.append(model.affinities, model.weights).tobytes()]}
            )

        by_shard = sharded_df.repartitionById(shards, col("shard")).groupBy("shard")
        shard_params = sorted(
            by_shard.applyInArrow(train_shard, "parameters binary")
            .toArrow()["parameters"]
            .to_pylist()
        )
        if not shard_params:
            return cls.trained(kinds, lexicon, [], epochs)
        mean_params = np.mean(
            [np.frombuffer(params, np.float32) for params in shard_params], axis=0
        ).reshape(-1, n_labels)
        return cls(
            kinds,
            lexicon,
            mean_params[3 * n_labels :],
            mean_params[: 3 * n_labels].reshape(3, n_labels, n_labels),
        )

    @classmethod
    def trained(
        cls, kinds: list[str], lexicon: Lexicon, examples: list[dict], epochs: int
    ) -> Self:
        """Train locally with mini-batch AdaGrad. Each batch updates only the weights of the features it contains."""
        batches, n_labels = [], len(kinds) + 1
        np.random.default_rng(DEFAULT_SEED).shuffle(examples)
        for batch_start in range(0, len(examples), EXAMPLES_PER_STEP):
            batch = examples[batch_start : batch_start + EXAMPLES_PER_STEP]
            tokens = Tokens([example["text"] for example in batch])
            spans = [
                [tuple(span.values()) for span in example["spans"] or ()]
                for example in batch
            ]
            features, local_ids = tokens.features(lexicon), np.zeros(
                2**FEATURE_BITS, np.int32
            )
            active_buckets = np.unique(
                np.concatenate([buckets.ravel() for _, buckets in features])
            )
            local_ids[active_buckets] = np.arange(len(active_buckets))
            features = [
                (token_indices, local_ids[buckets])
                for token_indices, buckets in features
            ]
            batches.append(
                (
                    active_buckets,
                    features,
                    tokens.nodes().graph(),
                    tokens.labels(spans, kinds),
                )
            )

        weights = np.zeros((2**FEATURE_BITS, n_labels), np.float32)
        affinities = np.zeros((3, n_labels, n_labels), np.float32)
        affinities[1:] = AGREEMENT_PRIOR * (np.eye(n_labels) - 1)
        accumulators = np.full_like(weights, INERTIA), np.full_like(affinities, INERTIA)
        for active_buckets, *batch in batches * epochs:
            gradients = cls(
                kinds, lexicon, weights[active_buckets], affinities
            )._gradients(*batch)
            for params, accumulator, rows, gradient in zip(
                (weights, affinities), accumulators, (active_buckets, ...), gradients
            ):
                gradient = gradient - WEIGHT_DECAY * params[rows]
                accumulator[rows] += gradient**2
                params[rows] += LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
        return cls(kinds, lexicon, weights, affinities)

    def tag(
        self,
        texts: Sequence[str],
        taken: Sequence[Sequence[Span]] = (),
        skips: bool = True,
    ) -> list[list[Span]]:
        """Return each text's most probable spans that do not overlap ``taken``. Ties go to the non-entity label.

        Weak evidence accumulates along a long chain of mentions. A label is therefore kept only in texts
        where some token's marginal probability for it exceeds `EVIDENT` without the skip edges.
        """
        nodes, scores = self._doubtful(texts)
        graph = nodes.graph()
        confident_labels = (
            self.propagate(scores, replace(graph, skips=[]))[0] > EVIDENT
        ).argmax(axis=0)
        labels = self.propagate(scores, graph if skips else replace(graph, skips=[]))[
            0
        ].argmax(axis=0)
        tagged = np.flatnonzero(labels)
        text_label_keys = nodes.text[tagged] * len(self.kinds) + labels[tagged]
        labels[
            tagged[
                ~np.isin(
                    text_label_keys,
                    text_label_keys[confident_labels[tagged] == labels[tagged]],
                )
            ]
        ] = 0

        text_offsets = nodes.text[tagged].astype(np.int64) << 32
        starts = text_offsets + nodes.starts[tagged]
        ends = text_offsets + nodes.ends[tagged]
        for text_id, spans in enumerate(taken):
            for _, start, end in spans:
                low = np.searchsorted(ends, (text_id << 32) + start + 1)
                high = np.searchsorted(starts, (text_id << 32) + end)
                labels[tagged[low:high]] = 0
        return nodes.spans(labels, self.kinds, len(texts))

    def scores(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Compute unary scores from each token's features, with shape (labels, tokens)."""
        (_, base_features), (run_tokens, run_features) = features
        scores = sum(self.weights.take(buckets, axis=0) for buckets in base_features)
        scores[run_tokens] += sum(
            self.weights.take(buckets, axis=0) for buckets in run_features
        )
        scores[:, 0] += ORDINARY_PRIOR
        return np.ascontiguousarray(scores.T)

    def propagate(
        self, scores: np.ndarray, graph: Graph
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run sum-product message passing. Return the (labels, tokens) beliefs and each edge type's two-way messages."""
        beliefs = np.exp(np.maximum(scores - scores.max(axis=0), -30))
        # Clamp padding to the non-entity label so that no evidence leaks between texts.
        beliefs[1:, graph.is_padding] = 0
        potentials = np.exp(self.affinities)
        messages = [(1, 1)] * len(graph.edges)
        for _ in range(SWEEPS):
            for edge_type, (left, right) in enumerate(graph.edges):
                old_left, old_right = messages[edge_type]
                to_left = _normalize_columns(
                    potentials[edge_type] @ (beliefs[:, right] / old_right)
                )
                to_right = _normalize_columns(
                    potentials[edge_type].T @ (beliefs[:, left] / old_left)
                )
                beliefs[:, left] *= to_left / old_left
                beliefs[:, right] *= to_right / old_right
                messages[edge_type] = to_left, to_right
        return _normalize_columns(beliefs), messages

    def _doubtful(self, texts: Sequence[str]) -> tuple[Nodes, np.ndarray]:
        """Return the candidate PII tokens, their neighbours and the padding, with their `scores`.

        The other tokens would only propagate the non-entity label. Pruning them makes it feasible to run
        message passing over a very long text as a single graph.
        """
        node_chunks, score_chunks = [], []
        for first_text_id, offset, core_range, chunk in _chunk_texts(texts):
            tokens = Tokens(chunk)
            scores = self.scores(tokens.features(self.lexicon))
            is_candidate = scores[1:].max(axis=0) > scores[0] - BEYOND_DOUBT
            positions = tokens.starts - len(PADDING) + offset
            in_core = (positions >= core_range.start) & (positions < core_range.stop)
            keep_mask = in_core & (
                is_candidate
                | np.roll(is_candidate, 1)
                | np.roll(is_candidate, -1)
                | tokens.is_padding
            )
            nodes = tokens.nodes(keep_mask)
            starts = nodes.starts + offset
            ends = nodes.ends + offset
            node_chunks.append(
                replace(
                    nodes, text=nodes.text + first_text_id, starts=starts, ends=ends
                )
            )
            score_chunks.append(scores[:, keep_mask])
        return Nodes.joined(node_chunks), np.ascontiguousarray(np.hstack(score_chunks))

    def _gradients(
        self, features: list[tuple], graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients as observed minus expected counts of features and label pairs.

        The true label of each first mention is penalised by `MARGIN` (Gimpel and Smith, "Softmax-margin
        CRFs"), so that predictions generalise to unseen contexts.
        """
        one_hot = np.eye(len(self.kinds) + 1, dtype=np.float32)[:, labels].copy()
        margin_penalty = -MARGIN * one_hot
        for _, later_mentions in graph.skips:
            margin_penalty[:, later_mentions] = 0
        beliefs, messages = self.propagate(
            self.scores(features) + margin_penalty, graph
        )
        errors = one_hot - beliefs
        weight_grads = np.zeros(self.weights.shape[::-1], np.float32)
        for token_indices, buckets in features:
            has_error = np.abs(errors[:, token_indices]).max(axis=0) > 1e-3
            for label_grad, label_errors in zip(
                weight_grads, errors[:, token_indices[has_error]]
            ):
                label_grad += np.bincount(
                    buckets[:, has_error].ravel(),
                    np.tile(label_errors, len(buckets)),
                    len(label_grad),
                )
        affinity_grads = np.zeros_like(self.affinities)
        for edge_type, ((left, right), (to_left, to_right)) in enumerate(
            zip(graph.edges, messages)
        ):
            from_left = beliefs[:, left] / to_left
            from_right = beliefs[:, right] / to_right
            potential = np.exp(self.affinities[edge_type])
            expected = potential * (
                (from_left / (from_left * (potential @ from_right)).sum(axis=0))
                @ from_right.T
            )
            affinity_grads[edge_type] = (
                one_hot[:, left] @ one_hot[:, right].T - expected
            )
        affinity_grads[1:] += affinity_grads[1:].transpose(0, 2, 1).copy()
        return weight_grads.T, affinity_grads


def _chunk_texts(
    texts: Sequence[str],
) -> Iterator[tuple[int, int, range, Sequence[str]]]:
    """Yield (index of first text, offset in that text, position range excluding overlap, texts) for each chunk.

    Consecutive short texts are batched together. A long text is split, with overlapping context on both sides.
    """
    for is_long, group in groupby(
        enumerate(texts), lambda item: len(item[1]) > STRETCH_CHARACTERS
    ):
        text_ids, group_texts = zip(*group)
        if not is_long:
            yield text_ids[0], 0, range(-len(PADDING), 2**31), group_texts
            continue
        for text_id, text in zip(text_ids, group_texts):
            for start in range(
                -len(PADDING), len(text) + len(PADDING), STRETCH_CHARACTERS
            ):
                end = start + STRETCH_CHARACTERS
                offset = max(start - CONTEXT_CHARACTERS, 0)
                yield text_id, offset, range(start, end), [
                    text[offset : end + CONTEXT_CHARACTERS]
                ]


def _cross_features(*columns: np.ndarray) -> np.ndarray:
    """Hash several feature columns into a single feature cross."""
    return reduce(
        lambda acc, column: acc * GOLDEN_GAMMA + column,
        (column.astype(np.uint64) for column in columns),
    )


def _hash_features(templates: list[np.ndarray], salt: np.ndarray) -> np.ndarray:
    keys = (
        mix64(np.arange(1, len(templates) + 1, dtype=np.uint64))[:, None]
        + salt
        + templates
    )
    keys *= GOLDEN_GAMMA
    return (keys >> 64 - FEATURE_BITS).view(np.int64)


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    columns /= columns.sum(axis=0)
    return columns
