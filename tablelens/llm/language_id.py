"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 values, so each bit splits the languages into two
classes. One binary classifier per bit scores a text by weighting each character n-gram towards the
class in which it is more frequent. Codewords have a large Hamming distance, so the prediction
tolerates errors in several classifiers.

Decoding is loss-weighted (Escalera, Pujol and Radeva): the nearest codeword is the one with the
lowest logistic loss, with each bit weighted by its classifier's accuracy on that language.
A text in an unseen language still has a nearest codeword, but its agreement score is much lower
than that of texts actually written in that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from tablelens.functions.columns import array_literal
from tablelens.functions.randomness import DEFAULT_SEED, random_fraction
from tablelens.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    TextBuffer,
    list_array,
    sliding_uint64,
    parent_indices,
    concat_ranges,
)
from tablelens.llm.calibration import platt_scaling
from tablelens.llm.frames import bounded_slices, chunked_arrow_udf, expand_struct
from tablelens.operators.joins import join_lookup
from tablelens.runtime import materialize
from tablelens.sources.tables import create_literal_df

UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double, ambiguous boolean"

# N-gram lengths are in UTF-8 bytes. N-grams are hashed into buckets; the last bucket is a "no n-gram" sentinel.
GRAM_LENGTHS = (2, 3, 5)
BUCKET_BITS = 18
NO_GRAM = 2**BUCKET_BITS
UNSEEN_RATE = 1e-6

# Pseudo-count added when averaging a text's n-gram weights, so that very short texts get low confidence.
ABSTENTIONS = 30
SLICE_BYTES = 2**18
CELLS_AT_ONCE = 2**22

# Translation table that maps ASCII digits, punctuation and control characters to a space.
FOLDED = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def build_codebook(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to five languages, otherwise the best-separated of several random codes."""
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(DEFAULT_SEED)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)

    def max_pairwise_similarity(code: np.ndarray) -> int:
        return max((code[:row] @ code[row]).max() for row in range(1, n_languages))

    n_trials = max(1, min(500, 5_000_000 // n_languages**2))
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(n_trials)),
        key=max_pairwise_similarity,
    )


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``code`` (the codebook) and ``trust`` (the decoding weights) have shape (languages, bits).
    ``votes`` (the n-gram weights) has shape (bits, n-gram buckets).
    ``usual_agreement`` is the mean `agreement` of each language's texts with its codeword.
    """

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    votes: np.ndarray
    usual_agreement: np.ndarray | float = 0.0

    @classmethod
    def fit(cls, docs: DataFrame, calibration_rows: int = 2000) -> Self:
        """Train on ``text`` and ``lang``. Rows with no letters or no language are ignored; duplicates are counted.

        N-grams are counted over the full text, for any number of languages; the model takes 1 MB per bit.
        Classifier scales and decoding weights are calibrated on about ``calibration_rows`` rows per language.
        """
        labelled = docs.select(col("lang").cast("string"), col("text").cast("string"))
        labelled = labelled.filter(
            (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
        )
        row_counts = dict(labelled.groupBy("lang").count().collect())
        languages = sorted(row_counts)
        code = build_codebook(len(languages))
        if len(languages) < 2:
            return cls(
                languages,
                code,
                np.ones(code.shape),
                np.zeros((0, NO_GRAM + 1), np.float32),
            )

        lang_lookup = [
            (name, lang_id, calibration_rows / row_counts[name])
            for lang_id, name in enumerate(languages)
        ]
        lang_lookup = create_literal_df(
            docs.sparkSession, lang_lookup, "lang string, language long, share double"
        )
        labelled = join_lookup(labelled, lang_lookup, ["lang"], "inner").drop("lang")
        sample = labelled.filter(
            random_fraction(DEFAULT_SEED, "calibration", "text") < col("share")
        )
        return cls(
            languages,
            code,
            np.ones(code.shape),
            _fit_bit_weights(labelled.drop("share"), code),
        )._calibrated(sample)

    def predict(
        self, docs: DataFrame, min_odds: float = 1.5, min_agreement: float = 0.26
    ) -> DataFrame:
        """Add ``lang_pred``, a ``score`` from 0 to 1, and an ``ambiguous`` flag.

        A text is ambiguous if the top score is at most ``min_odds`` times the runner-up's, or if its
        agreement is below ``min_agreement`` times the predicted language's mean agreement, which is
        typical of an unseen language.

        Only ``text`` is read and it is never truncated, so identical texts get identical results.
        Null texts, texts with no letters, and all texts when the model has no languages are predicted
        as ``und``, with score 0 and flagged ambiguous. Ties are broken by language name.
        Empty input gives empty output. Output columns overwrite those of the same name; others pass through.
        """

        def predict_batch(texts: pa.Array) -> list:
            has_letter = np.array(
                pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
            )
            scores = np.zeros((len(texts), len(self.languages) + 2))
            is_unknown_lang = False
            if self.languages:
                margins, shrinkage = self.margins(texts)
                probs = self.decode(margins)
                has_low_agreement = (
                    self.agreement(margins)
                    < min_agreement * shrinkage[:, None] * self.usual_agreement
                )
                is_unknown_lang = has_low_agreement[
                    np.arange(len(texts)), probs.argmax(axis=1)
                ]
                scores[:, 1:-1] = probs * has_letter[:, None]
            runner_up, best = np.sort(scores)[:, -2:].T
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            )
            return [labels, best, (best <= min_odds * runner_up) | is_unknown_lang]

        return expand_struct(
            docs,
            chunked_arrow_udf(predict_batch, PREDICTION, SLICE_BYTES)(
                col("text").cast("string")
            ),
        )

    def margins(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class log-odds, shape (texts, bits), and each text's shrinkage factor from smoothing."""
        texts = _normalize_texts(column)
        totals = np.zeros((len(self.votes), len(texts)))
        for rows, buckets, text_starts in _iter_ngram_buckets(texts):
            for bit_totals, weights in zip(totals, self.votes):
                bit_totals[rows] += np.add.reduceat(weights.take(buckets), text_starts)
        n_ngrams = texts.lengths * len(GRAM_LENGTHS)
        return (totals / (n_ngrams + ABSTENTIONS)).T, n_ngrams / (
            n_ngrams + ABSTENTIONS
        )

    def agreement(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted margin in favour of each codeword, shape (texts, languages)."""
        return margins @ (self.trust * self.code).T

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return the softmax of each codeword's negative weighted loss, shape (texts, languages)."""
        # Avoid a matrix product: its rounding varies between rows, and identical texts must get identical scores.
        losses = np.zeros((len(margins), len(self.languages)))
        for margin, signs, weights in zip(
            margins.T[:, :, None], self.code.T, self.trust.T
        ):
            losses += weights * np.where(
                signs > 0, np.logaddexp(0, -margin), np.logaddexp(0, margin)
            )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _calibrated(self, sample: DataFrame) -> Self:
        n_bits = len(self.votes)

        def compute_margins(texts: pa.Array) -> list:
            margins = self.margins(texts)[0].round(2).ravel()
            return [
                list_array(
                    parent_indices(np.full(len(texts), n_bits)), len(texts), margins
                )
            ]

        def collect_columns(df: DataFrame) -> Iterator[np.ndarray]:
            sorted_table = df.toArrow().sort_by(
                [(name, "ascending") for name in df.columns]
            )
            return (column.to_numpy() for column in sorted_table.columns)

        scored = expand_struct(
            sample,
            chunked_arrow_udf(compute_margins, "margins array<double>", SLICE_BYTES)(
                col("text")
            ),
        )
        histogram = scored.select(
            "language", posexplode("margins").alias("bit", "margin")
        )
        sign = array_literal(self.code.tolist(), "array<int>")[
            col("language").cast("int")
        ][col("bit")]
        histogram = materialize(
            histogram.groupBy(histogram.columns)
            .agg(F.count("*").alias("n"))
            .withColumn("side", sign)
        )

        scales = np.ones(n_bits, np.float32)
        bit, margin, sign, count = collect_columns(
            histogram.groupBy("bit", "margin", "side").sum("n")
        )
        for index in np.unique(bit):
            mask = bit == index
            (scales[index],) = platt_scaling(
                margin[mask, None], sign[mask] > 0, count[mask]
            )

        sum_exprs = [
            expr(f"sum(n * {term})")
            for term in ("1", "int(margin * side > 0)", "margin * side")
        ]
        language, bit, *totals = collect_columns(
            histogram.groupBy("language", "bit").agg(*sum_exprs)
        )
        n_samples, n_correct, margin_sums = stats = np.zeros((3, *self.code.shape))
        stats[:, language, bit] = totals
        # Two codewords differ in about half their bits; normalise so those bits have the weight of one classifier.
        weights = (n_correct + 1) / (n_samples + 2)
        weights *= 2 / weights.sum(axis=1, keepdims=True)
        mean_agreement = (
            weights * scales * margin_sums / np.maximum(n_samples, 1)
        ).sum(axis=1)
        return replace(
            self,
            votes=self.votes * scales[:, None],
            trust=weights,
            usual_agreement=mean_agreement,
        )


def _normalize_texts(column: pa.Array) -> TextBuffer:
    """Lower-case each text, pad it with spaces, and collapse each run of ASCII non-letters to one space."""
    texts = TextBuffer.of(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(pc.fill_null(column, "")), " ", ""
        )
    )
    normalized = np.frombuffer(texts.data.tobytes().translate(FOLDED), np.uint8)
    is_extra_space = np.append(
        False, (normalized[1:] == 0x20) & (normalized[:-1] == 0x20)
    )
    is_extra_space[texts.offsets[:-1]] = False
    return TextBuffer(
        normalized[~is_extra_space],
        texts.offsets - np.searchsorted(np.flatnonzero(is_extra_space), texts.offsets),
    )


def _iter_ngram_buckets(
    texts: TextBuffer,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each chunk of bytes, yield the rows it spans, its n-gram buckets, and each text's start offset in them.

    Chunk boundaries are relative to the start of a text, so its sums do not depend on its position in the batch.
    """
    long_rows = np.flatnonzero(texts.lengths > SLICE_BYTES)
    boundaries = [
        offset
        for row in long_rows
        for offset in range(texts.offsets[row], texts.offsets[row + 1], SLICE_BYTES)
    ]
    for start, end in pairwise(sorted({0, *boundaries, len(texts.data)})):
        rows = slice(
            np.searchsorted(texts.offsets, start, "right") - 1,
            np.searchsorted(texts.offsets, end),
        )
        offsets = texts.offsets[rows.start : rows.stop + 1] - start
        windows = np.array(sliding_uint64(texts.data[start : end + 8])[: end - start])
        buckets = np.empty((len(windows), len(GRAM_LENGTHS)), np.uint64)
        for index, length in enumerate(GRAM_LENGTHS):
            buckets[:, index] = (
                windows & LOW_BYTE_MASKS[length]
            ) * GOLDEN_GAMMA >> 64 - BUCKET_BITS
            tail_lengths = np.minimum(np.diff(offsets), length - 1)
            invalid_starts = concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
            buckets[
                invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(windows))],
                index,
            ] = NO_GRAM
        yield rows, buckets.ravel().view(np.int64), offsets[:-1].clip(0) * len(
            GRAM_LENGTHS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, flushing the least recently used language to bound memory."""

    def flush(language: int) -> pa.RecordBatch:
        bucket_counts = counts.pop(language)
        buckets = np.flatnonzero(bucket_counts[:NO_GRAM])
        return pa.record_batch(
            {"cell": language * NO_GRAM + buckets, "n": bucket_counts[buckets]}
        )

    counts = {}
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for rows in bounded_slices(texts, SLICE_BYTES):
                for _, buckets, _ in _iter_ngram_buckets(_normalize_texts(texts[rows])):
                    counts[language] = counts.pop(language, 0) + np.bincount(
                        buckets, minlength=NO_GRAM + 1
                    )
            if len(counts) * NO_GRAM > CELLS_AT_ONCE:
                yield flush(next(iter(counts)))
    yield from map(flush, list(counts))


def _fit_bit_weights(labelled: DataFrame, code: np.ndarray) -> np.ndarray:
    """Return the log-ratio of each bucket's mean rate in positive vs. negative languages, shape (bits, buckets).

    Per-language bucket counts stay on the executors, which each process a range of buckets.
    """
    ngram_counts = (
        labelled.mapInArrow(_count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    ngram_counts = materialize(
        ngram_counts.selectExpr(
            f"cell DIV {NO_GRAM} AS language", f"cell % {NO_GRAM} AS bucket", "n"
        )
    )
    totals = np.array(sorted(ngram_counts.groupBy("language").sum("n").collect()))[
        :, 1:
    ]
    range_size = max(1, min(NO_GRAM // 64, CELLS_AT_ONCE // len(code)))

    def compute_weights(key: tuple, group: pa.Table) -> pa.Table:
        counts = np.zeros((len(code), range_size))
        counts[
            group["language"].to_numpy(), group["bucket"].to_numpy() % range_size
        ] = group["n"].to_numpy()
        pos_rate, neg_rate = (
            mask.T @ (counts / totals) / mask.sum(axis=0)[:, None]
            for mask in (code > 0, code < 0)
        )
        weights = np.log(
            (pos_rate + UNSEEN_RATE) / (neg_rate + UNSEEN_RATE), dtype=np.float32
        )
        return pa.table({"part": key, "votes": [weights.tobytes()]})

    by_range = ngram_counts.withColumn(
        "part", expr(f"bucket DIV {range_size}")
    ).groupBy("part")
    weights = np.zeros(
        (code.shape[1], NO_GRAM // range_size + 1, range_size), np.float32
    )
    for range_id, weight_bytes in by_range.applyInArrow(
        compute_weights, "part long, votes binary"
    ).collect():
        weights[:, range_id] = np.frombuffer(weight_bytes, np.float32).reshape(
            -1, range_size
        )
    return weights.reshape(len(weights), -1)[:, : NO_GRAM + 1]
