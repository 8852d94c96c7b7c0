"""Frequent phrase mining using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split into shards, which are scanned cyclically, one per step. Single words are counted
from the first step. A longer phrase becomes active as soon as the running counts of both its
subphrases (without its first word, and without its last) reach the threshold, and stays active for
one full cycle. Each scan therefore covers all lengths, without waiting for shorter ones to finish.

1. Scan. Active phrases are never enumerated, as there are quadratically many. Each task detects
   them in its text using a `PhraseFilter` of the subphrases that have reached the threshold.
2. Aggregate. One shard's counts are summed, grouped by the exact phrase text, and stored.
3. Promote. The running counts are the sums over the last cycle. At the end of a phrase's own cycle
   they include every shard exactly once, so its maximum running count is its exact frequency.

A phrase's *key* is its hex-encoded language followed by its words, joined by spaces.
"""

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    size,
    split,
    unhex,
    when,
)

from tablelens.functions.columns import alias_all
from tablelens.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    run_start_mask,
    group_rows,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tablelens.llm.tallies import aggregate_counts
from tablelens.operators import joins
from tablelens.runtime import ScratchTable, materialize

UNDETERMINED_LANG = "und"
BLOCK_BYTES = 4 * 2**20
MAX_BUFFERED_BLOCKS = 4
MAX_FILTER_BYTES = 64 * 2**20

# Normalisation lower-cases A-Z, maps segment delimiters to line feeds, and maps tabs to spaces.
SEGMENT_DELIMITERS = b".,;:!?\x0a\x0b\x0c\x0d"
NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + b"\t", b"\n" * len(SEGMENT_DELIMITERS) + b" "
).lower()
WORD_SEPARATOR = re.compile(rb"[ \n]")

BLOCKS_SCHEMA = (
    "shard int, lang string, n_words long, lead int, vocabulary binary, tokens binary"
)
BITS_PER_PHRASE = 64
BITS_PER_BITMAP = 32_768


@dataclass(frozen=True)
class PhraseCounts:
    """The result of `count_phrases`.

    ``phrases`` has ``lang``, ``phrase``, ``n_words``, ``frequency`` and ``reached_at``, the step at which
    the running count reached the threshold. ``totals`` has the word count ``n`` for each ``lang``.
    """

    phrases: DataFrame
    totals: DataFrame
    stops: int


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shards: int = 3,
    block_bytes: int = BLOCK_BYTES,
    max_sieve_bytes: int = MAX_FILTER_BYTES,
) -> PhraseCounts:
    """Count every phrase of up to ``max_words`` words that occurs at least ``min_count`` times in a language.

    A-Z are lower-cased. Texts are split into segments on `SEGMENT_DELIMITERS`, and into words on
    spaces and tabs. A phrase never spans segments. Overlapping occurrences are all counted.

    Only ``text`` and ``lang`` are read, so other columns may have any name or value. A null language
    becomes ``und``, null and empty texts have no words, and duplicate rows are each counted. Long
    texts are processed block by block, without truncation. Empty input gives no phrases.
    The last three arguments affect performance only, never the counts.
    """
    if min(min_count, max_words, shards) < 1:
        raise ValueError("min_count, max_words and shards must be at least 1")
    sc = docs.sparkSession.sparkContext
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG)).alias("lang")
    texts = docs.select(lang, col("text").cast("string").cast("binary")).filter(
        isnotnull("text")
    )
    shard_partition = partial(
        _shard_texts, shards=shards, overlap=max_words - 1, block_bytes=block_bytes
    )
    corpus = ScratchTable(
        texts.mapInArrow(shard_partition, BLOCKS_SCHEMA),
        "phrase-shards",
        ["shard"],
        has_large_rows=True,
    )
    totals = materialize(corpus.rows.groupBy("lang").agg(F.sum("n_words").alias("n")))
    words_per_shard = dict(corpus.rows.groupBy("shard").sum("n_words").collect())

    phrase_filter = PhraseFilter.for_words()
    cycle = deque()
    frequent = None
    for step in count():
        shard = step % shards
        broadcast_filter = sc.broadcast(phrase_filter)
        blocks = corpus.rows.filter(col("shard") == shard)
        cycle.append(
            _StepCounts.of(
                aggregate_counts(
                    blocks,
                    partial(_scan_blocks, broadcast_filter),
                    words_per_shard.get(shard, 0),
                ),
                min_count / shards,
            )
        )
        broadcast_filter.destroy()
        if len(cycle) > shards:
            cycle.popleft().table.discard()

        is_recent = col("reached_at") > step - shards
        observation = Observation()
        metrics = {
            "n": F.count("key"),
            "recent": F.min(when(is_recent, col("n_words"))),
            "most": F.max("n_words"),
        }
        with _filter_candidate_counts(cycle, max_sieve_bytes) as counts:
            updated = _update_frequent_phrases(
                frequent, counts, step, min_count
            ).observe(observation, *alias_all(metrics))
            previous, frequent = frequent, ScratchTable(updated, "phrases-reached")
        if previous:
            previous.discard()
        n_frequent, shortest_recent, longest = map(observation.get.get, metrics)
        shortest = 1 if step + 1 < shards else (shortest_recent or max_words) + 1
        if not (lengths := range(shortest, min((longest or 0) + 1, max_words) + 1)):
            break
        subphrases = frequent.rows.filter(col("n_words") < max_words).select(
            "key", is_recent.alias("is_recent")
        )
        phrase_filter = PhraseFilter.of(
            subphrases, lengths, min(n_frequent * BITS_PER_PHRASE, max_sieve_bytes * 4)
        )

    for table in (corpus, *(step_counts.table for step_counts in cycle)):
        table.discard()
    key_parts = split("key", " ", 2)
    decoded_cols = [
        unhex(key_parts[0]).cast("string").alias("lang"),
        key_parts[1].alias("phrase"),
    ]
    return PhraseCounts(
        frequent.rows.select(*decoded_cols, "n_words", "frequency", "reached_at"),
        totals,
        step + 1,
    )


@dataclass(frozen=True)
class PhraseFilter:
    """Bloom filters of all phrases that have ``reached`` the threshold, and of the ``recent`` ones from the last cycle.

    A phrase whose length is in ``lengths`` is active if all its subphrases are in ``reached`` and any is
    in ``recent``. The filters have a bounded size. False positives only cause a phrase to be counted early
    or unnecessarily, so a corpus that saturates the filters shuffles more data but still gets exact counts.
    """

    lengths: range
    reached: np.ndarray
    recent: np.ndarray

    @classmethod
    def for_words(cls) -> Self:
        return cls(range(1, 2), *np.zeros((2, 1), np.uint8))

    @classmethod
    def of(cls, subphrases: DataFrame, lengths: range, n_bits: int) -> Self:
        """Build the filters on the executors, collecting only the finished bitmaps to the driver."""
        filters = np.zeros(
            (2, max(1, n_bits // BITS_PER_BITMAP), BITS_PER_BITMAP // 8), np.uint8
        )
        n_bits = filters[0].size * 8

        @arrow_udf("struct<one: long, other: long>")
        def compute_bit_indices(keys: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                _bloom_bit_indices(_hash_keys(keys), n_bits), ["one", "other"]
            )

        bits = subphrases.select(
            "is_recent", compute_bit_indices(col("key").cast("binary")).alias("places")
        )
        bits = bits.selectExpr(
            "is_recent", "explode(array(places.one, places.other)) AS place"
        )
        bit_offset = col("place") % BITS_PER_BITMAP
        bitmaps = bits.groupBy(expr(f"place DIV {BITS_PER_BITMAP}"))
        bitmaps = bitmaps.agg(
            bitmap_construct_agg(bit_offset),
            bitmap_construct_agg(when(col("is_recent"), bit_offset)),
        )
        for bitmap_index, *bitmap_pair in bitmaps.collect():
            filters[:, bitmap_index] = [
                np.frombuffer(bitmap, np.uint8) for bitmap in bitmap_pair
            ]
        return cls(lengths, *filters.reshape(2, -1))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the phrases that may have reached the threshold, and that may have done so recently."""
        return _might_contain(hashes, self.reached, self.recent)


@dataclass(frozen=True)
class _StepCounts:
    """The phrase counts from one step.

    ``contenders`` holds the candidate phrases: those that meet the per-shard share of the threshold,
    which every frequent phrase must do in at least one shard.
    """

    table: ScratchTable
    contenders: DataFrame
    contender_bytes: int

    @classmethod
    def of(cls, counts: DataFrame, share: float) -> Self:
        is_candidate = col("n") >= share
        observation = Observation()
        candidate_bytes = F.sum(
            when(is_candidate, octet_length("key") + 2 * joins.BYTES_PER_FIELD)
        ).alias("size")
        table = ScratchTable(
            counts.observe(observation, candidate_bytes), "phrase-tally"
        )
        return cls(
            table,
            table.rows.filter(is_candidate).select("key"),
            observation.get["size"] or 0,
        )


@contextmanager
def _filter_candidate_counts(
    cycle: Sequence[_StepCounts], max_sieve_bytes: int
) -> Iterator[DataFrame]:
    """Yield a cycle's counts for phrases that are candidates in any step. This prunes most phrases before the shuffle.

    Falls back to a Bloom filter if the candidates are too large to broadcast. A false positive is
    harmless: the phrase keeps all its counts, and their sum is still below the threshold.
    """
    counts = reduce(DataFrame.union, (step_counts.table.rows for step_counts in cycle))
    candidates = reduce(
        DataFrame.union, (step_counts.contenders for step_counts in cycle)
    )
    if (
        n_bytes := sum(step_counts.contender_bytes for step_counts in cycle)
    ) <= joins.BROADCAST_BYTES:
        yield counts.join(broadcast(candidates), "key", "semi")
        return
    phrase_filter = PhraseFilter.of(
        candidates.withColumn("is_recent", lit(False)),
        range(0),
        min(n_bytes, max_sieve_bytes * 4),
    )
    broadcast_filter = counts.sparkSession.sparkContext.broadcast(phrase_filter.reached)

    @arrow_udf("boolean")
    def might_be_candidate(keys: pa.Array) -> pa.Array:
        return pa.array(_might_contain(_hash_keys(keys), broadcast_filter.value)[0])

    try:
        yield counts.filter(might_be_candidate(col("key").cast("binary")))
    finally:
        broadcast_filter.destroy()


def _update_frequent_phrases(
    frequent: ScratchTable | None, counts: DataFrame, step: int, min_count: int
) -> DataFrame:
    """Return all phrases that have reached the threshold, with the step when they did and their maximum running count."""
    running_counts = (
        counts.groupBy("key")
        .agg(F.sum("n").alias("frequency"))
        .filter(col("frequency") >= min_count)
    )
    running_counts = running_counts.withColumns(
        {"reached_at": lit(step), "n_words": size(split("key", " ")) - 1}
    )
    if frequent is None:
        return running_counts
    by_phrase = running_counts.unionByName(frequent.rows).groupBy("key", "n_words")
    return by_phrase.agg(
        F.max("frequency").alias("frequency"), F.min("reached_at").alias("reached_at")
    )


def _shard_texts(
    batches: Iterator[pa.RecordBatch], shards: int, overlap: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each language's text into blocks and assign the blocks to shards round-robin."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    block_counts = Counter()

    def flush(lang: str) -> Iterator[pa.RecordBatch]:
        for chunk, lead in _chunk_text(
            buffers.pop(lang).translate(NORMALIZATION_TABLE),
            block_bytes * 5 // 4,
            overlap,
        ):
            block_counts[lang] += 1
            shard = (TaskContext.get().partitionId() + block_counts[lang]) % shards
            if block := _encode_block(chunk, lead):
                yield pa.record_batch(
                    {"shard": pa.array([shard], pa.int32()), "lang": [lang], **block}
                )

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buffers[lang] += text.as_buffer()
            buffers[lang] += b"\n"
            buffered_bytes += len(text.as_buffer()) + 1
            if (
                len(buffers[lang]) >= block_bytes
                or buffered_bytes >= MAX_BUFFERED_BLOCKS * block_bytes
            ):
                largest_lang = max(buffers, key=lambda name: len(buffers[name]))
                buffered_bytes -= len(buffers[largest_lang])
                yield from flush(largest_lang)
    for lang in list(buffers):
        yield from flush(lang)


def _chunk_text(
    text: bytearray, chunk_bytes: int, overlap: int
) -> Iterator[tuple[bytes, int]]:
    """Split normalised text at word boundaries, yielding each chunk and its number of repeated leading words.

    A chunk repeats up to ``overlap`` preceding words from the same segment.
    """
    start, overlap_words = 0, []
    while start < len(text):
        separator = WORD_SEPARATOR.search(text, start + chunk_bytes)
        end = separator.start() if separator else len(text)
        chunk = b" ".join(overlap_words) + text[start:end]
        yield chunk, len(overlap_words)
        start = end
        overlap_words = (
            chunk.rpartition(b"\n")[2].rsplit(None, overlap)[-overlap:]
            if overlap
            else []
        )


def _encode_block(chunk: bytes, lead: int) -> dict | None:
    """Dictionary-encode a chunk's words, or return None if it has none beyond the ``lead`` repeated words.

    A token is twice the word's vocabulary index, plus one if it continues a segment. Tokens are stored
    as byte planes, which compress better.
    """
    data = np.frombuffer(chunk, np.uint8)
    words = TextBuffer(data, np.array([0, len(data)])).words()
    if len(words.starts) == lead:
        return None
    word_bytes = data[(data != ord(" ")) & (data != ord("\n"))]
    encoded = (
        TextBuffer(word_bytes, lengths_to_offsets(words.ends - words.starts))
        .to_arrow()
        .dictionary_encode()
    )
    continues_segment = ~run_start_mask(
        np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
    )
    tokens = (2 * encoded.indices.to_numpy() + continues_segment).astype("<i4")
    return {
        "n_words": [len(tokens) - lead],
        "lead": pa.array([lead], pa.int32()),
        "vocabulary": [b" ".join(encoded.dictionary.to_pylist())],
        "tokens": [tokens.view(np.uint8).reshape(-1, 4).T.tobytes()],
    }


def _scan_blocks(sieve: Broadcast, blocks: pa.RecordBatch) -> Iterator[pa.Table]:
    for index in range(len(blocks)):
        (block,) = (
            blocks.slice(index, 1)
            .select(["lang", "lead", "vocabulary", "tokens"])
            .to_pylist()
        )
        yield from _count_active_phrases(sieve.value, **block)


def _count_active_phrases(
    sieve: PhraseFilter, lang: str, lead: int, vocabulary: bytes, tokens: bytes
) -> Iterator[pa.Table]:
    """Yield the ``key`` and count ``n`` of a block's active phrases, excluding any ending in its first ``lead`` words."""
    words = pc.split_pattern(pa.array([vocabulary]), " ").flatten()
    lang_hex = lang.encode().hex().encode()
    tokens = np.frombuffer(tokens, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
    tokens, continues_segment, word_hashes = (
        tokens >> 1,
        tokens & 1 == 1,
        _hash_words(TextBuffer.of(words)),
    )

    # Start positions of the phrases of the current length whose two subphrases have both reached the threshold.
    starts = np.arange(len(tokens), dtype=np.int32)
    is_active = np.ones(len(tokens), bool)
    hashes = np.repeat(_hash_keys(pa.array([lang_hex + b" "])), len(tokens))
    for length in range(1, sieve.lengths.stop):
        if length in sieve.lengths:
            yield _build_phrase_counts(
                lang_hex,
                words,
                tokens,
                starts[is_active & (starts + length > lead)],
                length,
            )
        hashes += word_hashes[tokens[starts + (length - 1)]] * _position_multipliers(
            np.array([length])
        )
        is_frequent, is_recent = sieve.look_up(hashes)
        is_recent |= is_active & (length > 1)
        pairs = np.flatnonzero(
            is_frequent[:-1] & is_frequent[1:] & (np.diff(starts) == 1)
        )
        pairs = pairs[continues_segment[starts[pairs] + length]]
        starts = starts[pairs]
        hashes = hashes[pairs]
        is_active = is_recent[pairs] | is_recent[pairs + 1]


def _build_phrase_counts(
    lang_hex: bytes,
    words: pa.Array,
    tokens: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> pa.Table:
    group_ids = tokens[starts]
    for offset in range(min(1, length - 1), length):
        first_indices, group_ids = group_rows(
            group_ids.astype(np.int64) * len(words) + tokens[starts + offset]
        )
    phrase_words = [
        words.take(tokens[starts[first_indices] + offset]) for offset in range(length)
    ]
    return pa.table(
        {
            "key": pc.binary_join_element_wise(lang_hex, *phrase_words, b" "),
            "n": np.bincount(group_ids),
        }
    )


def _hash_words(words: TextBuffer) -> np.ndarray:
    return hash_spans(words.data, words.offsets[:-1], words.offsets[1:])


def _position_multipliers(positions: np.ndarray) -> np.ndarray:
    return mix64(positions.astype(np.uint64) + GOLDEN_GAMMA) | 1


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each key as a position-weighted sum over its parts, so a phrase's hash can be extended from its prefix's."""
    texts = TextBuffer.of(
        pc.binary_join_element_wise(b"#", keys.cast(pa.binary()), b"")
    )
    parts = texts.words()
    terms = hash_spans(texts.data, parts.starts, parts.ends) * _position_multipliers(
        concat_ranges(0, parts.counts)
    )
    return np.add.reduceat(terms, parts.offsets[:-1])


def _might_contain(hashes: np.ndarray, *filters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return, for each Bloom filter, a mask of the hashes with both bits set. The filters must be the same size."""
    locations = [
        (index >> 3, (index & 7).astype(np.uint8))
        for index in _bloom_bit_indices(hashes, len(filters[0]) * 8)
    ]
    (first_byte, first_bit), (second_byte, second_bit) = locations
    return tuple(
        bits[first_byte] >> first_bit & bits[second_byte] >> second_bit & 1 == 1
        for bits in filters
    )


def _bloom_bit_indices(hashes: np.ndarray, n_bits: int) -> list[np.ndarray]:
    mixed = mix64(hashes)
    return [
        (half * np.uint64(n_bits) >> 32).view(np.int64)
        for half in (mixed >> 32, mixed & 0xFFFFFFFF)
    ]
