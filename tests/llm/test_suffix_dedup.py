import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tablelens.llm.blocks import make_count_reducer, request_counts
from tablelens.llm.suffix_dedup import remove_seen_strings, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_words,
    generate_repetitive_rows,
)


def brute_force_suffix_dedup(rows, length):
    """Yield (doc_id, byte count, removed spans, kept bytes) for each row."""
    encoded = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(encoded, key=lambda row: row[1]):
        for offset in range(len(data) - length + 1):
            first_seen_rank.setdefault(data[offset : offset + length], rank)
    for doc_id, rank, data in encoded:
        removed_mask, spans, end = bytearray(len(data)), [], 0
        for offset in range(len(data) - length + 1):
            if first_seen_rank[data[offset : offset + length]] < rank:
                removed_mask[offset : offset + length] = b"\1" * length
        for is_removed, run in groupby(removed_mask):
            start, end = end, end + len(list(run))
            spans += [(start, end)] * is_removed
        yield doc_id, len(data), tuple(spans), bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_seen_strings(documents(spark, rows), length, **options).collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in actual)
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in actual
    )
    assert actual == Counter(brute_force_suffix_dedup(rows, length))


@pytest.mark.parametrize("depth", [1, 8, 13, 50])
def test_suffix_array_is_sorted_to_requested_depth(depth):
    rng = random.Random(depth)
    patterns = [
        bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 40))) for _ in range(12)
    ]
    text = b"".join(rng.choices(patterns, k=3000))
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth).tolist()
    prefixes = [
        text[offset : offset + depth].ljust(depth, b"\0") for offset in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize(
    ("length", "crowded"), [(1, 20_000), (11, 20_000), (50, 20_000), (50, 4), (130, 9)]
)
def test_finds_duplicates_across_many_small_blocks(spark, length, crowded):
    assert_matches_brute_force(
        spark,
        generate_repetitive_rows(length),
        length,
        block_bytes=2000,
        crowded=crowded,
    )


def test_handles_long_texts_and_high_frequency_line(spark):
    rng = random.Random(1)
    long_text = " ".join(generate_words(rng, 60_000))
    line = generate_words(rng, 8)
    rows = [
        (0, long_text),
        (1, long_text[-50:]),
        (2, long_text[100:149]),
        (3, "x" * 100_000),
        (4, "x" * 60),
    ]
    rows += [
        (
            5 + index,
            " ".join(generate_words(rng, 3, 9) + line + generate_words(rng, 3, 9)),
        )
        for index in range(900)
    ]
    assert_matches_brute_force(spark, rows, 50, crowded=300)


def test_approximate_counts_detect_duplicates_and_hot_keys():
    exact_counts = np.array([1, 2, 127, 300, 30_000])
    keys = np.repeat(np.arange(5, dtype=np.uint64), exact_counts)
    reducer = make_count_reducer()
    requests = request_counts(keys).records
    totals = reducer.reduce(
        np.rec.fromarrays([requests["key"], requests["counts"]], reducer.record)
    )
    assert totals[:, 0] == pytest.approx(exact_counts, rel=0.05)


def test_empty_tables_and_extra_columns(spark):
    assert remove_seen_strings(documents(spark, [])).count() == 0
    assert_extra_columns_preserved(
        documents(spark, EDGE_CASE_ROWS), remove_seen_strings, "n_bytes"
    )
