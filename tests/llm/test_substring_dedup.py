import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelens.llm import substring_dedup
from tablelens.llm.arrays import TextBuffer
from tablelens.llm.substring_dedup import Recompression, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    assert_extra_columns_preserved,
    documents,
    generate_hash_collision,
    generate_words,
    generate_repetitive_rows,
)


def brute_force_substring_dedup(rows, window):
    """Yield (doc_id, word count, removed word positions, kept text) for each row."""
    tokenised = [
        (doc_id, tuple(WORD_PATTERN.findall(text or ""))) for doc_id, text in rows
    ]
    window_counts = Counter(
        words[start : start + window]
        for _, words in tokenised
        for start in range(len(words) - window + 1)
    )
    for doc_id, words in tokenised:
        duplicate_starts = [
            start
            for start in range(len(words) - window + 1)
            if window_counts[words[start : start + window]] > 1
        ]
        removed_positions = frozenset(
            pos for start in duplicate_starts for pos in range(start, start + window)
        )
        yield doc_id, len(words), removed_positions, " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def assert_matches_brute_force(spark, rows, window, **options):
    actual = Counter()
    for row in remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect():
        removed_positions = frozenset(
            pos for span in row.removed for pos in range(*span)
        )
        assert row.n_removed == len(removed_positions)
        actual[
            row.doc_id,
            row.n_words,
            removed_positions,
            " ".join(WORD_PATTERN.findall(row.kept_text)),
        ] += 1
    assert actual == Counter(brute_force_substring_dedup(rows, window))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=6), st.integers(1, 8)),
        max_size=12,
    ),
    st.integers(1, 20),
)
def test_windows_share_anchor_and_encoding_iff_equal(runs, window):
    letters = "".join(pattern * repeats for pattern, repeats in runs)
    recompression = Recompression(TextBuffer.of(pa.array([" ".join(letters)])), window)
    windows = [letters[start : start + window] for start in recompression.starts]
    encodings = recompression.spell(recompression.starts)
    assert (
        len(
            set(zip(windows, encodings, recompression.anchors[recompression.anchor_of]))
        )
        == len(set(windows))
        == len(set(encodings))
    )
    assert len(set(zip(windows, recompression.anchor_of))) == len(windows)


@pytest.mark.parametrize("window", [1, 6, 35])
def test_finds_duplicates_across_many_small_blocks(spark, window):
    assert_matches_brute_force(
        spark, generate_repetitive_rows(window), window, block_bytes=2000
    )


def test_handles_long_texts_and_high_frequency_passage(spark):
    rng = random.Random(1)
    long_doc_words = generate_words(rng, 150_000)
    passage = generate_words(rng, 35)
    rows = [
        (0, " ".join(long_doc_words)),
        (1, " ".join(long_doc_words[-35:])),
        (2, " ".join(long_doc_words[100:134])),
        (3, "la " * 20_000),
    ]
    rows += [
        (4 + index, " ".join(generate_words(rng, 3) + passage + generate_words(rng, 3)))
        for index in range(600)
    ]
    assert_matches_brute_force(spark, [*rows, (700, "x" * 300_000)], 35)


def test_finds_windows_spanning_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "STRETCH_WORDS", 50)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 0)
    assert_matches_brute_force(spark, generate_repetitive_rows(2), 35)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    prefix = generate_words(random.Random(0), 17)
    suffix = generate_words(random.Random(1), 17)
    docs_df = documents(
        spark,
        [
            (index, " ".join([*prefix, colliding_word, *suffix]))
            for index, colliding_word in enumerate(generate_hash_collision())
        ],
    )
    assert [
        row.n_removed for row in remove_repeated_passages(docs_df, 35).collect()
    ] == [0, 0]


def test_kept_text_preserves_whitespace(spark):
    rows = [(1, " first\n\nx y z\tlast\n"), (2, "x  y\nz")]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "kept_text"
    )
    assert dict(deduplicated_df.collect()) == {1: " first\n\nlast\n", 2: ""}


def test_empty_tables_and_extra_columns(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert_extra_columns_preserved(
        documents(spark, EDGE_CASE_ROWS), remove_repeated_passages, "n_words"
    )
