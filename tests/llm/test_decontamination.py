import random
import re
from collections import Counter, defaultdict

import pytest

from tablelens.llm import decontamination
from tablelens.llm.decontamination import flag_contamination
from tablelens.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_words,
)
from tests.support import get_physical_plan


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items, window=13):
    """Yield (doc_id, word count, matched word positions, item ids, contaminated) for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words := tokenize(text)) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        yield doc_id, len(words), frozenset(matched_positions), tuple(
            sorted(matched_ids)
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def flagged(spark, rows, items, window=13):
    benchmark = documents(spark, items).toDF("item_id", "text")
    results = Counter()
    for row in flag_contamination(documents(spark, rows), benchmark, window).collect():
        matched_positions = frozenset(
            position for span in row.hits for position in range(*span)
        )
        assert row.n_hit == len(matched_positions) and all(
            span.end < next_span.start
            for span, next_span in zip(row.hits, row.hits[1:])
        )
        results[
            row.doc_id,
            row.n_words,
            matched_positions,
            tuple(row.item_ids),
            row.contaminated,
        ] += 1
    return results


def generate_contaminated_corpus(seed):
    """Generate benchmark items of varied lengths and documents that excerpt them with different case and punctuation."""
    rng = random.Random(seed)
    items = [
        generate_words(rng, length, rng.choice([3, 5000]))
        for length in [*range(1, 20), 40, 60, 1200]
    ] + [["la"] * 15]
    rows = []
    for doc_id in range(120):
        words = []
        for item in rng.choices(items, k=rng.randrange(4)):
            start = rng.choice([0, rng.randrange(len(item))])
            words += (
                generate_words(rng, rng.choice([0, 5, 500]))
                + item[start : start + rng.choice([12, 13, 14, 2000])]
            )
        mixed_case_words = [rng.choice([word, word.upper()]) for word in words]
        rows.append((doc_id, rng.choice([" ", ", ", "\n", "_"]).join(mixed_case_words)))
    edge_case_items = [
        (None, "row without an id"),
        *[(7, "very same row")] * 2,
        (98, None),
        (99, "?!"),
        (97, "école"),
    ]
    return (
        rows + EDGE_CASE_ROWS,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
        + edge_case_items,
    )


@pytest.mark.parametrize("window", [13, 6])
def test_finds_all_shared_ngrams(spark, window):
    rows, items = generate_contaminated_corpus(window)
    assert flagged(spark, rows, items, window) == Counter(
        brute_force_contamination(rows, items, window)
    )


def test_matches_brute_force_when_benchmark_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows, items = generate_contaminated_corpus(0)
    assert flagged(spark, rows, items) == Counter(
        brute_force_contamination(rows, items)
    )


def test_phrase_shared_by_all_documents_and_items_causes_no_join_explosion(
    spark, monkeypatch
):
    rng = random.Random(1)
    n = 1500
    join_input_counts = []
    shared_phrase = "which one of the following statements about this passage is true"
    rows, items = (
        [
            (
                id_,
                " ".join(
                    [*generate_words(rng, 9), shared_phrase, *generate_words(rng, 9)]
                ),
            )
            for id_ in range(n)
        ]
        for _ in range(2)
    )

    def spy_join_lookup(facts, *args):
        join_input_counts.append(facts.count())
        return joins.join_lookup(facts, *args)

    monkeypatch.setattr(decontamination, "join_lookup", spy_join_lookup)
    assert flagged(spark, [*rows, items[0]], items) == Counter(
        brute_force_contamination([*rows, items[0]], items)
    )
    assert n < max(join_input_counts) < 30 * n


def test_text_is_not_shuffled_when_keep_text_is_false(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs, benchmark = (
        spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan_lines = get_physical_plan(
        flag_contamination(docs, benchmark, keep_text=False)
    ).splitlines()
    shuffle_inputs = [
        next_line
        for line, next_line in zip(plan_lines, plan_lines[1:])
        if "Exchange hashpartitioning" in line
    ]
    assert shuffle_inputs and not any("text#" in line for line in shuffle_inputs)


def test_very_long_texts_and_threshold_boundary(spark):
    rng = random.Random(2)
    item = generate_words(rng, 13)
    long_doc_words = [
        word for gap in range(470, 540) for word in generate_words(rng, gap * 4) + item
    ]
    rows = [
        (1, " ".join(long_doc_words)),
        (2, " ".join(item + generate_words(rng, 247))),
        (3, " ".join(item + generate_words(rng, 248))),
    ]
    results = flagged(spark, rows, [(1, " ".join(item))])
    assert results == Counter(brute_force_contamination(rows, [(1, " ".join(item))]))
    assert {doc_id for doc_id, *_, contaminated in results if contaminated} == {2}


def test_empty_tables_and_extra_columns(spark):
    assert flagged(spark, [], [(1, "one")]) == Counter()
    assert flagged(spark, EDGE_CASE_ROWS, []) == Counter(
        brute_force_contamination(EDGE_CASE_ROWS, [])
    )
    benchmark = spark.createDataFrame(
        [(1, "one", 2, 3)], "item_id long, text string, needed long, doc_id long"
    )
    assert_extra_columns_preserved(
        documents(spark, EDGE_CASE_ROWS),
        lambda docs: flag_contamination(docs, benchmark),
        "n_hit",
    )
