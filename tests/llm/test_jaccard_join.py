import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablelens.llm.components import connected_components
from tablelens.llm.jaccard_join import JaccardJoin
from tablelens.llm.shingles import SetSegments, PackedSets
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    assert_same_rows,
    documents,
    apply_random_edits,
    generate_hash_collision,
    generate_words,
)


def build_shingles(text, width):
    words = tuple(WORD_PATTERN.findall((text or "").encode().lower().decode()))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(rows, width, percent):
    """Compare all pairs and return each row's shingle set, neighbors and connected component."""
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    neighbors = defaultdict(list)
    components = [{index} for index in range(len(rows))]
    for left, left_set in enumerate(shingle_sets):
        for right, right_set in enumerate(shingle_sets[:left]):
            if (overlap := len(left_set & right_set)) and 100 * overlap >= percent * (
                len(left_set) + len(right_set) - overlap
            ):
                neighbors[left].append(right)
                neighbors[right].append(left)
                for member in (merged := components[left] | components[right]):
                    components[member] = merged
    return shingle_sets, neighbors, components


def brute_force_jaccard_join(rows, width=5, percent=80):
    shingle_sets, neighbors, components = brute_force_links(rows, width, percent)
    for index, (doc_id, _) in enumerate(rows):
        ids = [
            rows[member][0]
            for member in components[index]
            if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(ids, default=None), len(
            neighbors[index]
        )


def generate_near_duplicate_groups(seed):
    """Generate groups of edited texts of varied lengths, with similarities above and below the threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 4, 5, 8, 9, 12, 14, 20, 30, 45, 60, 90, 140, 220, 500):
        base = generate_words(rng, size)
        texts += [base, base, [word.upper() for word in base]]
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 1 + size // 30))
            for _ in range(8)
        ]
        texts += [
            base + generate_words(rng, max(size - 4, 0) // 4 + extra)
            for extra in (0, 1)
        ]
        texts += [
            base[: size - n_removed]
            for n_removed in range(1, size // 2, 1 + size // 12)
        ]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    ids = rng.sample(range(-100, 5000), len(texts))
    return [
        (doc_id, rng.choice(" \n").join(words)) for doc_id, words in zip(ids, texts)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("width", "percent", "tile_bytes"),
    [(5, 80, 2**20), (5, 80, 1500), (2, 55, 4000), (1, 100, 99)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, tile_bytes
):
    rows = generate_near_duplicate_groups(tile_bytes)
    join = JaccardJoin(width, percent / 100, block_bytes=9000, tile_bytes=tile_bytes)
    assert_same_rows(
        join.link(documents(spark, rows)),
        brute_force_jaccard_join(rows, width, percent),
    )


@pytest.mark.parametrize("tile_bytes", [2**20, 1200])
def test_deduplicate_keeps_one_row_per_component(spark, tile_bytes):
    rows = generate_near_duplicate_groups(7)
    _, _, components = brute_force_links(rows, 5, 80)
    sort_keys = [
        (doc_id is None, doc_id or 0, index) for index, (doc_id, _) in enumerate(rows)
    ]
    representatives = {
        min(component, key=sort_keys.__getitem__) for component in components
    }
    docs = documents(spark, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    deduplicated_df = JaccardJoin(block_bytes=9000, tile_bytes=tile_bytes).deduplicate(
        docs
    )
    assert_same_rows(
        deduplicated_df,
        [(*rows[index], *CONFLICTING_COLUMN_NAMES) for index in representatives],
    )


def test_large_duplicate_groups_and_very_long_texts(spark):
    rng = random.Random(3)
    base = generate_words(rng, 200)
    long_doc_words = generate_words(rng, 200_000)
    rows = [(index, " ".join(base)) for index in range(1500)]
    rows += [(1500 + index, " ".join([*base, f"tail{index}"])) for index in range(1500)]
    rows += [
        (5000, " ".join(long_doc_words)),
        (5001, " ".join(long_doc_words[30_000:])),
        (5002, " ".join(long_doc_words[:150_000])),
    ]
    counts_df = (
        JaccardJoin()
        .link(documents(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_same_rows(counts_df, [(0, 2999, 3000), (5000, 1, 2), (5002, 0, 1)])


@pytest.mark.parametrize("tile_bytes", [2**20, 1200])
def test_components_match_brute_force(spark, tile_bytes):
    rows = [
        *generate_near_duplicate_groups(8),
        (
            7000,
            " ".join(
                f"a b c d {colliding_word}"
                for colliding_word in generate_hash_collision()
            ),
        ),
    ]
    components_df = JaccardJoin(block_bytes=9000, tile_bytes=tile_bytes).components(
        documents(spark, rows)
    )
    assert_same_rows(components_df, [row[:3] for row in brute_force_jaccard_join(rows)])


def test_clustering_near_duplicates_takes_linear_work(spark, monkeypatch):
    base = generate_words(random.Random(4), 60)
    compared_row_counts = []
    original_compare = JaccardJoin._compare
    monkeypatch.setattr(
        JaccardJoin,
        "_compare",
        lambda join, df: compared_row_counts.append(df.count())
        or original_compare(join, df),
    )
    docs = documents(
        spark, [(index, " ".join([*base, f"tail{index}"])) for index in range(12_000)]
    )
    assert_same_rows(
        JaccardJoin().components(docs).groupBy("component_id").count(), [(0, 12_000)]
    )
    assert sum(compared_row_counts) < 3 * 12_000


def test_probes_are_allocated_to_cheapest_segments():
    tokens = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    segments = SetSegments(PackedSets(tokens, np.array([100])), Fraction(4, 5))
    is_costly = np.arange(len(segments.division_of)) % 2 == 0
    levels = segments.allocate(is_costly * 1000, np.ones(len(is_costly)))
    assert not levels[is_costly].any() and np.array_equal(
        np.bincount(segments.division_of, levels), segments.need
    )


def test_connected_components_maps_long_chain_to_single_root(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, root long",
    )
    assert_same_rows(connected_components(edges), [(node, 0) for node in range(1, 60)])


def test_empty_tables(spark):
    assert JaccardJoin().link(documents(spark, [])).count() == 0
    assert JaccardJoin().components(documents(spark, [])).count() == 0
    assert JaccardJoin().deduplicate(documents(spark, [])).count() == 0
