import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tablelens.llm import phrase_counting, queries, tallies
from tablelens.llm.collocations import mine_collocations, score_phrases
from tablelens.llm.phrase_counting import PhraseCounts, count_phrases
from tablelens.operators import joins
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_same_rows,
    generate_words,
    read_parquet_rows,
)

SCHEMA = "lang string, text string"


def count_ngrams(rows, max_words=5):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words, lang = re.findall(r"[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def brute_force_collocations(rows, min_count, absorb_percent=100, top=None):
    counts = count_ngrams(rows)
    word_totals = Counter()
    max_superphrase_counts = Counter()
    for (lang, phrase), count in counts.items():
        word_totals[lang] += count * (len(phrase) == 1)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    for (lang, phrase), count in candidates.items():
        for subphrase in {
            phrase[start:end] for start in range(5) for end in range(6)
        } - {phrase}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    collocations, ranks = [], Counter()
    for (lang, phrase), count in candidates.items():
        splits = [
            (k, counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        score, k, left, right = min(
            (1000 * count * word_totals[lang] // (split[1] * split[2]), *split)
            for split in splits
        )
        if 100 * max_superphrase_counts[lang, phrase] < absorb_percent * count:
            collocations.append(
                (
                    lang,
                    " ".join(phrase),
                    count,
                    left,
                    right,
                    word_totals[lang],
                    score,
                    k,
                )
            )
    for lang, *rest in sorted(
        collocations, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if top is None or ranks[lang] <= top:
            yield lang, ranks[lang], *rest


def generate_corpus(seed: int):
    """Generate texts with recurring phrases, repeated words and every separator type, including one multi-block text."""
    rng = random.Random(seed)
    phrases = [generate_words(rng, rng.randint(2, 7), 300) for _ in range(25)] + [
        ["Ha"] * 7,
        ["É", "é", "～"],
        ["É", "😀"],
    ]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r", ". ", "\xa0"]

    def generate_text(n_parts: int, separators: list[str]) -> str:
        parts = (
            rng.choice(
                [
                    rng.choice(phrases),
                    generate_words(rng, 3, 40),
                    generate_words(rng, 2, 3000),
                ]
            )
            for _ in range(n_parts)
        )
        return "".join(word + rng.choice(separators) for part in parts for word in part)

    rows = [
        (
            rng.choice(["en", "en", "d e", "", None, "und"]),
            generate_text(rng.randrange(30), separators),
        )
        for _ in range(400)
    ]
    return (
        rows
        + [("en", generate_text(3000, [" "]))]
        + [(None, text) for _, text in EDGE_CASE_ROWS] * 5
    )


def test_counts_are_exact_with_small_blocks_saturated_filter_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = generate_corpus(1)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    counts = count_phrases(
        docs, min_count=2, max_words=4, shards=2, block_bytes=3000, max_sieve_bytes=1
    )
    expected = [
        (lang, " ".join(phrase), n)
        for (lang, phrase), n in count_ngrams(rows, 4).items()
        if n >= 2
    ]
    assert_same_rows(counts.phrases.select("lang", "phrase", "frequency"), expected)


def test_rare_phrases_are_not_shuffled_when_candidates_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    keys = spark.range(20_000).selectExpr("id", "'656e phrase ' || id AS key")
    shards = (
        keys.selectExpr("key", f"if(id % 100 = {shard}, 50L, 1L) AS n")
        for shard in range(2)
    )
    step_counts = [
        phrase_counting._StepCounts.of(counts, share=50) for counts in shards
    ]
    with phrase_counting._filter_candidate_counts(
        step_counts, phrase_counting.MAX_FILTER_BYTES
    ) as counts:
        totals = Counter(total for _, total in counts.groupBy("key").sum("n").collect())
    assert totals[51] == 400 and totals[2] < 200 and set(totals) <= {51, 2}


def test_counting_is_pipelined_across_phrase_lengths(spark):
    docs = spark.createDataFrame([("en", "one two three four. " * 400)], SCHEMA)
    counts = count_phrases(docs, min_count=5, max_words=4, shards=4, block_bytes=500)
    assert {
        (row.n_words, row.reached_at, row.frequency) for row in counts.phrases.collect()
    } == {(length, length - 1, 400) for length in (1, 2, 3, 4)}
    assert counts.stops == 7


@pytest.mark.parametrize(("percent", "top", "shards"), [(100, None, 2), (70, 25, 1)])
def test_collocations_match_brute_force(spark, percent, top, shards):
    rows = generate_corpus(2)
    docs = spark.createDataFrame(rows, SCHEMA).select(
        "*", *(lit(0).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "n", "a"])
    )
    collocations_df = mine_collocations(
        docs, min_count=5, absorb_percent=percent, top=top, shards=shards
    )
    assert_same_rows(collocations_df, brute_force_collocations(rows, 5, percent, top))


def test_scores_are_exact_beyond_64_bits(spark):
    n_words = 9 * 10**16 + 1
    left_count = 3 * 10**16 + 7
    right_count = 10**15 + 3
    phrase_count = 10**15 + 1
    rows = [
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    phrases = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, frequency long"
    )
    counts = PhraseCounts(
        phrases, spark.createDataFrame([("en", n_words)], "lang string, n long"), 0
    )
    assert (
        score_phrases(counts).first().score
        == 1000 * phrase_count * n_words // (left_count * right_count)
        == 2999
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(spark.createDataFrame(rows, SCHEMA), shards=1).isEmpty()


def test_multi_stage_aggregation_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(tallies, "FAN_OUT", 3)

    def count_batch(batch):
        keys = [f"key {value % 700}".encode() for value in batch["id"].to_pylist()]
        yield pa.table({"key": keys, "n": batch["id"]})

    totals = tallies.aggregate_counts(
        spark.range(2**40, 2**40 + 5000), count_batch, 20 * tallies.KEYS_PER_GROUP
    )
    expected = Counter()
    for value in range(2**40, 2**40 + 5000):
        expected[f"key {value % 700}"] += value
    assert_same_rows(totals, expected.items())


def test_report_matches_brute_force(spark, sample_dir):
    expected = list(
        brute_force_collocations(
            read_parquet_rows(sample_dir, columns=("lang", "text")), 100, top=2000
        )
    )
    assert expected
    assert_same_rows(queries.collocations(spark, sample_dir), expected)
