import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import crc32, lit

from tablelens.llm import quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    assert_extra_columns_preserved,
    assert_same_rows,
    documents,
    generate_repetitive_rows,
)
from tests.support import assert_rows_equal

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(rows):
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = sum(map((text or "").count, "#*$%&|<>"))
        base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, base_failed


def brute_force_verdicts(rows):
    """Return (doc_id, kept) for each measured row, using quartiles of values rounded to their sketch bucket midpoints."""
    passing_rows = [row for row in rows if not row.base_failed]
    kept_ids = {row.doc_id for row in passing_rows}
    ratio = quality.BUCKET_RATIO
    for signal in quality.SIGNALS:
        values_by_scope = defaultdict(list)
        for row in passing_rows:
            bucket = math.ceil(
                math.log(max(row[signal.counted] / row[signal.per], 1e-6), ratio)
            )
            for depth in range(3):
                values_by_scope[(row.lang, row.source)[:depth]].append(
                    ratio**bucket * 2 / (ratio + 1)
                )
        quartiles = {
            scope: np.quantile(values, [0.25, 0.75], method="inverted_cdf")
            for scope, values in values_by_scope.items()
        }
        for row in passing_rows:
            smoothed = quartiles[()]
            for scope in ((row.lang,), (row.lang, row.source)):
                smoothed = np.average(
                    [smoothed, quartiles[scope]],
                    axis=0,
                    weights=[20**2, len(values_by_scope[scope]) ** 2],
                )
            margin = 4 * max(smoothed[1] - smoothed[0], signal.least_spread)
            value = row[signal.counted] / row[signal.per]
            upper_bound = min(
                smoothed[1] + margin,
                min(quartiles[()][0], quartiles[(row.lang,)][0]) + signal.leeway,
            )
            if value > upper_bound or (
                value < smoothed[0] - margin and not signal.may_be_low
            ):
                kept_ids.discard(row.doc_id)
    return [(row.doc_id, row.doc_id in kept_ids) for row in rows]


def generate_synthetic_text(rng, word_length=5, symbols=0.0):
    words = [
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 2 * word_length - 2)))
        for _ in range(80)
    ]
    return " ".join(word + "#" * (rng.random() < symbols) for word in words)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with a plain-text source, a symbol-heavy source, a language with long words, and a few outliers."""
    rng = random.Random(0)
    rows = [("usual", "en", "news", generate_synthetic_text(rng)) for _ in range(400)]
    rows += [
        ("usual", "en", "code", generate_synthetic_text(rng, symbols=0.5))
        for _ in range(60)
    ]
    rows += [
        ("usual", "fi", None, generate_synthetic_text(rng, word_length=11))
        for _ in range(60)
    ]
    rows += [
        ("symbols", "en", source, generate_synthetic_text(rng, symbols=0.3))
        for source in ("news", "tiny")
    ]
    rows += [
        ("word_length", "en", "news", generate_synthetic_text(rng, 11)),
        ("word_length", "fi", None, generate_synthetic_text(rng)),
    ]
    rows += [("usual", None, None, generate_synthetic_text(rng))]
    return spark.createDataFrame(
        rows, "expected string, lang string, source string, text string"
    )


def test_counts_match_brute_force(spark):
    rows = [
        *generate_repetitive_rows(1),
        (1, "a b\na b\n \n \na b\r\n<#>|"),
        (2, "a a a"),
        (3, "a a a a"),
    ]
    rows += [(4, " ".join(str(i * i % 9973) for i in range(60_000)))]
    assert_same_rows(
        quality.measure(documents(spark, rows)).select(COUNT_COLUMNS),
        brute_force_quality_metrics(rows),
    )


def test_thresholds_adapt_to_language_and_source(corpus):
    for row in quality.assess_quality(corpus).collect():
        assert (row.kept, row.violations) == (
            (True, []) if row.expected == "usual" else (False, [row.expected])
        )


@pytest.mark.parametrize(
    ("size", "lang"), [(49, "en"), (50, "en"), (500, "en"), (500, "xx")]
)
def test_noise_only_source_is_dropped_at_any_size(spark, corpus, size, lang):
    rng = random.Random(size)
    texts = [
        " ".join("".join(rng.choices("#*$%&|<>@!~^", k=5)) for _ in range(80))
        for _ in range(size)
    ]
    noise_df = spark.createDataFrame(
        [("noise", lang, "junk", text) for text in texts], corpus.schema
    )
    assessed_df = quality.assess_quality(corpus.union(noise_df)).filter(
        "expected IN ('usual', 'noise')"
    )
    assert_same_rows(
        assessed_df.select("expected", "kept").distinct(),
        [("usual", True), ("noise", False)],
    )


def test_verdicts_match_brute_force(spark, sample_dir):
    assessed_df = quality.assess_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), keep_text=False
    )
    assert_same_rows(
        assessed_df.select("doc_id", "kept"),
        brute_force_verdicts(assessed_df.collect()),
    )


def test_thresholds_are_inclusive(spark):
    texts = [
        (n, " ".join(f"w{index}" + "#" * (index < n) for index in range(64)))
        for n in (16, 17)
    ]
    thresholds_sql = "map('symbols', named_struct('low', 0D, 'high', 0.25D))"
    thresholds_df = spark.sql(
        f"SELECT CAST(array() AS array<string>) AS scope, {thresholds_sql} AS fences"
    )
    assessed_df = quality.apply_thresholds(
        quality.measure(documents(spark, texts)), thresholds_df, groups=()
    )
    assert_same_rows(assessed_df.select("doc_id", "kept"), [(16, True), (17, False)])


def test_sketches_merge_exactly_and_give_quartiles_within_one_percent(corpus):
    metrics_df = quality.measure(corpus)
    partial_sketches = [
        quality.build_sketches(metrics_df.filter(crc32("text") % 3 == partition))
        for partition in range(3)
    ]
    assert_rows_equal(
        quality.merge_sketches(*partial_sketches), quality.build_sketches(metrics_df)
    )

    estimated = (
        quality.compute_quartiles(quality.build_sketches(metrics_df, ()))
        .filter("signal = 'word_length'")
        .first()
    )
    lengths = [row.word_chars / row.n_words for row in metrics_df.collect()]
    exact = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert [estimated.q1, estimated.q3] == pytest.approx(exact, rel=0.01)


def test_empty_tables_and_extra_columns(spark):
    def create_input_df(rows):
        return documents(spark, rows).withColumns(
            {"lang": lit(None), "source": lit("web")}
        )

    assert quality.assess_quality(create_input_df([])).count() == 0
    assert (
        quality.assess_quality(create_input_df(EDGE_CASE_ROWS)).filter("kept").count()
        == 0
    )
    assert_extra_columns_preserved(
        create_input_df(EDGE_CASE_ROWS), quality.assess_quality, "kept"
    )
