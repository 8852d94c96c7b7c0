import math
import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import language_id
from tablelens.llm.arrays import GOLDEN_GAMMA
from tablelens.llm.language_id import LanguageModel, build_codebook
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_same_rows,
    documents,
)


def generate_synthetic_text(rng, language, n_words):
    """Generate text in a synthetic language that uses 12 of 40 syllables. Language 0 is Cyrillic, 1 Greek, the rest Latin."""
    consonants, vowels = {0: ("бвгджзкл", "аеиоу"), 1: ("βγδζθκλμ", "αειου")}.get(
        language, ("bdgklmnr", "aeiou")
    )
    syllables = random.Random(language).sample(
        [consonant + vowel for consonant in consonants for vowel in vowels], 12
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = [*range(9), 2, 2, 2] * 60
    rows = [
        (f"l{language}", generate_synthetic_text(rng, language, rng.randint(3, 60)))
        for language in languages
    ]
    return LanguageModel.fit(
        labelled(spark, [*rows, (None, "ba"), ("xx", None), ("xx", "42")]),
        calibration_rows=40,
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (5, 8), (9, 8), (100, 9)]
)
def test_codebook_meets_min_hamming_distance_and_has_no_constant_bits(
    n_languages, distance
):
    codebook = build_codebook(n_languages)
    distances = (codebook[:, None] != codebook).sum(axis=2)
    assert (
        distances[np.triu_indices(n_languages, 1)].min() >= distance
        and (np.ptp(codebook, axis=0) == 2).all()
    )


def test_identifies_unseen_texts_regardless_of_case(spark, model):
    rng = random.Random(1)
    rows = [
        (
            language,
            rng.choice([str, str.upper])(generate_synthetic_text(rng, language, 25)),
        )
        for language in [*range(9)] * 30
    ]
    predictions = model.predict(documents(spark, rows)).collect()
    assert model.languages == [f"l{language}" for language in range(9)]
    assert (
        np.mean(
            [
                row.lang_pred == f"l{row.doc_id}" and not row.ambiguous
                for row in predictions
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_decode_corrects_bit_errors_and_scores_ties_equally(model):
    corrupted_margins = 5.0 * model.code
    corrupted_margins[:, :3] *= -1
    assert model.decode(corrupted_margins).argmax(axis=1).tolist() == list(range(9))
    first, second, *others = model.decode(2.5 * (model.code[:1] + model.code[1:2]))[0]
    assert first == pytest.approx(second, rel=0.05) and min(first, second) > max(others)


def test_edge_cases_and_very_long_texts(spark, model):
    rng = random.Random(2)
    long_text = f"{generate_synthetic_text(rng, 3, 2000)} {generate_synthetic_text(rng, 4, 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "42 + 7 = 49 😀"),
        (4, "完全に知らない文字だけの文章"),
        (5, long_text),
        (6, long_text),
    ]
    predictions = {
        row.doc_id: row[2:] for row in model.predict(documents(spark, rows)).collect()
    }
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0, True)
    assert (
        predictions[4][0] != "und"
        and predictions[4][2]
        and predictions[5] == predictions[6]
        and predictions[5][0] == "l4"
    )


def test_fit_with_one_or_zero_languages(spark):
    docs = documents(spark, [(1, "word"), (2, None)])
    one_language_df, no_language_df = (
        LanguageModel.fit(labelled(spark, rows)).predict(docs).drop("text")
        for rows in ([("en", "a")], [])
    )
    assert_same_rows(one_language_df, [(1, "en", 1, False), (2, "und", 0, True)])
    assert_same_rows(no_language_df, [(1, "und", 0, True), (2, "und", 0, True)])


def test_three_hundred_languages(spark):
    rng = random.Random(3)
    model = LanguageModel.fit(
        labelled(
            spark,
            [
                (f"l{n}", generate_synthetic_text(rng, n, 150))
                for n in [*range(300)] * 3
            ],
        )
    )
    predictions = model.predict(
        documents(spark, [(n, generate_synthetic_text(rng, n, 80)) for n in range(300)])
    ).collect()
    assert (
        len(model.languages) == 300
        and np.mean([row.lang_pred == f"l{row.doc_id}" for row in predictions]) > 0.98
    )


def test_margins_and_decoding_match_brute_force(spark, monkeypatch):
    def hash_ngrams(text):
        data = re.sub(rb"[^a-z\x80-\xFF]+", b" ", f" {text.lower()} ".encode())
        ngrams = [
            data[start : start + length]
            for length in (2, 3, 5)
            for start in range(len(data) - length + 1)
        ]
        return [
            int.from_bytes(ngram, "little") * int(GOLDEN_GAMMA) % 2**64 >> 46
            for ngram in ngrams
        ], 3 * len(data) + 30

    def compute_margin(text, code_column):
        def log_rate(bucket, sign):
            return math.log(
                fmean(
                    lang_counts[bucket] / lang_counts.total()
                    for lang_counts, bit in zip(counts, code_column)
                    if bit == sign
                )
                + 1e-6
            )

        buckets, normalizer = hash_ngrams(text)
        return (
            sum(log_rate(bucket, 1) - log_rate(bucket, -1) for bucket in buckets)
            / normalizer
        )

    monkeypatch.setattr(language_id, "SLICE_BYTES", 50)
    rng = random.Random(4)
    counts = [Counter() for _ in range(4)]
    rows = [
        (language, generate_synthetic_text(rng, language, 30))
        for language in [0, 1, 2, 3] * 8
    ]
    for language, text in rows:
        counts[language].update(hash_ngrams(text)[0])
    model = LanguageModel.fit(
        labelled(spark, [(f"l{language}", text) for language, text in rows])
    )
    texts = [
        f"{generate_synthetic_text(rng, n % 5, 1 + n).title()}, 7 {generate_synthetic_text(rng, 2, 2)}!"
        for n in range(20)
    ]
    raw_margins = np.array(
        [
            [compute_margin(text, code_column) for code_column in model.code.T]
            for text in texts
        ]
    )
    margins, _ = model.margins(pa.array(texts))
    scales = (margins * raw_margins).sum(axis=0) / (raw_margins * raw_margins).sum(
        axis=0
    )
    assert (scales > 0).all() and margins == pytest.approx(
        raw_margins * scales, abs=1e-4
    )

    for row in model.predict(documents(spark, list(enumerate(texts)))).collect():
        doc_margins = raw_margins[row.doc_id] * scales
        losses = [
            bit_weights @ np.log1p(np.exp(-codeword * doc_margins))
            for codeword, bit_weights in zip(model.code, model.trust)
        ]
        probabilities = np.exp(np.negative(losses)) / np.exp(np.negative(losses)).sum()
        assert (row.lang_pred, row.score) == (
            f"l{probabilities.argmax()}",
            pytest.approx(probabilities.max(), abs=1e-4),
        )


def test_empty_tables_and_extra_columns(spark, model):
    assert model.predict(documents(spark, [])).count() == 0
    assert_extra_columns_preserved(
        documents(spark, EDGE_CASE_ROWS), model.predict, "score"
    )
