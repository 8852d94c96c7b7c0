"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelens.llm import skip_chain
from tablelens.llm.pii import detect_pii, fit_tagger, find_pattern_spans
from tablelens.llm.pii_examples import generate_synthetic_examples
from tablelens.llm.skip_chain import Graph, Lexicon, SkipChainCrf, Tokens
from tests.llm import sentences
from tests.llm.support import EDGE_CASE_ROWS, assert_extra_columns_preserved, documents

PII_FRAGMENTS = [
    *"a_@.-+ (0",
    "b.c",
    "0255",
    "256",
    "1.2.",
    "4111 1111",
    "1111-1111",
    "+1 (017) 555-77",
]


def brute_force_pii_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        doubled = [
            2 * digit if position % 2 else digit
            for position, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def tagger(corpus):
    return fit_tagger(corpus)


def mask_texts(spark, tagger, *texts):
    masked_df = detect_pii(
        documents(spark, list(enumerate(texts)), partitions=1), tagger
    )
    return [row.masked_text for row in sorted(masked_df.collect())]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS)))
def test_pattern_spans_match_brute_force(parts):
    assert find_pattern_spans("".join(parts)) == brute_force_pii_spans("".join(parts))


@pytest.mark.parametrize(("skips", "tolerance"), [([], 1e-4), ([(1, 4)], 0.03)])
def test_belief_propagation_is_exact_on_chain_and_approximate_on_loopy_graph(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    model = SkipChainCrf(
        ["a", "b"], Lexicon.of([]), rng.normal(size=(6, 3)), rng.normal(size=(3, 3, 3))
    )
    graph = Graph(np.zeros(6, bool), [tuple(np.array(skips, int).reshape(-1, 2).T)])
    exact_marginals = np.zeros((3, 6))
    for labels in product(range(3), repeat=6):
        score = (
            model.weights[range(6), labels].sum()
            + model.affinities[0][labels[:-1], labels[1:]].sum()
        )
        exact_marginals[labels, range(6)] += np.exp(
            score + sum(model.affinities[1][labels[i], labels[j]] for i, j in skips)
        )
    assert model.propagate(model.weights.T, graph)[0] == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=0), abs=tolerance
    )


def test_skip_edges_improve_held_out_recall(corpus, tagger):
    examples = generate_synthetic_examples(corpus, 600, seed=7).collect()
    tokens = Tokens(texts := [example.text for example in examples])
    expected = tokens.labels([example.spans for example in examples], tagger.kinds)
    predicted, chain_predicted = (
        tokens.labels(tagger.tag(texts, skips=skips), tagger.kinds)
        for skips in (True, False)
    )
    recall, chain_recall = (
        np.mean(labels[expected > 0] == expected[expected > 0])
        for labels in (predicted, chain_predicted)
    )
    assert (
        np.mean(expected[predicted > 0] > 0) > 0.9
        and recall > 0.8
        and recall > chain_recall + 0.1
    )


@pytest.mark.parametrize(
    "annotated",
    [sentences.ANNOTATED_SENTENCES, sentences.EXTRA_ANNOTATED_SENTENCES],
    ids=["some", "more"],
)
def test_detects_names_in_handwritten_sentences(tagger, annotated):
    texts = [re.sub("[][]", "", sentence) for sentence in annotated]
    expected = {
        (index, name)
        for index, sentence in enumerate(annotated)
        for name in re.findall(r"\[(.*?)]", sentence)
    }
    spans = tagger.tag(texts)
    predicted = {
        (index, text[start:end])
        for index, text in enumerate(texts)
        for _, start, end in spans[index]
    }
    assert len(texts) >= 100 and len(expected & predicted) >= 0.8 * max(
        len(expected), len(predicted)
    )


def test_salutations_isbns_and_timestamps_are_not_masked(spark, tagger):
    texts = [
        "Dear Customer, please contact Support.",
        "see ISBN 9783161484100 or 978-0-306-40615-7",
    ]
    texts += ["it was sent at 1712345678901 and lost"]
    assert mask_texts(spark, tagger, *texts) == texts


def test_chunking_long_text_does_not_affect_spans(corpus, tagger, monkeypatch):
    texts = [
        "",
        " ".join(
            example.text
            for example in generate_synthetic_examples(corpus, 200, seed=8).collect()
        ),
        "Mr. Short",
    ]
    unchunked_spans = tagger.tag(texts)
    monkeypatch.setattr(skip_chain, "STRETCH_CHARACTERS", 997)
    monkeypatch.setattr(skip_chain, "CONTEXT_CHARACTERS", 500)
    assert len(unchunked_spans[1]) > 1000 and tagger.tag(texts) == unchunked_spans


def test_label_propagates_to_distant_mentions_but_not_across_documents(spark, tagger):
    filler = " and that is the end of it." * 300
    text = f"I met Dr. Okafor at noon{filler} Okafor was late, as was OKAFOR."
    assert mask_texts(spark, tagger, text, "Okafor was late.") == [
        re.sub("(?i)okafor", "[NAME]", text),
        "Okafor was late.",
    ]


def test_masking_edge_cases_and_very_long_texts(spark, tagger):
    cases = {
        None: None,
        "": "",
        "😀 é jo.1@mail.example.com, 10.0.0.255 or +1 (017) 555-7713": "😀 é [EMAIL], [IP] or [PHONE]",
        "pay 4111 1111 1111 1111 to 4111111111111112 in 2024": "pay [CARD] to [ACCOUNT] in 2024",
        "so password=9855ae4fa49702326c and ZQXKSJDZWJNP6ZRYWK44 too": "so password=[SECRET] and [SECRET] too",
        "both +378282246310005 at once": "both [PHONE] at once",
        'the token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" is': 'the token = "[SECRET]" is',
        "x" * 300_000
        + " @ "
        + "of the " * 100_000
        + "a@b.cc": "x" * 300_000
        + " @ "
        + "of the " * 100_000
        + "[EMAIL]",
    }
    assert mask_texts(spark, tagger, *cases) == list(cases.values())
    assert find_pattern_spans("0" * 200_000 + "1.2.3.4 " + "9" * 200_000) == [
        ("ip", 0, 200_007)
    ]


def test_tagger_masks_phone_numbers_missed_by_regex_but_not_other_numbers(
    spark, tagger
):
    cases = {
        "so call (212) 555-0147 at noon": "so call [TELEPHONE] at noon",
        "it was 415-555-0132 that rang": "it was [TELEPHONE] that rang",
        "and +1 (843) 555-0172 192.168.10.20 too": "and [TELEPHONE] [IP] too",
    }
    non_pii_texts = [
        "it opened on 2021-03-14 with 350 seats",
        "see version 4.0 of the text",
        "in 1998 it had 12000 cows",
    ]
    assert mask_texts(spark, tagger, *cases, *non_pii_texts) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_empty_tables_and_extra_columns(spark, tagger):
    assert detect_pii(documents(spark, [])).count() == 0
    assert_extra_columns_preserved(
        documents(spark, EDGE_CASE_ROWS), lambda docs: detect_pii(docs, tagger), "spans"
    )
