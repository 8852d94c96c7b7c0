import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm.arrays import TextBuffer
from tablelens.llm.queries import URL_RULES as RULES
from tablelens.llm.url_filter import (
    MarkovChains,
    UrlModel,
    filter_urls,
    apply_url_rules,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_same_rows,
    documents,
)

# All hosts are made up for the tests.
URL_CASES = [
    (
        "https://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, None),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("x://É.com/de/\n/a://b", "É.com", "/de/\n/a://b", "com/de/", "block"),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


@pytest.fixture(params=["shipped", "joined"])
def either_plan(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr("tablelens.llm.url_filter.MAX_SHIPPED_GRAMS", -1)


def pages(spark, urls):
    return documents(spark, [(None, url) for url in urls]).toDF("page_id", "url")


def generate_synthetic_url(rng, is_spam):
    words = (
        "casino win pills free bets news"
        if is_spam
        else "library news science wiki free"
    ).split()
    return f"https://{'-'.join(rng.choices(words, k=2))}.example/{rng.randrange(10**5)}"


def compute_witten_bell_score(training_urls, url, order):
    def extract_ngrams(text):
        padded = b"\xfe" * order + text.encode() + b"\xff"
        return [
            [padded[pos - context_len : pos + 1] for context_len in range(order + 1)]
            for pos in range(order, len(padded))
        ]

    counts = Counter(
        ngram
        for text in training_urls
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    log_likelihood = 0
    for ngrams in extract_ngrams(url):
        probability = 1 / 256
        for ngram in ngrams:
            if successor_counts := [
                count
                for candidate, count in counts.items()
                if candidate[:-1] == ngram[:-1]
            ]:
                probability = (counts[ngram] + len(successor_counts) * probability) / (
                    sum(successor_counts) + len(successor_counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url.encode()) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    assert_same_rows(
        apply_url_rules(pages(spark, [case[0] for case in URL_CASES]), RULES).drop(
            "page_id"
        ),
        URL_CASES,
    )


def test_log_ratios_match_reference_implementation(spark, either_plan):
    rng = random.Random(0)
    accepted_urls, rejected_urls = (
        [generate_synthetic_url(rng, is_spam) for _ in range(25)] * 2
        for is_spam in (False, True)
    )
    train_df = spark.createDataFrame(
        [(url, url in rejected_urls) for url in accepted_urls + rejected_urls],
        "url string, rejected boolean",
    )
    model = UrlModel.fit(train_df, order=3)
    query_urls = [accepted_urls[0], rejected_urls[0], rejected_urls[0], "ftp://ünseen"]
    scored_rows = (
        model.score(pages(spark, query_urls)).select("url", "log_ratio").collect()
    )
    assert sorted(url for url, _ in scored_rows) == sorted(query_urls)
    for url, log_ratio in scored_rows:
        assert log_ratio == pytest.approx(
            compute_witten_bell_score(rejected_urls, url, 3)
            - compute_witten_bell_score(accepted_urls, url, 3)
        )


def test_model_retains_all_ngrams_and_is_accurate_and_calibrated_on_unseen_urls(spark):
    rng = random.Random(1)
    rows = [
        (generate_synthetic_url(rng, is_spam), is_spam)
        for is_spam in rng.choices([False, True], [3, 1], k=6000)
    ]
    train_df, test_df = (
        spark.createDataFrame(split, "url string, rejected boolean")
        for split in (rows[:4000], rows[4000:])
    )
    model = UrlModel.fit(train_df)
    ngram_counts = model.counts.toArrow()
    for class_name, rejected in (("accepted", False), ("rejected", True)):
        n_positions = sum(
            len(url) + 1 for url, is_spam in rows[:4000] if is_spam == rejected
        )
        assert ngram_counts[class_name].to_numpy().sum() == n_positions * (
            model.order + 1
        )

    labels, block_probs = np.array(
        model.score(test_df).select("rejected", "block_probability").collect()
    ).T
    assert np.mean((block_probs > 0.5) == labels) > 0.95
    assert block_probs.mean() == pytest.approx(labels.mean(), abs=0.02)

    continuations = TextBuffer.of(
        pa.array([b"https://ne" + bytes([byte]) for byte in range(256)])
    )
    transition_probs = np.exp(
        MarkovChains(model.order, ngram_counts).log_chances(continuations)
    )
    assert transition_probs.reshape(2, 256, -1)[:, :, -2].sum(axis=1) == pytest.approx(
        [1, 1]
    )


def test_rules_take_precedence_and_model_classifies_unmatched_urls(spark, either_plan):
    urls = [
        f"http://shop{i}.com/{lang}/page" for i in range(60) for lang in ("fr", "de")
    ]
    edge_case_urls = [
        None,
        "",
        "http://a.net/de/page",
        "http://a.net/fr/page",
        "http://a.com/fr/" + "m/de/pa" * 200_000,
    ]
    verdicts = dict(
        filter_urls(pages(spark, urls + edge_case_urls), RULES)
        .select("url", "verdict")
        .collect()
    )
    assert [verdicts[url] for url in edge_case_urls] == [
        "allow",
        "allow",
        "block",
        "allow",
        "allow",
    ]


def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(spark):
    verdicts_df = filter_urls(
        pages(spark, ["http://a.com/de/", "http://a.net/de/"]), RULES
    )
    assert_same_rows(
        verdicts_df.select("verdict", "block_probability"),
        [("block", 0.5), ("allow", 0.5)],
    )
    assert filter_urls(pages(spark, ["http://a.net/"]), {}).first().verdict == "allow"


def test_empty_tables_and_extra_columns(spark, either_plan):
    assert filter_urls(pages(spark, []), RULES).count() == 0
    assert_extra_columns_preserved(
        pages(spark, [case[0] for case in URL_CASES]),
        lambda df: filter_urls(df, RULES),
        "verdict",
    )
