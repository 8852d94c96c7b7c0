"""Test the report queries on the sample tables against brute-force implementations of their operators."""

import hashlib
import zlib
from urllib.parse import urlsplit

import numpy as np

from tablelens.llm import queries
from tests.llm import (
    test_decontamination,
    test_jaccard_join,
    test_pii,
    test_quality,
    test_substring_dedup,
    test_suffix_dedup,
    test_warc,
)
from tests.llm.support import assert_same_rows, read_parquet_rows
from tests.support import get_physical_plan


def sha256_hex(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_repeated_passages(spark, sample_dir):
    reference_rows = test_substring_dedup.brute_force_substring_dedup(
        read_parquet_rows(sample_dir), 35
    )
    expected = [
        (doc_id, n_words, len(removed), sha256_hex(kept_text))
        for doc_id, n_words, removed, kept_text in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_seen_strings(spark, sample_dir):
    reference_rows = test_suffix_dedup.brute_force_suffix_dedup(
        read_parquet_rows(sample_dir), 50
    )
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in reference_rows
    ]
    assert_same_rows(queries.seen_strings(spark, sample_dir), expected)


def test_near_duplicates(spark, sample_dir):
    expected = [
        row[:3]
        for row in test_jaccard_join.brute_force_jaccard_join(
            read_parquet_rows(sample_dir)
        )
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_benchmark_overlap_uses_no_python_udfs(spark, sample_dir):
    items = read_parquet_rows(sample_dir, "benchmark", ["item_id", "text"])
    expected = [
        (
            doc_id,
            n_words,
            len(matched_positions),
            len(item_ids),
            sha256_hex(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, n_words, matched_positions, item_ids, contaminated in test_decontamination.brute_force_contamination(
            read_parquet_rows(sample_dir), items
        )
    ]
    report_df = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(report_df, expected)
    assert "Python" not in get_physical_plan(report_df)


def test_archived_pages(spark, sample_dir):
    expected = test_warc.brute_force_warc_records(
        read_parquet_rows(sample_dir, "pages", ["page_id", "html"])
    )
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


def test_url_verdicts(spark, sample_dir):
    urls = dict(read_parquet_rows(sample_dir, "pages", ["page_id", "url"]))
    report_df = queries.url_verdicts(spark, sample_dir)
    for row in report_df.collect():
        _, host, path, *_ = urlsplit(urls.pop(row.page_id) or "")
        suffixes = [
            ".".join(host.split(".")[start:]) + path
            for start in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if any(suffix.startswith(rule) for suffix in suffixes)
        ]
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )
    assert not urls


def test_language_predictions(spark, sample_dir):
    labels = dict(read_parquet_rows(sample_dir, columns=["doc_id", "lang"]))
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    eval_rows = [
        row for row in rows if row.held_out and labels[row.doc_id] and row.score
    ]
    assert (
        len(eval_rows) > len(rows) / 5
        and np.mean([row.lang_pred == labels[row.doc_id] for row in eval_rows]) > 0.98
    )


def test_quality_verdicts(spark, sample_dir):
    report_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        report_df.select(test_quality.COUNT_COLUMNS),
        test_quality.brute_force_quality_metrics(read_parquet_rows(sample_dir)),
    )
    assert report_df.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(
        report_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in read_parquet_rows(sample_dir, "labels", ["doc_id", "quality"])
        if row[0] in kept_by_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_id[doc_id] for doc_id, quality in labels if quality == label]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.05


def test_personal_data(spark, sample_dir):
    texts = dict(read_parquet_rows(sample_dir))
    for doc_id, *counts, digest, reported_spans in queries.personal_data(
        spark, sample_dir
    ).collect():
        spans = sorted(
            test_pii.brute_force_pii_spans(texts.pop(doc_id) or ""),
            key=lambda span: span[1],
        )
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            [span[0] for span in spans].count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256_hex(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(reported_spans.split(","))
    assert not texts


def test_piece_encodings(spark, sample_dir):
    report_df = queries.piece_encodings(spark, sample_dir).select(
        "doc_id", "round_trip"
    )
    assert_same_rows(
        report_df, [(doc_id, True) for doc_id, _ in read_parquet_rows(sample_dir)]
    )
