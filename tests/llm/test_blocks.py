"""Tests for direct and multi-hop exchanges between blocks and shards."""

from collections import Counter

import numpy as np
import pytest

from tablelens.llm import blocks
from tablelens.llm.arrays import mix64
from tablelens.llm.blocks import (
    BlockedCorpus,
    make_count_reducer,
    read_counts,
    request_counts,
)
from tests.llm import test_substring_dedup
from tests.llm.support import assert_same_rows, documents, generate_repetitive_rows


@pytest.mark.parametrize(("fan_out", "hops"), [(blocks.FAN_OUT, 1), (8, 2), (4, 3)])
def test_multi_hop_exchange_batches_requests_and_returns_all_responses(
    spark, monkeypatch, fan_out, hops
):
    doc_ids = np.random.default_rng(0).integers(0, 5000, 12_000).tolist()
    message_counts = []
    original_deliver = blocks._deliver
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    monkeypatch.setattr(
        blocks,
        "_deliver",
        lambda messages_df, *args: message_counts.append(messages_df.count())
        or original_deliver(messages_df, *args),
    )

    def hash_doc_ids(block):
        return mix64(block.table["doc_id"].to_numpy().astype(np.uint64))

    corpus = BlockedCorpus.of(
        documents(spark, [(doc_id, "") for doc_id in doc_ids]), block_bytes=3200
    )
    corpus_with_counts = corpus.exchange(
        lambda block: request_counts(hash_doc_ids(block)), make_count_reducer()
    )
    result_df = corpus_with_counts.annotate(
        lambda block: [read_counts(block, hash_doc_ids(block))[0][:, 0]], "n long"
    )
    expected_counts = Counter(doc_ids)
    assert_same_rows(
        result_df.select("doc_id", "n"),
        [(doc_id, expected_counts[doc_id]) for doc_id in doc_ids],
    )
    assert len(message_counts) == hops and (len(doc_ids) / max(message_counts) > 5) == (
        hops > 1
    )


def test_substring_dedup_matches_brute_force_with_multi_hop_exchange(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    test_substring_dedup.assert_matches_brute_force(
        spark, generate_repetitive_rows(3), 6, block_bytes=2000
    )
