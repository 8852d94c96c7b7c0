import random
import struct
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat
from sentencepiece import SentencePieceProcessor

from tablelens.llm import pieces as encoder
from tablelens.llm.pieces import Vocabulary, nbest_segmentations
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def write_unigram_model(path):
    """Write a synthetic SentencePiece unigram model, encoding the protobuf fields manually, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(name, score, piece_type):
        return encode_field(
            1,
            encode_field(1, name.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    strings = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abé", repeat=size)
    ]
    names = ["▁", *strings, *(f"▁{string}" for string in strings)]
    pieces = [
        encode_piece(name, -rng.uniform(1, 9), 1)
        for name in names
        if len(name) == 1 or rng.random() < 0.6
    ]
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    path.write_bytes(
        b"".join(
            [
                encode_piece("<unk>", 0, 2),
                encode_piece("<s>", 0, 3),
                encode_piece("</s>", 0, 3),
                *pieces,
                keep_whitespace_spec,
            ]
        )
    )
    return str(path)


def collect_n_best_segmentations(spark, vocabulary, texts, n_best):
    encoded_df = vocabulary.encode(documents(spark, list(enumerate(texts))), n_best)
    scores = concat(array("score"), "alternatives.score")
    return encoded_df.select(
        "text", nbest_segmentations(col("ids"), col("alternatives")), scores
    ).collect()


def enumerate_segmentations(vocabulary, text):
    if not text:
        yield 0.0, []
    prefixes = [
        (end, vocabulary.ids.get(text[:end].encode()))
        for end in range(1, len(text) + 1)
    ]
    for end, piece_id in prefixes:
        if piece_id is not None or end == 1:
            score = (
                vocabulary.fallback_score
                if piece_id is None
                else vocabulary.scores[piece_id]
            )
            ids = (
                vocabulary.fallback[list(text[0].encode())].tolist()
                if piece_id is None
                else [piece_id]
            )
            yield from (
                (score + suffix_score, ids + suffix_ids)
                for suffix_score, suffix_ids in enumerate_segmentations(
                    vocabulary, text[end:]
                )
            )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    rng = random.Random(1)
    model = SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choices("aabbé  ", k=rng.randint(1, 40))) for _ in range(150)]
    for text, segmentations, scores in collect_n_best_segmentations(
        spark, Vocabulary.load(path), texts, 6
    ):
        expected = [
            sum(map(model.get_score, ids)) for ids in model.nbest_encode_as_ids(text, 6)
        ]
        assert scores == pytest.approx(expected, abs=1e-3) and len(
            set(map(tuple, segmentations))
        ) == len(segmentations)
        assert [
            sum(map(model.get_score, ids)) for ids in segmentations
        ] == pytest.approx(scores)
        assert {model.decode(ids) for ids in segmentations} == {text}
    assert collect_n_best_segmentations(spark, Vocabulary.load(path), ["ab中a"], 1)[0][
        1
    ] == [model.encode("ab中a")]


def test_n_best_search_matches_brute_force(spark, vocabulary):
    texts = [
        "a",
        "the theater",
        "so so so so",
        "x  y\n\tz",
        "naïve 𓀀é",
        "12 ▁<s>",
        "xxxxxxxxxx",
        "\n",
    ]
    for text, segmentations, scores in collect_n_best_segmentations(
        spark, vocabulary, texts, 12
    ):
        score_by_segmentation = {
            tuple(ids): score
            for score, ids in enumerate_segmentations(vocabulary, f" {text}")
        }
        assert scores == pytest.approx(
            sorted(score_by_segmentation.values(), reverse=True)[:12]
        )
        assert [
            score_by_segmentation.pop(tuple(ids)) for ids in segmentations
        ] == pytest.approx(scores)


def test_encode_decode_round_trips_arbitrary_text(spark, vocabulary):
    rng = random.Random(2)
    random_unicode = "".join(
        chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)]))
        for _ in range(5000)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_unicode),
        (2, "x" * 30_000),
        (3, " " * 500),
        (4, "the quick brown fox " * 150_000),
    ]
    encoded_df = vocabulary.encode_and_check(documents(spark, rows))
    results = encoded_df.select(
        "doc_id", "text", "round_trip", vocabulary.decode(col("ids")), F.hash("ids")
    ).collect()
    assert len(results) == len(rows) and all(
        round_trip and decoded == (text or "")
        for _, text, round_trip, decoded, _ in results
    )
    assert len({(text, ids_hash) for _, text, _, _, ids_hash in results}) == len(
        {text for _, text in rows}
    )


def test_lattice_size_does_not_affect_results(spark, vocabulary, monkeypatch):
    rng = random.Random(3)
    texts = [
        " ".join(generate_words(rng, length)) + " the theater 𓀀"
        for length in (1, 5, 40, 2000)
    ]
    expected = sorted(collect_n_best_segmentations(spark, vocabulary, texts, 6))
    monkeypatch.setattr(encoder, "LATTICE_BYTES", 500)
    assert sorted(collect_n_best_segmentations(spark, vocabulary, texts, 6)) == expected


def test_decode_handles_empty_special_and_invalid_ids(spark, vocabulary):
    id_lists = [
        None,
        [],
        [1, vocabulary.ids[b" the"], 2],
        [0, None, -5, 10**6],
        [vocabulary.fallback.item(0xC3)],
    ]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).select(vocabulary.decode(col("ids")))
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "",
        "the",
        "⁇  ⁇  ⁇  ⁇ ",
        "�",
    ]


def test_empty_tables_and_extra_columns(spark, vocabulary):
    assert vocabulary.encode(documents(spark, [])).count() == 0
    assert vocabulary.encode(documents(spark, [(1, None)])).first()[2:] == ([], 0, [])
    assert_extra_columns_preserved(
        documents(spark, EDGE_CASE_ROWS), vocabulary.encode_and_check, "ids"
    )
