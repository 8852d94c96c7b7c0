"""Small synthetic corpora and assertion helpers for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tablelens.llm.arrays import MIX_MULTIPLIERS, hash_spans, mix64

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "ÉCOLE école   中文 😀 \x00 \x1f İ ΟΔΟΣ ▁"),
    (None, "a row without an id, and some more words to it"),
    (None, "a row without an id, and some more words to it"),
    (9006, "the very same row comes twice in this table, id and all"),
    (9006, "the very same row comes twice in this table, id and all"),
    (9006, "and a third row has that id with another text"),
    (None, None),
]

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "block",
    "node",
    "salt",
    "_salt",
    "_splits",
    "_spare_0",
    "words",
    "key",
    "scope",
    "a.b",
    "c`d",
]


def documents(spark, rows, partitions=3):
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def read_parquet_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 10**6
        )
    return words


def generate_repetitive_rows(seed: int, n_docs: int = 80):
    """Generate documents that mix random words, shared passage fragments, repeated characters and repeated n-grams."""
    rng = random.Random(seed)
    passages = [generate_words(rng, 90, vocab_size) for vocab_size in (2, 3, 50, 5000)]
    rows = []
    for doc_id in rng.sample(range(-50, 1000), n_docs):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(60)
            shared_span = rng.choice(passages)[start : start + rng.randrange(70)]
            periodic_span = generate_words(rng, rng.randint(1, 4), 3) * rng.randrange(
                45
            )
            words += rng.choice(
                [
                    shared_span,
                    shared_span,
                    periodic_span,
                    generate_words(rng, rng.randrange(60)),
                    ["é" * rng.randint(1, 70)],
                ]
            )
        rows.append((doc_id, rng.choice([" ", " ", "\n", " \t"]).join(words)))
    return (
        rows
        + [(2000 + index, rows[index % 3][1]) for index in range(6)]
        + EDGE_CASE_ROWS
    )


def generate_hash_collision() -> tuple[str, str]:
    """Return two words with no uppercase letters that collide under `hash_spans`.

    Picks a random suffix and inverts the hash to solve for the prefix.
    """

    def hash_suffixes(suffixes):
        return mix64(mix64(suffixes) + np.uint64(8))

    word = np.frombuffer(b"responsibilities", "<u8")
    suffixes = (
        np.random.default_rng(0)
        .integers(97, 123, (300_000, 8), np.uint8)
        .view("<u8")
        .ravel()
    )
    prefixes = mix64(word[:1]) + hash_suffixes(word[1:]) - hash_suffixes(suffixes)
    for shift, multiplier in (
        (31, MIX_MULTIPLIERS[1]),
        (27, MIX_MULTIPLIERS[0]),
        (30, 1),
    ):
        prefixes = (prefixes ^ prefixes >> shift ^ prefixes >> 2 * shift) * np.uint64(
            pow(int(multiplier), -1, 2**64)
        )
    candidates = (
        candidate.tobytes() for candidate in np.column_stack((prefixes, suffixes))
    )
    colliding_word = next(
        candidate for candidate in candidates if re.fullmatch(rb"[!-@\[-~]+", candidate)
    )
    hashes = hash_spans(
        np.frombuffer(word.tobytes() + colliding_word, np.uint8),
        np.array([0, 16]),
        np.array([16, 32]),
    )
    assert hashes[0] == hashes[1]
    return word.tobytes().decode(), colliding_word.decode()


def assert_same_rows(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def assert_extra_columns_preserved(df, operator, output_column):
    """Assert that extra columns pass through unchanged and one matching ``output_column`` (ignoring case) is replaced."""
    result_df = operator(
        df.select(
            "*",
            *(
                lit(name).alias(name)
                for name in [*CONFLICTING_COLUMN_NAMES, output_column.upper()]
            ),
        )
    )
    rows = result_df.collect()
    assert [name.lower() for name in result_df.columns].count(
        output_column
    ) == 1 and len(rows) == df.count()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(row[output_column] != output_column.upper() for row in rows)
