"""Detect and mask personally identifiable information (PII).

Regular expressions detect fixed-format PII: email and IP addresses, card and phone numbers. A skip-chain
conditional random field (CRF) detects context-dependent PII: names, handles, secrets, and the account
and telephone numbers that the patterns miss.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit, regexp_extract_all

from tablelens.llm.frames import chunked_arrow_udf, expand_struct
from tablelens.llm.pii_examples import (
    PII_KINDS,
    SPANS_TYPE,
    generate_synthetic_examples,
)
from tablelens.llm.pii_words import build_gazetteers
from tablelens.llm.skip_chain import SkipChainCrf, Span
from tablelens.runtime import materialize

RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, masked_text string"
)
SLICE_BYTES = 2**17


@dataclass(frozen=True)
class PiiPattern:
    """A regex and a validator for its matches. ``opening`` is the regex's leading repeated character class, if any."""

    expression: str
    is_valid: Callable[[str], bool] = bool
    opening: str | None = None

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost, non-overlapping matches that pass validation.

        A match that fails at the start of a run of ``opening`` characters fails everywhere in that run,
        so the rest of the run is skipped. This keeps the search linear on very long words.
        """
        match_regex = re.compile(self.expression)
        search_regex = (
            re.compile(f"(?<!{self.opening}){self.expression}")
            if self.opening
            else match_regex
        )
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            if self.is_valid(match[0]):
                yield match.span()
            end = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


PATTERNS = {
    "email": PiiPattern(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        opening="[A-Za-z0-9._%+-]",
    ),
    "ip": PiiPattern(r"[0-9]+(?:\.[0-9]+){3}", _is_ipv4_address, opening="[0-9]"),
    "card": PiiPattern(r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(_extract_digits(text)) <= 15
    ),
}


def fit_tagger(docs: DataFrame, n_examples: int = 8000) -> SkipChainCrf:
    """Train a tagger on ``n_examples`` synthetic examples. For labeled data, use `SkipChainCrf.fit` instead."""
    examples = materialize(generate_synthetic_examples(docs, n_examples))
    lowercase_words = array_distinct(
        regexp_extract_all("text", lit(r"(?<= )\p{Ll}++(?=[ ,])"), 0)
    )
    common_words = (
        examples.select(explode(lowercase_words).alias("word"))
        .groupBy("word")
        .count()
        .filter("count >= 3")
    )
    return SkipChainCrf.fit(
        examples,
        PII_KINDS,
        build_gazetteers(row.word for row in common_words.collect()),
        n_examples,
    )


def detect_pii(docs: DataFrame, tagger: SkipChainCrf | None = None) -> DataFrame:
    """Add PII ``spans`` (kind, start, end) and ``masked_text``, in which each span is replaced by ``[KIND]``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by `PATTERNS` order.
    Spans from different patterns may overlap and are merged when masking; the tagger only adds spans
    outside them. Each text is scanned independently and without truncation, so duplicate rows get
    identical results. Null or empty texts have no spans and are returned unchanged.
    Empty input gives empty output. Result columns overwrite columns of the same name; others pass through.
    """
    tagger = tagger or fit_tagger(docs)

    def detect_batch(column: pa.Array) -> list:
        texts = pc.fill_null(column, "").to_pylist()
        candidate_mask = pc.match_substring_regex(column, "[0-9@]").to_pylist()
        pattern_spans = [
            find_pattern_spans(text) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        tagger_spans = tagger.tag(texts, taken=pattern_spans)
        spans = [
            sorted(matched + tagged, key=lambda span: span[1])
            for matched, tagged in zip(pattern_spans, tagger_spans)
        ]
        masked_texts = pa.array(map(mask, texts, spans), pa.string())
        return [
            pa.array(spans, SPANS_TYPE),
            pc.if_else(column.is_null(), None, masked_texts),
        ]

    return expand_struct(
        docs,
        chunked_arrow_udf(detect_batch, RESULT_SCHEMA, SLICE_BYTES)(
            col("text").cast("string")
        ),
    )


def find_pattern_spans(text: str) -> list[Span]:
    return [
        (kind, *span)
        for kind, pattern in PATTERNS.items()
        for span in pattern.find(text)
    ]


def mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
