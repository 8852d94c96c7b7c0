"""Detect benchmark passages in training text by winnowing, using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken) selects the minimum k-gram hash in every ``guarantee``
consecutive words. Two texts that share that many consecutive words therefore share a fingerprint, although
only a quarter of the k-grams are kept. Training fingerprints are joined to the distinct benchmark fingerprints.
Each candidate match is expanded to its surrounding windows, which are verified by an exact text join that also
filters out hash collisions. Item ids are joined last, so a phrase shared by many items adds no extra cost.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tablelens.llm.frames import bind_once, nest_row, lower_ascii, unnest_row
from tablelens.operators.joins import LookupTable, join_lookup
from tablelens.runtime import materialize

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"

STRETCH_WORDS = 512
PLACE_MASK = 2**24 - 1


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    keep_text: bool = True,
) -> DataFrame:
    """Flag the words of each document that are part of a ``window``-word sequence found in a benchmark item.

    A-Z are lowercased and ASCII punctuation separates words. Items shorter than ``window`` must match in full.
    Adds ``n_words``, ``n_hit``, ``hits`` (0-based, end-exclusive word ranges), the sorted ``item_ids``,
    and ``contaminated``, which is true if at least one word and at least ``percent`` percent of all words match.
    If ``keep_text`` is false, ``text`` is dropped and full texts are never shuffled, regardless of the match count.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate rows
    and rows with null or duplicate document ids are each evaluated on their own text. Item ids are
    deduplicated; an item with a null id can match but is not listed. An empty benchmark matches nothing,
    and empty input produces an empty result. Result columns replace same-named columns; others pass through.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    text = coalesce(col("text").cast("string"), lit(""))
    keyed_df = nest_row(docs, doc=xxhash64("doc_id"), version=xxhash64(text), text=text)
    overlaps_df = _find_overlaps(keyed_df.drop("row"), benchmark, window)
    keyed_df = keyed_df.withColumn(
        "n_words", regexp_count("text", lit(WORD)).cast("long")
    ).drop("text")
    keyed_df = (
        keyed_df
        if keep_text
        else keyed_df.withColumn("row", col("row").dropFields("text"))
    )

    n_words = col("n_words")
    hits = coalesce("hits", array())
    n_hit = aggregate(
        hits,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    results = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hits": hits,
        "item_ids": coalesce("item_ids", array()),
        "contaminated": when(n_hit > 0, 100 * n_hit >= percent * n_words).otherwise(
            False
        ),
    }
    return unnest_row(join_lookup(keyed_df, overlaps_df, ["doc", "version"]), results)


def winnow(words: Column, guarantee: int) -> Column:
    """Return the 1-based positions of the k-grams with the minimum hash in each window of ``guarantee`` words."""
    k = (guarantee + 1) // 2
    hashes = transform(
        _sliding_reduce(words, k, xxhash64),
        lambda gram, pos: xxhash64(gram).bitwiseAND(~PLACE_MASK) + pos,
    )
    minima = F.slice(
        _sliding_reduce(hashes, guarantee - k + 1, least),
        1,
        size(words) - guarantee + 1,
    )
    positions = transform(
        array_distinct(minima), lambda gram: gram.bitwiseAND(PLACE_MASK).cast("int") + 1
    )
    return when(size(words) >= guarantee, positions)


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the next ``width - 1`` elements, in O(log width) passes."""
    if width == 1:
        return values

    def combine_halves(partials: Column) -> Column:
        return transform(
            partials,
            lambda value, index: combine(value, get(partials, index + width // 2)),
        )

    return bind_once(
        _sliding_reduce(values, width - width // 2, combine), combine_halves
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(WORD), 0)


def _chunk_texts(texts_df: DataFrame, window: int) -> DataFrame:
    """Explode ``text`` into indexed, overlapping chunks of ``words`` to bound the size of downstream rows."""

    def split_into_chunks(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words), lit(1)), lit(STRETCH_WORDS))
        return transform(
            starts, lambda start: F.slice(words, start, STRETCH_WORDS + window - 1)
        )

    return texts_df.select(
        "*",
        posexplode(bind_once(_tokenize(col("text")), split_into_chunks)).alias(
            "stretch", "words"
        ),
    ).drop("text")


def _explode_fingerprints(
    chunks_df: DataFrame, guarantees: Column, window: int
) -> DataFrame:
    """Return one row per ``fingerprint``, with its length ``k`` in words and its position ``at`` in the chunk."""
    possible_guarantees = [
        window,
        *(2**power for power in range((window - 1).bit_length())),
    ]
    positions = [
        when(col("guarantee") == guarantee, winnow(col("words"), guarantee))
        for guarantee in possible_guarantees
    ]
    winnowed_df = chunks_df.withColumn("guarantee", explode(guarantees)).withColumn(
        "places", coalesce(*positions)
    )
    # A plain explode would make Spark evaluate the winnowing expression again to filter out empty arrays.
    exploded_df = (
        winnowed_df.withColumn("at", explode_outer("places"))
        .filter(isnotnull("at"))
        .drop("places")
    )
    exploded_df = exploded_df.withColumn("k", shiftright(col("guarantee") + 1, 1))
    return exploded_df.withColumn(
        "fingerprint", xxhash64("guarantee", F.slice("words", "at", "k"))
    )


def _explode_windows(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Return one row per ``passage`` of ``length`` words whose ``start`` is between ``first`` and ``last`` inclusive."""
    first = greatest(first, lit(1))
    last = least(last, size("words") - col("length") + 1)
    windows_df = rows.withColumn(
        "start", explode(when(first <= last, sequence(first, last)))
    )
    return windows_df.withColumn(
        "passage", array_join(F.slice("words", "start", "length"), " ")
    ).drop("words")


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``hits`` and ``item_ids`` for each (``doc``, ``version``) that overlaps the benchmark.

    Short items are winnowed with their length rounded down to a power of two as the guarantee.
    Documents are winnowed once for each guarantee used by the benchmark.
    """
    text = col("text").cast("string")
    length = col("length")
    position = col("at")
    doc_key = ["doc", "version"]
    n_words = regexp_count(text, lit(WORD))
    items_df = benchmark.filter(n_words > 0).select(
        "item_id", text, least(n_words, lit(window)).alias("length")
    )
    items_df = _chunk_texts(items_df, window)
    guarantee = when(length == window, length).otherwise(
        expr("shiftleft(1, length(bin(length)) - 1)")
    )
    index = _explode_fingerprints(items_df, array(guarantee), window).groupBy(
        "fingerprint", "guarantee"
    )
    index = LookupTable.of(index.agg(collect_set("length").alias("lengths")))
    guarantees = sorted(
        row.guarantee for row in index.rows.select("guarantee").distinct().collect()
    )

    # Key each set of item ids by its digest, so a document joins each distinct set only once.
    passages_df = _explode_windows(items_df, lit(1), lit(STRETCH_WORDS)).groupBy(
        "passage"
    )
    passages_df = passages_df.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    passages_df = materialize(
        passages_df.withColumn("holders", unhex(sha2(to_json("item_ids"), 256)))
    )

    fingerprints_df = _explode_fingerprints(
        _chunk_texts(docs, window), lit(guarantees).cast("array<int>"), window
    )
    context_offset = greatest(position - window, lit(0))
    context_columns = {
        "words": F.slice("words", context_offset + 1, 2 * window - 1),
        "at": position - context_offset,
        "origin": col("stretch").cast("long") * STRETCH_WORDS + context_offset - 1,
    }
    candidates_df = index.join_to(
        fingerprints_df.withColumns(context_columns),
        ["fingerprint", "guarantee"],
        "inner",
    )
    windows_df = _explode_windows(
        candidates_df.withColumn("length", explode("lengths")),
        position + col("k") - length,
        position,
    )
    matches_by_doc = join_lookup(
        windows_df, passages_df.drop("item_ids"), ["passage"], "inner"
    ).groupBy(*doc_key)
    spans = collect_set(
        expr("struct(origin + start AS start, origin + start + length AS end)")
    )
    overlaps_df = materialize(
        matches_by_doc.agg(
            _merge_overlapping_spans(spans).alias("hits"),
            collect_set("holders").alias("holders"),
        )
    )

    matched_items = overlaps_df.select(*doc_key, explode("holders").alias("holders"))
    matched_items = join_lookup(
        matched_items,
        passages_df.drop("passage").dropDuplicates(["holders"]),
        ["holders"],
        "inner",
    )
    matched_items = matched_items.select(
        *doc_key, explode("item_ids").alias("item_id")
    ).groupBy(*doc_key)
    return overlaps_df.drop("holders").join(
        matched_items.agg(sort_array(collect_set("item_id")).alias("item_ids")),
        doc_key,
        "left",
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. A gap follows the n-th smallest end if the next start is greater than it."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda first, last: struct(first.alias("start"), last.alias("end")),
        )

    sorted_starts = sort_array(spans["start"])
    sorted_ends = sort_array(spans["end"])
    return bind_once(
        sorted_starts,
        lambda starts: bind_once(sorted_ends, lambda ends: merge_sorted(starts, ends)),
    )
