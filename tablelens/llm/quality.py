"""Quality filters with thresholds derived from the corpus, using only DataFrame functions.

Typical values vary by language and source: one may have long words, another many symbols. Each
signal is summarised per group by a DDSketch (Masson, Rim and Lee), a histogram over logarithmic
buckets. Its quantiles have at most 1% relative error, and sketches merge by summing their counts, so
the thresholds do not depend on how the corpus is partitioned or batched. A document is kept if
every signal lies within Tukey fences around its group's quartiles. The same formula applies to
groups of all sizes, and upper fences are capped so that a uniformly low-quality group cannot set
its own baseline.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tablelens.functions.columns import alias_all
from tablelens.llm.frames import (
    bind_once,
    nest_row,
    quoted_col,
    unnest_row,
    expand_struct,
)
from tablelens.operators.joins import join_lookup
from tablelens.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GROUP_COLUMNS = ("lang", "source")

BUCKET_RATIO = 1.02
MIN_SKETCH_VALUE = 1e-6


@dataclass(frozen=True)
class Signal:
    """A quality metric defined as the ratio of two count columns.

    ``least_spread`` is the minimum interquartile range (IQR), needed when most texts have a ratio of 0.
    A group's upper fence is capped at ``leeway`` above the first quartile of any ancestor group.
    """

    name: str
    counted: str
    per: str
    least_spread: float
    leeway: float = math.inf
    may_be_low: bool = True

    @property
    def value(self) -> Column:
        return try_divide(self.counted, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, may_be_low=False),
    Signal("symbols", "n_symbols", "n_words", 0.025, leeway=1.0),
    Signal("non_letters", "n_non_letters", "word_chars", 0.025, leeway=0.5),
    Signal("capitals", "n_capitals", "word_chars", 0.025, leeway=0.5),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.075, leeway=0.5),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.075, leeway=0.5),
)


def measure(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: float = 50
) -> DataFrame:
    """Add the count columns used by `SIGNALS`, and ``base_failed`` for texts too short or repetitive for any group.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a trigram that occurs more than once in the text. Long texts are not
    truncated. All counts are 0 for a null or empty text.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_non_letters": length(
                regexp_replace(text, r"[\p{L}\p{M}\x20\x09-\x0D]+", "")
            ),
            "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, 3),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_df = expand_struct(
        docs,
        bind_once(
            all_words,
            lambda words: bind_once(
                all_lines, lambda lines: build_counts(words, lines)
            ),
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def build_sketches(
    metrics_df: DataFrame, groups: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Build sketches (``scope``, ``signal``, ``bucket``, ``n``) from the rows that pass the base rules.

    Null is a valid group key, and duplicate rows are all counted. Skewed groups are not a problem,
    because each task shuffles only one row per bucket.
    """
    buckets = [
        ceil(
            log(greatest(signal.value, lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_RATIO)
        )
        for signal in SIGNALS
    ]
    entries = map_from_arrays(lit([signal.name for signal in SIGNALS]), array(*buckets))
    entries = explode(when(~col("base_failed"), entries)).alias("signal", "bucket")
    buckets_df = metrics_df.select(_scope(groups).alias("scope"), entries)
    return buckets_df.groupBy("scope", "signal", "bucket").agg(F.count("*").alias("n"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches of separate parts of a corpus. The result is identical to sketching the whole corpus."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("n").alias("n"))
    )


def compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Return ``q1``, ``q3`` and the row count ``n`` for each scope and signal."""
    sketch_window = Window.partitionBy("scope", "signal")
    cumulative_share = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(sketch_window)
    bucket_value = F.pow(lit(BUCKET_RATIO), "bucket") * 2 / (BUCKET_RATIO + 1)
    quartiles = {
        name: F.min(when(col("share") >= rank, bucket_value))
        for name, rank in (("q1", 0.25), ("q3", 0.75))
    }
    return (
        sketches.withColumn("share", cumulative_share)
        .groupBy("scope", "signal")
        .agg(*alias_all(quartiles), F.sum("n").alias("n"))
    )


def compute_thresholds(
    sketches: DataFrame, reach: float = 4, half_trust_rows: float = 20
) -> DataFrame:
    """Compute the ``fences`` of each ``scope``: per signal, the quartiles extended by ``reach`` times the IQR.

    A source's quartiles are shrunk towards its language's, and those towards the corpus's. A group of n
    rows has weight n^2 and its parent ``half_trust_rows``^2, so the group's influence grows smoothly with size.
    """
    sketches = materialize(sketches)
    scope_prefixes = explode(
        expr("transform(sequence(0, size(scope)), depth -> slice(scope, 1, depth))")
    )
    quartiles_df = compute_quartiles(
        merge_sketches(sketches.withColumn("scope", scope_prefixes))
    )
    hierarchy_df = (
        sketches.select("scope")
        .distinct()
        .select(col("scope").alias("own"), scope_prefixes.alias("scope"))
    )
    lineage = sort_array(
        collect_list(struct(size("scope").alias("depth"), "q1", "q3", "n"))
    ).alias("lineage")
    lineage_df = (
        join_lookup(hierarchy_df, quartiles_df, ["scope"], "inner")
        .groupBy("own", "signal")
        .agg(lineage)
    )

    def smooth_quartile(quartile: str) -> Column:
        def shrink_to_parent(parent: Column, group: Column) -> Column:
            return parent + (group[quartile] - parent) / (
                1 + F.pow(half_trust_rows / group["n"], 2)
            )

        return aggregate("lineage", col("lineage")[0][quartile], shrink_to_parent)

    def get_signal_setting(setting: str) -> Column:
        pairs = (
            lit(value)
            for signal in SIGNALS
            for value in (signal.name, getattr(signal, setting))
        )
        return create_map(*pairs)[col("signal")]

    margin = reach * greatest(
        smooth_quartile("q3") - smooth_quartile("q1"),
        get_signal_setting("least_spread"),
    )
    upper_cap = array_min(F.slice("lineage.q1", 1, size("own"))) + get_signal_setting(
        "leeway"
    )
    bounds = {
        "low": smooth_quartile("q1") - margin,
        "high": least(smooth_quartile("q3") + margin, upper_cap),
    }
    fences = map_from_entries(
        collect_list(struct("signal", struct(*alias_all(bounds))))
    )
    return lineage_df.groupBy(col("own").alias("scope")).agg(fences.alias("fences"))


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Add ``violations``, which lists the signals outside their fences, and the ``kept`` flag.

    Fences are inclusive. Rows whose group has no fences are checked only against the base rules.
    """
    signal_values = struct(*(signal.value.alias(signal.name) for signal in SIGNALS))
    joined_df = join_lookup(
        nest_row(metrics_df, scope=_scope(groups), signals=signal_values),
        thresholds_df,
        ["scope"],
    )
    violation_exprs = []
    for signal in SIGNALS:
        value = col("signals")[signal.name]
        fence = col("fences")[signal.name]
        too_low = lit(not signal.may_be_low) & (value < fence["low"])
        violation_exprs.append(when(too_low | (value > fence["high"]), signal.name))
    violations = array_compact(array(*violation_exprs))
    return unnest_row(
        joined_df,
        {
            "violations": violations,
            "kept": ~col("row.base_failed") & (size(violations) == 0),
        },
    )


def assess_quality(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    keep_text: bool = True,
    reach: float = 4,
    half_trust_rows: float = 20,
) -> DataFrame:
    """Run `measure` once, then `compute_thresholds` and `apply_thresholds` on the same documents.

    Null and empty texts fail the base rules, and long texts are not truncated. A null language or
    source forms its own group, ids are ignored, and duplicate rows are all counted and get the same result.
    Empty input gives empty output. Result columns overwrite those of the same name, and others pass through.
    """
    metrics_df = measure(docs)
    metrics_df = materialize(metrics_df if keep_text else metrics_df.drop("text"))
    return apply_thresholds(
        metrics_df,
        compute_thresholds(build_sketches(metrics_df, groups), reach, half_trust_rows),
        groups,
    )


def _scope(groups: Sequence[str]) -> Column:
    return array(*(quoted_col(name).cast("string") for name in groups)).cast(
        "array<string>"
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting a text's n-grams makes duplicates adjacent, which avoids both a shuffle and a quadratic search.
    """

    def build_ngram(position: Column) -> Column:
        return struct(
            array_join(F.slice(words, position, ngram_size), " ").alias("phrase"),
            position.alias("at"),
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                get(sorted_ngrams, index - 1)["phrase"],
                get(sorted_ngrams, index + 1)["phrase"],
            )

        positions = transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: sequence(ngram["at"], ngram["at"] + ngram_size - 1),
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(sequence(lit(1), size(words) - ngram_size + 1), build_ngram)
    return when(
        size(words) > ngram_size, bind_once(sort_array(ngrams), count_covered_words)
    ).otherwise(0)
