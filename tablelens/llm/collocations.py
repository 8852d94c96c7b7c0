"""Collocation mining: frequent phrases whose parts co-occur far more often than expected by chance.

Each phrase is split at every word boundary and scored by the split with the lowest lift.
All joins operate on frequent phrases; the corpus is scanned only to count them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    split,
    struct,
)

from tablelens.llm.phrase_counting import PhraseCounts, count_phrases
from tablelens.operators.joins import LookupTable, join_lookup
from tablelens.operators.ranking import with_rank_in_group
from tablelens.runtime import materialize

SCORE_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorb_percent: int = 100,
    top: int | None = None,
    shards: int = 3,
) -> DataFrame:
    """Rank each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Returns the columns of `score_phrases` and a 1-based ``rank`` by descending score, optionally limited
    to the ``top`` phrases per language. Ties are broken by frequency, then by the phrase's byte order.

    Only ``text`` and ``lang`` are read, so other columns may have any name or value. A null language
    is treated as ``und``, null and empty texts have no words, long texts are not truncated, and
    duplicate rows are each counted. Empty input produces an empty result.
    """
    scored_df = materialize(
        score_phrases(count_phrases(docs, min_count, max_words, shards), absorb_percent)
    )
    ranked_df = with_rank_in_group(
        scored_df, ["lang"], [desc("score"), desc("a"), "phrase"]
    )
    ranked_df = ranked_df.select("lang", "rank", *scored_df.columns[1:])
    return ranked_df if top is None else ranked_df.filter(col("rank") <= top)


def score_phrases(counts: PhraseCounts, absorb_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase by its lowest-lift split.

    Returns ``lang``, ``phrase``, its frequency ``a``, the frequencies ``l`` and ``r`` of its left and
    right parts, the language's word count ``n``, ``score`` and ``cut``.

    The score is exactly ``floor(1000 * a * n / (l * r))``. ``cut`` is the number of words before the
    lowest-scoring split; ties go to the earliest split. A phrase is dropped if a longer phrase
    containing it accounts for at least ``absorb_percent`` percent of its occurrences.
    """
    length, cut = col("n_words"), col("cut")
    phrases_df = counts.phrases.filter(length > 1).withColumnRenamed("frequency", "a")

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is sufficient.
    subphrase = explode(
        array(_slice_phrase(1, length - 1), _slice_phrase(2, length - 1))
    ).alias("phrase")
    extensions = (
        phrases_df.filter(length > 2)
        .select("lang", subphrase, "a")
        .groupBy("lang", "phrase")
    )
    phrases_df = phrases_df.join(
        extensions.agg(F.max("a").alias("extended")), ["lang", "phrase"], "left"
    )
    phrases_df = phrases_df.filter(
        isnull("extended") | (100 * col("extended") < absorb_percent * col("a"))
    )

    part_lookup = LookupTable.of(
        counts.phrases.selectExpr("lang", "phrase AS part", "frequency")
    )
    splits_df = phrases_df.withColumn("cut", explode(sequence(lit(1), length - 1)))
    for side, part in (
        ("l", _slice_phrase(1, cut)),
        ("r", _slice_phrase(cut + 1, length)),
    ):
        splits_df = part_lookup.join_to(
            splits_df.withColumn("part", part), ["lang", "part"], "inner"
        )
        splits_df = splits_df.withColumnRenamed("frequency", side)

    # 38-digit decimals hold the products without overflow for up to 10^17 words per language.
    to_decimal = "CAST({} AS decimal(19, 0))".format
    score = expr(
        f"({SCORE_SCALE} * {to_decimal('a')} * {to_decimal('n')}) DIV ({to_decimal('l')} * {to_decimal('r')})"
    ).alias("score")
    by_phrase = join_lookup(splits_df, counts.totals, ["lang"], "inner").groupBy(
        "lang", "phrase", "a", "n"
    )
    min_split_df = by_phrase.agg(F.min(struct(score, "cut", "l", "r")).alias("at"))
    return min_split_df.select(
        "lang", "phrase", "a", "at.l", "at.r", "n", "at.score", "at.cut"
    )


def _slice_phrase(start: Column | int, length: Column) -> Column:
    return array_join(F.slice(split("phrase", " "), start, length), " ")
