"""Filter URLs by rules, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on accepted URLs and one on rejected URLs. Both are variable-order:
Witten-Bell smoothing backs off to shorter contexts when data for the longer ones is sparse.
A URL's score is the per-character difference of its log-likelihoods, which is calibrated into a
probability of rejection.

N-grams are not pruned, so the model table grows with the corpus. A small table is shipped to the
tasks, and a larger one is joined. Both strategies produce the same scores.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    exp,
    get,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    when,
    zeroifnull,
)

from tablelens.functions.columns import array_literal, alias_all
from tablelens.functions.randomness import DEFAULT_SEED, random_index
from tablelens.llm.arrays import TextBuffer, group_rows, parent_indices, concat_ranges
from tablelens.llm.calibration import platt_scaling
from tablelens.llm.frames import (
    bounded_slices,
    nest_row,
    chunked_arrow_udf,
    join_salted,
    lower_ascii,
    unnest_row,
    expand_struct,
)
from tablelens.operators.joins import join_lookup
from tablelens.runtime import materialize

# Start and end sentinels for a URL. These bytes never occur in UTF-8.
BEGIN, END = 0xFE, 0xFF

CLASS_LABELS = ("accepted", "rejected")
CALIBRATION_FOLDS = 5
SLICE_BYTES = 2**20

# Size limit for shipping the model to tasks. Each n-gram takes up to 48 bytes.
MAX_SHIPPED_GRAMS = 500_000


def apply_url_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule``, and its ``verdict``.

    ``rules`` maps patterns such as ``example.org/en/`` to ``allow`` or ``block``. A pattern matches its
    host and all subdomains when its path is a prefix of the URL's path. Ties on length go to the longer
    host. A null URL, or one without ``://``, has an empty host and path and matches no rule.
    """
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a rule's verdict is either allow or block")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": lower_ascii(host), "path": path})

    parsed_rules = []
    for pattern, verdict in rules.items():
        domain, slash, path_prefix = pattern.partition("/")
        parsed_rules.append(
            {
                "rule": pattern,
                "verdict": verdict,
                "ending": f".{domain.lower()}",
                "start": slash + path_prefix,
            }
        )
    parsed_rules.sort(key=lambda rule: (-len(rule["rule"]), -len(rule["ending"])))

    def matches_url(rule: Column) -> Column:
        return concat(lit("."), "host").endswith(rule["ending"]) & col(
            "path"
        ).startswith(rule["start"])

    sorted_rules = array_literal(
        parsed_rules,
        "struct<rule: string, verdict: string, ending: string, start: string>",
    )
    return expand_struct(
        pages, get(F.filter(sorted_rules, matches_url), 0).dropFields("ending", "start")
    )


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: "UrlModel | None" = None,
    block_above: float = 0.5,
) -> DataFrame:
    """Run `apply_url_rules`, then classify unmatched URLs with ``model`` (by default, fitted on the matched URLs).

    Also adds ``log_ratio`` and ``block_probability`` for every URL. Long URLs are never truncated, and
    duplicates each count. A null or empty URL is neutral: its ratio is 0 and its probability is 0.5.
    A probability equal to ``block_above`` results in ``allow``.
    Empty input returns an empty DataFrame. Output columns overwrite those of the same name; others pass through.
    """
    labeled = apply_url_rules(pages, rules)
    model = model or UrlModel.fit(
        labeled.select("url", (col("verdict") == "block").alias("rejected"))
    )
    model_verdict = when(col("block_probability") > block_above, "block").otherwise(
        "allow"
    )
    return model.score(labeled).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


@dataclass(frozen=True)
class UrlModel:
    """N-gram URL classifier. ``counts`` holds each ``gram`` with its frequency in ``accepted`` and ``rejected`` URLs."""

    order: int
    counts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 5) -> Self:
        """Fit on all rows with a ``url`` and a boolean ``rejected`` label, using up to ``order`` bytes of context.

        The model is calibrated on a held-out fifth of the URLs, scored with the counts from the rest. If a
        class has no examples, every URL gets probability 0.5. If a class is missing from only one of the
        two splits, calibration is skipped and the log ratios are used as log-odds.
        """
        if not 0 <= order <= 6:
            raise ValueError("order must be between 0 and 6")
        examples = examples.select(col("url").cast("string"), "rejected").filter(
            "url != '' AND rejected IS NOT NULL"
        )
        examples = examples.withColumn(
            "held_out", random_index(CALIBRATION_FOLDS, DEFAULT_SEED, "url", "url") == 0
        )
        sum_exprs = alias_all({f"n{cell}": F.sum(f"n{cell}") for cell in range(4)})
        schema = "gram long, n0 long, n1 long, n2 long, n3 long"
        ngram_counts = examples.mapInArrow(
            lambda batches: _count_ngrams(batches, order), schema
        )
        ngram_counts = materialize(ngram_counts.groupBy("gram").agg(*sum_exprs))
        has_examples = np.array(
            [bool(total) for total in ngram_counts.agg(*sum_exprs).first()]
        ).reshape(2, 2)

        model = cls(
            order,
            ngram_counts.selectExpr(
                "gram", "n0 + n2 AS accepted", "n1 + n3 AS rejected"
            ),
        )
        if not has_examples.any(axis=0).all():
            return replace(model, slope=0.0)
        if not has_examples.all():
            return model
        train_model = cls(
            order, ngram_counts.selectExpr("gram", "n0 AS accepted", "n1 AS rejected")
        )
        scores = (
            train_model.score(examples.filter("held_out"))
            .groupBy(F.round("log_ratio", 3), "rejected")
            .count()
        )
        ratios, rejected, counts = map(np.array, zip(*sorted(scores.collect())))
        slope, intercept = platt_scaling(
            np.column_stack((ratios, np.ones(len(ratios)))), rejected, counts
        ).tolist()
        return replace(model, slope=slope, intercept=intercept)

    def score(self, pages: DataFrame) -> DataFrame:
        """Add the ``log_ratio`` and ``block_probability`` of ``url``."""
        url = col("url").cast("string")
        if self.counts.count() <= MAX_SHIPPED_GRAMS:
            chains = MarkovChains(self.order, self.counts.toArrow())
            ratio_udf = chunked_arrow_udf(
                lambda urls: [chains.log_ratios(TextBuffer.of(urls))],
                "log_ratio double",
                SLICE_BYTES,
            )
            scored = expand_struct(pages, ratio_udf(url))
        else:
            nested = nest_row(pages, url=url)
            nested = join_lookup(
                nested,
                self._joined_ratios(nested.select("url").filter("url != ''")),
                ["url"],
            )
            scored = unnest_row(nested, {"log_ratio": coalesce("log_ratio", lit(0.0))})
        log_odds = when(
            url != "", self.slope * col("log_ratio") + self.intercept
        ).otherwise(0)
        return scored.withColumn("block_probability", 1 / (1 + exp(-log_odds)))

    def _joined_ratios(self, urls: DataFrame) -> DataFrame:
        """Return each distinct ``url`` with its ``log_ratio``. Sums use decimals so that row order does not matter."""
        order = self.order
        urls_with_id = materialize(
            urls.distinct().withColumn("id", monotonically_increasing_id())
        )
        url_ngrams = urls_with_id.mapInArrow(
            lambda batches: _count_max_order_ngrams(batches, order),
            "id long, gram long, n long",
        )
        probs = self._chances(materialize(url_ngrams.select("gram").distinct()), order)
        ngram_ratios = probs.select(
            "gram", log(col("p_rejected") / col("p_accepted")).alias("evidence")
        )
        total = F.sum((col("n") * col("evidence")).cast("decimal(28, 14)")).cast(
            "double"
        )
        ratios = (
            join_salted(url_ngrams, ngram_ratios, "gram", "id")
            .groupBy("id")
            .agg((total / F.sum("n")).alias("log_ratio"))
        )
        return urls_with_id.join(ratios, "id").drop("id")

    def _chances(self, ngrams: DataFrame, context_len: int) -> DataFrame:
        """Add ``p_accepted`` and ``p_rejected`` to distinct n-grams with ``context_len`` bytes of context.

        An n-gram has at most 256 extensions at either end, so none of these joins has a hot key.
        """
        length_marker = 256**context_len
        context = shiftright("gram", 8).alias("context")
        if context_len:
            backoff_gram = (col("gram") % length_marker + length_marker).alias(
                "shorter"
            )
            backoff_probs = self._chances(
                ngrams.select(backoff_gram).distinct().toDF("gram"), context_len - 1
            )
            ngrams = ngrams.select("gram", backoff_gram).join(
                backoff_probs.withColumnRenamed("gram", "shorter"), "shorter"
            )
        else:
            ngrams = ngrams.withColumns(
                {f"p_{label}": lit(1 / 256) for label in CLASS_LABELS}
            )

        counts = self.counts.filter(
            col("gram").between(256 * length_marker, 512 * length_marker - 1)
        )
        context_stats = counts.groupBy(context).agg(
            *(F.sum(label).alias(f"total_{label}") for label in CLASS_LABELS),
            *(
                count_if(col(label) > 0).alias(f"variety_{label}")
                for label in CLASS_LABELS
            ),
        )

        def smoothed_prob(label: str) -> Column:
            n_distinct = greatest(f"variety_{label}", lit(1))
            prob = (zeroifnull(label) + n_distinct * col(f"p_{label}")) / (
                zeroifnull(f"total_{label}") + n_distinct
            )
            return prob.alias(f"p_{label}")

        joined = (
            ngrams.select("*", context)
            .join(counts, "gram", "left")
            .join(context_stats, "context", "left")
        )
        return joined.select("gram", *map(smoothed_prob, CLASS_LABELS))


class MarkovChains:
    """The two Witten-Bell models in memory: ``P(c | context) = share + escape * P(c | shorter context)``."""

    def __init__(self, order: int, ngram_counts: pa.Table):
        ngram_counts = ngram_counts.sort_by("gram")
        self.order = order
        self.grams = ngram_counts["gram"].to_numpy()
        self.contexts, context_idx = np.unique(self.grams >> 8, return_inverse=True)
        counts = np.array([ngram_counts[label].to_numpy() for label in CLASS_LABELS])
        totals = np.array([np.bincount(context_idx, row) for row in counts])
        n_distinct = np.maximum(
            [np.bincount(context_idx, row > 0) for row in counts], 1
        )
        # Pad with an extra column for unseen n-grams and contexts.
        self.share = np.pad(
            counts / (totals + n_distinct)[:, context_idx], ((0, 0), (0, 1))
        )
        self.escape = np.pad(
            n_distinct / (totals + n_distinct), ((0, 0), (0, 1)), constant_values=1
        )

    def log_chances(self, texts: TextBuffer) -> np.ndarray:
        """Return each model's log-probability for every byte and for each text's end sentinel."""
        probs = 1 / 256
        for codes in encode_ngrams(texts, self.order):
            probs = self.escape[:, _find_key_indices(self.contexts, codes >> 8)] * probs
            probs += self.share[:, _find_key_indices(self.grams, codes)]
        return np.log(probs)

    def log_ratios(self, texts: TextBuffer) -> np.ndarray:
        accepted, rejected = (
            np.bincount(parent_indices(texts.lengths + 1), row)
            for row in self.log_chances(texts)
        )
        return (rejected - accepted) / (texts.lengths + 1) * (texts.lengths > 0)


def encode_ngrams(texts: TextBuffer, order: int) -> Iterator[np.ndarray]:
    """Encode each byte and end sentinel with 0 to ``order`` bytes of context as an integer with a leading 1 bit."""
    starts = texts.offsets[:-1] + np.arange(len(texts)) * (order + 1) + order
    padded = np.full(len(texts.data) + len(texts) * (order + 1), BEGIN)
    padded[concat_ranges(starts, texts.lengths)], padded[starts + texts.lengths] = (
        texts.data,
        END,
    )
    positions = concat_ranges(starts, texts.lengths + 1)
    codes = 0
    for context_len in range(order + 1):
        codes = codes | padded[positions - context_len] << 8 * context_len
        yield codes | 256 << 8 * context_len


def _find_key_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, queries)
    return np.where(
        np.append(sorted_keys, 0)[indices] == queries, indices, len(sorted_keys)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams by split and class: ``n0``/``n1`` are training accepted/rejected, ``n2``/``n3`` are held out."""
    for batch in batches:
        for row_slice in bounded_slices(batch["url"], SLICE_BYTES):
            urls, rejected, held_out = (
                batch[row_slice].select(["url", "rejected", "held_out"]).columns
            )
            texts = TextBuffer.of(urls)
            cell = np.repeat(
                2 * np.array(held_out) + np.array(rejected), texts.lengths + 1
            )
            for codes in encode_ngrams(texts, order):
                ngrams, ngram_idx = np.unique(codes, return_inverse=True)
                counts = {
                    f"n{index}": np.bincount(
                        ngram_idx[cell == index], minlength=len(ngrams)
                    )
                    for index in range(4)
                }
                yield pa.record_batch({"gram": ngrams} | counts)


def _count_max_order_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each highest-order n-gram in each URL."""
    for batch in batches:
        for row_slice in bounded_slices(batch["url"], SLICE_BYTES):
            texts = TextBuffer.of(batch["url"][row_slice])
            *_, codes = encode_ngrams(texts, order)
            ids = np.repeat(batch["id"][row_slice].to_numpy(), texts.lengths + 1)
            first_indices, group = group_rows(ids, codes)
            yield pa.record_batch(
                {
                    "id": ids[first_indices],
                    "gram": codes[first_indices],
                    "n": np.bincount(group),
                }
            )
