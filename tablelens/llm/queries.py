"""One report query per operator, over a directory with ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Texts and spans are reduced to digests, so that two runs can be compared without storing their full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tablelens.llm import warc
from tablelens.llm.collocations import mine_collocations
from tablelens.llm.decontamination import flag_contamination
from tablelens.llm.frames import join_salted
from tablelens.llm.inner_products import quantize, top_inner_products
from tablelens.llm.jaccard_join import JaccardJoin
from tablelens.llm.language_id import LanguageModel
from tablelens.llm.pieces import Vocabulary
from tablelens.llm.pii import PATTERNS, detect_pii
from tablelens.llm.quality import assess_quality
from tablelens.llm.substring_dedup import remove_repeated_passages
from tablelens.llm.suffix_dedup import remove_seen_strings
from tablelens.llm.url_filter import filter_urls
from tablelens.runtime import materialize, new_scratch_path, repartition_small_scan

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages, and report each document's removed word count and remaining text digest."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def seen_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report removed byte counts and a digest of the rest."""
    return remove_seen_strings(_read_documents(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin(width=5, threshold=0.8).components(
        _read_documents(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back on its similarity to the URLs that match a rule."""
    verdicts_df = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations, and whether the best one round-trips to the original text."""
    return (
        Vocabulary.load()
        .encode_and_check(_read_documents(spark, data_dir), n_best=4)
        .drop("text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, and a digest of the matching item ids."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    flagged_df = flag_contamination(
        _read_documents(spark, data_dir), benchmark_df, window=13, keep_text=False
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and report where each page's payload is stored."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, revisit_from_bytes=0
    )
    records_df = warc.read_records(spark, archive_dir).drop(
        "payload", "headers", "http_head", "target_uri"
    )
    page_id = get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id")
    pages_df = warc.group_concurrent_records(records_df).select(page_id, "response.*")
    pages_df = pages_df.select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    pages_df = materialize(pages_df)

    stored_df = pages_df.filter("refers_to IS NULL")
    originals_df = stored_df.selectExpr(
        "record_id AS refers_to",
        "page_id AS original",
        "payload_bytes",
        "payload_digest",
    )
    revisits_df = pages_df.filter("refers_to IS NOT NULL").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = join_salted(
        revisits_df, originals_df, "refers_to", "record_id"
    ).unionByName(stored_df, allowMissingColumns=True)
    return resolved_df.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts, and whether it passes the thresholds for its language and source."""
    assessed_df = assess_quality(
        _read_documents(spark, data_dir, "lang", "source"), keep_text=False
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("violations", ",").alias("violations"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the pattern matches, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(serialize_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    docs = _read_documents(spark, data_dir, "lang")
    return mine_collocations(
        docs, min_count=100, max_words=5, absorb_percent=100, top=2000
    )


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, quantized to steps of 1/64."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20, skip_own_id=True
    )
