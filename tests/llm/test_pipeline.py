import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tablelens.llm.pieces import Vocabulary
from tablelens.sources.store import Store
from tests.llm import paragraphs, test_decontamination, test_jaccard_join, test_pii
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    read_parquet_rows,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = [
    *CONFLICTING_COLUMN_NAMES,
    "score",
    "ambiguous",
    "contaminated",
    "spans",
    "masked_text",
    "n_words",
]
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def run_pipeline(spark, data_dir, docs, benchmark):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [Store(spark, f"{data_dir}/out").read(name) for name in STAGE_NAMES]


@pytest.fixture(scope="module")
def stages(spark, tiny_dir, tmp_path_factory):
    """Run the pipeline on the sample documents plus synthetic edge cases and return the input and each stage's output."""
    rows = read_parquet_rows(
        tiny_dir, columns=["doc_id", "text", "lang", "source", "n_chars"]
    )
    words = " ".join(text for _, text, lang, *_ in rows if lang == "en").split()
    long_text = " ".join(random.Random(0).choices(words, k=60_000))
    edge_cases = [*EDGE_CASE_ROWS, (8000, long_text), (8001, long_text[900:])]
    rows += [(doc_id, text, None, None, None) for doc_id, text in edge_cases] + rows[:5]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).select(
        "*", *(lit(name).alias(name) for name in EXTRA_COLUMNS)
    )
    benchmark = spark.read.parquet(f"{tiny_dir}/benchmark.parquet")
    return [
        docs,
        *run_pipeline(spark, tmp_path_factory.mktemp("pipeline"), docs, benchmark),
    ]


def texts(df):
    return [tuple(row) for row in df.select("doc_id", "text").collect()]


def test_intermediate_stages_preserve_schema_and_extra_columns(stages):
    for stage in stages[1:-1]:
        assert stage.dtypes == stages[0].dtypes and {
            row[5:] for row in stage.collect()
        } == {tuple(EXTRA_COLUMNS)}


def test_language_filter_drops_unidentified_texts_and_keeps_prose(stages):
    dropped = set(texts(stages[0])) - set(texts(stages[1]))
    assert {(9001, None), (9002, ""), (None, None)} <= dropped and all(
        len(text or "") < 100 for _, text in dropped
    )


def test_language_filter_drops_unsupported_languages_and_keeps_unseen_topics(
    spark, sample_dir
):
    supported, unsupported = (
        {text for lang_texts in group.values() for text in lang_texts}
        for group in (
            paragraphs.SUPPORTED_LANGUAGE_PARAGRAPHS,
            paragraphs.UNSUPPORTED_LANGUAGE_PARAGRAPHS,
        )
    )
    extra_docs = spark.createDataFrame(
        [(-1, text, None, None, None) for text in supported | unsupported],
        DOCUMENT_SCHEMA,
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").unionByName(extra_docs)
    assert {
        text
        for _, text in texts(
            corpus_pipeline.keep_identified(spark, docs, "").filter("doc_id = -1")
        )
    } == supported


def test_pipeline_does_not_leak_spark_conf(spark, stages):
    assert all(
        spark.conf.get(name, None) is None for name in corpus_pipeline.SPARK_CONF
    )


def test_deduplication_keeps_lowest_doc_id_per_component(stages):
    expected_ids = {
        component_id
        for _, _, component_id, _ in test_jaccard_join.brute_force_jaccard_join(
            texts(stages[1])
        )
    }
    deduplicated_rows = texts(stages[2])
    assert (
        {doc_id for doc_id, _ in deduplicated_rows} == expected_ids
        and 8001 not in expected_ids
        and len(set(deduplicated_rows)) == len(deduplicated_rows)
    )


def test_decontamination_drops_exactly_the_contaminated_documents(stages, tiny_dir):
    items = read_parquet_rows(tiny_dir, "benchmark", ["item_id", "text"])
    reference_results = test_decontamination.brute_force_contamination(
        before := texts(stages[2]), items
    )
    clean_rows = {
        row
        for row, (*_, contaminated) in zip(before, reference_results)
        if not contaminated
    }
    assert set(texts(stages[3])) == clean_rows < set(before)


def test_pii_is_masked_and_other_texts_are_unchanged(stages):
    before, after = texts(stages[3]), texts(stages[4])
    assert len(before) == len(after) and any(
        test_pii.brute_force_pii_spans(text) for _, text in before
    )
    assert not any(test_pii.brute_force_pii_spans(text) for _, text in after)
    assert {row for row in before if not any(map(str.isdigit, row[1]))} <= set(after)
    assert stages[4].filter("NOT n_chars <=> length(text)").count() == 0


def test_token_ids_decode_to_masked_texts(stages):
    decoded_df = (
        stages[5]
        .filter("round_trip")
        .withColumn("text", Vocabulary.load().decode(col("ids")))
    )
    assert set(texts(decoded_df)) == set(texts(stages[4]))


def test_empty_tables(spark, tmp_path):
    empty_inputs = spark.createDataFrame([], DOCUMENT_SCHEMA), spark.createDataFrame(
        [], "item_id long, text string"
    )
    assert [
        stage.count() for stage in run_pipeline(spark, tmp_path, *empty_inputs)
    ] == [0] * len(STAGE_NAMES)


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark):
    docs = spark.createDataFrame(
        [(1, "word", None, None, None), (2, "42", None, None, None)], DOCUMENT_SCHEMA
    )
    assert texts(corpus_pipeline.keep_identified(spark, docs, "")) == [(1, "word")]
