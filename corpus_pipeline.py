"""From raw documents to token ids for training: identify, deduplicate, decontaminate, mask and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR holds ``documents.parquet`` and ``benchmark.parquet``. Each stage's result is published as a
Parquet table under OUTPUT and read back by the next, so a lost executor costs at most part of one
stage.

Every stage reads texts whole however long they are, passes extra columns on whatever their names,
and makes an empty table of an empty one. Except in deduplication, a row is judged by its text
alone, so repeated rows fare alike and the other columns may be null or tied.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablelens.llm.decontamination import flag_contamination
from tablelens.llm.frames import nest_row
from tablelens.llm.jaccard_join import JaccardJoin
from tablelens.llm.language_id import LanguageModel
from tablelens.llm.pieces import Vocabulary
from tablelens.llm.pii import detect_pii
from tablelens.llm.queries import read_table
from tablelens.runtime import (
    ScratchTable,
    build_session,
    repartition_small_scan,
    with_settings,
)
from tablelens.sources.store import Store

# An executor keeps the Arrow buffers of one stage during the next, so they should be small.
SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7500000"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """Where the `SETTINGS` are not in force, as outside `run`, compute a stage's rows at once under them."""

    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if all(
            spark.conf.get(name, None) == value for name, value in SPARK_CONF.items()
        ):
            return stage(spark, docs, sf_dir)
        with with_settings(spark, SPARK_CONF):
            return ScratchTable(stage(spark, docs, sf_dir), stage.__name__).rows

    return apply


@_in_small_batches
def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that are null, have no letter, or are in no one language of those that ``lang`` names.

    Rows with a null ``lang`` are judged like the others, and repeated rows alike. If no row has a
    language there is nothing to judge by, and every text with a letter stays.
    """
    model = LanguageModel.fit(repartition_small_scan(docs))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return model.predict(_texts(docs)).filter("NOT ambiguous").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id of each group of copies and near copies, and only one if that is tied.

    Null ids come last. Null and empty texts are nobody's copies and stay.
    """
    with with_settings(spark, SPARK_CONF):
        return JaccardJoin(width=5, threshold=0.8).deduplicate(
            repartition_small_scan(docs)
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts in which 5% of the words or more come from the benchmark. Null and empty texts stay."""
    flagged = flag_contamination(
        _texts(docs), read_table(spark, sf_dir, "benchmark"), window=13, percent=5
    )
    return flagged.filter("NOT contaminated").select("row.*")


@_in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date. All rows stay, and a null text stays null."""
    masked = col("masked_text")
    row = (
        col("row")
        .withField("text", masked)
        .withField("n_chars", length(masked).cast("long"))
    )
    return detect_pii(_texts(docs)).select(row.alias("row")).select("row.*")


@_in_small_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its four best segmentations and the outcome of decoding the first.

    With a BPE model, the ids are its pieces but for most texts not the ones that its merges would give,
    so a language model must be fed by this encoder too when it is used.
    A null or empty text has no ids. The encoder's columns replace any of the same name.
    """
    return (
        Vocabulary.load()
        .encode_and_check(repartition_small_scan(docs), n_best=4)
        .drop("text")
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all `STAGES` to the documents. Without ``output``, their tables go to the session's shared folder."""
    store = Store(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    with with_settings(spark, SPARK_CONF):
        for name, stage in STAGES:
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def _texts(docs: DataFrame) -> DataFrame:
    """What the operators read, with the whole document kept in ``row``, where no result can replace a column."""
    return nest_row(
        repartition_small_scan(docs), doc_id=col("doc_id"), text=col("text")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
