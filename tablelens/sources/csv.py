"""Ingest CSV files line by line so that every malformed line can be identified and quarantined.

All functions work on a DataFrame of lines: ``file_name``, ``line_no`` (1-based) and ``line_text``.
`read_records` returns the same schema for files with multiline records.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    format_string,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tablelens.functions.columns import array_literal, alias_all
from tablelens.functions.parsing import (
    CSV_FIRST_LINE,
    CSV_LAST_LINE,
    parse_as,
    parse_boolean,
    parse_double,
    parse_integer,
    split_csv_record,
)
from tablelens.operators.joins import LookupTable, join_lookup
from tablelens.operators.ranking import with_global_row_number, with_partition_row_index
from tablelens.runtime import cached, materialize, repartition_small_scan
from tablelens.sources.datasets import Dataset, Field
from tablelens.sources.files import relative_path
from tablelens.sources.store import Store
from tablelens.sources.tables import SchemaError, create_literal_df

# Tokens that represent null in the source files.
NULL_WORDS = ("", "NA", "N/A", "NULL", "NaN", "None")

LINES_PER_STRETCH = 100_000
LINE_KEY = ("file_name", "line_no")
RESERVED_NAMES = (*LINE_KEY, "line_text", "status", "reason", "row_id")
REJECTED_SCHEMA = (
    "file_name string, line_no bigint, status string, reason string, line_text string"
)


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a text file, or all files under a directory, as numbered lines.

    Large files are still read in parallel splits: line numbers are computed by offsetting each
    split by the cumulative line count of the file's preceding splits.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(
        path, lineSep=line_end
    )
    lines = text_df.select(
        relative_path(spark, path, "_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    lines = materialize(with_partition_row_index(lines, "partition", "row"))
    split_stats = lines.groupBy("file_name", "split_start").agg(
        count("*").alias("n"), F.min("row").alias("first_row")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("n")
    offsets = split_stats.select(
        "file_name", "split_start", (lines_before - col("first_row") + 1).alias("shift")
    )
    lines_with_offsets = join_lookup(lines, offsets, ["file_name", "split_start"])
    return lines_with_offsets.select(
        "file_name", (col("row") + col("shift")).alias("line_no"), "line_text"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but merge each record with quoted line breaks into one row, numbered by its first line.

    A multiline record starts and ends on lines with an odd number of quotes. Only those lines are sorted
    for pairing, so files are still read in parallel splits. An unmatched line is left unchanged for
    later rejection and is not merged with subsequent records. Lines end in LF or CRLF.
    """
    lines = read_lines(spark, path, "\n")
    text = col("line_text")
    boundary_flags = {
        "may_open": text.rlike(CSV_FIRST_LINE),
        "may_close": text.rlike(CSV_LAST_LINE),
    }
    boundary_lines = lines.filter(
        (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1
    )
    boundary_lines = materialize(
        boundary_lines.select(*LINE_KEY, *alias_all(boundary_flags))
    ).filter("may_open OR may_close")
    if not boundary_lines.isEmpty():
        multiline_lookup = LookupTable.of(_group_multiline_records(boundary_lines))
        grouped_lines = multiline_lookup.join_to(lines, LINE_KEY, "inner").groupBy(
            "file_name", "first_line"
        )
        record_text = array_join(
            sort_array(collect_list(struct("line_no", text)))["line_text"], "\n"
        )
        lines = multiline_lookup.join_to(lines, LINE_KEY, "left_anti").union(
            materialize(grouped_lines.agg(record_text))
        )
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return lines.withColumn("line_text", text_without_cr)


def _group_multiline_records(boundary_lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's ``first_line``.

    A line that could either open or close a record is resolved by the parity of its distance from the last
    position known to be outside quotes (``certain``). That lookup is chunked to bound the window partition size.
    """
    anchor = expr(
        "CASE WHEN NOT may_close THEN position WHEN NOT may_open THEN position + 1 END"
    )
    chunk_id = expr(f"position DIV {LINES_PER_STRETCH}")
    file_window = Window.partitionBy("file_name").orderBy("stretch")
    boundary_lines = with_global_row_number(boundary_lines, LINE_KEY).withColumns(
        {"certain": anchor, "stretch": chunk_id}
    )
    chunks = boundary_lines.groupBy("file_name", "stretch").agg(
        F.min("position").alias("low"), F.max("certain").alias("high")
    )
    previous_anchor = F.max("high").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.select(
        "file_name",
        "stretch",
        greatest(F.min("low").over(file_window), previous_anchor).alias("base"),
    )

    latest_anchor = greatest(
        "base",
        F.max("certain").over(
            Window.partitionBy("file_name", "stretch").orderBy("position")
        ),
    )
    is_record_start = col("may_open") & ((col("position") - latest_anchor) % 2 == 0)
    boundary_lines = join_lookup(
        boundary_lines, chunks, ["file_name", "stretch"]
    ).withColumn("opens", is_record_start)
    record_starts = boundary_lines.filter("opens").selectExpr(
        "file_name", "position + 1 AS position", "line_no AS first_line"
    )
    record_ranges = record_starts.join(
        boundary_lines.filter("NOT opens"), ["file_name", "position"]
    )
    return record_ranges.select(
        "file_name",
        explode(sequence("first_line", "line_no")).alias("line_no"),
        "first_line",
    )


@dataclass(frozen=True)
class HeaderLayout:
    """A feed's column layout: the field count (``width``) and the position of each declared field.

    ``texts`` holds the known variants of the header line, used to detect repeated headers.
    """

    texts: LookupTable
    width: int
    positions: tuple[int, ...]

    @classmethod
    def declared(cls, spark: SparkSession, dataset: Dataset) -> Self:
        names = [field.header or field.name for field in dataset.fields]
        header_lookup = LookupTable.of(
            create_literal_df(spark, [(",".join(names),)], "line_text string")
        )
        return cls(header_lookup, len(names), tuple(range(len(names))))


def _normalize_header_name(name: Column) -> Column:
    return lower(regexp_replace(name, r"(?U)^\s+|\s+\z", ""))


def has_column(lines: DataFrame, field: Field) -> bool:
    """Return whether any file's header contains ``field``."""
    contains_field = exists(
        split_csv_record("line_text"),
        lambda name: _normalize_header_name(name).isin(*field.spellings),
    )
    return lines.filter((col("line_no") == 1) & contains_field).count() > 0


def validate_headers(
    lines: DataFrame, dataset: Dataset, known_header: HeaderLayout | None = None
) -> HeaderLayout | None:
    """Validate and return the layout shared by all file headers and ``known_header``, or None if there are no headers.

    Fields are matched by name, so any column order and extra columns are allowed. At most two distinct
    layouts are collected, regardless of the number of header variants, since two are enough to fail the load.
    """
    header_lines = lines.filter(col("line_no") == 1).select("line_text", "file_name")
    header_lines = (
        header_lines.union(known_header.texts.rows) if known_header else header_lines
    )
    header_lookup = LookupTable.of(
        header_lines.groupBy("line_text").agg(F.min("file_name").alias("first_file"))
    )

    index_by_alias = {
        alias: index
        for index, field in enumerate(dataset.fields)
        for alias in field.spellings
    }
    index_by_alias = map_from_arrays(
        array_literal(index_by_alias, "string"),
        array_literal(index_by_alias.values(), "int"),
    )
    layout = transform(
        split_csv_record("line_text"),
        lambda name: try_element_at(index_by_alias, _normalize_header_name(name)),
    )
    layouts = header_lookup.rows.select("first_file", layout.alias("layout")).groupBy(
        "layout"
    )
    header = None
    for layout, file_name in (
        layouts.agg(F.min("first_file").alias("file")).orderBy("file").take(2)
    ):
        for index, field in enumerate(dataset.fields):
            if (occurrences := (layout or []).count(index)) != 1:
                raise SchemaError(
                    f"{file_name}: header names {field.header or field.name!r} {occurrences} times"
                )
        if header:
            raise SchemaError(
                f"{file_name}: header has another layout than the other files"
            )
        header = HeaderLayout(
            header_lookup,
            len(layout),
            tuple(map(layout.index, range(len(dataset.fields)))),
        )
    return header


def _parse_fields(line_column: str, null_values: Sequence[str]) -> Column:
    return transform(
        split_csv_record(line_column),
        lambda field: when(~field.isin(*null_values), field),
    )


def parse_records(
    lines: DataFrame,
    dataset: Dataset,
    header: HeaderLayout | None,
    null_values: Sequence[str] = NULL_WORDS,
) -> DataFrame:
    """Parse non-empty, non-header lines into typed columns and add ``status`` and ``reason``.

    The status is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_value`` for an unparsable
    value or a missing required one, and otherwise ``ok``. If ``header`` is None, the declared layout is used.
    """
    header = header or HeaderLayout.declared(lines.sparkSession, dataset)
    records = header.texts.join_to(
        lines.filter("line_no > 1 AND line_text != ''"), ["line_text"], "left_anti"
    )
    records = records.withColumn("_texts", _parse_fields("line_text", null_values))
    raw_values = {
        field: get("_texts", position)
        for field, position in zip(dataset.fields, header.positions)
    }
    records = records.withColumns(
        {
            field.name: parse_as(raw_value, field.data_type)
            for field, raw_value in raw_values.items()
        }
    )

    invalid_fields = [
        when(isnull(field.name) & (raw_value.isNotNull() | field.required), field.name)
        for field, raw_value in raw_values.items()
        if field.required or field.data_type != "string"
    ]
    records = records.withColumns(
        {"_misfits": concat_ws(", ", *invalid_fields), "_width": array_size("_texts")}
    )
    is_malformed = ~col("_width").eqNullSafe(header.width)
    has_invalid_field = col("_misfits") != ""
    status = (
        when(is_malformed, "bad_shape")
        .when(has_invalid_field, "bad_value")
        .otherwise("ok")
    )
    reason = (
        when(isnull("_width"), "broken quoting")
        .when(
            is_malformed,
            format_string(f"%d fields instead of {header.width}", "_width"),
        )
        .when(has_invalid_field, format_string("no valid value for %s", "_misfits"))
    )
    return records.withColumns({"status": status, "reason": reason}).drop(
        "_texts", "_misfits", "_width"
    )


def accepted_schema(dataset: Dataset) -> str:
    return "file_name string, line_no bigint" + "".join(
        f", {field.name} {field.data_type}" for field in dataset.fields
    )


def publish_records(
    records: DataFrame, dataset: Dataset, store: Store, version: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write parsed records to the ``accepted`` and ``rejected`` tables and return both stored tables."""
    is_ok = col("status") == "ok"
    with cached(
        records.withColumn("line_text", when(~is_ok, col("line_text")))
    ) as parsed:
        accepted = parsed.filter(is_ok).select(
            *LINE_KEY, *(field.name for field in dataset.fields)
        )
        rejected = parsed.filter(~is_ok).select(
            *LINE_KEY, "status", "reason", "line_text"
        )
        stored_tables = store.write_all(
            {"accepted": accepted, "rejected": rejected}, version
        )
    return stored_tables["accepted"], stored_tables["rejected"]


def union_accepted_and_rejected(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row per record with its status; all data fields are null for rejected records."""
    with_status = accepted.select(
        *LINE_KEY, lit("ok").alias("status"), *accepted.drop(*LINE_KEY).columns
    )
    return with_status.unionByName(
        rejected.select(*LINE_KEY, "status"), allowMissingColumns=True
    )


def infer_types(
    lines: DataFrame, feed: Column, null_values: Sequence[str] = NULL_WORDS
) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each feed.

    The per-type counts show how much of a string column parses as numeric. All files in a feed must
    share one header; malformed lines and lines with a different field count are ignored.
    """
    lines = lines.withColumn("feed", feed)
    headers = (
        lines.filter(col("line_no") == 1)
        .groupBy("feed")
        .agg(F.min("line_text").alias("header"))
    )
    headers = headers.withColumn("names", split_csv_record("header"))

    layouts = headers.select("feed", "header", array_size("names").alias("width"))
    records = join_lookup(repartition_small_scan(lines), layouts, ["feed"])
    records = records.filter(
        (col("line_no") > 1) & ~col("line_text").isin("", col("header"))
    )
    records = records.select(
        "feed", "width", _parse_fields("line_text", null_values).alias("texts")
    )
    well_formed_fields = when(array_size("texts") == col("width"), col("texts"))
    count_exprs = {
        "n_values": count("text"),
        "n_integer": count(parse_integer("text")),
        "n_number": count(parse_double("text")),
        "n_boolean": count(parse_boolean("text")),
    }
    values = records.select(
        "feed", posexplode(well_formed_fields).alias("index", "text")
    )
    type_counts = values.groupBy("feed", "index").agg(*alias_all(count_exprs))

    n_values = col("n_values")
    inferred_type = (
        when(n_values == 0, "double")
        .when(col("n_boolean") == n_values, "boolean")
        .when(col("n_integer") == n_values, "bigint")
        .when(col("n_number") == n_values, "double")
        .otherwise("string")
    )
    columns = headers.select("feed", posexplode("names").alias("index", "column_name"))
    columns = columns.join(type_counts, ["feed", "index"], "left").fillna(
        0, list(count_exprs)
    )
    position = (col("index") + 1).alias("position")
    return columns.select(
        "feed",
        position,
        "column_name",
        inferred_type.alias("inferred_type"),
        *count_exprs,
    )


def infer_dataset(lines: DataFrame, name: str) -> Dataset:
    """Infer a `Dataset` for CSV files without a declared schema, so they can be read like any other input.

    Header names are normalized to lowercase, with underscores replacing non-alphanumeric characters.
    Names reserved by the loader get a trailing underscore, and unnamed columns are dropped.
    """
    fields = []
    for column in infer_types(lines, lit(name)).orderBy("position").collect():
        if normalized_name := "_".join(
            re.findall(r"[a-z0-9]+", column.column_name.lower())
        ):
            suffix = "_" if normalized_name in RESERVED_NAMES else ""
            fields.append(
                Field(
                    normalized_name + suffix,
                    column.inferred_type,
                    column.column_name.strip(),
                )
            )
    return Dataset(name, tuple(fields), numbered=True)
