import gzip
import hashlib
import random
from csv import writer as csv_writer
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tablelens.plans.emotions.jobs import index_folder
from tablelens.sources import csv
from tablelens.sources.datasets import Dataset, Field
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import SchemaError, enforce_schema
from tests.support import assert_rows_equal

READINGS = Dataset(
    "readings",
    (
        Field("station", "bigint", header="Station ID", required=True),
        Field("note", "string"),
        Field("level", "double"),
    ),
    numbered=True,
)


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def test_enforce_schema_widens_types_reorders_columns_and_reports_all_errors(spark):
    compatible_df = spark.sql(
        "SELECT 1 AS level, 'x' AS extra, 'n' AS note, 2 AS station, 3 AS row_id"
    )
    assert enforce_schema(compatible_df, READINGS).dtypes == list(
        READINGS.columns.items()
    )
    with pytest.raises(
        SchemaError, match="note is missing; level is string, expected double"
    ):
        enforce_schema(
            compatible_df.drop("note").withColumn("level", lit("high")), READINGS
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a b+c%.csv": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "zdjęcie/short.csv": ["x", "", "y"],
    }
    for name, lines in files.items():
        write_file(tmp_path / "in put" / name, "\r\n".join(lines))
    files["packed.csv.gz"] = ["p", "q"]
    write_file(tmp_path / "in put" / "packed.csv.gz", gzip.compress(b"p\nq\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        lines = csv.read_lines(spark, str(tmp_path / "in put"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        lines,
        [
            (name, *line)
            for name, file_lines in files.items()
            for line in enumerate(file_lines, start=1)
        ],
    )


def test_csv_input_assigns_row_ids_and_quarantines_invalid_records(store, tmp_path):
    header = "Station ID,NOTE,level"
    # Includes deliberately malformed records, each with a different error.
    lines = [
        header,
        '7," a, ""b"" ",NA',
        "",
        header,
        "NULL,x,12 mm",
        '8,"open,1',
        "9,short",
        " +10 ,None, 1e3",
    ]
    path = write_file(tmp_path / "day.csv", "﻿" + "\n".join(lines))
    for _ in range(2):
        valid_df = Input(path, "csv").read(READINGS, store)
    assert_rows_equal(valid_df, [(1, 7, ' a, "b" ', None), (2, 10, None, 1000.0)])
    assert store.read("accepted").count() == 2
    expected_rejects = [
        (5, "bad_value", "no valid value for station, level"),
        (6, "bad_shape", "broken quoting"),
        (7, "bad_shape", "2 fields instead of 3"),
    ]
    assert_rows_equal(
        store.read("rejected"),
        [("day.csv", *row, lines[row[0] - 1]) for row in expected_rejects],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_quoted_fields_are_preserved_across_input_splits(
    spark, store, tmp_path, monkeypatch, line_end
):
    monkeypatch.setattr(csv, "LINES_PER_STRETCH", 7)
    rng = random.Random(0)
    rows = [
        (
            row_id,
            row_id % 7,
            "".join(rng.choices('a,"\r\n\n é', k=rng.randint(1, 9))),
            0.5,
        )
        for row_id in range(5000, 7000)
    ]
    for name, file_rows in (("a.csv", rows[:1500]), ("b.csv", rows[1500:])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv_writer(file, lineterminator=line_end).writerows(
                [READINGS.columns, *file_rows]
            )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        assert_rows_equal(Input(str(tmp_path), "csv").read(READINGS, store), rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert store.read("rejected").isEmpty()


def test_unbalanced_quote_rejects_only_the_affected_line(store, tmp_path):
    # Lines 2 and 5 are deliberately malformed.
    lines = [
        "station,note,level",
        '1,"open,1',
        '2,"two',
        'lines",2',
        '3,5" disk,3',
        "4,plain,4",
        '5,"',
        "",
        '",5',
    ]
    valid_df = Input(write_file(tmp_path / "day.csv", "\n".join(lines)), "csv").read(
        READINGS, store
    )
    assert_rows_equal(
        valid_df, [(1, 2, "two\nlines", 2.0), (2, 4, "plain", 4.0), (3, 5, "\n\n", 5.0)]
    )
    assert_rows_equal(
        store.read("rejected").select("line_no", "reason"),
        [(2, "broken quoting"), (5, "broken quoting")],
    )


def test_header_validation_accepts_many_whitespace_variants(spark):
    header_variants = [
        (f"{n}.csv", 1, f"station,{' ' * n}note,level") for n in range(300)
    ]
    lines_df = spark.createDataFrame(
        header_variants, "file_name string, line_no long, line_text string"
    )
    header = csv.validate_headers(lines_df, READINGS)
    assert header.positions == (0, 1, 2)
    assert csv.parse_records(
        lines_df.withColumn("line_no", lit(2)), READINGS, header
    ).isEmpty()


def test_csv_columns_are_resolved_by_name(store, tmp_path):
    path = write_file(
        tmp_path / "day.csv", "level,other,note,station\n1.5,x,n,7\n1.5,n,7"
    )
    assert_rows_equal(Input(path, "csv").read(READINGS, store), [(1, 7, "n", 1.5)])


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        ("station,note", "'level' 0 times"),
        ("station,note,Note,level", "2 times"),
        ("station,level,note", "layout"),
    ],
)
def test_invalid_header_raises_schema_error(store, tmp_path, header, problem):
    write_file(tmp_path / "days" / "good.csv", "station,note,level\n1,2,3")
    write_file(tmp_path / "days" / "wrong.csv", f"{header}\n1,2,3")
    with pytest.raises(SchemaError, match=problem):
        Input(str(tmp_path / "days"), "csv").read(READINGS, store)


def test_csv_is_read_with_inferred_schema(spark, store, tmp_path):
    lines = [
        ",Year,Share %,Album/Single,Status,Width",
        "0,1990,1,a,TRUE,1",
        "1,NA,.5,,false,1d",
    ]
    path = write_file(tmp_path / "day.csv", "\n".join(lines))
    df = Input(path, "csv").read(
        csv.infer_dataset(csv.read_lines(spark, path), "day"), store
    )
    assert df.columns == ["row_id", "year", "share", "album_single", "status_", "width"]
    assert_rows_equal(
        df, [(1, 1990, 1.0, "a", True, "1"), (2, None, 0.5, None, False, "1d")]
    )


def test_failed_write_preserves_previous_table_version(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5


def test_versioned_writes_are_idempotent(spark, store):
    for version in (0, 1, 1):
        store.write("log", spark.range(version, version + 1), version)
    assert_rows_equal(store.read_appended("log", "id bigint"), [(0,), (1,)])


def test_index_folder_derives_labels_from_paths(store, tmp_path):
    class_indices = {
        "trainset/sad/a b+%.jpg": 1,
        "trainset/Sad/zdjęcie": 0,
        "testset/sad/x.png": 0,
    }
    for name in [
        *class_indices,
        "trainset/stray.jpg",
        "trainset/sad/deep/x.jpg",
        "other/sad/x.jpg",
    ]:
        write_file(tmp_path / "tree" / name, name)
    expected = [
        (
            name,
            *name.split("/")[:2],
            index,
            len(name.encode()),
            hashlib.sha256(name.encode()).hexdigest(),
        )
        for name, index in class_indices.items()
    ]
    assert_rows_equal(index_folder(f"{tmp_path}/tree/", store), expected)


def test_index_folder_includes_hidden_and_special_character_paths(store, tmp_path):
    class_indices = {
        "sad/a.jpg": 2,
        "sad/_DSC0001.jpg": 2,
        "sad/.c.jpg": 2,
        "sad/1:2[3]": 2,
        "_other/b.jpg": 1,
        ".x/b": 0,
    }
    for name in class_indices:
        write_file(tmp_path / "my tree[1]" / "trainset" / name, name)
    indexed_df = index_folder(f"{tmp_path}/my tree[1]", store).select(
        "file_path", "class_index", "n_bytes"
    )
    assert_rows_equal(
        indexed_df,
        [
            (f"trainset/{name}", index, len(name))
            for name, index in class_indices.items()
        ],
    )


def test_store_handles_glob_characters_in_path_and_truncated_version_pointer(
    spark, tmp_path
):
    store = Store(spark, f"{tmp_path}/out[1]{{a}}*")
    assert [store.write("numbers", spark.range(size)).count() for size in (3, 4)] == [
        3,
        4,
    ]
    Path(store.path("numbers"), "_newest").write_bytes(b"")
    assert store.read("numbers").count() == 4 and list(store.versions("numbers")) == [
        1,
        2,
    ]
