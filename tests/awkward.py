"""Generate test copies of the sample tables with synthetic key skew, nulls and corrupt values."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "None",
    "usa",
    "é",
    "é",
    "Ａ",
    "\U0001f600",
    'a "b", c',
    "x\ny",
]
EDGE_CASE_NUMERIC_STRINGS = [
    "1d",
    " 1e3 ",
    "0,52",
    "NaN",
    "inf",
    "1e999",
    "-1",
    "-7",
    "+.5",
    "5.",
    "\t2",
    "3\n",
    "٣",
    "0x1p3",
    "",
]
EDGE_CASE_DATES = [
    "2019-1-5",
    "2019",
    "2019-02-30",
    " 2019-01-05",
    "1677-12-31",
    "1678-1-1",
    "2262-01-01",
    "2020-06-01\n",
]
EDGE_CASE_CSV_FIELDS = [
    '"a',
    'a"b',
    '"a"b',
    '"a""b"',
    '""',
    '"NA"',
    " NA",
    "TRUE",
    " 7 ",
    "2147483648",
    "9223372036854775808",
    "\\",
]
EDGE_CASE_BOXES = [
    (-3, -3, 9, 9),
    (5, 5, 0, 4),
    (2**31 - 1, 0, 2**31 - 1, 5),
    (0, 0, 1, 1),
    (4, 4, -2, -2),
    (0, 0, 999, 999),
]


def _inject_dirty_values(
    rows: list[dict], schema: pa.Schema, rng: random.Random
) -> None:
    for row in rows:
        for field in schema:
            if field.name not in ("row_id", "neo_id") and rng.random() < 0.02:
                choices = {
                    pa.float64(): NON_FINITE_VALUES,
                    pa.string(): EDGE_CASE_STRINGS,
                }.get(field.type, [None])
                row[field.name] = rng.choice(choices)
        row["row_id"] *= 7


def _corrupt_tracks(rows, rng):
    for row in rows[::3]:
        row["artist"] = "Hot Artist"
    for row in rows[::5]:
        row["release_date"] = rng.choice(EDGE_CASE_DATES)
        row[rng.choice(["artist_followers", "duration_ms", "tempo"])] = rng.choice(
            EDGE_CASE_NUMERIC_STRINGS
        )
    rows[1].update(title=None, top10_dummy=1, popularity=1e5)


def _corrupt_observations(rows, rng):
    for row in rows[::3]:
        row.update(
            country="Canada", region=rng.choice([None, "Hot Region", "Hot Region"])
        )
    for row in rows:
        if row["country"] in ("Canada", "Russia"):
            row["soil_health_index"] = 0.1


def _corrupt_seasons(rows, rng):
    for row in rows[::3]:
        row.update(player_name="Hot Player", pts=rng.choice([30.0, 31.0]))
    for row in rows[::7]:
        row["draft_number"] = rng.choice(
            [" 3 ", "0", "-4", "1234567890", "undrafted", "2\n"]
        )
    for row in rows:
        if row["player_name"] is None:
            row["pts"] = 50.0


def _corrupt_approaches(rows, rng):
    template_row = next(
        row for row in rows if row["hazardous"] and None not in row.values()
    )
    for row in rows[::3]:
        row.update(
            template_row | {"row_id": row["row_id"], "hazardous": rng.random() < 0.3}
        )


def _corrupt_csv_lines(rows, rng):
    headers = {
        row["file_name"]: row["line_text"] for row in rows if row["line_no"] == 1
    }
    for row in [row for row in rows if row["line_no"] > 1] * 2:
        fields = row["line_text"].split(",")
        fields[rng.randrange(len(fields))] = rng.choice(
            EDGE_CASE_CSV_FIELDS + EDGE_CASE_NUMERIC_STRINGS[:10]
        )
        header = headers[row["file_name"]]
        text = rng.choices(
            [",".join(fields), header, header.upper(), "", " "], [30, 1, 1, 1, 1]
        )[0]
        rows.append(
            {
                "file_name": row["file_name"],
                "line_no": 1000 + len(rows),
                "line_text": text,
            }
        )
    rows.append(
        {"file_name": "other/empty.csv", "line_no": 1, "line_text": 'NA,"a,b",'}
    )


def _corrupt_images(rows, rng):
    paths = [
        "trainset/Happy/a.jpg",
        "testset/bored/a+b %.png",
        "trainset//x",
        "trainset/sad/deep/x",
        "Testset/sad/x",
    ]
    paths += [
        "trainset/sad/_x.jpg",
        "trainset/sad/.x:y.gz",
        "trainset/\U0001f600/x",
        "trainset/Ａ/[x]*",
    ]
    shapes = [(1, 1, "L"), (96, 80, "RGBA"), (3, 200, "BGR")]
    for path in paths:
        height, width, bands = rng.choice(shapes)
        metadata = {"height": height, "width": width, "bands": bands}
        pixels = rng.randbytes(height * width * len(bands))
        rows.append(
            {"image_id": 1000 + len(rows), "file_path": path, "pixels": pixels}
            | metadata
        )
    defects = [
        {"height": None},
        {"bands": "rgb"},
        {"pixels": b""},
        {"height": 2**31 - 1, "width": 2**31 - 1},
    ]
    for row, defect in zip(rows[3::9], [*defects, {"height": -20, "width": -20}]):
        row.update(defect)


def _corrupt_boxes(rows, rng):
    for image_id in [*range(1, 20), *range(1050, 1059)]:
        rows += [
            {
                "image_id": image_id,
                "box_index": -1,
                **dict(zip("xywh", rng.choice(EDGE_CASE_BOXES))),
            }
        ] * 2


def _corrupt_uploads(rows, rng):
    valid_box = {"x": 0, "y": 0, "w": 9, "h": 9}
    leading_boxes = [
        None,
        valid_box | {"w": None},
        *(dict(zip("xywh", box)) for box in EDGE_CASE_BOXES),
    ]
    for faces in [
        None,
        [],
        *([leading_box, valid_box] for leading_box in leading_boxes),
    ]:
        rows.append(
            rng.choice(rows[:10]) | {"upload_id": 1000 + len(rows), "faces": faces}
        )
    rows.append(rows[0] | {"upload_id": 2000, "pixels": None})
    rows += [rows[1]] * 12


def _corrupt_shapes(rows, rng):
    line = [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 2.0}]
    rings = [{"is_hole": False, "points": points} for points in ([], line)]
    rows.append({"admin_name": "usa", "continent": "Nowhere", "rings": rings})


CORRUPTORS_BY_TABLE = {
    "chart_tracks": _corrupt_tracks,
    "crop_climate": _corrupt_observations,
    "player_seasons": _corrupt_seasons,
    "neo_approaches": _corrupt_approaches,
    "csv_lines": _corrupt_csv_lines,
    "face_images": _corrupt_images,
    "face_boxes": _corrupt_boxes,
    "face_uploads": _corrupt_uploads,
    "country_shapes": _corrupt_shapes,
    "emotion_model": lambda rows, rng: None,
}


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Corrupt and shuffle each table's rows, then write them to a directory of three Parquet files."""
    for name, corrupt in CORRUPTORS_BY_TABLE.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng = random.Random(name)
        rows = table.to_pylist()
        if "row_id" in table.column_names:
            _inject_dirty_values(rows, table.schema, rng)
        corrupt(rows, rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target_dir)
