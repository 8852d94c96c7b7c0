"""Schema definitions for all input datasets."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """An input column definition.

    ``header`` is the column's name in CSV files, if it differs from ``name`` by more than
    case. A CSV record with an empty ``required`` field is rejected.
    """

    name: str
    data_type: str
    header: str | None = None
    required: bool = False

    @property
    def spellings(self) -> tuple[str, str]:
        """The accepted header names for this column, in lowercase."""
        return self.name, (self.header or self.name).lower()


@dataclass(frozen=True)
class Dataset:
    """A named input schema. If ``numbered``, the first column is ``row_id``, a unique row number."""

    name: str
    fields: tuple[Field, ...]
    numbered: bool = False

    @property
    def columns(self) -> dict[str, str]:
        row_id_column = {"row_id": "bigint"} if self.numbered else {}
        return row_id_column | {field.name: field.data_type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``, which holds one Parquet table per dataset."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"


AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "tempo",
    "speechiness",
    "acoustics",
    "instrumentalness",
    "liveliness",
)
LYRIC_THEMES = (
    "anticipation_norm2",
    "anger_norm2",
    "fear_norm2",
    "joy_norm2",
    "sadness_norm2",
    "surprise_norm2",
    "disgust_norm2",
)
IMAGE_FIELDS = (
    Field("height", "int"),
    Field("width", "int"),
    Field("bands", "string"),
    Field("pixels", "binary"),
)

PLAYER_SEASONS = Dataset(
    "player_seasons",
    (
        Field("player_name", "string"),
        Field("team_abbreviation", "string"),
        Field("age", "double"),
        Field("player_height", "double"),
        Field("player_weight", "double"),
        Field("college", "string"),
        Field("country", "string"),
        Field("draft_number", "string"),
        Field("pts", "double"),
        Field("ts_pct", "double"),
        Field("ast_pct", "double"),
        Field("season", "string"),
    ),
    numbered=True,
)

CROP_CLIMATE = Dataset(
    "crop_climate",
    (
        Field("crop_year", "int", header="Year"),
        Field("country", "string"),
        Field("region", "string"),
        Field("crop_type", "string"),
        Field("average_temperature_c", "double"),
        Field("total_precipitation_mm", "double"),
        Field("co2_emissions_mt", "double"),
        Field("crop_yield_mt_per_ha", "double"),
        Field("extreme_weather_events", "int"),
        Field("irrigation_access_pct", "double", header="Irrigation_Access_%"),
        Field("pesticide_use_kg_per_ha", "double"),
        Field("fertilizer_use_kg_per_ha", "double"),
        Field("soil_health_index", "double"),
        Field("adaptation_strategies", "string"),
        Field("economic_impact_million_usd", "double"),
    ),
    numbered=True,
)

COUNTRY_SHAPES = Dataset(
    "country_shapes",
    (
        Field("admin_name", "string"),
        Field("continent", "string"),
        Field(
            "rings",
            "array<struct<is_hole:boolean,points:array<struct<x:double,y:double>>>>",
        ),
    ),
)

CHART_TRACKS = Dataset(
    "chart_tracks",
    (
        Field("country", "string"),
        Field("title", "string"),
        Field("artist", "string"),
        Field("album_single", "string", header="Album/Single"),
        Field("album", "string"),
        Field("genre", "string"),
        Field("genre_new", "string"),
        Field("release_date", "string"),
        Field("popularity", "double"),
        Field("top10_dummy", "int"),
        Field("artist_followers", "string"),
        Field("duration_ms", "string"),
        *(Field(feature, "string") for feature in AUDIO_FEATURES),
        *(Field(theme, "double") for theme in LYRIC_THEMES),
    ),
    numbered=True,
)

NEO_APPROACHES = Dataset(
    "neo_approaches",
    (
        Field("neo_id", "bigint", header="id", required=True),
        Field("neo_name", "string", header="name"),
        Field("est_diameter_min", "double"),
        Field("est_diameter_max", "double"),
        Field("relative_velocity", "double"),
        Field("miss_distance", "double"),
        Field("orbiting_body", "string"),
        Field("sentry_object", "boolean"),
        Field("absolute_magnitude", "double"),
        Field("hazardous", "boolean"),
    ),
    numbered=True,
)

CSV_LINES = Dataset(
    "csv_lines",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("line_text", "string"),
    ),
)

FACE_IMAGES = Dataset(
    "face_images",
    (Field("image_id", "bigint"), Field("file_path", "string"), *IMAGE_FIELDS),
)

FACE_BOXES = Dataset(
    "face_boxes",
    (
        Field("image_id", "bigint"),
        Field("box_index", "int"),
        *(Field(name, "int") for name in ("x", "y", "w", "h")),
    ),
)

FACE_UPLOADS = Dataset(
    "face_uploads",
    (
        Field("upload_id", "bigint"),
        Field("uploaded_at", "timestamp"),
        *IMAGE_FIELDS,
        Field("faces", "array<struct<x:int,y:int,w:int,h:int>>"),
    ),
)

EMOTION_MODEL = Dataset(
    "emotion_model",
    (
        Field("class_name", "string"),
        Field("bias", "double"),
        Field("weights", "array<double>"),
    ),
)

# One segmentation map per upload, from any segmenter: the region label of each face pixel, in row-major order.
LABEL_MAPS = Dataset(
    "label_maps",
    (
        Field("upload_id", "bigint"),
        Field("map_height", "int"),
        Field("map_width", "int"),
        Field("regions", "array<int>"),
    ),
)
