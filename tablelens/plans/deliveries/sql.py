"""DuckDB SQL equivalents of the CSV ingestion queries."""

from tablelens.plans.sql import parse_boolean_sql, parse_decimal_sql, parse_integer_sql
from tablelens.sources.datasets import CHART_TRACKS, CROP_CLIMATE, Dataset

_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'

_LINES_CTE = f"""
    WITH split AS (
        SELECT *, split_part(file_name, '/', 1) AS feed,
               CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
                   regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                   lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
        FROM csv_lines
    ), headers AS (SELECT DISTINCT feed, line_text AS header, fields AS names FROM split WHERE line_no = 1),
    records AS (
        SELECT *, list_transform(fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None')
                                                        THEN f END) AS texts
        FROM split JOIN headers USING (feed) WHERE line_text NOT IN ('', header)
    )"""


def ingest_sql(feed: str, dataset: Dataset) -> str:
    """Build a query returning each feed record's validation status, with typed values for valid records."""
    column_exprs, invalid_conditions = {}, []
    for position, field in enumerate(dataset.fields, start=1):
        raw_value = f"texts[{position}]"
        parse_exprs = {
            "string": raw_value,
            "double": parse_decimal_sql(raw_value),
            "boolean": parse_boolean_sql(raw_value),
        }
        column_exprs[field.name] = parse_exprs.get(
            field.data_type
        ) or parse_integer_sql(raw_value, field.data_type)
        invalid_conditions.append(
            f"({column_exprs[field.name]} IS NULL AND ({raw_value} IS NOT NULL OR {field.required}))"
        )
    return f"""{_LINES_CTE}
        SELECT file_name, line_no, status,
               {", ".join(f"CASE status WHEN 'ok' THEN {expr} END AS {name}" for name, expr in column_exprs.items())}
        FROM (SELECT *, CASE WHEN len(texts) IS DISTINCT FROM {len(column_exprs)} THEN 'bad_shape'
                             WHEN {" OR ".join(invalid_conditions)} THEN 'bad_value' ELSE 'ok' END AS status
              FROM records WHERE starts_with(file_name, '{feed}/'))"""


CLIMATE_CSV_INGEST = ingest_sql("climate", CROP_CLIMATE)

TRACKS_CSV_INGEST = ingest_sql("tracks", CHART_TRACKS)

CSV_TYPE_INFERENCE = f"""{_LINES_CTE},
    cells AS (
        SELECT feed, generate_subscripts(texts, 1) AS position, unnest(texts) AS text
        FROM records WHERE len(texts) = len(names)
    ), counted AS (
        SELECT feed, position::INTEGER AS position, column_name, count(text) AS n_values,
               count({parse_integer_sql("text", "BIGINT")}) AS n_integer, count({parse_decimal_sql("text")}) AS n_number,
               count({parse_boolean_sql("text")}) AS n_boolean
        FROM (SELECT feed, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
        LEFT JOIN cells USING (feed, position) GROUP BY ALL
    )
    SELECT feed, position, column_name,
           CASE n_values WHEN 0 THEN 'double' WHEN n_boolean THEN 'boolean' WHEN n_integer THEN 'bigint'
                WHEN n_number THEN 'double' ELSE 'string' END AS inferred_type,
           n_values, n_integer, n_number, n_boolean
    FROM counted"""
