import math
from datetime import date

import pytest
from pyspark.sql.functions import avg, corr, lit, var_pop

from tablelens.functions import arrays, columns, dates, numbers, parsing, randomness
from tablelens.sources.tables import create_literal_df


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, data_type, expected):
        """Assert the results of ``expression``. ``expected`` pairs each value of column ``x`` with its expected result."""
        inputs, results = zip(
            *(expected.items() if isinstance(expected, dict) else expected)
        )
        rows = (
            create_literal_df(spark, [(value,) for value in inputs], f"x {data_type}")
            .select(expression)
            .collect()
        )
        assert [row[0] for row in rows] == list(results)

    return assert_evaluates_to


def test_doubles_are_parsed_strictly(check):
    valid_cases = {" 1e3 ": 1000.0, "+.5": 0.5, "5.": 5.0, "-2E-1": -0.2}
    invalid_inputs = [
        "1d",
        "1f",
        "0x1p3",
        "0,52",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "",
        ".",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    check(
        parsing.parse_double("x"), "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_integer_rejects_overflow_and_non_integers(check):
    expected = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
        "2147483648": None,
        "1.0": None,
        "1e3": None,
    }
    check(parsing.parse_integer("x", "int"), "string", expected)


def test_parse_boolean_accepts_only_true_and_false(check):
    check(
        parsing.parse_boolean("x"),
        "string",
        {" TRUE ": True, "False": False, "yes": None, "1": None, "t": None},
    )


def test_parse_date_rejects_invalid_dates(check):
    invalid_inputs = [
        "2019",
        "2019-02-30",
        "05-01-2019",
        " 2019-01-05",
        "2019-01-05T00",
        "1677-12-31",
        "2262-01-01",
    ]
    check(
        parsing.parse_date("x"),
        "string",
        {"2019-1-5": date(2019, 1, 5)} | dict.fromkeys(invalid_inputs),
    )


def test_seasons(check):
    season_by_date = {
        "2020-02-29": "Winter",
        "2020-03-01": "Spring",
        "2020-08-31": "Summer",
        "2020-11-30": "Autumn",
    }
    check(dates.season_of("x"), "date", season_by_date | {None: "Winter"})
    check(
        dates.season_of("x", when_missing=None),
        "date",
        {"2020-12-01": "Winter", None: None},
    )


def test_utc_date_ignores_the_session_time_zone(check):
    expected = {
        "2025-03-01T23:59:59Z": date(2025, 3, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    check(dates.utc_date("x"), "timestamp", expected)


def test_csv_records(check):
    escaped_field = 'ab""' * 50_000
    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"back\\",\\n': ["back\\", "\\n"],
        f'"{escaped_field}"': [escaped_field.replace('""', '"')],
    }
    check(
        parsing.split_csv_record("x"),
        "string",
        expected | dict.fromkeys(['"open,b', '"a"b,c', 'a"b,c', ' "a"']),
    )


def test_rounding_modes_differ_on_ties_and_ignore_floating_point_error(check):
    check(
        numbers.round_half_up("x", 2),
        "double",
        {1.005: 1.01, -1.005: -1.01, 1.0049999999999997: 1.01, 1e30: 1e30},
    )
    check(
        numbers.round_half_even("x", 0),
        "double",
        {26.5: 26.0, 27.5: 28.0, 26.500000000000004: 26.0},
    )


def test_non_finite_values_become_null(check):
    check(
        numbers.finite_or_null("x"),
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_right_closed_bins(check):
    expected = {-90.0: None, -50.0: 0, 10.0: 2, 70.0: 3, 71.0: None, None: None}
    check(numbers.right_closed_bin("x", range(-90, 91, 40)), "double", expected)


def test_format_percent(check):
    check(
        numbers.format_percent("x"),
        "double",
        {0.0: "0.0%", 0.625: "62.5%", 0.0625: "6.2%", 1.0: "100.0%"},
    )


def test_argmax_takes_the_first_maximum(check):
    check(
        arrays.name_at(arrays.argmax("x"), "abc"),
        "array<double>",
        [([0.2, 0.4, 0.4], "b"), (None, None)],
    )


def test_one_hot_encodes_labels(check):
    check(
        arrays.one_hot(arrays.index_of("x", "abc"), lit(3)),
        "string",
        {"c": [0, 0, 1], "z": [0, 0, 0]},
    )


def test_negated_null_safe_isin_is_true_for_null(check):
    check(
        ~columns.null_safe_isin("x", ["a"]),
        "string",
        {"a": False, "b": True, None: True},
    )


def test_replace_values_requires_exact_match(check):
    check(
        columns.replace_values("x", {"USA": "US"}),
        "string",
        {"USA": "US", "USA East": "USA East", None: None},
    )


def test_random_fractions_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(40_000).select(
        "id", *(randomness.random_fraction(1, name, "id").alias(name) for name in "ab")
    )
    assert samples_df.agg(avg("a"), var_pop("a")).first() == pytest.approx(
        (1 / 2, 1 / 12), rel=0.02
    )
    assert samples_df.agg(corr("a", "b"), corr("a", "id")).first() == pytest.approx(
        (0, 0), abs=0.02
    )
