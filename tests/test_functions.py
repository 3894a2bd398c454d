"""Tests for column functions that parse and interpret raw values. Malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, collect_rows
from tidelex.functions import geo, navigation, scores, text, times


def assert_function_results(spark, column_fn, cases: dict):
    input_df = make_df(spark, "value", [(value,) for value in cases])
    assert (
        dict(
            collect_rows(
                input_df.select("value", column_fn(col("value")).alias("result"))
            )
        )
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_number_parses_only_finite_ascii_decimals(spark, either_mode):
    valid = {
        "-7": -7.0,
        ".5": 0.5,
        "5.": 5.0,
        "3.5E-4": 3.5e-4,
        "\v+2\t": 2.0,
        "1e-999": 0.0,
    }
    invalid = ["", ".", "NaN", "Infinity", "1e999", "0x10", "5d", "12,5", "7.1.4", None]
    invalid += ["\u0663", "2\u00a0"]
    assert_function_results(spark, text.number, {**valid, **dict.fromkeys(invalid)})


def test_integer_parses_only_32_bit_integers(spark, either_mode):
    valid = {"08006": 8006, " +7\f": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    assert_function_results(
        spark,
        text.integer,
        {**valid, **dict.fromkeys(["8006.0", "2147483648", "1e3", "", "+"])},
    )


def test_fields_split_on_ascii_whitespace_only(spark):
    assert_function_results(
        spark,
        text.fields,
        {" a\tb\v\fc ": ["a", "b", "c"], "a\u00a0b": ["a\u00a0b"], " ": []},
    )


def test_csv_fields_support_quoting(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b", c ,""': ["a,b", " c ", ""],
        ',"say ""hi"""': ["", 'say "hi"'],
        'a"b,"': ['a"b', '"'],
    }
    assert_function_results(spark, text.csv_fields, cases)


def test_written_date_ignores_time_and_offset(spark, either_mode):
    expected_date = date(2024, 4, 15)
    valid = [
        "2024-04-15",
        " 2024-04-15\t",
        "2024-04-15T23:30:00-05:00",
        "2024-04-15 99:99",
    ]
    invalid = [
        "2024-4-15",
        "2023-02-29",
        "0000-01-01",
        "2024-04-15x",
        "2024-04-15\tx",
        "2024",
        "",
    ]
    assert_function_results(
        spark,
        times.written_date,
        {**dict.fromkeys(valid, expected_date), **dict.fromkeys(invalid)},
    )


def test_instant_requires_complete_valid_timestamp(spark, either_mode):
    valid = {
        "2025-10-05 02:30:00": datetime(2025, 10, 5, 2, 30),
        " 2024-04-15T23:30:00.25-05:00\v": datetime(2024, 4, 16, 4, 30, 0, 250000),
        "2024-04-15 18:00:00+18:00": datetime(2024, 4, 15),
    }
    invalid_suffixes = [
        "",
        " 24:00:00",
        " 10:00",
        " 10:00:60",
        " 10:00:00.1234567",
        " 10:00:00+18:01",
    ]
    assert_function_results(
        spark,
        times.instant,
        {
            **valid,
            **dict.fromkeys(f"2024-04-15{suffix}" for suffix in invalid_suffixes),
        },
    )


def test_timestamps_floor_in_utc_including_before_epoch(spark):
    hour_cases = {"1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23)}
    assert_function_results(
        spark,
        lambda value: times.floor_time(times.instant(value), times.HOUR),
        hour_cases,
    )
    date_cases = {
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
        "2024-04-15 23:00:00": date(2024, 4, 15),
    }
    assert_function_results(
        spark, lambda value: times.utc_date(times.instant(value)), date_cases
    )


def test_angles_wrap_from_361_degrees(spark):
    cases = {
        360.0: 360.0,
        360.5: 360.5,
        361.0: 1.0,
        511.0: 151.0,
        720.0: 0.0,
        -400.0: -400.0,
    }
    assert_function_results(spark, navigation.wrapped_angle, cases)


def test_distance_handles_antimeridian_and_pole_crossings(spark):
    legs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (30.0, 10.0, -30.0, -170.0),
    ]
    legs_df = make_df(spark, "a b c d", legs)
    metres = geo.distance_m(
        geo.position(legs_df.a, legs_df.b), geo.position(legs_df.c, legs_df.d)
    )
    degrees = [
        value
        for (value,) in collect_rows(legs_df.select(metres / geo.METRES_PER_DEGREE))
    ]
    assert degrees == pytest.approx([1, 1, 180])


def test_apply_offset_recovers_end_position(spark):
    start = geo.position(lit(60.0), lit(179.9))
    end = geo.position(lit(60.1), lit(-179.8))
    actual = (
        spark.range(1)
        .select(geo.apply_offset(start, *geo.offset_m(start, end)))
        .first()[0]
    )
    assert tuple(actual) == pytest.approx((60.1, -179.8))


def test_chi_square_is_exact_when_count_products_exceed_64_bits(spark):
    n = 4 * 10**12
    contingency_tables = [(n // 4 + 1, n // 2, n // 2, n), (1, 2, 1, 2)]
    counts_df = make_df(spark, "both first second total", contingency_tables)
    large_count_row, degenerate_row = collect_rows(
        counts_df.select(scores.chi_square(*counts_df.columns))
    )
    assert math.isclose(large_count_row[0], 16 / n)
    assert degenerate_row == (None,)
