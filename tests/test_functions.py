"""Test column expressions on edge cases that break naive implementations."""

import datetime
import math

import pytest
from pyspark.sql.functions import array, col

from starloom.functions import numeric, scale, text
from starloom.session import setting
from starloom.sources.tables import create_small_dataframe


def _apply_column_function(spark, column_fn, data_type: str, values) -> list:
    df = create_small_dataframe(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def _assert_maps(spark, column_fn, data_type: str, expected: dict) -> None:
    assert _apply_column_function(spark, column_fn, data_type, expected) == list(
        expected.values()
    )


def test_release_year_extracts_first_four_digit_year_in_parentheses(spark):
    with_year = {
        "A (1984) (2001)": 1984,
        "2010: B (1999)": 1999,
        " C (Alt Name) (1971) ": 1971,
        "(0042)": 42,
    }
    without_year = dict.fromkeys(
        [
            None,
            "",
            "x",
            "D (95)",
            "E (2007-2008)",
            "F ( 1995 )",
            "G (１９８７)",
            "H (19870)",
        ]
    )
    _assert_maps(spark, text.release_year, "string", with_year | without_year)


def test_split_fixed_keeps_remainder_and_pads_missing_fields(spark):
    expected = {
        "1::t::g::h": ["1", "t", "g::h"],
        "a::b": ["a", "b", ""],
        "": ["", "", ""],
        "1:::2": ["1", ":2", ""],
    }
    _assert_maps(
        spark, lambda line: array(*text.split_fixed(line, 3)), "string", expected
    )


def test_whole_number_accepts_up_to_18_ascii_digits(spark):
    rejected = dict.fromkeys(
        ["", "+1", "-1", "1.0", "1 2", "\t1", "1\n", "１", "1" * 19, None]
    )
    _assert_maps(
        spark,
        text.whole_number,
        "string",
        {" 007 ": 7, "9" * 18: 10**18 - 1} | rejected,
    )


def test_decimal_number_rejects_sign_exponent_and_comma(spark):
    rejected = dict.fromkeys(
        ["", ".5", "5.", "3,5", "4e0", "-0", "NaN", "Infinity", "4d", None]
    )
    _assert_maps(
        spark,
        text.decimal_number,
        "string",
        {"3.5": 3.5, " 04 ": 4.0, "99": 99.0} | rejected,
    )


def test_clip_preserves_null(spark):
    _assert_maps(
        spark, scale.clip, "double", {-0.2: 0.0, 0.3: 0.3, 6.25: 5.0, None: None}
    )


def test_on_scale_includes_bounds_and_excludes_nan(spark):
    _assert_maps(
        spark,
        scale.on_scale,
        "double",
        {0.0: True, 5.0: True, 5.5: False, -1.0: False, math.nan: False},
    )


def test_power_of_two_band_is_exact_beyond_double_precision(spark):
    _assert_maps(
        spark,
        numeric.power_of_two_band,
        "long",
        {1: 1, 3: 2, 4: 4, 2**60 - 1: 2**59, 2**60: 2**60},
    )


def test_rmse_is_null_if_any_prediction_is_null(spark):
    df = create_small_dataframe(
        spark, [(1.0, 4.0), (5.0, 1.0), (3.0, None)], "rating double, prediction double"
    )
    prediction = col("prediction")
    rmse_row = df.agg(
        numeric.rmse(prediction), numeric.rmse(prediction, prediction.isNotNull())
    ).first()
    assert tuple(rmse_row) == (None, pytest.approx(math.sqrt(12.5)))
