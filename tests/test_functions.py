"""Unit tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, session_settings
from tillroll.functions import csv_fields, text, times


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    df = make_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_is_strict_and_independent_of_session_config(
    spark, zone, ansi
):
    invalid_inputs = [
        None,
        "",
        "2/29/2023 9:00",
        "13/1/2024 9:00",
        "0/1/2024 9:00",
        "1/1/0000 9:00",
        "1/1/24 9:00",
        "1/1/12024 9:00",
        "001/1/2024 9:00",
        "1/1/2024 24:00",
        "1/1/2024 9:60",
        "1/1/2024 9:5",
        "1/1/2024 9:00:00",
        "1/1/2024 9:00 ",
        "1/1/2024 9:00\n",
        "1/1/2024",
        "١/1/2024 9:00",
        "2024-01-01 09:00",
    ]
    expected = {
        "1/2/2024 0:00": datetime(2024, 1, 2),
        "02/29/2024 09:05": datetime(2024, 2, 29, 9, 5),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "10/6/2024 2:15": datetime(2024, 10, 6, 2, 15),
        "10/10/1582 1:00": datetime(1582, 10, 10, 1),
        "12/31/9999 23:59": datetime(9999, 12, 31, 23, 59),
        **dict.fromkeys(invalid_inputs),
    }
    with session_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert_maps(spark, times.wall_clock_time, expected)


def test_custom_timestamp_format_preserves_time_in_dst_gap(spark):
    expected = {
        "10.03.2024 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        "3/10/2024 2:30": None,
        None: None,
    }
    assert_maps(
        spark,
        lambda value: times.wall_clock_time(value, "dd.MM.yyyy HH:mm:ss"),
        expected,
    )


def test_truncate_to_hour_handles_dst_gap(spark):
    expected = {
        datetime(2024, 3, 10, hour, 30): datetime(2024, 3, 10, hour)
        for hour in (1, 2, 3, 9)
    }
    assert_maps(
        spark, lambda _: times.truncate_to_hour("value"), expected, "timestamp_ntz"
    )


def test_contains_any_matches_keywords_literally(spark):
    keywords = ["a.b", "50%", "??", "s\\m", "CAFÉ", "[^-&&]", ""]
    expected = {
        "xA.Bx": True,
        "axb": False,
        "50% OFF": True,
        "500": False,
        "why??": True,
        "S\\M\\L": True,
        "Crème Café": True,
        "[^-&&]": True,
        "": False,
        None: None,
    }
    assert_maps(spark, lambda value: text.contains_any(value, keywords), expected)


def test_prefixes_are_literal_and_only_match_at_the_start(spark):
    expected = {"GIFT_1": True, "giftwrap": False, "a\ngift_": False, None: None}
    assert_maps(spark, lambda value: text.starts_with_any(value, ["gift_"]), expected)


def test_detects_malformed_csv_quoting(spark):
    # Synthetic CSV lines, some deliberately malformed.
    expected = {
        'a,"b,c",""': True,
        '"say ""hi""",': True,
        '"' + 'long "" ' * 20_000 + '"': True,
        'a,"unclosed': False,
        'a,8" vase': False,
        '"closed" early,b': False,
        '"""': False,
    }
    assert_maps(spark, csv_fields.has_sound_quotes, expected)
