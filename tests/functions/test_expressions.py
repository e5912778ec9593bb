from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support.compare import make_df, rows
from wardlens.functions import clock, text
from wardlens.functions.predicates import is_bed


def evaluate_expression(spark, data_type, inputs, expression):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(rows(df.select("value", expression(col("value")).alias("result"))))


def test_parse_date_key_returns_null_for_invalid_dates(spark):
    expected = {
        20131120: date(2013, 11, 20),
        20120229: date(2012, 2, 29),
        **dict.fromkeys(
            [20130229, 20131131, 20131300, 20131100, 131120, 0, -1, 2**31 - 1, None]
        ),
    }
    assert evaluate_expression(spark, "int", expected, clock.parse_date_key) == expected


def test_epoch_seconds_round_down_and_ignore_dst(strained):
    timestamps = [
        datetime(2013, 3, 10, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    actual = evaluate_expression(
        strained,
        "timestamp_ntz",
        timestamps,
        lambda t: clock.from_epoch_seconds(clock.to_epoch_seconds(t)),
    )
    assert actual == {ts: ts.replace(microsecond=0) for ts in timestamps}


def test_timestamp_literal_rejects_invalid_input(spark):
    with pytest.raises(ValueError):
        clock.timestamp_literal("last Tuesday")


def test_split_list_preserves_empty_items_duplicates_and_tabs(spark):
    expected = {
        " a , b,,a ,": ["a", "b", "", "a", ""],
        "": [""],
        "a,\tb": ["a", "\tb"],
        None: None,
    }
    assert evaluate_expression(spark, "string", expected, text.split_list) == expected


def test_parse_integer_accepts_only_signed_ascii_digits_in_range(spark):
    expected = {
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "1.0", "1e3", " 1", "1\n", "٣", "-", "", None]),
    }
    assert (
        evaluate_expression(
            spark, "string", expected, lambda x: text.parse_integer(x, "int")
        )
        == expected
    )


def test_parse_timestamp_enforces_strict_format(strained):
    expected = {
        "2013-03-10 02:30:00.5": datetime(2013, 3, 10, 2, 30, 0, 500_000),
        **dict.fromkeys(
            ["2013-02-29 00:00:00", "2013-11-20 24:00:00", "2013-11-20 23:59:60"]
        ),
        **dict.fromkeys(
            ["2013-11-20T07:00:00", "2013-11-20 07:00:00.1234567", "2013-11-20"]
        ),
    }
    assert (
        evaluate_expression(strained, "string", expected, text.parse_timestamp)
        == expected
    )


def test_is_bed_matches_only_bed_names(spark):
    bed_names = ["1", "00", " 0", "", "99", "200", "-150", "2 "]
    non_bed_names = ["0", "0 ", "100", "199", "+150", "1.5", "A", "3000000000", None]
    locations_df = make_df(
        spark,
        [(name, 1) for name in bed_names + non_bed_names],
        "bed_name string, bed_id long",
    )
    assert [name for name, _ in rows(locations_df.filter(is_bed()))] == bed_names
    with pytest.raises(PySparkException, match="bed name is not a number"):
        locations_df.filter(is_bed(strict=True)).collect()
