"""Tests for the text, timestamp and JSON column functions."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from rollbook.functions import overflow, text, times
from rollbook.functions.expressions import string_array
from tests.support.compare import assert_maps, evaluate


def test_normalization_handles_unicode_whitespace_and_preserves_accents(spark):
    cases = {
        "\u00a0 peña\u0085\t azul\u3000": "PEÑA AZUL",
        " \n": None,
        None: None,
        "a\x1fb": "A\x1fB",
    }
    assert_maps(spark, text.folded, cases)


def test_mojibake_is_repaired_only_when_entire_string_is_misdecoded_utf8(spark):
    # The corrupted strings are synthetic test data.
    cases = {
        "CAFÃ\x89": "CAFÉ",
        "Ã\x83Â©": "Ã©",
        "CAFÉ": None,
        "CAFE": None,
        "Ã© €": None,
    }
    assert_maps(
        spark, text.ungarbled, cases | {"À\x80": None, "í\xa0\x80": None, "Ã©Ã": None}
    )


def test_trigrams_split_on_code_points(spark):
    assert_maps(
        spark,
        text.trigrams,
        {"AAAAB": ["AAA", "AAB"], "A😀 B": ["A😀 ", "😀 B"], "AB": []},
    )


def test_iso_timestamps_use_utc_and_round_trip(spark):
    # The last timestamp falls in the session time zone's daylight saving gap.
    timestamps = [
        datetime(2024, 1, 1, 0, 5, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 120000, tzinfo=UTC),
        datetime(2021, 4, 4, 2, 30, tzinfo=UTC),
    ]
    iso_strings = [timestamp.isoformat() for timestamp in timestamps]
    assert evaluate(spark, times.to_iso, timestamps, "timestamp") == iso_strings
    assert evaluate(spark, times.from_iso, iso_strings) == timestamps


def test_invalid_or_unsupported_timestamps_parse_as_null(spark):
    invalid_strings = [
        "2021-02-30T00:00:00+00:00",
        "2021-01-01T24:00:00+00:00",
        "2021-01-01T00:00:00Z",
        "",
    ]
    assert_maps(spark, times.from_iso, dict.fromkeys(invalid_strings))


def test_overflow_extracts_only_non_empty_strings_from_valid_json_object(spark):
    cases = {
        '{"k": "a\\"b: \\u00f1"}': 'a"b: ñ',
        '{"k":"old","n":{"k":1,"k":2},"\\u006b" :"7"}': "7",
        '{"k":"="}': "=",
    }
    null_cases = [
        '{"k":7}',
        '{"k":""}',
        '{"k":["a"]}',
        '{"k":"a"',
        '{"k":"a"}]',
        '[{"k":"a"}]',
        "null",
    ]

    def extract_value(json_col):
        return overflow.entry_value(overflow.json_string_entries(json_col), F.lit("k"))

    assert_maps(spark, extract_value, cases | dict.fromkeys(null_cases))


def test_string_literals_preserve_quotes_and_backslashes(spark):
    literals = ["it's", "a\\nb", "", "\\", "50\\%", "${x}"]
    assert spark.range(1).select(string_array(literals)).first()[0] == literals
