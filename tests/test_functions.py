"""Test column expressions against hand-computed values."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.functions import dates, keys, numbers, parsing, text
from starloom.functions.expressions import as_column, literal, sql_in, quoted


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression's result for each input value of column ``x``."""

    def assert_results(expression, expected, sql_type="string"):
        input_df = table(f"x {sql_type}", [(value,) for value in expected])
        assert dict(input_df.select("x", as_column(expression)).collect()) == expected

    return assert_results


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -7,
        0.1,
        "it's a \\ '' {x}",
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    ],
)
def test_literals_round_trip_through_sql(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_quoted_identifiers_and_empty_in_lists_produce_valid_sql(spark):
    df = spark.range(2).toDF("a `b`.c")
    assert df.where(sql_in(quoted("a `b`.c"), [1])).count() == 1
    assert df.where(sql_in("1", [])).count() == 0


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip("x"),
        {"\t a b\u00a0\u3000\n": "a b", " ": "", "\u200bx": "\u200bx", None: None},
    )


def test_split_list_drops_blanks_and_duplicates_preserving_order_and_case(check):
    check(text.split_list("x"), {"b, a,,b ,A": ["b", "a", "A"], " , ": [], None: []})


def test_classification_uses_first_matching_keyword_rule(check):
    rules = {"firm": ["inc", "a.g"], "school": ["university"]}
    expected = {
        "Princeton University": "firm",
        "UNIVERSITY": "school",
        "abg": "other",
        None: "other",
    }
    check(text.classify_by_keywords("x", rules, "other"), expected)


def test_initials_and_code_lookup(check):
    check(
        text.extract_initials("x", 3),
        {" office\tof  the chief": "OOT", "élan": "É", "": ""},
    )
    check(text.decode("x", {"A": "known"}, "?"), {"A": "known", "a": "?", None: "?"})


def test_to_number_accepts_only_finite_decimal_strings(check):
    valid = {"12": 12.0, "\u00a0-1.5e2\t": -150.0, "+.5": 0.5, "5.": 5.0}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,000",
        "1 2",
        "٣",
        ".",
        None,
    ]
    check(parsing.to_number("x"), valid | dict.fromkeys(invalid))


def test_integer_parsing_rejects_overflow_and_fractions(check):
    check(
        parsing.to_integer("x", "int"), {" +12": 12, "12.0": None, "2147483648": None}
    )
    check(
        parsing.to_whole_number("x"),
        {"12.0": 12, "1e3": 1000, "12.5": None, "9" * 19: None},
    )
    check(
        parsing.to_decimal("x", "decimal(4,2)"),
        {"1.10": Decimal("1.10"), "100": None, "*": None},
    )


def test_date_and_time_parsing_requires_exact_format(check):
    bad_dates = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024",
        "0000-01-01",
    ]
    check(
        parsing.to_date("x"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(bad_dates),
    )
    # This hour falls in a DST gap in the session time zone but is valid as a timestamp_ntz.
    check(
        parsing.to_hour("x"),
        {"2024-03-10T02": datetime(2024, 3, 10, 2), "2024-03-10T24": None},
    )
    minute_cases = {
        "2024-03-10T23:59Z": datetime(2024, 3, 10, 23, 59),
        "2024-03-10T23:59": None,
    }
    check(parsing.to_minute("x"), minute_cases)
    tz_inputs = ["2026-02-05T23:30Z", "2026-02-05 23:30:00.000-08:00"]
    check(
        parsing.to_timestamp("x"),
        dict.fromkeys(tz_inputs, datetime(2026, 2, 5, 23, 30)),
    )


def test_release_date_parsing_supports_four_formats(check):
    valid = ["Mar 4, 2017", " 04 Mar, 2017", "2017-03-04", "March 4, 2017"]
    invalid = [
        "Q4 2025",
        "Feb 30, 2017",
        "MAR 4, 2017",
        "4 March, 2017",
        "Mar 2017",
        "",
    ]
    check(
        parsing.to_release_date("x"),
        dict.fromkeys(valid, date(2017, 3, 4)) | dict.fromkeys(invalid),
    )


def test_fiscal_year_starts_in_october(check):
    check(
        dates.fiscal_year("x"),
        {date(2023, 9, 30): 2023, date(2023, 10, 1): 2024},
        "date",
    )
    check(
        dates.fiscal_quarter("x"), {date(2023, 9, 30): 4, date(2023, 10, 1): 1}, "date"
    )


def test_epoch_conversions_use_utc(check):
    expected_dates = {1_704_067_200_000: date(2024, 1, 1), -1: date(1969, 12, 31)}
    check(dates.utc_day("x", 1000), expected_dates, "bigint")
    ts = datetime(2024, 3, 10, 2, 0, 0, 7)
    check(dates.epoch_micros("x"), {ts: 1_710_036_000_000_007}, "timestamp_ntz")
    check(dates.epoch_hours("x"), {ts: 1_710_036_000 // 3600}, "timestamp_ntz")


def digest(value):
    return hashlib.md5(value.encode()).hexdigest()[:16]


def test_surrogate_keys_normalize_case_and_whitespace_and_distinguish_nulls(check):
    expected = {
        "APPLE": digest("apple|z"),
        " apple\t": digest("apple|z"),
        "": digest("|z"),
    }
    check(keys.surrogate_key("x", "'Z'"), expected | {None: digest("__NULL__|z")})
    check(keys.surrogate_key("x", prefix="DIM_"), {"a": "DIM_" + digest("a")[:12]})
    with pytest.raises(ValueError, match="prefix"):
        keys.surrogate_key("x", prefix="p" * 16)


def test_namespaced_keys_hash_raw_text_and_skip_nulls(check):
    check(
        keys.namespaced_key("game", "x"),
        {" A": digest("game| A"), None: digest("game")},
    )


def test_key_format_and_calendar_keys(check):
    check(
        keys.is_valid_key("x"),
        {"0aF3" * 4: True, "g" * 16: False, "a" * 15: False, None: False},
    )
    ts = datetime(2026, 2, 5, 14, 30, 45)
    check(keys.date_key("x"), {ts: 20260205}, "timestamp_ntz")
    check(keys.time_key("x"), {ts: 143045}, "timestamp_ntz")


def test_quotient_rounds_half_to_even(check):
    expected = {7125: 7.12, 7135: 7.14, 7126: 7.13, 7124: 7.12}
    check(numbers.rounded_quotient("x", "1000", 2), expected, "bigint")


def test_bins_are_closed_on_the_right(check):
    check(
        numbers.bin_index("x", [0, 5, 9]),
        {0: None, 1: 0, 5: 0, 6: 1, 9: 1, 10: None},
        "int",
    )
    check(
        numbers.assign_tier("x", {"a": 9, "b": 5}, "c"),
        {9: "a", 5: "b", 4: "c", None: None},
        "int",
    )
