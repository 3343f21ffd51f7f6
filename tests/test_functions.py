from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, to_timestamp_ntz

from macadam.functions import dates, numbers, text
from macadam.runtime import settings
from macadam.spec import Bounds


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Check a column expression against an input-to-output mapping, with ANSI mode on and off."""

    def assert_expression(expression, input_types, expected):
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        df = spark.createDataFrame(inputs, schema)
        results = [row[0] for row in df.select(expression(*df.columns)).collect()]
        assert dict(zip(expected, results)) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_parse_decimal_comma(check):
    valid = {
        "48,85": 48.85,
        " -22,43 ": -22.43,
        "2.5": 2.5,
        "+7": 7.0,
        ",5": 0.5,
        "1e2": 100.0,
    }
    invalid = [None, "", " ", ",", "abc", "1,2,3", "1d", "0x1p3"]
    invalid += ["NaN", "inf", "1e999", "-1e999"]
    check(numbers.parse_decimal_comma, "string", valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_sign_and_digits_within_int_range(check):
    valid = {"-1": -1, "+7": 7, "007": 7, "2147483647": 2**31 - 1}
    invalid = [None, "", "-", " -1", "1 ", "1\n", "#ERR", "2.0", "2147483648", "٣"]
    check(numbers.parse_integer, "string", valid | dict.fromkeys(invalid))


def test_bounds_are_inclusive_and_reject_nan(check):
    valid = {value: value for value in (-22.0, 51.08, 51.1)}
    invalid = dict.fromkeys([-22.43, 51.11, float("nan"), None])
    check(
        lambda column: numbers.null_if_out_of_bounds(column, Bounds(-22, 51.1)),
        "double",
        valid | invalid,
    )


def test_indicator_counts_null_as_false(check):
    check(lambda grav: numbers.indicator(col(grav) == 2), "int", {2: 1, 1: 0, None: 0})


def test_rounded_percent_uses_exact_half_up_rounding(check):
    pairs = [
        (part, total)
        for total in (3, 160, 800, 20_000)
        for part in range(min(total, 200))
    ]
    expected = {
        (part, total): float(
            (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for part, total in [*pairs, (2**62, 2**63 - 1)]
    }
    check(numbers.rounded_percent, "bigint bigint", expected | {(0, 0): None})


def test_percent_returns_null_for_zero_denominator(check):
    check(numbers.percent, "double double", {(1.0, 0.0): None, (1.0, 8.0): 12.5})


def test_whole_cents(check):
    check(
        numbers.whole_cents,
        "double",
        {1.005: 101.0, 0.29: 29.0, 0.004: 0.0, None: None},
    )


def test_hour_of_day(check):
    valid = {"17:30": 17, "07:05": 7, " 7:05 ": 7, "00:00:00": 0, "23": 23}
    invalid = [None, "", "1730", "24:00", "-1:00", "18h20", "ab:cd", ":30", "7.5:00"]
    check(dates.hour_of_day, "string", valid | dict.fromkeys(invalid))


def test_date_from_parts_requires_valid_date_and_four_digit_year(check):
    valid = {
        parts: date(*parts) for parts in [(2024, 2, 29), (1000, 1, 1), (9999, 12, 31)]
    }
    invalid = [
        (2023, 2, 29),
        (2023, None, 7),
        (2023, 13, 1),
        (24, 1, 1),
        (10_000, 1, 1),
    ]
    invalid += [(2024, 1, day) for day in (0, 32, -(2**31), 2**31 - 1)]
    check(dates.date_from_parts, "int int int", valid | dict.fromkeys(invalid))


def test_weekday_label(check):
    check(
        dates.weekday_label, "date", {date(2024, 1, 5): "Fri", date(2024, 2, 29): "Thu"}
    )


def test_timestamp_ntz_functions_ignore_daylight_saving_time(check):
    def duration_minutes(start, end):
        return dates.minutes_between(to_timestamp_ntz(start), to_timestamp_ntz(end))

    def truncate_to_hour(timestamp):
        return dates.hour_start(to_timestamp_ntz(timestamp)).cast("string")

    check(
        duration_minutes,
        "string string",
        {("2024-03-10 01:45:00", "2024-03-10 02:30:01.5"): 45.025},
    )
    check(truncate_to_hour, "string", {"2024-03-10 02:30:00": "2024-03-10 02:00:00"})


def test_split_csv_fields_ignores_quoted_delimiters(check):
    expected = {
        "": [""],
        "a;;b;": ["a", "", "b", ""],
        '"a";"";" b "': ["a", "", " b "],
        '"a;b";c': ["a;b", "c"],
        '"a";"b;c"': ["a", "b;c"],
        '";"': [";"],
        'a"b;c"d;e': ['a"b;c"d', "e"],
        'a;"open;end': ["a", '"open;end'],
        '"': ['"'],
        f'"{"x;" * 50_000}";1': ["x;" * 50_000, "1"],
    }
    check(lambda line: text.split_csv_fields(line, ";"), "string", expected)


def test_split_csv_fields_matches_reference_parser_on_all_short_lines(check):
    def parse_line(line):
        fields, in_quotes = [""], False
        for character in line:
            in_quotes ^= character == '"'
            if character == ";" and not in_quotes:
                fields.append("")
            else:
                fields[-1] += character
        return [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]

    lines = (
        "".join(chars) for length in range(9) for chars in product('a;"', repeat=length)
    )
    check(
        lambda line: text.split_csv_fields(line, ";"),
        "string",
        {line: parse_line(line) for line in lines},
    )


def test_decode_line_uses_utf8_with_latin1_fallback(check):
    # The invalid UTF-8 byte sequences are synthetic test data.
    expected = {
        "Zoé".encode(): "Zoé",
        "Zoé".encode("latin-1"): "Zoé",
        b"\xc0\xaf": "À¯",
    }
    check(lambda line: text.decode_line(col(line).cast("string")), "binary", expected)


def test_split_distinct_trims_and_deduplicates_tokens(check):
    expected = {" War |War||war": ["War", "war"], "|": [], None: None}
    check(lambda genres: text.split_distinct(genres, "|"), "string", expected)
