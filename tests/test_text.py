import math
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from barvault.functions import text
from tests.building import day, make_df

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_texts(spark, parser, raw_values) -> dict:
    df = make_df(spark, "raw string", [(raw,) for raw in raw_values])
    return dict(df.select("raw", parser(F.col("raw"))).collect())


def test_parses_numbers(spark):
    # The invalid inputs here and in the tests below are synthetic.
    invalid = [
        "",
        None,
        "NaN",
        "inf",
        "Infinity",
        "7d",
        "1f",
        "1,204.50",
        "0x1p3",
        "１２",
        ".",
    ]
    expected = {
        "12.30": 12.3,
        "\u3000-1.5e2\t": -150.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1\u00a0": 1.0,
    }
    expected |= dict.fromkeys(
        [*invalid, "1e999", "-1e999", "1 2", "\x001", "1e", "1\n2"]
    )
    assert parse_texts(spark, text.to_number, expected) == expected


def test_parses_integers_without_precision_loss(spark):
    expected = {
        "100": 100,
        " 100.0 ": 100,
        "1.5e1": 15,
        "1500e-2": 15,
        "-0.0": 0,
        "0e999999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 60 + "7": 7,
        "7." + "0" * 60: 7,
    }
    too_large = [
        "9223372036854775808",
        "1e19",
        "1e400",
        "1e999999999",
        "1e99999999999999",
    ]
    fractional = [
        "310.5",
        "0.5",
        "1e-999999999",
        "100." + "0" * 50 + "1",
        "0." + "9" * 50,
    ]
    expected |= dict.fromkeys([*too_large, *fractional, "", None, "7d"])
    assert parse_texts(spark, text.to_whole_number, expected) == expected


def test_parsing_random_strings_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    raw_values = {
        "".join(rng.choices("0001259..e-+ ", k=rng.randint(1, 6))) for _ in range(4000)
    }
    numbers = parse_texts(spark, text.to_number, raw_values)
    integers = parse_texts(spark, text.to_whole_number, raw_values)
    for raw in raw_values:
        is_valid = DECIMAL.fullmatch(raw.strip()) and math.isfinite(float(raw))
        exact = Fraction(raw.strip()) if is_valid else None
        fits_int64 = is_valid and exact.denominator == 1 and -(2**63) <= exact < 2**63
        assert numbers[raw] == (float(raw) if is_valid else None), raw
        assert integers[raw] == (exact if fits_int64 else None), raw


def test_parses_dates(spark):
    expected = {
        "2024-02-29": day("2024-02-29"),
        "\u20032024-01-02\r\n": day("2024-01-02"),
    }
    invalid = [
        "2023-02-29",
        "2024-1-2",
        "20240102",
        "2024-01-02T",
        "2024-13-01",
        "0000-01-01",
    ]
    expected |= dict.fromkeys([*invalid, "", None])
    assert parse_texts(spark, text.to_date, expected) == expected


def test_flag_is_true_only_for_exact_string_1(spark):
    expected = {"1": True} | dict.fromkeys(["0", " 1", "1.0", "true", "", None], False)
    assert parse_texts(spark, text.to_flag, expected) == expected


def test_very_long_invalid_number_parses_to_null(spark):
    long_values = [" " * 200_000 + "x", "1" * 200_000 + "x"]
    assert set(parse_texts(spark, text.to_number, long_values).values()) == {None}
