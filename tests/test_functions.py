"""Test column expressions against plain Python. The malformed strings are synthetic test data."""

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platebook.functions.csv_text import count_fields, has_malformed_quotes
from platebook.functions.dates import parse_iso_date, get_prior_period_end
from platebook.functions.labels import WHITESPACE, fuel_family, normalise_label
from platebook.functions.ratios import growth, percent
from tests.support import make_df

ALPHABET = "abXY09'.-_ éÉßİıǅªⅧ型𐐀\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}"

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, schema="text STRING"):
    input_rows = [value if isinstance(value, tuple) else (value,) for value in values]
    results = make_df(spark, input_rows, schema).select(expression).collect()
    return dict(zip(values, (result[0] for result in results)))


def test_labels_are_normalised(spark):
    expected = {
        None: "Unknown",
        "": "",
        " \t\N{NO-BREAK SPACE}": "",
        "HESKO-VARN": "Hesko Varn",
        "hybrid_petrol": "Hybrid Petrol",
        "\ta _ b ": "A B",
        "F.D. PORT": "F.D. Port",
        "410d": "410D",
        "d'ulvane": "D'Ulvane",
        "MIRÉVO": "Mirévo",
        "-x": " X",
        "x_": "X ",
        "a\N{EN DASH}b": "A\N{EN DASH}B",
        "a型b": "A型B",
        "a\x1cb\x85c\n": "A B C",
        "ßa ǆa ﬁx": "Ssa ǅa Fix",
        "ΟΔΟΣ ΣΑΣ": "Οδος Σας",
        "$0 \\1a": "$0 \\1A",
        "ab-" * 20_000 + "ab": "Ab " * 20_000 + "Ab",
    }
    assert evaluate_expression(spark, normalise_label("text"), expected) == expected


@batch_settings
@given(st.lists(st.text(ALPHABET + WHITESPACE), min_size=60))
def test_normalised_labels_match_python_reference(spark, texts):
    expected = {text: re.sub(r"[\s_-]+", " ", text.strip()).title() for text in texts}
    assert evaluate_expression(spark, normalise_label("text"), expected) == expected


def test_parses_only_complete_iso_dates(spark):
    leap_day = date(2024, 2, 29)
    valid_texts = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29 25:61",
        "2024-02-29T",
        "2024-02-29T23:00-09",
    ]
    invalid_texts = [
        None,
        "",
        "pending",
        "2023-02-29",
        "2024-05",
        "2024-2-29",
        "29/02/2024",
    ]
    invalid_texts += ["0000-01-01", "2024-13-01", "2024-01-1 ", "20240229"]
    invalid_texts += [
        "\t2024-02-29",
        "2024-02-29\n",
        "2024-02-29t1",
        "+2024-02-29",
        "２０２４-02-29",
    ]
    expected = dict.fromkeys(valid_texts, leap_day) | dict.fromkeys(invalid_texts)
    expected |= {
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    assert evaluate_expression(spark, parse_iso_date("text"), expected) == expected


def test_prior_period_includes_leap_day_at_february_month_end(spark):
    expected = {
        (date(2017, 2, 1), date(2017, 2, 28)): date(2016, 2, 29),
        (date(2017, 2, 28), date(2017, 2, 28)): date(2016, 2, 28),
        (date(2016, 2, 1), date(2016, 2, 29)): date(2015, 2, 28),
        (date(2017, 8, 1), date(2017, 8, 21)): date(2016, 8, 21),
    }
    prior_period_end = get_prior_period_end(F.col("first"), F.col("last"))
    assert (
        evaluate_expression(spark, prior_period_end, expected, "first DATE, last DATE")
        == expected
    )


def test_percentages_round_half_away_from_zero(spark):
    expected = {(23, 160): 14.38, (201, 20_000): 1.01, (1, 32): 3.13, (-1, 32): -3.13}
    expected |= {(1, 0): None, (1, None): None}
    assert (
        evaluate_expression(spark, percent("a", "b"), expected, "a BIGINT, b BIGINT")
        == expected
    )


@batch_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**18)), min_size=60
    )
)
def test_percentages_match_decimal_arithmetic(spark, pairs):
    expected = {
        (numerator, denominator): float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        for numerator, denominator in pairs
    }
    assert (
        evaluate_expression(spark, percent("a", "b"), expected, "a BIGINT, b BIGINT")
        == expected
    )


def test_growth_handles_null_and_zero_volumes(spark):
    expected = {(6, 4): 0.5, (None, 4): -1.0, (4, None): None, (4, 0): None}
    assert (
        evaluate_expression(spark, growth("a", "b"), expected, "a BIGINT, b BIGINT")
        == expected
    )


def test_fuel_family_is_case_and_whitespace_sensitive(spark):
    expected = {
        "Hybrid Diesel": "Hybrid",
        "hybrid": "hybrid",
        " Hybrid": " Hybrid",
        "": "",
    }
    assert evaluate_expression(spark, fuel_family("text"), expected) == expected


@batch_settings
@given(st.lists(st.text('a ,"', min_size=1, max_size=12), min_size=60))
def test_csv_field_counts_and_quote_validation_match_strict_reader(spark, lines):
    def reference_field_count(line):
        try:
            return len(next(csv.reader([line], strict=True)))
        except csv.Error:
            return None

    text_col = F.col("text")
    expected = {
        line: reference_field_count(line)
        for line in [*lines, '"' + 'a"",' * 20_000 + '",b']
    }
    assert (
        evaluate_expression(
            spark,
            F.when(~has_malformed_quotes(text_col), count_fields(text_col)),
            expected,
        )
        == expected
    )
