"""Tests for scalar SQL expressions, using Python's arithmetic and parsers as the reference."""

import csv
import io
import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.functions import (
    csv_fields,
    distributions,
    json_numbers,
    numbers,
    sqltext,
    text,
)
from cohortlens.operators.reshape import literal_frame

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression: str, ddl: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in literal_frame(spark, ddl, rows).selectExpr(expression).collect()
    ]


def assert_expression_results(spark, expression: str, ddl: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, ddl, cases))) == cases


@pytest.mark.parametrize(
    "value", ["it's", "a\\b", "`x`", "${spark.app.name}", "é\n", "$"]
)
def test_string_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {sqltext.literal(value)}").first()[0] == value


def test_rates_round_half_up_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        56.83499999999999: 56.84,
        56.8349: 56.83,
        100.0: 100.0,
        None: None,
    }
    assert_expression_results(spark, numbers.round_rate("x"), "x double", cases)


def test_numbers_are_formatted_as_plain_decimals(spark):
    cases = {
        110.0: "110",
        4.5: "4.5",
        0.0: "0",
        -1e-7: "0",
        1 / 3: "0.333333",
        1e40: str(10**40),
    }
    assert_expression_results(spark, numbers.decimal_text("x"), "x double", cases)


def test_percentages_round_exactly_half_to_even(spark):
    pairs = [
        (part, total)
        for total in (1, 3, 7, 16, 400, 2000)
        for part in range(min(total, 40))
    ]
    cases = {(a, b): float(round(Fraction(100 * a, b), 1)) for a, b in pairs}
    assert_expression_results(
        spark, numbers.percent_half_even("a", "b"), "a bigint, b bigint", cases
    )


def test_match_rate_handles_clamping_inverse_scales_and_zero_baseline(spark):
    cases = {
        (3.0, 4.0, False): 75.0,
        (9.0, 4.0, False): 100.0,
        (-1.0, 4.0, False): 0.0,
        (3.0, 4.0, True): 100.0,
        (6.0, 4.0, True): 50.0,
        (9.0, 4.0, True): 0.0,
        (3.0, 0.0, True): 100.0,
    }
    assert_expression_results(
        spark, numbers.match_rate("x", "b", "i"), "x double, b double, i boolean", cases
    )


def test_initials_split_on_hyphens_and_any_whitespace(spark):
    cases = {
        "Steady-influencer": "SI",
        " calm\u00a0- direct": "CD",
        "--": "",
        None: None,
    }
    assert_expression_results(spark, text.initials("x"), "x string", cases)


def test_chi_square_tail_matches_closed_forms(spark):
    cases = {
        (5.4, 1): math.erfc(math.sqrt(2.7)),
        (15.0, 2): math.exp(-7.5),
        (1000.0, 2): math.exp(-500),
        (1400.0, 2): 0.0,
        (0.0, 3): 1.0,
        (0.0, 0): 1.0,
    }
    actual = evaluate(
        spark, distributions.chi_square_tail("x", "k"), "x double, k int", cases
    )
    assert actual == pytest.approx(list(cases.values()), rel=1e-9, abs=0)


def test_correlation_p_value_matches_closed_forms(spark):
    cases = {
        (0.3, 4): 0.7,
        (-0.9, 4): 0.1,
        (0.8, 3): 1 - 2 * math.asin(0.8) / math.pi,
        (1e-4, 10**9): math.erfc(math.sqrt(5)),
        (0.0, 50): 1.0,
        (1.0, 50): 0.0,
    }
    expression = distributions.correlation_p_value("r", "n")
    actual = evaluate(spark, expression, "r double, n bigint", cases)
    assert actual == pytest.approx(list(cases.values()), rel=1e-6)
    assert_expression_results(
        spark, expression, "r double, n bigint", {(None, 50): None}
    )


@few_examples
@given(st.lists(st.lists(st.text('a,"é \\'), min_size=1, max_size=5), min_size=5))
def test_split_record_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, csv_fields.split_record("x"), "x string", lines) == records


def test_split_record_rejects_malformed_quoting_at_any_length(spark):
    # Synthetic records with deliberately malformed quoting.
    malformed = ['a"b', '"a"b', ' "a"', '"a', '"a""', 'a,"b",c"', '"' + 'x""' * 50_000]
    assert set(
        evaluate(spark, csv_fields.split_record("x"), "x string", malformed)
    ) == {None}


def test_numeric_type_validation_accepts_only_plain_numbers(spark):
    valid = [
        ("-007", "int"),
        ("", "int"),
        ("2147483648", "bigint"),
        ("-1.50", "double"),
    ]
    invalid = [
        (field, "int") for field in ("+5", " 5", "5\n", "2.0", "٣", "2147483648")
    ]
    invalid += [(field, "double") for field in ("1e3", ".5", "5.", "NaN", "9" * 400)]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_expression_results(
        spark,
        csv_fields.fields_match_types("array(x)", "array(t)"),
        "x string, t string",
        cases,
    )


def test_json_entries_keep_only_numeric_values(spark):
    invalid = [
        "",
        "[1]",
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": NaN}',
        '{"a": 1,}',
        None,
    ]
    cases = {
        '{"a": 1, "a": 2e1}': [("a", 1.0), ("a", 20.0)],
        '{"a": "3", "b\\":": true, "c": {"d": 1}}': [
            ("a", None),
            ('b":', None),
            ("c", None),
        ],
        **dict.fromkeys(invalid),
    }
    assert_expression_results(
        spark, json_numbers.number_entries("x"), "x string", cases
    )
