"""Tests for column expressions, checked against hand-computed values."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
)

from tests.support import assert_rows_equal, evaluate_expression, create_input_df
from wavepool.functions import codes, estimators, labels, recodes, search, weights
from wavepool.functions.patterns import (
    parse_literal_alternatives,
    make_end_anchor_strict,
)
from wavepool.operators.crosswalk import recode
from wavepool.operators.waves import with_fieldwork_dates

NAN, INFINITY = float("nan"), float("inf")


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_to_number_parses_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "+1", ".5", "5.", "1e3", "1,5", "NaN", "1d", "٣", None]
    )
    assert_expression_results(
        spark, codes.to_number, {"1": 1.0, "-8": -8.0, "05.50": 5.5} | invalid_cases
    )


def test_to_id_parses_only_digit_strings_within_bigint_range(spark):
    cases = {
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "-1": None,
        "1.0": None,
    }
    assert_expression_results(spark, codes.to_id, cases)


def test_zero_fractions_are_dropped(spark):
    cases = {
        "3.0": "3",
        "-30.000": "-30",
        "3.01": "3.01",
        "3.": "3.",
        " 3.0": " 3.0",
        "3.0\n": "3.0\n",
    }
    assert_expression_results(spark, codes.drop_zero_fraction, cases)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            DoubleType(),
            {1.0: "1", 2.5: "2.5", -0.0: "0", 100.0: "100", NAN: None, -INFINITY: None},
        ),
        (
            DoubleType(),
            {7310000000001.0: "7310000000001", 1e7: "10000000", -1e-5: "-0.00001"},
        ),
        (FloatType(), {0.1: "0.1", None: None}),
        (
            DecimalType(20, 9),
            {Decimal("10.50"): "10.5", Decimal(10): "10", Decimal(0): "0"},
        ),
        (BooleanType(), {True: "1", False: "0"}),
        (StringType(), {"1.0": "1.0"}),
    ],
)
def test_canonical_code_formats_typed_values_as_strings(spark, kind, cases):
    assert_expression_results(
        spark, lambda x: codes.canonical_code(x, kind), cases, kind.simpleString()
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30, max_size=60)
)
def test_numbers_round_trip_through_canonical_code(spark, numbers):
    def round_trip(x):
        return codes.to_number(codes.canonical_code(x, DoubleType()))

    assert evaluate_expression(spark, round_trip, numbers, "double") == numbers


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.from_regex(r"-?[019]{1,45}(\.[019]{1,45})?", fullmatch=True), min_size=30
    )
)
@example(
    [
        "-0",
        "0",
        "-0.0",
        "00",
        "1",
        "01",
        "1.0",
        "-0.5",
        "-0.55",
        "-10",
        "9" * 40,
        "1" + "0" * 40,
    ]
)
def test_codes_sort_by_exact_numeric_value(spark, numbers):
    df = spark.createDataFrame(
        [(code,) for code in [None, "x", "-", *numbers]], "code string"
    )
    sorted_codes = [
        row.code for row in df.orderBy(*codes.code_sort_keys(df.code)).collect()
    ]
    assert sorted_codes == [
        *sorted(numbers, key=lambda code: (Decimal(code), code)),
        "-",
        "x",
        None,
    ]


def test_parse_value_entry_extracts_name_code_and_label(spark):
    cases = {
        "v40.[0] NA": ("labelled", "v40", "0", "NA"),
        "a.b.[9] Inap. [see q.[2]]": ("labelled", "a.b", "9", "Inap. [see q.[2]]"),
        "v1.[9] ": ("labelled", "v1", "9", None),
        "a.b.NA": ("system_missing", "a.b", None, None),
        "w9.0.5": ("plain", "w9", "0.5", None),
        "v1.[ x.[2] y": ("unparsed", None, None, None),
        None: ("unparsed", None, None, None),
    }
    assert_expression_results(spark, codes.parse_value_entry, cases)


def test_normalize_label_removes_longest_matching_stem(spark):
    cases = {
        "TRUST IN INSTITUTIONS: ARMY": "army",
        "QA6_1 TRUST IN INSTITUTIONS: THE PRESS": "press",
        "\tTRUST: RADIO & TV (10P-SCALE)\n": "radio_tv",
        "A   B": "a__b",
    }
    assert_expression_results(
        spark,
        lambda x: labels.normalize_label(x, ["trust", "trust in institutions"]),
        cases,
    )


def test_rewrite_rules_apply_in_order_with_literal_replacements(spark):
    rules = [
        ("^cabinet$", "natl_govt"),
        ("^natl_", "national_"),
        ("(x)", r"$1\n"),
        ("_force$", None),
    ]
    cases = {
        "cabinet": "national_govt",
        "cabinet\n": "cabinet\n",
        "x": r"$1\n",
        "police_force": "police",
    }
    assert_expression_results(
        spark, lambda x: labels.canonicalize_target(x, rules), cases
    )


def test_wording_normalization_ignores_case_and_punctuation_but_keeps_accents(spark):
    assert_expression_results(
        spark, labels.wording, {"¿Żeło:\tQ1_b? ": "żeło q1 b", "?!": ""}
    )
    assert_expression_results(spark, labels.plain_form, {"Żeło: Q1_b?": "żełoq1b"})
    assert_expression_results(
        spark, labels.letter_words, {"Żeło: Q1_b b": ["żeło", "q", "b", "b"]}
    )


def test_pattern_helpers_respect_escapes_and_character_classes():
    assert make_end_anchor_strict(r"a$|\$|[$]") == r"a\z|\$|[$]"
    assert parse_literal_alternatives(["TRUST|RELY", "ISO "]) == [
        "TRUST",
        "RELY",
        "ISO ",
    ]
    assert parse_literal_alternatives(["(A|B)"]) is None
    assert parse_literal_alternatives([r"A\|B"]) is None


def test_exclude_labels_matches_substrings_unless_whole_words_is_set(spark):
    var_labels = ["TRUST IN DIRECTORS", "TRUST (REC)", None]
    dictionary_df = create_input_df(
        spark, "var_dictionary", [("W", "v", label, 1) for label in var_labels]
    )

    def get_remaining_labels(*patterns, **options):
        rows = dictionary_df.filter(
            search.exclude_labels(patterns, **options)
        ).collect()
        return {row.var_label for row in rows}

    assert get_remaining_labels("(REC)") == {None}
    assert get_remaining_labels("(REC)", whole_words=True) == {
        "TRUST IN DIRECTORS",
        None,
    }
    assert get_remaining_labels() == set(var_labels)


def test_recode_applies_first_matching_rule(spark):
    rules = [
        recodes.recode_identity(["country"]),
        recodes.flag_missing_labels(["DK", "NA"]),
        recodes.shift_scale(["ten"], 1, 10),
        recodes.reverse_scale(["four"], 1, 4),
        recodes.recode_scale(["strict"], {"1": "5"}, keep_unlisted=False),
        recodes.recode_valid_range(None, 10).only_for("lr"),
        recodes.recode_binary(),
    ]
    expected = [
        ("two", "country", "DK", None, "DK", "mapped"),
        ("two", "army", "1", "NATIONAL", None, "missing"),
        ("two", "army", "2", "No", "0", "mapped"),
        ("two", "army", "3", None, None, "missing"),
        ("two", "army", "4", None, None, "unmapped"),
        ("ten", "army", "10", "Complete", "9", "mapped"),
        ("ten", "army", "97", "Other", "97", "mapped"),
        ("four", "army", "1", None, "3", "mapped"),
        ("strict", "army", "97", None, None, "missing"),
        ("two", "lr", "-8", None, "-8", "mapped"),
        ("two", "lr", "11", None, None, "missing"),
    ]
    schema = (
        "archive_id string, target_var string, value_code string, value_label string"
    )
    assert_rows_equal(
        recode(spark.createDataFrame([row[:4] for row in expected], schema), rules),
        expected,
    )


def test_fieldwork_midpoints(spark):
    expected = [
        ("March-April 1995", 1995, date(1995, 3, 30)),
        ("May 1996", 1996, date(1996, 5, 14)),
        ("October - November 1997", 1997, date(1997, 10, 30)),
        ("December 1998-January 1999", 1998, date(1998, 12, 30)),
        ("February-March 2000", 2000, date(2000, 2, 29)),
        ("May-Jun 2001", 2001, date(2001, 5, 14)),
        ("Spring 1996", 1996, None),
        ("March", None, None),
        (None, None, None),
    ]
    waves_df = create_input_df(
        spark, "survey_waves", [{"timeframe": row[0]} for row in expected]
    )
    assert_rows_equal(
        with_fieldwork_dates(waves_df).select("timeframe", "year", "mid_survey"),
        expected,
    )


def test_missing_or_invalid_weights_default_to_one(spark):
    imputed_cases = dict.fromkeys([0.0, NAN, INFINITY, -INFINITY, None], 1.0)
    assert_expression_results(
        spark, weights.impute_weight, {2.0: 2.0, -2.0: -2.0} | imputed_cases, "double"
    )
    assert_expression_results(
        spark, weights.positive_weight, {2.0: 2.0, -2.0: 1.0} | imputed_cases, "double"
    )


def test_total_weight_is_null_when_weights_cancel_within_rounding_error(spark):
    assert evaluate_expression(
        spark, weights.total_weight, [0.1, 0.2, -0.3], "double"
    ) == [None]
    assert evaluate_expression(spark, weights.total_weight, [1e-300], "double") == [
        1e-300
    ]


def test_estimators_on_single_cell(spark):
    cell_df = spark.createDataFrame(
        [(2.0, 1.0), (8.0, 0.5), (5.0, 0.5), (None, 2.0)], "x double, w double"
    )
    x, w = F.col("x"), F.col("w")
    estimates_df = cell_df.agg(
        estimators.weighted_mean(x, w),
        estimators.weighted_mean(x, w, "weight"),
        estimators.standard_error(x),
        estimators.standard_error(x, "valid"),
        estimators.weighted_missing_share(x, w),
        weights.effective_sample_size(w),
    )
    assert_rows_equal(
        estimates_df, [(8.5 / 3, 4.25, 1.5, float(np.sqrt(3)), 0.5, 16 / 5.5)]
    )
