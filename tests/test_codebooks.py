"""Tests for profiling stored responses: crosswalk templates, cardinality estimates and duplicate records."""

from collections import defaultdict

import pytest

from tests.support import assert_rows_equal, create_input_df, read_input_rows
from wavepool.operators.codebook import build_blank_crosswalk, estimate_cardinality
from wavepool.operators.duplicates import find_duplicate_records
from wavepool.plans import codebooks


def build_crosswalk_template(spark, codes_by_variable, labels=()):
    responses = [
        ("W", caseid, name, code)
        for name, codes in codes_by_variable.items()
        for caseid, code in enumerate(codes)
    ]
    return build_blank_crosswalk(
        create_input_df(spark, "responses", responses).repartition(3),
        create_input_df(spark, "var_dictionary", [("W", "a", "Question", 1)] * 2),
        create_input_df(spark, "value_labels", labels),
    )


def test_levels_sort_numbers_then_text_then_null(spark):
    codes = ["10", None, "NA", "2", "-8", "2.0", "", "2"]
    result_df = build_crosswalk_template(
        spark, {"a": codes}, [("W", "a", "9", "Inap."), ("W", "not_held", "1", "Yes")]
    )
    expected_entries = [
        "-8: 1",
        "2: 2",
        "2.0: 1",
        "[9] Inap.: 0",
        "10: 1",
        ": 1",
        "NA: 1",
        "NA: 1",
    ]
    assert_rows_equal(
        result_df.select("npos", "value_n"), enumerate(expected_entries, start=1)
    )


def test_variables_with_1000_or_more_levels_collapse_to_one_row(spark):
    codes = [str(i) for i in range(999)]
    codes_by_variable = {
        "a": [*codes, None],
        "b": codes,
        "c": codes,
        "d": map(str, range(5000)),
    }
    result_df = build_crosswalk_template(
        spark, codes_by_variable, [("W", "c", "-1", "Nobody chose this")]
    )
    assert_rows_equal(
        result_df.groupBy("var_name").count(),
        [("a", 1), ("b", 999), ("c", 1), ("d", 1)],
    )
    assert_rows_equal(
        result_df.filter("var_name = 'a'"),
        [("W", "a", "Question", None, None, None, None, None)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_estimated_cardinality_is_close_to_exact_count(request, spark, folder):
    input_dir = request.getfixturevalue(folder)
    codes_by_variable = defaultdict(list)
    for row in read_input_rows(input_dir, "responses"):
        codes_by_variable[row["archive_id"], row["var_name"]].append(row["value_code"])
    estimates = codebooks.approx_variable_levels(spark, input_dir).collect()
    assert len(estimates) == len(codes_by_variable)
    for archive_id, var_name, n, n_null, estimate in estimates:
        codes = codes_by_variable[archive_id, var_name]
        assert (n, n_null) == (len(codes), codes.count(None))
        assert estimate == pytest.approx(len(set(codes) - {None}), rel=0.03)


def test_high_cardinality_estimate_is_within_three_percent(spark):
    ids_df = spark.range(300_000).selectExpr(
        "'W' archive_id", "'id' var_name", "string(id) value_code"
    )
    assert estimate_cardinality(ids_df).first().approx_levels == pytest.approx(
        300_000, rel=0.03
    )


def test_records_are_duplicates_only_if_all_variable_value_pairs_match(spark):
    records = {
        ("W", 1): {"v1": "12", "x": None},
        ("W", 2): {"v1": "12"},
        ("W", 3): {"v11": "2"},
        ("W", 4): {"a": "1", "b": "2"},
        ("W", 5): {"a": "2", "b": "1"},
        ("W", 6): {"x": None},
        ("W", 7): {"x": None},
        ("X", 1): {"v1": "12"},
    }
    rows = [
        (*respondent, *pair)
        for respondent, record in records.items()
        for pair in record.items()
    ]
    assert_rows_equal(
        find_duplicate_records(create_input_df(spark, "responses", rows)),
        [("W", 1, 1, 2, 1), ("W", 2, 1, 2, 1)],
    )
