"""End-to-end tests for the two harmonization jobs, on an archive small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_input_df, write_inputs
from wavepool.errors import DataError
from wavepool.keys import CELL_KEY
from wavepool.operators import selection as selecting
from wavepool.operators.countries import filter_countries
from wavepool.operators.harmonize import recode_answers_by_crosswalk, harmonize_long
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import collect_wave_items
from wavepool.operators.trends import cell_means, compute_wave_changes
from wavepool.operators.waves import (
    bucket_waves,
    filter_waves,
    format_wave_list,
    rank_waves,
)
from wavepool.operators.weighting import require_calibrated
from wavepool.plans import battery, scale
from wavepool.plans.inputs import read_wave_metadata
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY

OLD, NEW = "SV3001", "SV3580"
SPRING = "March-April 1995"
MID = date(1995, 3, 30)

# Maps (wave, variable) to (label, value codes of respondents 1, 2, 3...).
VARIABLES = {
    (OLD, "v5"): ("RESPONDENT ID", ["11", "12", "x", "14", "15"]),
    (OLD, "v7"): ("COUNTRY ISO CODE", ["DK", "DK", "DK", "DK", None]),
    (OLD, "v9"): ("SAMPLE WEIGHT", ["2", "0", None, "4", "9"]),
    (OLD, "v10"): ("POOLED WEIGHT", ["7", "7", "7", "7", "7"]),
    (OLD, "v40"): ("LEFT-RIGHT PLACEMENT", ["2", "8", "5", "12", None]),
    (OLD, "v41"): ("TRUST IN THE ARMY", ["1", "2", "3", "4", None]),
    (NEW, "v7"): ("LEFT-RIGHT PLACEMENT", ["3", "3", None]),
    (NEW, "v8"): ("LEFT-RIGHT PLACEMENT", ["12", "4", "6"]),
    (NEW, "q1"): ("TRUST IN THE PRESS", ["1", "1", None]),
    (NEW, "q2"): ("TRUST IN NEWSPAPERS", ["5", "2", None]),
    (NEW, "q3"): ("TRUST IN THE ARMY", [None, None, "4"]),
}
TABLES = {
    "var_dictionary": [
        (*key, label, pos) for pos, (key, (label, _)) in enumerate(VARIABLES.items())
    ],
    "responses": [
        (wave, caseid, name, code)
        for (wave, name), (_, codes) in VARIABLES.items()
        for caseid, code in enumerate(codes, start=1)
    ],
    "value_labels": [(OLD, "v40", "1", "Left"), (NEW, "q2", "5", "Don't know")],
    "survey_waves": [(OLD, "core", "9.1", SPRING)] * 2,
    "countries": [("DK", "Dalkia", "north")],
    "label_rules": [
        (1, "weight", "POOLED WEIGHT"),
        (2, "weight", "SAMPLE WEIGHT"),
        (3, "id", "respondent id"),
        (4, "stem", "trust in"),
        (5, "rewrite", "^newspapers$", "press"),
    ],
}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("by_hand"), **TABLES)


def test_scale_job_writes_wide_table_and_audit_tables(spark, input_dir, store):
    expected = [
        (OLD, 1, 11, 2.0, "DK", 2.0, 1995, "9.1", MID, SPRING, 1.0),
        (OLD, 2, 12, 1.0, "DK", 8.0, 1995, "9.1", MID, SPRING, 0.5),
        (OLD, 3, None, 1.0, "DK", 5.0, 1995, "9.1", MID, SPRING, 0.5),
        (OLD, 4, 14, 4.0, "DK", None, 1995, "9.1", MID, SPRING, 2.0),
        (NEW, 1, None, 1.0, None, 3.0, None, None, None, None, 1.0),
        (NEW, 2, None, 1.0, None, None, None, None, None, None, 1.0),
        (NEW, 3, None, 1.0, None, 6.0, None, None, None, None, 1.0),
    ]
    assert_rows_equal(
        scale.harmonize_scale_wide(spark, input_dir, store.root), expected
    )
    assert_rows_equal(
        store.read("scale_conflicts"), [(NEW, 2, "lrscale", 2, "v7=3, v8=4")]
    )
    assert_rows_equal(
        store.read("scale_role_problems"),
        [
            (OLD, "weight", 2, "v9, v10", "several"),
            (NEW, "lrscale", 2, "v7, v8", "several"),
        ]
        + [(NEW, role, 0, None, "absent") for role in ("country", "weight", "id")],
    )
    unused_codes_df = store.read("scale_crosswalk").filter("n = 0")
    assert_rows_equal(
        unused_codes_df, [(OLD, "v40", "lrscale", "1", "[1] Left", 0, "1", "mapped")]
    )

    study_without_new_wave = replace(DEFAULT_STUDY, scale_excluded_waves=(NEW,))
    scale.harmonize_scale_wide(spark, input_dir, store.root, study_without_new_wave)
    assert_rows_equal(store.read("harmonized_scale"), expected[:4])


def test_trend_is_estimated_from_stored_table(spark, input_dir, store):
    mean = 8.5 / 3
    expected = [
        (
            OLD,
            1995,
            "9.1",
            MID,
            "DK",
            "Dalkia",
            4,
            3,
            mean,
            1.5,
            mean - 2.94,
            mean + 2.94,
        )
    ]
    assert_rows_equal(scale.scale_trend(spark, input_dir, store.root), expected)
    assert_rows_equal(store.read("scale_trend"), expected)

    dk_df = filter_countries(store.read("harmonized_scale"), only=["DK"])
    valid_answer_means_df = cell_means(
        dk_df, "lrscale", CELL_KEY, denominator="weight", n="valid"
    )
    assert_rows_equal(valid_answer_means_df.select("mean", "se"), [(4.25, 3**0.5)])


def test_battery_job_writes_long_table_and_audit_tables(spark, input_dir, store):
    old_wave_rows = [
        (OLD, caseid, "DK", "army", x, 1995, "9.1")
        for caseid, x in enumerate([1.0, 0.0, None, None], 1)
    ]
    values = {"press": [3.0, None, None], "army": [None, None, 0.0]}
    new_wave_rows = [
        (NEW, caseid, None, var, x, None, None)
        for var in values
        for caseid, x in enumerate(values[var], 1)
    ]
    assert_rows_equal(
        battery.harmonize_battery_long(spark, input_dir, store.root),
        old_wave_rows + new_wave_rows,
    )
    assert_rows_equal(
        store.read("battery_conflicts"), [(NEW, 2, "press", 2, "q1=1, q2=2")]
    )
    assert_rows_equal(
        store.read("battery_role_problems"), [(NEW, "country", 0, None, "absent")]
    )
    unmapped_df = store.read("battery_unmapped_codes").select(
        "var_name", "value_code", "n"
    )
    assert_rows_equal(unmapped_df, [("v41", "4", 1)])


def test_edited_crosswalk_can_be_applied(spark, input_dir):
    crosswalk_df = battery.battery_crosswalk(spark, input_dir)
    corrected_value = F.when(F.col("value_code") == "4", "0.5").otherwise(
        F.col("target_value")
    )
    edited_df = crosswalk_df.filter("value_code <> '1'").withColumn(
        "target_value", corrected_value
    )
    selection = Lookup.of(
        filter_waves(battery.select_battery_variables(spark, input_dir), only=[OLD])
    )
    answers_df = recode_answers_by_crosswalk(
        read_table(spark, input_dir, "responses"), selection, Lookup.of(edited_df)
    )
    items = Lookup.of(
        collect_wave_items(selecting.drop_technical_vars(selection.table, ["country"]))
    )
    long_df = harmonize_long(
        answers_df, items, read_wave_metadata(spark, input_dir, "year", "wave")
    )
    assert_rows_equal(
        long_df.select("caseid", "value"), [(1, None), (2, 0.0), (3, None), (4, 0.5)]
    )


@pytest.mark.parametrize(
    "job", [scale.harmonize_scale_wide, battery.harmonize_battery_long]
)
def test_conflicting_wave_metadata_fails_job_before_writing(spark, tmp_path, job):
    waves = [(OLD, "core", "9.1", SPRING, None), (OLD, "core", "9.1", SPRING, "Trust")]
    input_dir = write_inputs(tmp_path / "input", **TABLES | {"survey_waves": waves})
    with pytest.raises(PySparkException, match=f"differing rows for {OLD}"):
        job(spark, input_dir, Store(spark, tmp_path / "output").root)
    assert not (tmp_path / "output").exists()


def test_uncalibrated_weights_raise_data_error(spark):
    schema = "archive_id string, country string, weight double, weight_cal double"
    require_calibrated(
        spark.createDataFrame([("W", None, 2.0, 1.0), ("X", "", 0.0, None)], schema),
        CELL_KEY,
    )
    with pytest.raises(DataError, match="do not average 1"):
        require_calibrated(
            spark.createDataFrame([("W", None, 2.0, 1.01)], schema), CELL_KEY
        )


def test_selected_variables_are_listed_in_file_order(spark, input_dir):
    variables_df = selecting.collect_wave_variables(
        scale.select_scale_variables(spark, input_dir)
    )
    expected = [(OLD, "id", ["v5"]), (OLD, "country", ["v7"]), (OLD, "weight", ["v9"])]
    assert_rows_equal(
        variables_df,
        [*expected, (OLD, "lrscale", ["v40"]), (NEW, "lrscale", ["v7", "v8"])],
    )


def test_exclusion_filters_keep_nulls(spark):
    df = create_input_df(spark, "countries", [("IE",), ("DE-E",), (None,)]).select(
        "country"
    )
    assert_rows_equal(filter_countries(df, exclude=["DE-E"]), [("IE",), (None,)])
    assert_rows_equal(
        selecting.drop_technical_vars(df.toDF("target_var"), ["IE"]),
        [("DE-E",), (None,)],
    )


def test_wave_changes_break_date_ties_by_archive_id(spark):
    later_date = date(1995, 4, 9)
    cells = [
        ("B", MID, 5.0),
        ("C", MID, 5.1),
        ("A", later_date, 6.0),
        ("D", later_date, 6.0),
        ("E", None, 1.0),
    ]
    trend_df = spark.createDataFrame(
        cells, "archive_id string, mid_survey date, mean double"
    )
    changes_df = compute_wave_changes(
        trend_df.withColumns({"country": F.lit("PL"), "se": F.lit(0.1)})
    )
    expected = [
        ("B", None, None, None),
        ("C", "B", 0, False),
        ("A", "C", 10, True),
        ("D", "A", 0, False),
    ]
    assert_rows_equal(
        changes_df.select(
            "archive_id", "previous_archive_id", "days_between", "is_jump"
        ),
        expected,
    )


def test_wave_list_buckets_ten_waves_into_seven_lines(spark):
    waves_df = create_input_df(
        spark,
        "survey_waves",
        [{"wave": wave} for wave in [None, "9", *map(str, range(1, 11))]],
    )
    assert_rows_equal(
        format_wave_list(bucket_waves(rank_waves(waves_df))),
        [(10, "1\n10\n2, 3\n4\n5, 6\n7\n8, 9")],
    )
