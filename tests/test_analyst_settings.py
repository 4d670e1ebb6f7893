"""Tests for analyst configuration: countries, items, mappings, rules and crosswalk corrections."""

import csv
import json
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.small_archive import ARCHIVE, A, B, C
from tests.support import assert_rows_equal, write_inputs
from wavepool import cli
from wavepool.errors import DataError
from wavepool.plans import analysis, battery
from wavepool.plans.analysis.merged_file import require_same_respondents


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("archive"), **ARCHIVE)


def run_with_study(job, input_dir, store, tmp_path, **overrides):
    (tmp_path / "study.json").write_text(json.dumps(overrides))
    cli.main(
        [
            job,
            "--input",
            input_dir,
            "--output",
            store.root,
            "--study",
            str(tmp_path / "study.json"),
        ]
    )


def test_study_file_overrides_only_specified_settings(input_dir, store, tmp_path):
    run_with_study(
        "configured_trust_study", input_dir, store, tmp_path, trend_since_year=1990
    )
    shares_df = (
        store.read("trust_study")
        .filter("country = 'PL'")
        .select("year", "var", "share")
    )
    assert_rows_equal(shares_df, [(1996, "courts", 0.5), (2004, "courts", 2 / 3)])
    crosswalk_df = store.read("trust_study_crosswalk").filter(
        f"archive_id = '{C}' AND var_name = 't'"
    )
    assert_rows_equal(
        crosswalk_df.select("value_code", "target_value"),
        [("2", "0"), ("4", "0"), ("10", "1")],
    )


def test_crosswalk_csv_round_trip_applies_corrections(
    spark, input_dir, store, tmp_path
):
    command = [
        "pool_from_corrected_crosswalk",
        "--input",
        input_dir,
        "--output",
        store.root,
    ]
    cli.main(command)
    part_files = Path(store.current("crosswalk_for_review")).glob("*.csv")
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    rows_by_key = {
        (row["archive_id"], row["var_name"], row["value_code"]): row for row in rows
    }
    rows_by_key[B, "t1", "7"]["target_value"] = "0.5"
    del rows_by_key[B, "t1", "2"], rows_by_key[B, "t3", "1"]

    def run_with_crosswalk(filename, corrected_rows):
        with (tmp_path / filename).open("w", newline="") as file:
            csv.writer(file).writerows(
                [rows[0].keys(), *(row.values() for row in corrected_rows)]
            )
        cli.main([*command, "--crosswalk", str(tmp_path / filename)])

    run_with_crosswalk("corrected.csv", rows_by_key.values())
    expected = [
        (caseid, "courts", value)
        for caseid, value in enumerate([1.0, None, None, 0.5], 1)
    ]
    expected += [(caseid, "press", None) for caseid in range(1, 5)]
    pooled_df = store.read("harmonized_battery").filter(f"archive_id = '{B}'")
    assert_rows_equal(pooled_df.select("caseid", "var", "value"), expected)
    expected_uncovered = [
        (B, "t1", "2", "courts", "2", 1),
        (B, "t3", "1", "press", "1", 1),
    ]
    assert_rows_equal(store.read("battery_uncovered_codes"), expected_uncovered)
    assert_rows_equal(
        store.read("battery_conflicts"), [(B, 2, "courts", 2, "t1=1, t2=2")]
    )

    with pytest.raises(
        PySparkException, match="corrected crosswalk has differing rows"
    ):
        run_with_crosswalk(
            "ambiguous.csv",
            [*rows_by_key.values(), rows_by_key[B, "t1", "7"] | {"target_value": "1"}],
        )
    assert len(store.history("harmonized_battery")) == 2


def test_thousands_of_rewrite_rules_apply_in_order(spark, tmp_path):
    rules = [
        (n, "rewrite", f"_(x|y){n}$", f"_x{n + 1}" if n % 2500 else "_end")
        for n in range(1, 6001)
    ]
    labels = ["TRUST Y1", "TRUST X5001", "TRUST Z1"]
    input_dir = write_inputs(
        tmp_path,
        label_rules=rules,
        var_dictionary=[(A, label, label, 1) for label in labels],
    )
    expected_names = [label.lower().replace(" ", "_") for label in labels]
    for *_, pattern, replacement in rules:
        expected_names = [re.sub(pattern, replacement, name) for name in expected_names]
    assert expected_names == ["trust_end", "trust_x6001", "trust_z1"]
    for job in (battery.target_names_from_labels, battery.select_battery_variables):
        assert_rows_equal(
            job(spark, input_dir).select("var_label", "target_var"),
            zip(labels, expected_names),
        )


def test_analysis_file_keeps_all_trust_items_and_rejects_invalid_merge(
    spark, input_dir, store
):
    merged_df = analysis.build_analysis_file(spark, input_dir, store.root)
    respondent_df = store.read("analysis_file").filter(
        f"archive_id = '{B}' AND caseid = 3"
    )
    assert respondent_df.first().trust == {"courts": 0.0, "press": 1.0}
    invalid_df = merged_df.filter("caseid <> 4").union(merged_df.filter("caseid = 3"))
    with pytest.raises(DataError, match="lost or doubled"):
        store.write(
            "analysis_file",
            invalid_df,
            check=lambda written_df: require_same_respondents(written_df, merged_df),
        )
    assert len(store.history("analysis_file")) == 1
