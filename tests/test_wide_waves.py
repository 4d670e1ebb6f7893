"""Tests for waves stored as wide Parquet tables with labels in the column metadata."""

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.support import assert_rows_equal, spark_only, write_inputs
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import to_wide
from wavepool.plans import scale
from wavepool.sources import wide_waves
from wavepool.sources.wave_scans import WaveColumns, plan_shared_scans
from wavepool.sources.wide_schemas import LABEL_KEY, SPARK_SCHEMA_KEY, VALUE_LABELS_KEY

PLACEMENT_METADATA = {
    LABEL_KEY: "LEFT-RIGHT PLACEMENT",
    VALUE_LABELS_KEY: {"1": "Left"},
}
COUNTRY = {LABEL_KEY: "ISO CODE"}
WEIGHT = {LABEL_KEY: "WEIGHT"}


def create_labelled_df(spark, rows, schema, *metadata):
    df = spark.createDataFrame(rows, schema)
    column_metadata = zip(df.columns, metadata)
    return df.select(
        *(
            F.col(f"`{name}`").alias(name, metadata=meta)
            for name, meta in column_metadata
        )
    )


def test_harmonizes_waves_with_different_schemas(spark, tmp_path, store):
    input_dir = write_inputs(tmp_path, label_rules=[(1, "weight", "WEIGHT")])
    waves = {
        "A": create_labelled_df(
            spark,
            [("PL", 1.0), ("PL", 12.0)],
            "v7 string, `d.1` double",
            COUNTRY,
            PLACEMENT_METADATA,
        ),
        "B": create_labelled_df(
            spark,
            [(1, 9, 5), (3, 8, 6)],
            "v7 int, caseid int, q int",
            WEIGHT,
            {},
            PLACEMENT_METADATA,
        ),
        "C": create_labelled_df(spark, [("PL",)], "v7 string", COUNTRY),
    }
    for name, wave in waves.items():
        wave.write.parquet(f"{input_dir}/wide_waves/{name}")
    pooled = scale.harmonize_scale_from_wide_waves(spark, input_dir, store.root)
    expected = [("A", 1, "PL", 1.0, 1.0), ("A", 2, "PL", None, 1.0)]
    expected += [("B", 1, None, 5.0, 0.5), ("B", 2, None, 6.0, 1.5)]
    assert_rows_equal(
        pooled.select("archive_id", "caseid", "country", "lrscale", "weight_cal"),
        expected,
    )
    left_counts = (
        store.read("scale_crosswalk")
        .where("value = '[1] Left'")
        .select("var_name", "n")
    )
    assert_rows_equal(left_counts, [("d.1", 1), ("q", 0)])


def get_all_responses(waves):
    return wide_waves.load_wide_responses(
        waves, Lookup.of(wide_waves.extract_variable_codebook(waves))
    )


def get_scan_plans(waves, selection):
    scans = wide_waves.iter_response_scans(waves, selection)
    return [scan._jdf.queryExecution().executedPlan().toString() for scan in scans]


def test_unlabelled_column_does_not_shift_labels(spark, tmp_path):
    wave = create_labelled_df(
        spark, [], "a int, b int, c int", COUNTRY, {}, PLACEMENT_METADATA
    )
    wave.write.parquet(str(tmp_path / "W"))
    expected = [
        ("W", "a", "ISO CODE", 1),
        ("W", "b", None, 2),
        ("W", "c", PLACEMENT_METADATA[LABEL_KEY], 3),
    ]
    assert_rows_equal(
        wide_waves.extract_variable_codebook(
            wide_waves.read_waves(spark, str(tmp_path))
        ),
        expected,
    )
    assert [field.metadata for field in wide_waves.strip_labels(wave).schema] == [
        {},
        {},
        {},
    ]


def test_case_ids_are_sequential_across_files_and_row_groups(spark, tmp_path):
    for wave in ("A", "B 1"):
        (tmp_path / wave).mkdir()
        for name, numbers in (("part-2", range(8, 31)), ("part-1", range(1, 8))):
            pq.write_table(
                pa.table({"n": numbers}),
                tmp_path / wave / f"{name}.parquet",
                row_group_size=5,
            )
    responses = get_all_responses(wide_waves.read_waves(spark, str(tmp_path)))
    assert_rows_equal(
        responses,
        [(wave, n, "n", str(n)) for wave in ("A", "B 1") for n in range(1, 31)],
    )


def test_value_codes_match_in_memory_and_from_parquet_for_all_types(spark, tmp_path):
    values = [
        "0.1F",
        "1e22D",
        "double('NaN')",
        "true",
        "1.50BD",
        "0.0000000000BD",
        "date'2024-01-02'",
        "7Y",
        "''",
    ]
    wave = spark.range(1).selectExpr(
        *(f"{value} v{i}" for i, value in enumerate(values))
    )
    wave.write.parquet(str(tmp_path / "W"))
    codes = dict(wide_waves.to_value_codes(wide_waves.to_long(wave, [])).collect())
    assert list(codes.values()) == [
        "0.1",
        "1" + "0" * 22,
        None,
        "1",
        "1.5",
        "0",
        "2024-01-02",
        "7",
        "",
    ]
    assert_rows_equal(
        get_all_responses(wide_waves.read_waves(spark, str(tmp_path))),
        [("W", 1, *code) for code in codes.items()],
    )


def test_query_plan_stays_small_with_1000_distinct_schemas(spark, tmp_path):
    for i in range(1000):
        schema = json.dumps(
            {"fields": [{"name": f"v{i}", "metadata": PLACEMENT_METADATA}]}
        )
        table = pa.table({f"v{i}": [i % 10 + 1]}, metadata={SPARK_SCHEMA_KEY: schema})
        pq.write_to_dataset(table, tmp_path / "wide_waves" / f"W{i}")
    pooled = scale.harmonize_scale_from_wide_waves(spark, write_inputs(tmp_path))
    assert_rows_equal(
        pooled.select("archive_id", "lrscale"),
        [(f"W{n}", n % 10 + 1.0) for n in range(1000)],
    )
    waves = wide_waves.read_waves(spark, str(tmp_path / "wide_waves"))
    assert (
        get_all_responses(waves)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("\n")
        < 10
    )
    (plan,) = get_scan_plans(
        waves, Lookup.of(wide_waves.extract_variable_codebook(waves))
    )
    assert plan.count("FileScan parquet") == 1 and not re.search(
        "Python|Arrow|Pandas|hashpartitioning", plan
    )


@pytest.mark.parametrize("storage", [str, spark_only])
def test_prunes_unselected_columns_and_waves_on_any_storage(
    spark, tmp_path, monkeypatch, storage
):
    tables = {
        "A[1]": {"v7": ["PL"], "q": [1.5], "Q": [2], "unwanted": [0]},
        "archive_id=B%3A1": {
            "v7": [3],
            "_metadata": [4],
            "caseid": pa.array([5], pa.uint8()),
        },
        "C+%": {
            "v7": pa.array([6], pa.int8()),
            "var_name": pa.array(["x"]).dictionary_encode(),
        },
        "D": {"v7": [7], "pause": pa.array([1], pa.duration("s"))},
    }
    for folder, columns in tables.items():
        (tmp_path / folder).mkdir()
        pq.write_table(pa.table(columns), tmp_path / folder / "part-1.parquet")
    # This synthetic corrupt file would fail the job if its wave were read.
    (tmp_path / "D" / "part-2.parquet").write_text("not Parquet")
    expected = [
        ("A[1]", 1, "v7", "PL"),
        ("A[1]", 1, "q", "1.5"),
        ("A[1]", 1, "Q", "2"),
        ("B:1", 1, "_metadata", "4"),
    ]
    expected += [
        ("B:1", 1, "caseid", "5"),
        ("C+%", 1, "v7", "6"),
        ("C+%", 1, "var_name", "x"),
    ]
    waves = wide_waves.read_waves(spark, storage(tmp_path))
    selection = Lookup.of(support.create_input_df(spark, "responses", expected * 2))
    (plan,) = get_scan_plans(waves, selection)
    assert plan.count("FileScan parquet") == 3 and "unwanted" not in plan

    monkeypatch.setattr(wide_waves, "SCANS_PER_JOB", 2)
    assert_rows_equal(wide_waves.load_wide_responses(waves, selection), expected)


def test_each_scan_job_joins_only_variables_of_its_own_waves(
    spark, tmp_path, monkeypatch
):
    for wave, value in {"A": 1, "B": "1", "C": True}.items():
        pq.write_to_dataset(pa.table({"v1": [value], "v2": [value]}), tmp_path / wave)
    lookup_sizes = []
    original_join_onto = Lookup.join_onto

    def spy_join_onto(lookup, facts, on, how="inner"):
        if "caseid" in facts.columns:
            lookup_sizes.append(lookup.table.count())
        return original_join_onto(lookup, facts, on, how)

    monkeypatch.setattr(wide_waves, "SCANS_PER_JOB", 1)
    monkeypatch.setattr(Lookup, "join_onto", spy_join_onto)
    responses = get_all_responses(wide_waves.read_waves(spark, str(tmp_path)))
    assert_rows_equal(
        responses, [(wave, 1, name, "1") for wave in "ABC" for name in ("v1", "v2")]
    )
    assert lookup_sizes == [2, 2, 2]


def test_case_ids_are_independent_of_file_splits(spark, tmp_path):
    (tmp_path / "W").mkdir()
    for name, numbers in (
        ("a b", range(1, 700)),
        ("a!", range(0)),
        ("a#", range(700, 2001)),
    ):
        pq.write_table(
            pa.table({"n": pa.array(numbers, pa.int32())}),
            tmp_path / "W" / name,
            row_group_size=90,
        )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        responses = get_all_responses(wide_waves.read_waves(spark, str(tmp_path)))
    assert len(responses.inputFiles()) > 10
    assert_rows_equal(responses, [("W", n, "n", str(n)) for n in range(1, 2001)])


LAYOUTS = st.dictionaries(
    st.sampled_from("abcd"),
    st.tuples(st.sampled_from(["double", "string"]), st.booleans()),
)


@given(st.lists(LAYOUTS))
def test_shared_scans_have_no_column_type_conflicts(layouts):
    schemas = [
        {name: dtype for name, (dtype, _) in layout.items()} for layout in layouts
    ]
    selected = [
        {name: dtype for name, (dtype, is_selected) in layout.items() if is_selected}
        for layout in layouts
    ]
    scans = plan_shared_scans(
        WaveColumns(i, 1, *pair) for i, pair in enumerate(zip(selected, schemas))
    )
    assert sorted(i for scan in scans for i in scan.folders) == list(
        range(len(layouts))
    )
    for scan, i in ((scan, i) for scan in scans for i in scan.folders):
        assert (
            selected[i].items()
            <= scan.columns.items()
            <= (scan.columns | schemas[i]).items()
        )


def test_large_waves_share_scan_only_when_selected_columns_match():
    waves = [
        WaveColumns(folder, 10**9, {name: "double"}, {})
        for folder, name in zip("ABC", "xyx")
    ]
    assert [scan.folders for scan in plan_shared_scans(waves)] == [["A", "C"], ["B"]]


def test_union_fills_missing_columns_with_null(spark):
    waves = {
        name: spark.range(1).toDF(column) for name, column in zip("ABCDE", "xxyxy")
    }
    expected = [
        ("A", 0, None),
        ("B", 0, None),
        ("C", None, 0),
        ("D", 0, None),
        ("E", None, 0),
    ]
    assert_rows_equal(wide_waves.union_waves(waves), expected)


@settings(max_examples=5, deadline=None)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.tuples(*[st.none() | st.text()] * 2),
        min_size=5,
    )
)
def test_wide_to_long_round_trips(spark, respondents):
    rows = [("W", caseid, *answers) for caseid, answers in respondents.items()]
    wide_df = spark.createDataFrame(
        rows, "archive_id string, caseid bigint, a string, b string"
    )
    long_df = wide_waves.to_long(wide_df, ["archive_id", "caseid"])
    assert_rows_equal(
        to_wide(
            long_df.toDF("archive_id", "caseid", "target_var", "value"), ["a", "b"]
        ),
        rows,
    )
