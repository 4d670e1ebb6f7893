"""Test the query plan properties that let jobs scale to very large archives."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from tests.stata_files import Variable, build_stata_file
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    read_input_rows,
    settings,
    write_inputs,
)
from wavepool import session as session_module
from wavepool.keys import CELL_KEY
from wavepool.operators import waves as waves_module
from wavepool.operators.codebook import build_blank_crosswalk, compute_value_frequencies
from wavepool.operators.joins import BROADCAST_BYTES_CONF, Lookup
from wavepool.operators.reshape import attach_respondents, to_wide
from wavepool.operators.weighting import rescale_weights
from wavepool.plans import files, monthly, scale
from wavepool.plans.analysis import merged_file, question_series
from wavepool.sources import store as store_module
from wavepool.sources.tables import read_table, table_path

NO_AQE_SETTINGS = NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
# Lower the AQE thresholds so that a few megabytes of test data behave like gigabytes.
SCALED_DOWN_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df):
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Return skewed respondent data with a third of the rows in a single wave and country."""
    wave_expr = "if(id % 3 = 0, 'huge', string(id % 1000)) archive_id"
    columns = (
        wave_expr,
        "id caseid",
        "string(null) country",
        "double(1 + hash(id) % 1000 / 2000) weight",
    )
    return spark.range(0, 300_000, numPartitions=16).selectExpr(*columns)


@pytest.mark.parametrize(
    "conditions",
    [{}, {BROADCAST_BYTES_CONF: "64"}, NO_BROADCAST_SETTINGS, NO_AQE_SETTINGS],
)
def test_all_lookup_join_strategies_return_same_rows(spark, conditions):
    # Hashing skips nulls, so the join keys (a, null) and (null, a) collide but must not match.
    fact_rows = [
        ("a", None, 1),
        (None, "a", 1),
        (None, None, 1),
        ("a", "b", 1),
        ("a", "b", 1),
        ("a", "b", 2),
    ]
    facts_df = spark.createDataFrame(fact_rows, "x string, y string, n bigint")
    lookup_rows = [
        ("a", None, 1, "p"),
        (None, None, 1, "q"),
        ("a", "b", 1, "r"),
        ("a", "b", 1, "s"),
    ]
    lookup = Lookup.of(
        spark.createDataFrame(lookup_rows, "x string, y string, n int, found string")
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        join_keys = [lookup.table[name] for name in facts_df.columns]
        join_condition = [
            facts_df[name].eqNullSafe(key)
            for name, key in zip(facts_df.columns, join_keys)
        ]
        expected = (
            facts_df.join(lookup.table, join_condition, how).drop(*join_keys).collect()
        )
        with settings(spark, conditions):
            assert_rows_equal(
                lookup.join_onto(facts_df, facts_df.columns, how), expected
            )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup = Lookup.of(spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000)))
    assert 100_000 < lookup.n_bytes < 110_000
    for threshold, strategy in (
        ("110000", "BroadcastHashJoin"),
        ("100000", "SortMergeJoin"),
    ):
        with settings(spark, {BROADCAST_BYTES_CONF: threshold}):
            assert strategy in get_executed_plan(
                lookup.join_onto(spark.range(5), ["id"])
            )


def test_oversized_lookup_filters_most_unmatched_rows_before_shuffle(spark):
    facts_df = spark.range(200_000).selectExpr("string(id) key")
    lookup = Lookup.of(spark.range(0, 200_000, 100).selectExpr("string(id) key"))
    with settings(spark, {BROADCAST_BYTES_CONF: "32000"}):
        joined_df = lookup.join_onto(facts_df, ["key"])
        assert len(joined_df.collect()) == 2000
    stages = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    shuffle_row_counts = [
        int(str(stages.apply(side).getRuntimeStatistics().rowCount().get()))
        for side in (0, 1)
    ]
    assert 4000 <= sum(shuffle_row_counts) < 12_000


def test_pivot_spreads_skewed_wave_across_partitions(spark, lopsided):
    answers_df = lopsided.withColumns(
        {"target_var": F.lit("x"), "value": F.col("weight")}
    )
    with settings(spark, NO_BROADCAST_SETTINGS | SCALED_DOWN_SETTINGS):
        assert largest_partition_share(to_wide(answers_df, ["x"])) < 0.08


@pytest.mark.parametrize("conditions", [NO_BROADCAST_SETTINGS, NO_AQE_SETTINGS])
def test_weight_rescaling_spreads_skewed_cell_across_partitions(
    spark, lopsided, conditions
):
    with settings(spark, conditions | SCALED_DOWN_SETTINGS):
        assert (
            largest_partition_share(rescale_weights(lopsided, CELL_KEY).checkpoint())
            < 0.1
        )


def test_profiling_scans_responses_once_and_prunes_caseid(spark, sample_dir):
    input_dfs = (
        read_table(spark, sample_dir, name) for name in ("responses", "value_labels")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(compute_value_frequencies(*input_dfs))
    (scan,) = re.findall(r"FileScan parquet.*responses\.parquet", plan)
    assert "caseid" not in scan


def test_blank_crosswalk_limits_uncoded_variables_before_shuffle_and_labeling(
    spark, sample_dir
):
    table_names = ("responses", "var_dictionary", "value_labels")
    plan = get_executed_plan(
        build_blank_crosswalk(
            *(read_table(spark, sample_dir, name) for name in table_names)
        )
    )
    limit_pushdown_pattern = r"Window .*Union.*Exchange hashpartitioning.*WindowGroupLimit [^\n]*1000, Partial"
    assert re.search(limit_pushdown_pattern, plan, re.DOTALL)


def test_partition_pruning_skips_waves_without_the_question(spark, rough_dir, tmp_path):
    for name in ("var_dictionary", "value_labels", "label_rules"):
        shutil.copy(table_path(rough_dir, name), tmp_path)
    responses_dir = tmp_path / "responses.parquet"
    read_table(spark, rough_dir, "responses").write.partitionBy("archive_id").parquet(
        str(responses_dir)
    )
    # Add a synthetic corrupt file that would fail the job if its partition were read.
    (responses_dir / "archive_id=SV5460" / "broken.parquet").write_text("not Parquet")
    result_df = scale.scale_distribution(spark, str(tmp_path))
    assert_rows_equal(result_df, scale.scale_distribution(spark, rough_dir).collect())


def test_predicate_pushdown_skips_most_ingested_responses(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "ROWS_PER_GROUP", 1000)
    filler_variables = [Variable(f"x{i}", "b", [1] * 1000) for i in range(9)]
    label_by_wave = {"Asked": "LEFT-RIGHT PLACEMENT", "Other": "WEATHER"}
    downloads = [
        (
            f"{wave}/{wave}_v1-0-0.dta",
            None,
            build_stata_file(
                [*filler_variables, Variable("v1", "b", [5] * 1000, label)]
            ),
        )
        for wave, label in label_by_wave.items()
    ]
    archive_dir = str(tmp_path / "archive")
    files.ingest_labelled_files(
        spark, write_inputs(tmp_path / "downloads", wave_files=downloads), archive_dir
    )
    shutil.copy(table_path(str(tmp_path / "downloads"), "label_rules"), archive_dir)
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        shares_df = scale.scale_distribution(spark, archive_dir)
        assert re.search(
            r"PushedFilters: .*\(archive_id,Asked\).*\(var_name,v1\)",
            get_executed_plan(shares_df),
        )
    scan = shares_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000

    monkeypatch.setattr(waves_module, "MAX_LITERAL_WAVES", 0)
    for result_df in (shares_df, scale.scale_distribution(spark, archive_dir)):
        assert_rows_equal(result_df, [("Asked", None, 5.0, 1000, 1.0, 1.0)])


@pytest.mark.parametrize(
    "ingest", [files.ingest_labelled_files, files.sync_wave_archive]
)
def test_uses_dynamic_partition_pruning_above_literal_wave_limit(
    spark, tmp_path, monkeypatch, ingest
):
    monkeypatch.setattr(waves_module, "MAX_LITERAL_WAVES", 2)
    monkeypatch.setattr(waves_module, "_MAX_LISTED_ROWS", 2)
    labels = ["LEFT-RIGHT PLACEMENT", "WEATHER", "WEATHER"] * 3
    contents = [
        build_stata_file([Variable("v1", "b", [5] * 100, label)]) for label in labels
    ]
    downloads = [
        (f"0{i}/0{i}_v1-0-0.dta", None, content) for i, content in enumerate(contents)
    ]
    archive_dir = str(tmp_path / "archive")
    ingest(
        spark, write_inputs(tmp_path / "downloads", wave_files=downloads), archive_dir
    )
    shutil.copy(table_path(str(tmp_path / "downloads"), "label_rules"), archive_dir)
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        shares_df = scale.scale_distribution(spark, archive_dir)
        assert "dynamicpruningexpression(archive_id" in get_executed_plan(shares_df)
    scan = shares_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 300
    assert_rows_equal(
        shares_df, [(wave, None, 5.0, 100, 1.0, 1.0) for wave in ("00", "03", "06")]
    )


@pytest.mark.parametrize(
    "ingest", [files.ingest_labelled_files, files.sync_wave_archive]
)
def test_ingest_writes_many_small_waves_to_few_files(
    spark, tmp_path, monkeypatch, ingest
):
    monkeypatch.setattr(waves_module, "MAX_LITERAL_WAVES", 2)
    content = build_stata_file([Variable("v1", "b", [5])])
    waves = [f"W{i}" for i in range(300)]
    downloads = [(f"{wave}/{wave}_v1-0-0.dta", None, content) for wave in waves]
    archive_dir = str(tmp_path / "archive")
    ingest(
        spark, write_inputs(tmp_path / "downloads", wave_files=downloads), archive_dir
    )
    responses_df = read_table(spark, archive_dir, "responses")
    assert len(responses_df.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    assert_rows_equal(responses_df, [(wave, 1, "v1", "5") for wave in waves])


def test_many_waves_are_partitioned_by_wave_only_when_large():
    assert waves_module.choose_partition_columns(30_000, 30_000 * (20 << 20)) == (
        "archive_id",
    )
    assert waves_module.choose_partition_columns(30_000, 30_000 * (20 << 10)) == ()


def test_literal_filters_handle_special_characters(spark):
    names = [
        ("it's",),
        ("back\\slash",),
        ("${env:HOME}",),
        ("żółć",),
        ("",),
        ("unwanted",),
    ]
    df = spark.createDataFrame(names, "var_name string")
    key_lookup = Lookup.of(df.filter("var_name <> 'unwanted'"))
    assert_rows_equal(
        waves_module.prefilter_by_keys(df, key_lookup, ["var_name"]), names[:-1]
    )


def test_small_subset_of_large_lookup_is_broadcast(spark):
    filtered_lookup = Lookup.of(spark.range(10_000)).narrowed(
        lambda df: df.filter("id < 5")
    )
    with settings(spark, {BROADCAST_BYTES_CONF: "1000"}):
        assert "SortMergeJoin" not in get_executed_plan(
            filtered_lookup.join_onto(spark.range(9), ["id"])
        )


def test_series_with_large_catalog_does_not_shuffle_responses_by_variable(
    spark, tmp_path, monkeypatch
):
    waves = [f"W{i}" for i in range(500)]
    input_dir = write_inputs(
        tmp_path,
        survey_waves=[(wave, "core") for wave in waves],
        var_dictionary=[(wave, "v1", "Mood", 1) for wave in waves],
        value_labels=[(wave, "v1", "1", "Good") for wave in waves],
        responses=[("W1", caseid, "v1", code) for caseid, code in enumerate("1112")],
    )
    plans = []
    original_weighted_codes = question_series._weighted_codes

    def spy_weighted_codes(*args):
        codes_df = original_weighted_codes(*args)
        plans.append(get_executed_plan(codes_df))
        return codes_df

    monkeypatch.setattr(question_series, "_weighted_codes", spy_weighted_codes)
    with settings(spark, {BROADCAST_BYTES_CONF: "1000"}):
        series_df = question_series.repeated_question_series(spark, input_dir)
    assert_rows_equal(
        series_df.select("archive_id", "answer", "n", "share"),
        [("W1", "good", 3, 0.75), ("W1", "2", 1, 0.25)],
    )
    (plan,) = plans
    assert not re.search(r"hashpartitioning\(xxhash64\(archive_id#\d+, var_name", plan)


def test_series_shuffles_only_labels_of_source_variables(spark, tmp_path, monkeypatch):
    # Synthetic case: the question repeats only in waves with no responses, one of which also has no value labels.
    waves = [f"W{i}" for i in range(50)]
    variables = [(wave, "v1", "Mood", 1) for wave in waves]
    input_dir = write_inputs(
        tmp_path,
        survey_waves=[(wave, "core") for wave in waves],
        var_dictionary=[
            *variables,
            variables[1],
            ("W1", "v2", None, 2),
            *((w, "v3", "Pet", 3) for w in waves[:2]),
        ],
        value_labels=[
            *((wave, "v1", "1", "Good") for wave in waves[1:]),
            *(("W1", name, "1", "Cat") for name in ("v2", "v3", None)),
        ],
        responses=[
            *(
                ("W1", caseid, "v1", code)
                for caseid, code in [
                    (0, "1"),
                    (0, "1"),
                    (1, "2"),
                    (2, None),
                    (None, "1"),
                ]
            ),
            *(("W1", 0, name, "1") for name in ("v2", "v3", None)),
        ],
    )
    label_counts = []
    original_join_by_hash = question_series.join_by_hash

    def spy_join_by_hash(left, right, *args):
        if "value_label" in right.columns:
            label_counts.append(right.count())
        return original_join_by_hash(left, right, *args)

    monkeypatch.setattr(question_series, "join_by_hash", spy_join_by_hash)
    series_df = question_series.repeated_question_series(spark, input_dir)
    expected = [
        ("mood", "good", 3, 0.75),
        ("mood", "2", 1, 0.25),
        ("pet", "cat", 1, 1.0),
    ]
    assert_rows_equal(series_df.select("question", "answer", "n", "share"), expected)
    assert label_counts == [2]


def test_attach_respondents_matches_left_join_for_boundary_caseids(spark):
    caseids = [-(2**63), -257, -1, 0, 1, 3, 255, 256, 2**63 - 1]
    keys = [(wave, caseid) for wave in "AB" for caseid in caseids]
    answers_df = spark.createDataFrame(keys * 2, "archive_id string, caseid bigint")
    respondent_rows = [
        ("A", caseid, f"c{caseid}" if caseid else None)
        for caseid in [*caseids, 7]
        if caseid != 1
    ]
    respondents_df = spark.createDataFrame(
        respondent_rows, "archive_id string, caseid bigint, country string"
    )
    expected = answers_df.join(respondents_df, answers_df.columns, "left").collect()
    assert_rows_equal(attach_respondents(answers_df, respondents_df), expected)


def test_attach_respondents_keeps_adjacent_caseids_in_same_partition(spark):
    answers_df = spark.range(20_000).selectExpr(
        "string(id div 200) archive_id", "id % 200 caseid"
    )
    with settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = attach_respondents(
            answers_df, answers_df.withColumn("weight", F.col("caseid") + 1)
        )
        assert (
            len(
                joined_df.groupBy("archive_id", F.spark_partition_id())
                .sum("weight")
                .collect()
            )
            == 100
        )


def test_interview_jobs_prune_columns_and_push_down_filters(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(monthly.approx_weight_quantiles(spark, sample_dir))
    assert (
        "struct<interview_id:bigint,survey_round:int,country:string,weight:double>"
        in plan
    )
    assert "GreaterThan(weight,0.0)" in plan
