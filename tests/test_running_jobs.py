"""Test the CLI, study configuration and the shared checkpoint directory."""

import json
import re
import subprocess
import sys
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tests.stata_files import Variable, build_stata_file
from tests.support import assert_rows_equal, write_inputs
from wavepool import cli
from wavepool.errors import DataError
from wavepool.operators.joins import Lookup
from wavepool.runtime import (
    CHECKPOINT_SETTING,
    collect_bounded,
    get_shared_dir,
    register_pickle_by_value,
)
from wavepool.sources.increments import IncrementalWaveTable
from wavepool.sources.stata import StataFile
from wavepool.sources.store import Store
from wavepool.study import Study


def test_cli_runs_job_with_custom_study_config(spark, tmp_path, store, capsys):
    variables = [
        ("W", "v1", "LIFE SATISFACTION", 1),
        ("W", "v2", "LEFT-RIGHT PLACEMENT", 2),
    ]
    input_dir = write_inputs(tmp_path / "input", var_dictionary=variables)
    study_path = tmp_path / "study.json"
    study_path.write_text(json.dumps({"scale_labels": ["LIFE SATISFACTION"]}))
    io_args = ["--input", input_dir, "--output", store.root]
    cli.main(
        ["select_scale_variables", *io_args, "--study", str(study_path), "--show", "1"]
    )
    assert_rows_equal(
        store.read("select_scale_variables"), [(*variables[0], "lrscale")]
    )
    assert "LIFE SATISFACTION" in capsys.readouterr().out

    cli.main(["label_word_counts", *io_args, "--n-words", "1"])
    assert_rows_equal(store.read("label_word_counts"), [("left", 1, 1)])

    cli.main(["update_dictionary", *io_args])
    assert IncrementalWaveTable(store, "dictionary_increments").rows().count() == 2


@pytest.mark.parametrize(
    "job", ["harmonize_scale_from_wide_waves", "stream_round_estimates"]
)
def test_missing_input_raises_file_not_found(spark, tmp_path, store, job):
    with pytest.raises(FileNotFoundError):
        cli.run_job(spark, job, str(tmp_path), store.root)


def test_cli_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


@pytest.mark.parametrize("given", [{"scale_lable": []}, {"scale_labels": "not a list"}])
def test_rejects_invalid_study_setting(tmp_path, given):
    (tmp_path / "study.json").write_text(json.dumps(given))
    with pytest.raises(TypeError, match=next(iter(given))):
        Study.from_json(tmp_path / "study.json")


def test_spark_ml_works_after_lookup_size_estimation(spark):
    df = Lookup.of(
        spark.range(20).selectExpr("id % 2 label", "array(double(id)) x")
    ).table
    train_df = df.withColumn("features", array_to_vector(df.x))
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 20
    )


def make_session_without_checkpoint_dir(master, configured_dir):
    session = Mock(
        **{"conf.get.return_value": configured_dir, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_uses_configured_checkpoint_dir():
    cluster_session = make_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    get_shared_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_only_local_session_falls_back_to_temp_dir():
    local_session = make_session_without_checkpoint_dir("local[2]", None)
    get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_session_without_checkpoint_dir("yarn", None))


def test_store_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_root = Store(spark).root
    second_root = Store(spark).root
    assert first_root != second_root and first_root.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    register_pickle_by_value()
    pickled_task = cloudpickle.dumps(
        partial(StataFile, build_stata_file([Variable("v", "b", [1, 2])]))
    )
    script = "import pickle, sys; sys.modules['wavepool'] = None"
    script += "; print(pickle.load(sys.stdin.buffer)().names)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
        )
        == b"['v']\n"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rules")) == 3
    with pytest.raises(DataError, match="at most 3 rules"):
        collect_bounded(spark.range(4), 3, "rules")


def test_readme_examples_run(spark, sample_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    namespace = {}
    exec(
        code.replace('"data"', repr(sample_dir)).replace(
            '"results"', repr(str(tmp_path))
        ),
        namespace,
    )
    assert not namespace["trend"].isEmpty()
    assert {row.female for row in namespace["pooled"].collect()} == {0.0, 1.0, None}
    assert all(f"`{name}`" in readme for name in cli.JOBS)
