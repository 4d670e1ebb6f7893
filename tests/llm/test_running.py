"""Tests for corpus job execution: task retries, executors without the package installed, and the CLI."""

import subprocess
import sys

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_rows_equal
from wavepool import cli
from wavepool.llm import jobs
from wavepool.llm.packing import PackingConfig, pack_documents
from wavepool.llm.texts import Texts
from wavepool.runtime import register_pickle_by_value


def test_packing_is_deterministic_under_task_retries(spark, tokenizer):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    def inject_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    docs = create_documents_df(spark, [generate_text(n, n) for n in range(80)])
    config = PackingConfig(window=64, docs_per_shard=20)
    expected = pack_documents(docs, tokenizer, config).collect()
    assert_rows_equal(
        inject_failures(pack_documents(inject_failures(docs), tokenizer, config)),
        expected,
    )


def test_pickled_task_runs_without_package_installed(tokenizer, tmp_path):
    register_pickle_by_value()
    pickled_task = cloudpickle.dumps(
        (tokenizer.count, Texts.of(pa.array(["one two é"])))
    )
    script = "import pickle, sys; sys.modules['wavepool'] = None"
    script += "; count, texts = pickle.load(sys.stdin.buffer); print(count(texts)[0])"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
        )
        == b"[3]\n"
    )


def test_cli_writes_job_output_to_store(spark, tmp_path, store):
    create_documents_df(spark, ["one two three", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = [
        "token_counts",
        "--input",
        str(tmp_path),
        "--output",
        store.root,
        "--window",
        "2",
    ]
    cli.main(argv, {"token_counts": jobs.token_counts})
    assert_rows_equal(
        store.read("token_counts"), [(0, 13, 3, True, 3), (1, 0, 0, False, 0)]
    )
