"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.stata_files import Variable, build_stata_file
from tests.support import create_arrow_table, assert_rows_equal, settings
from wavepool import streaming
from wavepool.operators.crosswalk import recode_covered
from wavepool.operators.joins import BROADCAST_BYTES_CONF, Lookup
from wavepool.plans.crosswalks.reviewed import read_reviewed_crosswalk
from wavepool.sources.increments import IncrementalBatchTable
from wavepool.sources.store import Store
from wavepool.sources.tables import read_stream, table_path
from wavepool.streaming.archive import maintain_latest_releases
from wavepool.streaming.runner import STATE_STORE_SETTINGS, run_available_now

NOON = datetime(2024, 3, 9, 12)


@pytest.fixture
def land(tmp_path):
    """Provide a function that appends a Parquet file to an input table and returns the input directory."""

    def add_file(table_name, rows):
        table_dir = Path(table_path(str(tmp_path), table_name))
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
        return str(tmp_path)

    return add_file


@pytest.fixture
def stopped_run(monkeypatch):
    """Provide a runner that fails a job after a micro-batch is committed to the store but not to the checkpoint."""
    original_commit = Store.commit

    def commit_and_fail(self, version):
        original_commit(self, version)
        raise RuntimeError("made-up stop")

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(Store, "commit", commit_and_fail)
            job(*args)

    return run


def make_interview(
    interview_id, lr=5, weight=1.0, country="PL", held=NOON, hours_late=1.0
):
    received_at = (held or NOON) + timedelta(hours=hours_late)
    return (
        interview_id,
        202403,
        country,
        None,
        "web",
        held,
        received_at,
        weight,
        1,
        30,
        2,
        lr,
    )


def test_estimates_deduplicate_redelivered_interviews(spark, land, store, stopped_run):
    job = streaming.stream_round_estimates
    first_batch = [make_interview(1, 2, 2.0), make_interview(2, 8, 0.0)]
    input_dir = land("interviews", first_batch * 2)
    assert_rows_equal(
        job(spark, input_dir, store.root), [(202403, "PL", 2, 2, 4.0, 3.0, 0.0)]
    )

    land(
        "interviews",
        [
            *first_batch,
            make_interview(3, 5, float("nan")),
            make_interview(5, 4, 1.0, None),
        ],
    )
    stopped_run(job, spark, input_dir, store.root)
    land(
        "interviews",
        [*first_batch, make_interview(4, 12, 4.0), make_interview(6, None, -1.0, None)],
    )
    expected = [
        (202403, "PL", 4, 3, 8.5 / 3, 1.5, 0.5),
        (202403, None, 2, 1, None, None, None),
    ]
    assert_rows_equal(job(spark, input_dir, store.root), expected)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_late_interviews_update_counts_for_their_event_date(
    spark, land, store, stopped_run
):
    job = streaming.stream_fieldwork_progress
    midnight = datetime(2024, 6, 1)
    input_dir = land(
        "interviews",
        [make_interview(1, hours_late=24), make_interview(2, held=midnight)],
    )
    stopped_run(job, spark, input_dir, store.root)
    late_rows = [
        make_interview(3, 11, hours_late=24.01),
        make_interview(4, hours_late=-1),
        make_interview(5, held=None),
    ]
    land("interviews", [make_interview(1, hours_late=24), *late_rows])
    expected = [
        (date(2024, 3, 9), 3, 2, 1, 1),
        (date(2024, 6, 1), 1, 1, 0, 0),
        (None, 1, 1, 0, 0),
    ]
    assert_rows_equal(job(spark, input_dir, store.root).drop("country"), expected)


def make_sex_edits(waves):
    return [
        (edit_id, wave, "v1", "1", "sex", "man", False, NOON)
        for edit_id, wave in enumerate(waves)
    ]


def make_recoded_male_rows(*caseids):
    return [("W1", caseid, "v1", "1", "sex", "man", "mapped") for caseid in caseids]


@pytest.mark.parametrize("broadcast_bytes", ["1000", "-1"])
def test_micro_batch_joins_unsalted_crosswalk_filtered_to_its_waves(
    spark, land, monkeypatch, broadcast_bytes
):
    calls = []

    def spy_recode(responses_df, crosswalk):
        recoded_df = recode_covered(responses_df, crosswalk)
        calls.append(
            (
                crosswalk.n_rows,
                "_salt" in recoded_df._jdf.queryExecution().analyzed().toString(),
            )
        )
        return recoded_df

    monkeypatch.setattr(streaming.archive, "recode_covered", spy_recode)
    land("crosswalk_edits", make_sex_edits(f"W{i}" for i in range(500)))
    input_dir = land(
        "responses",
        [("W1", 1, "v1", "1"), ("W2", 1, "v1", "9"), ("Unknown", 1, "v1", "1")],
    )
    with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        recoded_df = streaming.stream_recode_responses(spark, input_dir)
    assert_rows_equal(
        recoded_df,
        [*make_recoded_male_rows(1), ("W2", 1, "v1", "9", None, None, "unmapped")],
    )
    assert calls == [(2, False)]


def test_micro_batch_is_written_exactly_once_after_commit_failure(
    spark, land, store, monkeypatch
):
    def fail_commit(*_):
        raise RuntimeError("made-up stop")

    land("crosswalk_edits", make_sex_edits(["W1"]))
    streaming.stream_recode_responses(
        spark, land("responses", [("W1", 1, "v1", "1")]), store.root
    )
    input_dir = land("responses", [("W1", 2, "v1", "1")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(Store, "commit", fail_commit)
        streaming.stream_recode_responses(spark, input_dir, store.root)
    assert_rows_equal(
        IncrementalBatchTable(store, "recoded_responses").rows(),
        make_recoded_male_rows(1),
    )
    assert_rows_equal(
        streaming.stream_recode_responses(spark, input_dir, store.root),
        make_recoded_male_rows(1, 2),
    )


def test_recode_stream_resumes_from_existing_file_sink(spark, land, store):
    land("crosswalk_edits", make_sex_edits(["W1"]))
    input_dir = land("responses", [("W1", 1, "v1", "1")])
    table_name = "recoded_responses"
    crosswalk = Lookup.of(read_reviewed_crosswalk(spark, input_dir))
    stream_df = recode_covered(read_stream(spark, input_dir, "responses"), crosswalk)
    run_available_now(
        stream_df.writeStream.format("parquet").option(
            "path", store.folder(table_name)
        ),
        store,
        table_name,
    )
    land("responses", [("W1", 2, "v1", "1")])
    assert_rows_equal(
        streaming.stream_recode_responses(spark, input_dir, store.root),
        make_recoded_male_rows(1, 2),
    )


def test_file_registry_tracks_latest_version_even_if_unreadable(
    spark, land, store, stopped_run
):
    job = streaming.stream_wave_file_arrivals
    valid_content = build_stata_file([Variable("v", "b", [1, 2, 3])])
    input_dir = land(
        "wave_files",
        [("A/A_v1-10-0.dta", NOON, b""), ("B/B_v1-0-0.dta", NOON, valid_content)],
    )
    stopped_run(job, spark, input_dir, store.root)
    # The empty and truncated downloads are synthetic test cases.
    later_files = {
        "A/A_v1-9-0.dta": valid_content,
        "A/A_v2-0-0.csv": b"v",
        "B/B_v1-0-1.dta": valid_content[:99],
        "B/notes": b"",
    }
    job(
        spark,
        land(
            "wave_files",
            [(path, NOON, content) for path, content in later_files.items()],
        ),
        store.root,
    )
    land("wave_files", [("A/A_v1-10-0.dta", NOON, valid_content)])
    expected = [
        ("A", "1-10-0", True, 3, 1, True),
        ("A", "1-9-0", True, 3, 1, False),
        ("B", "1-0-0", True, 3, 1, False),
        ("B", "1-0-1", False, None, None, True),
    ]
    assert_rows_equal(job(spark, input_dir, store.root).drop("file_path"), expected)
