"""Tests for incremental, per-wave updates of stored tables. The truncated and corrupt files are synthetic."""

import os
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from tests.stata_files import MISSING_BYTE, Variable, build_stata_file
from tests.support import (
    assert_rows_equal,
    get_modification_times,
    create_input_df,
    spark_only,
)
from wavepool import cli
from wavepool.operators.joins import Lookup
from wavepool.plans.files.sync import SyncedArchive, sync_wave_archive
from wavepool.sources import wave_tables
from wavepool.sources.file_register import FileRegister
from wavepool.sources.store import Store
from wavepool.sources.stored_crosswalk import StoredCrosswalk
from wavepool.sources.tables import read_table
from wavepool.sources.variable_list import VariableList
from wavepool.sources.wave_files import read_wave_folder
from wavepool.sources.wave_tables import WaveTables

ORIGINAL_FILE = build_stata_file(
    [Variable("old", "b", [1, MISSING_BYTE], "Old", "set")],
    {"set": {1: "Yes", 2: "No"}},
)
REVISED_FILE = build_stata_file([Variable("new", "b", [7], "New")])


def write_wave_files(folder, contents):
    """Write wave files with a fixed modification time, since downloads preserve the source file's timestamp."""
    for name, content in contents.items():
        path = folder / name.partition("_")[0] / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (1e9, 1e9))


def get_last_written_waves(spark, store, name, table):
    return {
        row.archive_id
        for row in spark.read.parquet(f"{store.current(name)}/{table}").collect()
    }


def stop(*_):
    raise RuntimeError("made-up stop")


@pytest.mark.parametrize("storage", [str, spark_only])
def test_sync_reads_and_writes_only_changed_waves(spark, tmp_path, store, storage):
    folder = tmp_path / "my downloads"
    archive = SyncedArchive(store)

    def run_sync():
        return sync_wave_archive(spark, "unused", store.root, storage(folder)).drop(
            "file_path"
        )

    initial_files = {
        "Same_v1-0-0.dta": ORIGINAL_FILE,
        "Revised_v1-0-0.dta": ORIGINAL_FILE,
        "Late_v1-0-0.dta": ORIGINAL_FILE[:900],
    }
    write_wave_files(
        folder,
        initial_files
        | {"Broken_v1-0-0.dta": ORIGINAL_FILE, "Export_v1-0-0.csv": b"a,b\n1,\n2\n"},
    )
    counts = {
        "Same": (2, 1, 1, 2),
        "Revised": (2, 1, 1, 2),
        "Late": (0,) * 4,
        "Broken": (2, 1, 1, 2),
    }
    assert_rows_equal(
        run_sync(),
        [
            (wave, "added", *n)
            for wave, n in (counts | {"Export": (1, 1, 0, 0)}).items()
        ],
    )

    # These two files keep their size and modification time, and would corrupt their waves if they were re-read.
    write_wave_files(
        folder,
        {
            "Same_v1-0-0.dta": b"?" * len(ORIGINAL_FILE),
            "Export_v1-0-0.csv": b"\xff" * 9,
        },
    )
    write_wave_files(
        folder,
        {
            "Revised_v1-0-1.dta": REVISED_FILE,
            "Late_v1-0-0.dta": ORIGINAL_FILE,
            "Broken_v2-0-0.dta": b"",
        },
    )
    unchanged = [("Same", "unchanged", 2, 1, 1, 2), ("Export", "unchanged", 1, 1, 0, 0)]
    counts = {"Late": (2, 1, 1, 2), "Revised": (1, 1, 1, 0), "Broken": (0,) * 4}
    assert_rows_equal(
        run_sync(),
        [*unchanged, *((wave, "replaced", *n) for wave, n in counts.items())],
    )
    assert get_last_written_waves(spark, store, "wave_archive", "responses") == {
        "Revised",
        "Late",
    }
    problems = [("Broken", "empty file"), ("Export", "1 fields instead of 2")]
    assert_rows_equal(
        archive.tables.read("quarantine").select("archive_id", "problem"), problems
    )

    mtimes_before = get_modification_times(store.root)
    assert_rows_equal(run_sync().select("action"), [("unchanged",)] * 5)
    assert get_modification_times(store.root) == mtimes_before


def test_failed_sync_leaves_tables_unchanged_and_retry_succeeds(
    spark, tmp_path, store, monkeypatch
):
    def run_sync(folder, *extra_args):
        cli.main(
            [
                "sync_wave_archive",
                "--input",
                str(tmp_path / folder),
                "--output",
                store.root,
                *extra_args,
            ]
        )

    def read_variable_keys():
        tables = (
            read_table(spark, store.root, name)
            for name in ("responses", "var_dictionary", "value_labels")
        )
        return [
            sorted(row.archive_id + row.var_name for row in df.collect())
            for df in tables
        ]

    write_wave_files(
        tmp_path / "earlier" / "wave_files",
        {"A_v1-0-0.dta": ORIGINAL_FILE, "Withdrawn_v1-0-0.dta": REVISED_FILE},
    )
    write_wave_files(tmp_path / "later" / "wave_files", {"A_v2-0-0.dta": REVISED_FILE})
    run_sync("earlier")
    keys_before = read_variable_keys()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(Store, "commit", stop)
        run_sync("later")
    assert (
        read_variable_keys()
        == keys_before
        == [
            ["Aold", "Aold", "Withdrawnnew"],
            ["Aold", "Withdrawnnew"],
            ["Aold", "Aold"],
        ]
    )
    run_sync("later", "--compact")
    assert read_variable_keys() == [["Anew"], ["Anew"], []]


def test_read_returns_latest_rows_after_random_replacements_and_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(wave_tables, "MAX_SEGMENTS", 3)
    schema = "archive_id string, step int"
    rng = Random(3)
    expected = {}
    tables = WaveTables(store, "steps", {"rows": schema})
    for step in range(7):
        dropped_wave, *waves = rng.sample("ABCDEFGHIJKL", 4)
        new_rows = {wave: [(wave, step)] * rng.randrange(4) for wave in waves}
        entries_df = spark.createDataFrame(
            [(wave, len(new_rows[wave])) for wave in waves],
            "archive_id string, size bigint",
        )
        new_rows_df = spark.createDataFrame(sum(new_rows.values(), []), schema)
        tables.replace(
            entries_df,
            {"rows": new_rows_df},
            dropped=create_input_df(spark, "responses", [(dropped_wave,)]),
        )
        expected |= new_rows | {dropped_wave: []}
        assert_rows_equal(tables.read("rows"), sum(expected.values(), []))
        assert (
            len({Path(path).parent for path in tables.read("rows").inputFiles()}) <= 3
        )
    assert len(store.history("steps")) > 7
    assert_rows_equal(tables.read("rows", Lookup.of(entries_df)), new_rows_df.collect())

    pre_compaction_df = tables.read("rows")
    tables.compact(n_kept=0)
    assert tables.unused_folders() == store.history("steps")[:-1]
    for df in (pre_compaction_df, tables.read("rows")):
        assert_rows_equal(df, sum(expected.values(), []))


def test_merge_writes_only_updated_wave_and_skips_stale_or_duplicate_releases(
    spark, store
):
    variables = VariableList(store, "list")
    variables.start(
        create_input_df(
            spark, "var_dictionary", [("A", "v1"), ("A", "v2"), ("B", "v1")]
        )
    )
    variables.merge(create_input_df(spark, "dictionary_updates", [("A", 2, "v3")]))
    assert get_last_written_waves(spark, store, "list", "variables") == {"A"}

    mtimes_before = get_modification_times(store.root)
    variables.merge(
        create_input_df(spark, "dictionary_updates", [("A", 2, "v3"), ("A", 1, "v9")])
    )
    assert get_modification_times(store.root) == mtimes_before
    assert_rows_equal(
        variables.rows().select("archive_id", "var_name", "release_no"),
        [("A", "v3", 2), ("B", "v1", None)],
    )


def test_register_reads_only_changed_files_and_writes_only_their_waves(
    spark, tmp_path, store, monkeypatch
):
    register = FileRegister(store)
    common_files = {"Back_v1-0-0.dta": ORIGINAL_FILE, "Same_v1-0-0.dta": ORIGINAL_FILE}
    deleted_files = {"Back_v2-0-0.dta": REVISED_FILE, "Gone_v1-0-0.dta": ORIGINAL_FILE}
    write_wave_files(
        tmp_path / "earlier",
        common_files | deleted_files | {"Late_v1-0-0.dta": ORIGINAL_FILE[:900]},
    )
    # One file keeps its size and modification time, and would be unreadable if it were re-read.
    write_wave_files(
        tmp_path / "later",
        common_files
        | {
            "Same_v1-0-0.dta": b"?" * len(ORIGINAL_FILE),
            "Late_v1-0-0.dta": ORIGINAL_FILE,
        },
    )
    earlier_files, later_files = (
        read_wave_folder(spark, str(tmp_path / name)) for name in ("earlier", "later")
    )
    register.follow(earlier_files)
    rows_before = register.rows().collect()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(Store, "commit", stop)
        register.follow(later_files)
    assert_rows_equal(register.rows(), rows_before)
    register.follow(later_files)
    assert get_last_written_waves(spark, store, "file_register", "files") == {
        "Back",
        "Late",
    }
    entries_df = register.rows().select(
        "archive_id", "version", "readable", "is_newest"
    )
    assert_rows_equal(
        entries_df, [(wave, "1-0-0", True, True) for wave in ("Back", "Late", "Same")]
    )


def test_register_deduplicates_paths_in_batch_and_replay_writes_nothing(spark, store):
    register = FileRegister(store)
    downloads = [
        ("A/A_v1-0-0.dta", content) for content in (ORIGINAL_FILE, ORIGINAL_FILE[:900])
    ]
    batch_df = spark.createDataFrame(downloads, "file_path string, content binary")
    register.add(batch_df)
    mtimes_before = get_modification_times(store.root)
    register.add(batch_df)
    assert get_modification_times(store.root) == mtimes_before
    assert_rows_equal(
        register.rows(), [("A/A_v1-0-0.dta", "A", "1-0-0", True, 2, 1, True)]
    )


def test_crosswalk_merge_writes_only_waves_with_newer_edits_and_recovers_from_failure(
    spark, store, monkeypatch
):
    crosswalk = StoredCrosswalk(store)

    def merge_edits(*edits):
        rows = [
            (day, wave, "d10", "1", "sex", value, False, datetime(2024, 1, day))
            for wave, day, value in edits
        ]
        crosswalk.merge(create_input_df(spark, "crosswalk_edits", rows))

    merge_edits(("A", 5, "male"), ("B", 6, "male"), ("C", 7, "male"))
    stale_and_new_edits = ("A", 1, "female"), ("B", 9, "female")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(Store, "commit", stop)
        merge_edits(*stale_and_new_edits)
    assert {row.target_value for row in crosswalk.mappings().collect()} == {"male"}
    merge_edits(*stale_and_new_edits)
    assert get_last_written_waves(spark, store, "crosswalk_in_force", "edits") == {"B"}
    mtimes_before = get_modification_times(store.root)
    merge_edits(*stale_and_new_edits)
    assert get_modification_times(store.root) == mtimes_before
    mappings_df = crosswalk.mappings().select("archive_id", "target_value")
    assert_rows_equal(mappings_df, [("A", "male"), ("B", "female"), ("C", "male")])
