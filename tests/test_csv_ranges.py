"""Tests for reading CSV exports in place by byte range. The malformed files are synthetic."""

from random import Random

import pytest

from tests.support import assert_rows_equal
from wavepool.sources import decoding
from wavepool.sources.csv_waves import csv_problems, csv_responses, split_csv_files
from wavepool.sources.wave_files import select_latest_files, read_wave_files

EDGE_CASE_EXPORTS = [
    '\ufeff"i\nd",Q\r\n1.0,"a,""b""\r\nc"\r\n2\r\n\r\n4, Łódź\r\n5,""\r\n6,"cut'.encode(),
    b"only\n-3.00\n\n" + b"x" * 300,
    b'a\n"\n1\n"\n"\n2\n"\n3\n',
    b"a,a\n1,2\n",
    b"a,a\n1,2\n1,\xff\n",
    b"\xff\n",
    b"just,a,header",
    b'"never\nclosed\n',
    b"",
]


def create_csv_files_df(spark, folder, contents):
    for i, content in enumerate(contents):
        (folder / "wave_files" / f"W{i}").mkdir(parents=True)
        (folder / "wave_files" / f"W{i}" / f"W{i}_v1-0-0.csv").write_bytes(content)
    return select_latest_files(read_wave_files(spark, str(folder)), "csv")


@pytest.mark.parametrize("piece_bytes", [3, 40])
def test_range_reads_return_same_records_and_errors_as_whole_file_reads(
    spark, tmp_path, monkeypatch, piece_bytes
):
    rng = Random(piece_bytes)
    fuzzed_csvs = [
        "a,b\n" + "".join(rng.choices('"",,\n\n\n\ré1', k=rng.randrange(150)))
        for _ in range(20)
    ]
    contents = [*EDGE_CASE_EXPORTS, *map(str.encode, fuzzed_csvs)]
    rows = [
        (f"W{i}", f"W{i}/W{i}_v1-0-0.csv", content)
        for i, content in enumerate(contents)
    ]
    whole_files_df = split_csv_files(
        spark.createDataFrame(
            rows, "archive_id string, file_path string, content binary"
        )
    )
    monkeypatch.setattr(decoding, "PIECE_BYTES", piece_bytes)
    byte_ranges_df = split_csv_files(create_csv_files_df(spark, tmp_path, contents))
    for read_fn in (csv_responses, csv_problems):
        assert sorted(map(repr, read_fn(byte_ranges_df).collect())) == sorted(
            map(repr, read_fn(whole_files_df).collect())
        )


def test_large_export_is_split_without_loading_or_copying_it(spark, tmp_path):
    remark = "line\n" * 2000
    content = "n,remark\n" + "".join(f'{i},"{remark}"\n' for i in range(1, 501))
    splits_df = split_csv_files(
        create_csv_files_df(spark, tmp_path, [content.encode()])
    )
    split_sizes = [split.n_bytes for split in splits_df.collect()]
    assert (
        "content" not in splits_df.columns
        and len(split_sizes) == 5
        and max(split_sizes) < 1.1 * decoding.PIECE_BYTES
    )
    assert_rows_equal(
        csv_responses(splits_df).filter("var_name = 'n'"),
        [("W0", n, "n", str(n)) for n in range(1, 501)],
    )
