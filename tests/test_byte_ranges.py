"""Tests for reading Stata files in place by byte range. The corrupt files are synthetic."""

import struct
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.plain_reading import to_long_rows
from tests.stata_files import Variable, build_stata_file
from tests.support import assert_rows_equal, create_input_df
from wavepool.operators.joins import Lookup
from wavepool.plans import files
from wavepool.sources import decoding, labelled_waves
from wavepool.sources.decoding import UnreadableFile
from wavepool.sources.stata import StataFile
from wavepool.sources.stata_ranges import StataRangeReader
from wavepool.sources.wave_files import select_latest_files, read_wave_files

# Every third long string (strL) repeats the first, so it references a much earlier entry in the file.
CODES = {
    "n": [str(n) for n in range(900)],
    "place": ["Łódź", "", "x"] * 299 + ["a", "b", "Żary"],
    "remark": [f"remark {n} " * 9 if n % 3 else "é" for n in range(900)],
}
VARIABLES = [
    Variable("n", "i", range(900), "Number", "ends"),
    Variable("place", "8s", CODES["place"]),
    Variable("remark", "Q", CODES["remark"]),
]


def get_download_path(tmp_path, wave):
    (tmp_path / "wave_files" / wave).mkdir(parents=True)
    return tmp_path / "wave_files" / wave / f"{wave}_v1-0-0.dta"


def get_read_result(read_fn, content):
    try:
        metadata, *chunks = read_fn(content)
    except UnreadableFile:
        return None
    codes = [
        sum((chunk.codes(name, slice(None)).to_pylist() for chunk in chunks), [])
        for name in metadata.names
    ]
    return metadata.names, metadata.labels, metadata.label_sets, codes


def whole(content):
    return [StataFile(content)] * 2


def by_ranges(content):
    reader = StataRangeReader(pa.BufferReader(content))
    blocks = reader.text_blocks(1)
    return [
        reader.described,
        *(reader.piece(row, 1, blocks) for row in range(reader.n_respondents)),
    ]


@pytest.mark.parametrize("order", "<>")
def test_range_reader_matches_whole_file_reader_on_valid_and_corrupt_files(order):
    small_variables = [
        variable._replace(values=variable.values[:4]) for variable in VARIABLES
    ]
    content = build_stata_file(small_variables, {"ends": {0: "First"}}, order)
    rng = Random(order)
    assert get_read_result(by_ranges, content)[3] == [
        codes[:4] for codes in CODES.values()
    ]
    candidate_offsets = [
        offset + delta
        for offset, byte in enumerate(content[:-3])
        if byte
        for delta in (0, 3)
    ]
    for _ in range(1500):
        corrupted = bytearray(content)
        corrupted[rng.choice(candidate_offsets)] = rng.choice(
            [0, 255, rng.randrange(256)]
        )
        assert get_read_result(by_ranges, bytes(corrupted)) == get_read_result(
            whole, bytes(corrupted)
        )
    assert all(
        get_read_result(by_ranges, content[:length]) is None
        for length in range(len(content))
    )


def test_local_folder_is_ingested_by_range_and_file_with_invalid_utf8_is_rejected(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(decoding, "PIECE_BYTES", 500)
    content = build_stata_file(VARIABLES)
    get_download_path(tmp_path, "A %1").write_bytes(content)
    get_download_path(tmp_path, "B").write_bytes(
        content.replace("Żary".encode(), b"\xffxary")
    )
    assert_rows_equal(
        files.ingest_labelled_files(spark, str(tmp_path), store.root),
        to_long_rows("A %1", CODES),
    )
    assert_rows_equal(
        store.read("unreadable_files"), [("B", "B/B_v1-0-0.dta", "not UTF-8")]
    )
    assert_rows_equal(
        store.read("var_dictionary").select("archive_id"), [("A %1",)] * 3
    )


def write_sparse_file(path, variables, n_between, row_bytes):
    """Write a sparse Stata file: two respondents separated by `n_between` all-zero rows that use no disk space."""
    content = bytearray(build_stata_file(variables))
    gap_bytes = n_between * row_bytes
    map_offset = content.index(b"<map>") + 5
    gap_offset = content.index(b"<data>") + 6 + row_bytes
    section_offsets = struct.unpack_from("<14Q", content, map_offset)
    struct.pack_into(
        "<14Q",
        content,
        map_offset,
        *(offset + gap_bytes * (offset > gap_offset) for offset in section_offsets),
    )
    struct.pack_into("<Q", content, content.index(b"<N>") + 3, n_between + 2)
    with path.open("wb") as file:
        file.write(content[:gap_offset])
        file.seek(gap_offset + gap_bytes)
        file.write(content[gap_offset:])


def test_5gb_file_is_split_without_loading_or_copying_it(spark, tmp_path):
    variables = [Variable(f"v{i}", "d", [i, -i]) for i in range(1, 251)]
    write_sparse_file(
        get_download_path(tmp_path, "A"), variables, n_between=2_500_000, row_bytes=2000
    )
    splits_df = labelled_waves.split_files(
        select_latest_files(read_wave_files(spark, str(tmp_path)), "dta")
    )
    n_rows, max_split_bytes = splits_df.agg(F.sum("n_rows"), F.max("n_bytes")).first()
    assert (
        "content" not in splits_df.columns
        and n_rows == 2_500_002
        and max_split_bytes <= decoding.PIECE_BYTES
    )

    boundary_splits_df = splits_df.filter("n_before = 0 OR n_before > 2499000")
    selection = Lookup.of(create_input_df(spark, "var_dictionary", [("A", "v7")]))
    responses_df = labelled_waves.decode_labelled_responses(
        boundary_splits_df, selection
    )
    assert_rows_equal(
        responses_df.filter("value_code <> '0'"),
        [("A", 1, "v7", "7"), ("A", 2_500_002, "v7", "-7")],
    )
