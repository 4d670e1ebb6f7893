"""Tests for k-d tree sharding."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_extra_columns,
)
from tests.support import read_input_rows
from wavepool.llm import sharding
from wavepool.llm.jobs import shard_manifest
from wavepool.llm.sharding import assign_shards, write_shards


def collect_validated_shards(manifest, texts):
    """Return manifest rows grouped by shard, asserting that each document appears once and slots are contiguous."""
    rows = collect_by_id(manifest)
    shards = defaultdict(list)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        content = (texts[doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 8, zlib.crc32(content))
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def assert_balanced(shards, n_shards):
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(n_shards)]
    mean_size = sum(sizes) / n_shards
    max_row_size = max(row.size for rows in shards.values() for row in rows)
    assert len(shards) == n_shards
    assert max(abs(size - mean_size) for size in sizes) <= max_row_size


def reference_shards(rows, n_shards):
    """Map each doc_id to its shard by recursively sorting and splitting (doc_id, text, *coordinates) rows."""
    ids, texts, *axes = zip(*rows)
    scaled_coords = list(
        zip(
            *(
                [(value - min(axis)) / (max(axis) - min(axis)) for value in axis]
                for axis in axes
            )
        )
    )
    min_coords_by_text = dict(sorted(zip(texts, scaled_coords), reverse=True))
    points = [
        (min_coords_by_text[text], zlib.crc32(text.encode()), doc_id, len(text) + 8)
        for doc_id, text in zip(ids, texts)
    ]
    mean_size = sum(point[3] for point in points) / n_shards

    def split(points, first_shard, n_leaves, start_offset):
        if n_leaves == 1:
            return {point[2]: first_shard for point in points}
        widths = [
            max(axis) - min(axis) for axis in zip(*(point[0] for point in points))
        ]
        split_axis = widths.index(max(widths))
        n_left = n_leaves // 2
        left = []
        offset = start_offset
        right = sorted(points, key=lambda point: (point[0][split_axis], point[1:]))
        while offset + right[0][3] / 2 <= (first_shard + n_left) * mean_size:
            offset += right[0][3]
            left.append(right.pop(0))
        return split(left, first_shard, n_left, start_offset) | split(
            right, first_shard + n_left, n_leaves - n_left, offset
        )

    return split(points, 0, n_shards, 0)


@pytest.mark.parametrize("n_bins", [16, 1024])
def test_shard_assignment_matches_reference(spark, monkeypatch, n_bins):
    monkeypatch.setattr(sharding, "_N_BINS", n_bins)
    rng = random.Random(2)
    texts = ["hot copy"] * 200 + [
        f"{rng.randrange(300)} " * rng.randint(1, 2) for _ in range(400)
    ]
    # The IDs exceed double precision, and one outlier compresses all other values into a millionth of the x range.
    rows = [
        ((-1) ** n * (2**62 + n), text, rng.random(), float(rng.randrange(3)))
        for n, text in enumerate(texts)
    ]
    rows.append((0, "outlier", 1e6, 0.0))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, x double, y double")
    manifest = assign_shards(docs, ["x", "y"], n_shards=5)
    assert dict(manifest.select("doc_id", "shard").collect()) == reference_shards(
        rows, 5
    )


def test_splits_widest_dimension_until_leaves_reach_target_size(spark):
    texts = [f"{i:012d}" for i in range(256)]
    docs = create_documents_df(spark, texts).withColumns(
        {"x": F.col("doc_id") % 16, "y": F.floor(F.col("doc_id") / 16)}
    )
    shards = collect_validated_shards(
        assign_shards(docs, ["x", "y", F.lit(7)], target_bytes=16 * 20),
        dict(enumerate(texts)),
    )
    cells_per_shard = [
        {(row.doc_id % 16 // 4, row.doc_id // 64) for row in rows}
        for rows in shards.values()
    ]
    assert len(cells_per_shard) == 16 and all(
        len(cells) == 1 for cells in cells_per_shard
    )


def test_skewed_duplicates_are_balanced_independently_of_partitioning(spark):
    rng = random.Random(1)
    texts = ["the same text"] * 3000 + [
        f"{i} " * rng.randint(1, 3) for i in range(3000)
    ]
    docs = create_documents_df(spark, texts)
    manifests = [
        assign_shards(docs.repartition(n), ["lang", "source"], n_shards=7)
        for n in (1, 5)
    ]
    assert_balanced(collect_validated_shards(manifests[0], dict(enumerate(texts))), 7)
    assert collect_by_id(manifests[0]) == collect_by_id(manifests[1])


def test_writes_edge_case_and_duplicate_rows_once_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    docs = with_extra_columns(
        create_documents_df(spark, texts), "shard", "size", "position"
    ).drop("odd `name")
    docs = docs.union(docs)
    non_finite_col = F.when(F.col("doc_id") == 1, float("nan")).when(
        F.col("doc_id") == 2, float("inf")
    )
    manifest = assign_shards(docs, ["source", "n_chars", non_finite_col], n_shards=3)
    shards = collect_validated_shards(manifest, dict(enumerate(texts)))
    write_shards(docs, manifest, str(tmp_path / "shards"))
    for shard_id, rows in shards.items():
        (file,) = (tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet")
        expected_texts = [
            texts[row.doc_id] for row in sorted(rows, key=lambda row: row.slot)
        ]
        assert (
            0 <= shard_id < 3
            and pq.read_table(file)["text"].to_pylist() == expected_texts
        )


def test_empty_input_returns_empty_manifest(spark):
    assert (
        assign_shards(create_documents_df(spark, []), ["source"], n_shards=2).count()
        == 0
    )


def test_sample_shards_are_balanced_and_duplicates_split_only_at_boundaries(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }
    shards = collect_validated_shards(shard_manifest(spark, sample_dir), texts)
    assert_balanced(shards, 24)
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    rows_by_text = defaultdict(list)
    for row in rows:
        rows_by_text[texts[row.doc_id]].append(row)
    assert (
        sum(len({row.shard for row in group}) - 1 for group in rows_by_text.values())
        < 24
    )
    assert {(row.law, row.grown_shard) for row in shards[0]} == {("bytes", None)}
