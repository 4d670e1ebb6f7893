"""Tests for array-backed texts and vectorized block processing of DataFrames."""

import pickle
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, with_extra_columns
from wavepool.llm.arrays import GOLDEN_RATIO_64, KeyIndex
from wavepool.llm.blocks import map_groups, sanitize_text, with_block_columns
from wavepool.llm.texts import NON_SPACE, Texts

# Arbitrary keys, plus keys crafted to collide in the first or last slot of the hash index.
KEYS = st.integers(0, 2**64 - 1) | st.integers(-20, 20).map(
    lambda n: n * pow(int(GOLDEN_RATIO_64), -1, 2**64) % 2**64
)


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x00é😀", max_size=40), min_size=1))
def test_word_hashes_match_only_for_equal_words(texts):
    tokenized = Texts.of(pa.array(["skipped", *texts])[1:]).words(NON_SPACE)
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    assert np.diff(tokenized.bounds).tolist() == list(map(len, expected))
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_key_index_finds_only_indexed_keys(keys, other_keys):
    index = pickle.loads(pickle.dumps(KeyIndex(np.array(keys, np.uint64))))
    expected = [
        keys.index(key) if key in keys else len(keys) for key in keys + other_keys
    ]
    assert index[np.array(keys + other_keys, np.uint64)].tolist() == expected
    assert index.as_dict() == {key: keys.index(key) for key in keys}


def test_block_size_is_bounded_and_filter_does_not_reevaluate_udf(spark):
    def measure_block(block):
        return {"block_bytes": [len(Texts.of(block["text"]).data)] * len(block)}

    docs = with_extra_columns(
        create_documents_df(spark, ["x" * 100] * 50 + ["y" * 5000, None]), "Block_Bytes"
    )
    result_df = with_block_columns(
        docs, [sanitize_text()], measure_block, "block_bytes bigint", size=1000
    )
    assert result_df.columns == [*docs.drop("block_bytes").columns, "block_bytes"]
    assert (
        max(row.block_bytes for row in result_df.filter("doc_id < 50").collect())
        <= 1100
    )
    plan = (
        result_df.filter("block_bytes > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    result_df = with_block_columns(
        invalid_df,
        [sanitize_text()],
        lambda b: {"seen": b["text"].to_pylist()},
        "seen string",
    )
    assert result_df.select("seen").first().seen == "a\ufffdb"


def test_map_groups_passes_complete_sorted_groups_across_batches(spark):
    def summarize(batches):
        ids = pa.Table.from_batches(batches)["id"].to_pylist()
        return {"n": [len(ids)], "in_order": [ids == sorted(ids)]}

    df = spark.range(60_000).withColumn("key", F.col("id") % 5)
    summaries = map_groups(
        df, "key", ["id"], summarize, "n bigint, in_order boolean"
    ).collect()
    assert list(map(tuple, summaries)) == [(12_000, True)] * 5
