"""End-to-end tests for the corpus pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal
from wavepool.runtime import stored
from wavepool.sources.store import Store

BENCHMARK_ITEM = generate_text(30, "item")
# Fake credential, used only for testing.
TEXT_WITH_SECRET = generate_text(100, "leaky") + " password: made-up-value"

CLEAN_LANGS = ["ka", "sz"] * 100
CLEAN_TEXTS = [generate_text(20 + 3 * i, i, lang) for i, lang in enumerate(CLEAN_LANGS)]
INJECTED_TEXTS = {
    "null": None,
    "empty": "",
    "unknown language": generate_text(100, 1, "ou"),
    "copy": CLEAN_TEXTS[50],
    "near copy": CLEAN_TEXTS[60].replace(".", " kato.", 1),
    "benchmark passage": f"{generate_text(80, 'before')} {BENCHMARK_ITEM[:150]}",
    "secret": TEXT_WITH_SECRET,
    "very long": generate_text(150_000, "long"),
}
INJECTED_DOC_IDS = {name: len(CLEAN_TEXTS) + i for i, name in enumerate(INJECTED_TEXTS)}


def write_input_dir(spark, input_dir, docs):
    docs.write.parquet(str(input_dir / "documents.parquet"))
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    docs = create_documents_df(
        spark,
        [*CLEAN_TEXTS, *INJECTED_TEXTS.values()],
        CLEAN_LANGS + [None] * len(INJECTED_TEXTS),
    )
    input_dir = write_input_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        with_extra_columns(docs, "rejected", "n_secrets"),
    )
    corpus_pipeline.run_pipeline(spark, input_dir, f"{input_dir}/output")
    return input_dir, Store(spark, f"{input_dir}/output")


def test_each_stage_removes_only_the_expected_documents(finished):
    removed_by_stage = {
        "language_id": ["null", "empty", "unknown language"],
        "near_duplicates": ["copy", "near copy"],
        "decontamination": ["benchmark passage"],
        "secret_scan": [],
    }
    remaining_ids = set(range(len(CLEAN_TEXTS) + len(INJECTED_TEXTS)))
    for stage, names in removed_by_stage.items():
        remaining_ids -= {INJECTED_DOC_IDS[name] for name in names}
        stage_df = finished[1].read(stage)
        assert tuple(stage_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert collect_by_id(stage_df.select("doc_id")).keys() == remaining_ids


def test_packed_tokens_match_redacted_texts(finished, library_ids):
    docs = collect_by_id(finished[1].read("secret_scan"))
    redacted = docs[INJECTED_DOC_IDS["secret"]]
    assert redacted[1:3] == (
        TEXT_WITH_SECRET.replace("made-up-value", "[REDACTED]"),
        "ka",
    ) and redacted.n_chars == len(redacted.text)
    assert [docs[doc_id].text for doc_id in range(len(CLEAN_TEXTS))] == CLEAN_TEXTS
    token_ids = {doc_id: [] for doc_id in docs}
    for segment in finished[1].read("packing").orderBy("start").collect():
        token_ids[segment.doc_id] += np.frombuffer(segment.token_ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*library_ids(row.text), 0] for doc_id, row in docs.items()
    }


def test_stages_accept_extra_columns_and_duplicate_rows_are_packed_once(
    spark, finished, library_ids
):
    docs = create_documents_df(
        spark, [*CLEAN_TEXTS[:20], BENCHMARK_ITEM], [*CLEAN_LANGS[:20], "ka"]
    )
    docs = docs.withColumn("doc_id", F.nullif("doc_id", F.lit(20))).union(
        docs.filter("doc_id < 5")
    )
    assert (
        corpus_pipeline.remove_benchmark_leaks(spark, docs, finished[0]).count() == 25
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(
            stage(
                spark,
                with_extra_columns(docs, "count", "row", "score", "start"),
                finished[0],
            )
        )
    expected = [
        (doc_id, len(library_ids(text)) + 1)
        for doc_id, text in enumerate(CLEAN_TEXTS[:20])
    ]
    assert_rows_equal(docs.groupBy("doc_id").sum("length"), expected)


def test_rerun_skips_completed_stages(spark, finished):
    input_dir, store = finished
    corpus_pipeline.run_pipeline(spark, input_dir, store.root)
    assert [len(store.history(name)) for name, _ in corpus_pipeline.STAGES] == [1] * 5


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_input_dir(spark, tmp_path, create_documents_df(spark, []))
        ).count()
        == 0
    )
