"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import NO_BROADCAST_SETTINGS, read_input_rows, settings
from wavepool.llm.decontamination import drop_contaminated, find_contamination, winnow
from wavepool.llm.jobs import benchmark_overlap
from wavepool.llm.texts import ALPHANUMERIC, Texts

ITEM_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(texts, items):
    """Yield each text's word count, contaminated word positions and matching benchmark item ids."""
    passages = defaultdict(set)
    for item_id, text in items:
        item_words = split(text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            passages[item_words[start : start + 10]].add(item_id)
    lengths = set(map(len, passages))
    for doc_words in map(split, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if doc_words[start : start + length] in passages:
                    hit_positions.update(range(start, start + length))
                    item_ids |= passages[doc_words[start : start + length]]
        yield len(doc_words), sorted(hit_positions), sorted(item_ids - {None})


def assert_matches_brute_force(result_df, texts, items):
    rows = collect_by_id(result_df)
    assert len(rows) == len(texts)
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        brute_force_contamination(texts, items)
    ):
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            position for span in row.spans for position in range(*span)
        ] == hit_positions


def test_winnowing_covers_every_window_with_sparse_fingerprints():
    tokenized = Texts.of(pa.array([generate_text(5000, 1)])).words(ALPHANUMERIC)
    is_fingerprint = winnow(tokenized, tokenized.ngrams(6), window=10, k=6)
    assert np.convolve(is_fingerprint[:-5], np.ones(5), "valid").min() >= 1
    assert is_fingerprint.mean() == pytest.approx(2 / 6, abs=0.02)


@pytest.mark.parametrize(
    ("k", "session"), [(6, {}), (2, NO_BROADCAST_SETTINGS), (10, {})]
)
def test_handles_hash_ties_from_two_word_vocabulary(spark, k, session):
    rng = random.Random(k)
    texts, items = (
        [" ".join(rng.choices("ab", k=rng.randint(7, 40))) for _ in range(n)]
        for n in (80, 12)
    )
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    with settings(spark, session):
        result_df = find_contamination(
            create_documents_df(spark, texts), benchmark, k=k
        )
        assert_matches_brute_force(result_df, texts, list(enumerate(items)))


def test_handles_edge_cases_short_items_and_match_at_end_of_long_text(spark):
    item = words(30, "item", "sz")
    items = [(1, " ".join(item))] * 2 + [
        (10, "One, two"),
        (9, "école"),
        (3, None),
        (4, "?!"),
        (None, "a " * 12),
    ]
    passages = [
        " ".join(item[:9]),
        ";\n".join(item[5:15]),
        generate_text(200_000, "long") + " " + " ".join(item[20:]),
    ]
    texts = [*EDGE_CASE_TEXTS, *passages]
    docs = with_extra_columns(
        create_documents_df(spark, texts), "n_words", "item_id", "prints", "start"
    )
    benchmark = with_extra_columns(
        spark.createDataFrame(items, ITEM_SCHEMA), "doc_id", "n_words"
    )
    assert_matches_brute_force(
        find_contamination(docs.union(docs), benchmark), texts, items
    )
    clean_ids = [
        doc_id
        for doc_id, (_, hits, _) in enumerate(brute_force_contamination(texts, items))
        if not hits
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and sorted(collect_by_id(clean_df.select("doc_id"))) == clean_ids
    )


def test_handles_empty_inputs(spark):
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    assert_matches_brute_force(
        find_contamination(
            create_documents_df(spark, EDGE_CASE_TEXTS), empty_benchmark
        ),
        EDGE_CASE_TEXTS,
        [],
    )
    assert (
        find_contamination(
            create_documents_df(spark, []),
            spark.createDataFrame([(1, "a")], ITEM_SCHEMA),
        ).count()
        == 0
    )


def test_overlap_report_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    report = collect_by_id(benchmark_overlap(spark, sample_dir))
    items = [
        (row["item_id"], row["text"])
        for row in read_input_rows(sample_dir, "benchmark")
    ]
    for doc, (n_words, hits, item_ids) in zip(
        docs, brute_force_contamination([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert report[doc["doc_id"]][1:] == (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits),
        )
    assert any(row.contaminated for row in report.values())
