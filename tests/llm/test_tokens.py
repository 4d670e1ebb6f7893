"""Tests for byte-level BPE and token counts, validated against the ``tokenizers`` library."""

import json
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import read_input_rows
from wavepool.llm.bpe import ByteBpe
from wavepool.llm.jobs import token_counts
from wavepool.llm.texts import Texts
from wavepool.llm.token_counts import count_tokens

EDGE_CASE_FRAGMENTS = [
    *"' s t re ve m ll d S a the ing 1 20 . ! - é 漢 😀 ² \n \t \r \x00 \x1c \x85 \u00a0 \u2028 \u3000".split(
        " "
    ),
    *(" ", "  ", "\u0301", "<|endoftext|>", "<|endof", "text|>", "a" * 33),
]


def encode(tokenizer, texts):
    ids, offsets = tokenizer.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=30,
    )
)
def test_token_ids_and_counts_match_library(tokenizer, library_ids, texts):
    expected = list(map(library_ids, texts))
    assert encode(tokenizer, texts) == expected
    assert tokenizer.count(Texts.of(pa.array(texts, pa.string())))[0].tolist() == list(
        map(len, expected)
    )


def test_all_edge_case_fragment_triples_match_library(tokenizer, library_ids):
    texts = [
        a + b + c
        for a in EDGE_CASE_FRAGMENTS
        for b in EDGE_CASE_FRAGMENTS
        for c in EDGE_CASE_FRAGMENTS
    ]
    assert encode(tokenizer, texts) == list(map(library_ids, texts))


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "0123456789", "-=*.", " \n", "漢字かなé"]
)
def test_merges_match_library_for_any_pre_token_length(
    tokenizer, library_ids, alphabet
):
    rng = random.Random(alphabet)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (*range(1, 200), 1000, 20_001)
    ]
    assert encode(tokenizer, texts) == list(map(library_ids, texts))


def test_vocabulary_entry_unreachable_by_merges_is_not_a_whole_token(tmp_path):
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    library_tokenizer = Tokenizer(
        models.BPE(
            {t: n for n, t in enumerate(tokens)}, [("b", "c"), ("a", "b"), ("ab", "c")]
        )
    )
    library_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library_tokenizer.save(path := str(tmp_path / "tiny.json"))
    bpe = ByteBpe(path)
    assert (
        b"ab" in bpe.whole_tokens.to_pylist()
        and b"abc" not in bpe.whole_tokens.to_pylist()
    )
    assert encode(bpe, ["abc"]) == [library_tokenizer.encode("abc").ids]
    assert [
        counts.tolist() for counts in bpe.count(Texts.of(pa.array(["abc", "ab"])))
    ] == [[2, 1], [0, 1]]

    lowercase_config = json.loads(library_tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe(str(tmp_path / "other.json"))


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(
    spark, tokenizer, library_ids
):
    docs_df = with_extra_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(100_000, "long")]),
        "n_tokens",
        "n_bytes",
    )
    rows = count_tokens(docs_df.union(docs_df), tokenizer).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(library_ids(row.text)),
        )
    assert count_tokens(create_documents_df(spark, []), tokenizer).count() == 0


def test_sample_token_counts_match_library(spark, sample_dir, library_ids):
    counts_by_id = collect_by_id(token_counts(spark, sample_dir))
    for row in read_input_rows(sample_dir, "documents"):
        n_tokens = len(library_ids(row["text"]))
        assert (
            counts_by_id[row["doc_id"]].n_tokens,
            counts_by_id[row["doc_id"]].over_limit,
        ) == (n_tokens, n_tokens > 1024)
    assert sum(row.n_whole_tokens for row in counts_by_id.values()) > 0
