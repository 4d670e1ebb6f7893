"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ra ri mu".split(),
    "sz": "szcz rz wy prze cie ów dz ść em ła by".split(),
    "ou": "ou eau ll que é oi ment ch an gn è".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two",
    "one  TWO\n",
    "12345 !!! ...",
    "nul\x00inside and\u00a0no-break\u2003space \x1c\x85",
    "ÉCOLE école İstanbul ǅ 漢字かな交じり文 😀 e\u0301 𝒳",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a a a a a a a a a a a a a a a",
    "x" * 70_000,
]


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    rng = random.Random(lang)
    vocabulary = [
        "".join(rng.choices(SYLLABLES[lang], k=min(1 + rank // 8, 4)))
        for rank in range(2000)
    ]
    return vocabulary, [1 / (rank + 2) for rank in range(len(vocabulary))]


def words(n: int, seed, lang: str = "ka") -> list[str]:
    """Sample ``n`` words from a synthetic language with a Zipf-like frequency distribution."""
    return random.Random(f"{seed}").choices(*_build_vocabulary(lang), k=n)


def generate_text(n_words: int, seed, lang: str = "ka") -> str:
    """Generate sentences in a synthetic language."""
    sampled = words(n_words, seed, lang)
    return " ".join(
        " ".join(sampled[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def create_documents_df(
    spark: SparkSession, texts: Sequence[str | None], langs: Iterable[str | None] = ()
) -> DataFrame:
    """Create a documents DataFrame from the texts, with ids starting at 0."""
    langs = list(langs) or [None] * len(texts)
    sources = [
        None if doc_id % 7 == 0 else f"site{doc_id % 3}" for doc_id in range(len(texts))
    ]
    columns = [
        range(len(texts)),
        texts,
        langs,
        sources,
        [text and len(text) or None for text in texts],
    ]
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=SCHEMA)
    ).coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus two whose names require quoting."""
    return df.select(
        "*", *(F.lit("clutter").alias(name) for name in (*names, "a.b", "odd `name"))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def embeddings(
    spark: SparkSession, vectors: Iterable, dtype: pa.DataType = pa.float32()
) -> DataFrame:
    """Create an embeddings DataFrame from the vectors, with ids starting at 0."""
    column = pa.array(
        [vector if vector is None else list(vector) for vector in vectors],
        pa.list_(dtype),
    )
    return spark.createDataFrame(
        pa.table({"vec_id": pa.arange(0, len(column)), "embedding": column})
    ).repartition(3)


def make_invalid_vectors(dimension: int) -> list:
    """Return one vector per invalid case: null, empty, wrong dimension, or a null or non-finite element."""
    non_finite = [
        [1.0] * (dimension - 1) + [value]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return [None, [], [1.0] * (dimension + 1), *non_finite]
