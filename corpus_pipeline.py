"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are checkpointed to Parquet and read back,
so a stage never recomputes an earlier one and an interrupted run can be resumed.

Every stage processes texts of any length without truncation, ignores columns outside the document schema,
and returns no rows for empty input. Duplicate rows and rows with a null id are dropped in the second stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.llm.decontamination import drop_contaminated
from wavepool.llm.jobs import add_token_checksums, load_tokenizer, read_corpus
from wavepool.llm.language import fit_language_identifier, identify_languages
from wavepool.llm.near_duplicates import drop_near_duplicates, deduplicate_by_id
from wavepool.llm.packing import pack_documents
from wavepool.llm.secret_scan import redact_secrets
from wavepool.llm.shingles import SimilarityConfig
from wavepool.session import build_session
from wavepool.sources.store import Store

# Output columns of every stage except the last. Other columns are dropped.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no corpus language, and fill a null ``lang`` with the prediction."""
    predictions_df = identify_languages(
        docs.select(*DOCUMENT_COLUMNS), fit_language_identifier(docs)
    )
    accepted_df = predictions_df.filter(~F.col("rejected")).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return accepted_df.select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each group of near-duplicates. Texts without words are never grouped.

    Rows that share an id are deduplicated to the one that sorts first, and rows with a null id are dropped.
    """
    deduplicated_df = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return drop_near_duplicates(
        deduplicated_df, SimilarityConfig(shingle_words=5, min_percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Texts without words are kept.

    Rows that share an id are kept or dropped together. Rows with a null id cannot be checked and are dropped.
    """
    docs_with_id = docs.select(*DOCUMENT_COLUMNS).filter(F.col("doc_id").isNotNull())
    return drop_contaminated(docs_with_id, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update ``n_chars``. Rows without secrets are unchanged."""
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        redact_secrets(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .drop("n_secrets")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 1024, returning one row per document segment with its token ids."""
    return add_token_checksums(pack_documents(docs, load_tokenizer()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is stored under its name, by default in a new directory under ``spark.checkpoint.dir``.
    Stages already present in ``output_dir`` are skipped, so use a new directory for new input.
    """
    store = Store(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = (
            store.read(name)
            if store.current(name)
            else store.write(name, stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to store the stages in"
    )
    folders = parser.parse_args()
    run_pipeline(build_session(), folders.input, folders.output)
