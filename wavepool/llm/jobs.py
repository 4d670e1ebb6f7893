"""Jobs that each run one operator, with its default settings, on the tables in an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.llm.bpe import ByteBpe
from wavepool.llm.decontamination import find_contamination
from wavepool.llm.extraction import extract_main_text
from wavepool.llm.language import fit_language_identifier, identify_languages
from wavepool.llm.near_duplicates import group_near_duplicates
from wavepool.llm.neighbours import find_nearest_neighbours
from wavepool.llm.packing import PackingConfig, pack_documents
from wavepool.llm.pseudo_likelihood import fit_masked_model, score_documents
from wavepool.llm.quality import fit_language_profiles, evaluate_quality
from wavepool.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from wavepool.llm.sharding import assign_shards
from wavepool.llm.shingles import SimilarityConfig
from wavepool.llm.spelling import count_words, group_variants, extract_latin_words
from wavepool.llm.token_counts import count_tokens
from wavepool.llm.vector_index import VectorIndexConfig, build_index
from wavepool.llm.whitening import fit_whitening, whiten
from wavepool.runtime import ensure_parallelism
from wavepool.sources.tables import table_path

__all__ = [
    "page_texts",
    "quality_verdicts",
    "language_predictions",
    "duplicate_groups",
    "benchmark_overlap",
    "shard_manifest",
    "token_counts",
    "fluency_scores",
    "packed_pieces",
    "secret_report",
    "spelling_variants",
    "whitened_embeddings",
    "embedding_neighbours",
]

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one input table: ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
    ``benchmark`` (item_id, text) or ``embeddings`` (vec_id, embedding).
    """
    return spark.read.parquet(table_path(input_dir, name))


def load_tokenizer(path: str = "") -> ByteBpe:
    """Load the tokenizer at ``path``, defaulting to ``TOKENIZER_FILE`` in the ``TOKENIZER_DIR`` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder with {TOKENIZER_FILE}"
        )
    return ByteBpe(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    texts = extract_main_text(
        ensure_parallelism(read_corpus(spark, input_dir, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document's length, lexical diversity and fit to its language profile."""
    docs = ensure_parallelism(
        read_corpus(spark, input_dir).select("doc_id", "text", "lang")
    )
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = ensure_parallelism(
        read_corpus(spark, input_dir).select(
            "doc_id", held_out.alias("held_out"), "text", "lang"
        )
    )
    return identify_languages(
        docs, fit_language_identifier(docs.filter(~F.col("held_out")))
    ).drop("text", "lang")


def duplicate_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, min_percent: int = 85
) -> DataFrame:
    """Group exact and near-duplicate documents, including transitive matches."""
    return group_near_duplicates(
        read_corpus(spark, input_dir), SimilarityConfig(shingle_words, min_percent)
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a word 10-gram from the benchmark."""
    hits = find_contamination(
        ensure_parallelism(read_corpus(spark, input_dir)),
        read_corpus(spark, input_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(
    spark: SparkSession, input_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign documents to shards balanced by byte size and stratified by language, source and length."""
    dimensions = ["lang", "source", F.log1p("n_chars")]
    manifest = assign_shards(
        read_corpus(spark, input_dir), dimensions, n_shards=n_shards
    )
    # Shards are balanced by bytes rather than by key, so a row's assignment after adding a shard is undefined.
    sharding_strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", sharding_strategy, "shard", "slot", grown_shard
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer: str = "", window: int = 1024
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    docs = ensure_parallelism(read_corpus(spark, input_dir).select("doc_id", "text"))
    over_limit = (F.col("n_tokens") > window).alias("over_limit")
    counts = count_tokens(docs, load_tokenizer(tokenizer))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def fluency_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model fitted on the whole corpus."""
    docs = ensure_parallelism(read_corpus(spark, input_dir).select("doc_id", "text"))
    return score_documents(docs, fit_masked_model(docs))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer: str = "", window: int = 1024
) -> DataFrame:
    """Pack all tokens into training sequences of related documents, with a checksum for each piece."""
    docs = ensure_parallelism(read_corpus(spark, input_dir).select("doc_id", "text"))
    return add_token_checksums(
        pack_documents(docs, load_tokenizer(tokenizer), PackingConfig(window))
    ).drop("token_ids")


def add_token_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that consumers can verify ``token_ids``."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    The counts and ``base_sha256`` cover plaintext findings only. ``spans`` also includes findings in
    decoded content, whose kinds are prefixed with ``encoded_``. A span covers the full match, so for an
    assignment it starts at the variable name.
    """

    def format_spans(findings: Column) -> Column:
        def format_span(finding: Column) -> Column:
            kind = F.concat(
                F.when(F.size(finding["layers"]) > 0, "encoded_").otherwise(""),
                finding["kind"],
            )
            return F.concat_ws(":", kind, finding["start"], finding["end"])

        return F.array_join(F.transform(findings, format_span), ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext, lambda finding: finding["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter("secrets", lambda finding: F.size(finding["layers"]) == 0)
    docs = ensure_parallelism(read_corpus(spark, input_dir).select("doc_id", "text"))
    return scan_secrets(docs, whole_matches=True).select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        F.sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def spelling_variants(
    spark: SparkSession, input_dir: str, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """List the corpus vocabulary, mapping each likely misspelling to a more frequent spelling."""
    texts = ensure_parallelism(read_corpus(spark, input_dir).select("text"))
    occurrences = texts.select(F.explode(extract_latin_words(min_length)).alias("word"))
    return group_variants(count_words(occurrences, min_length, min_count))


def whitened_embeddings(
    spark: SparkSession, input_dir: str, n_components: int = 8
) -> DataFrame:
    """Project each embedding onto the top principal components, each scaled to unit variance."""
    embeddings = read_corpus(spark, input_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, n_components)).select(
        "vec_id", "whitened"
    )


def embedding_neighbours(
    spark: SparkSession, input_dir: str, n_neighbours: int = 20, every: int = 20
) -> DataFrame:
    """Run a maximum inner product search over all embeddings for each one whose id is a multiple of ``every``."""
    embeddings = read_corpus(spark, input_dir, "embeddings")
    index = build_index(embeddings, VectorIndexConfig(n_neighbours))
    return find_nearest_neighbours(
        index, embeddings.filter(F.col("vec_id") % every == 0)
    )
