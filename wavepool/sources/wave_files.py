"""Read the download folder, which has one subfolder per wave and data files named ``ID/ID_v1-10-0.dta``.

The folder is loaded as a DataFrame of ``file_path``, ``modified_at`` and ``length``. If tasks can open the
files directly, it also has a ``uri`` column and files may be of any size. Otherwise it has a binary
``content`` column, which limits each file to less than 2 GB.
"""

import re
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.operators.joins import Lookup
from wavepool.operators.waves import prefilter_by_keys
from wavepool.runtime import ensure_parallelism
from wavepool.sources import filesystem
from wavepool.sources.direct_files import is_pyarrow_accessible
from wavepool.sources.tables import read_table, table_path

DATA_FILE_PATTERN = r"\A([^/]+)/\1_v([0-9]{1,9}-[0-9]{1,9}-[0-9]{1,9})\.(dta|csv)\z"
# A file is considered unchanged if all of these columns match.
FINGERPRINT_COLUMNS = ("file_path", "length", "modified_at")
ADDED = "added"
REPLACED = "replaced"
UNCHANGED = "unchanged"
REMOVED = "removed"


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Scan a folder recursively as binary files. Spark reads ``content`` only if that column is used."""
    filesystem.require_exists(spark, root)
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )


def relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    """Return ``path`` relative to ``root``."""
    return F.regexp_replace(
        path,
        rf"\A.*?{re.escape(urlsplit(filesystem.qualify_path(spark, root)).path)}/",
        "",
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_wave_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, with relative paths and UTC timestamps."""
    scan = scan_folder(spark, root)
    files = _as_wave_files(scan, root).unionByName(
        list_empty_files(scan, root), allowMissingColumns=True
    )
    uri = F.concat(F.lit(f"{filesystem.qualify_path(spark, root)}/"), "file_path")
    return (
        files.drop("content").withColumn("uri", uri)
        if is_pyarrow_accessible(spark, root)
        else files
    )


def list_empty_files(scan: DataFrame, root: str) -> DataFrame:
    """Return the zero-byte files of a ``scan_folder`` result, which Spark lists but produces no rows for.

    Reuses Spark's existing file listing without transferring it out of the JVM.
    """
    spark = scan.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    path = relative_path(spark, root, percent_decode(F.col("value")))
    empty_files = listing.select(path.alias("file_path")).join(
        _as_wave_files(scan, root), "file_path", "left_anti"
    )
    return empty_files.withColumns({"length": F.lit(0), "content": F.lit(b"")})


def _as_wave_files(scan: DataFrame, root: str) -> DataFrame:
    """Project a scan to the wave file schema.

    Uses ``_metadata``, which comes from the file listing, so filters on it prune files without opening them.
    """
    path = relative_path(
        scan.sparkSession, root, percent_decode(F.col("_metadata.file_path"))
    )
    modified_sql = "TIMESTAMP_NTZ '1970-01-01' + unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
    length = F.col("_metadata.file_size").alias("length")
    return scan.select(
        path.alias("file_path"),
        F.expr(modified_sql).alias("modified_at"),
        length,
        "content",
    )


def with_length(files: DataFrame) -> DataFrame:
    """Add a ``length`` column with the size of ``content`` in bytes."""
    return files.withColumn("length", F.octet_length("content").cast("bigint"))


def read_wave_files(spark: SparkSession, input_dir: str, folder: str = "") -> DataFrame:
    """Read the downloads in ``folder``. Defaults to the ``wave_files`` table, or else the folder of that name."""
    if not folder and filesystem.exists(spark, table_path(input_dir, "wave_files")):
        return with_length(read_table(spark, input_dir, "wave_files"))
    return read_wave_folder(spark, folder or f"{input_dir}/wave_files")


def filter_data_files(files: DataFrame) -> DataFrame:
    """Keep files matching ``DATA_FILE_PATTERN`` and extract their ``archive_id``, ``version`` and ``format``."""
    column_names = ("archive_id", "version", "format")
    path_parts = {
        name: F.regexp_extract("file_path", DATA_FILE_PATTERN, i)
        for i, name in enumerate(column_names, 1)
    }
    return files.filter(F.col("file_path").rlike(DATA_FILE_PATTERN)).withColumns(
        path_parts
    )


def version_sort_key() -> Column:
    """Return a key that sorts a wave's ``filter_data_files`` rows by numeric version, then by path."""
    return F.struct(
        F.split("version", "-").cast("array<int>").alias("numbers"), "file_path"
    )


def list_latest_files(files: DataFrame) -> DataFrame:
    """Return each wave's latest data file, readable or not, and its number of versions."""
    file_info = F.struct(
        "file_path", "format", "version", F.col("length").alias("n_bytes")
    )
    by_wave = filter_data_files(files).groupBy("archive_id")
    latest = by_wave.agg(
        F.max_by(file_info, version_sort_key()).alias("file"),
        F.count("*").alias("n_versions"),
    )
    return latest.select("archive_id", "file.*", "n_versions")


def build_latest_listing(
    files: DataFrame, columns: Sequence[str] = FINGERPRINT_COLUMNS
) -> DataFrame:
    """Return one row per wave with the given columns of its latest data file."""
    latest = F.max_by(F.struct(*columns), version_sort_key()).alias("file")
    return (
        filter_data_files(files.select(*columns))
        .groupBy("archive_id")
        .agg(latest)
        .select("archive_id", "file.*")
    )


def diff_listings(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Compare two listings and return the current entries and removed keys, each with its change ``action``.

    A partial download keeps its path and may keep its timestamp when it completes, so length is compared too.
    """
    old = previous.select(key, F.struct(*FINGERPRINT_COLUMNS).alias("was"))
    new = current.withColumn("is", F.struct(*FINGERPRINT_COLUMNS))
    action = (
        F.when(F.isnull("was"), ADDED)
        .when(F.isnull("is"), REMOVED)
        .when(F.col("was") == F.col("is"), UNCHANGED)
        .otherwise(REPLACED)
    )
    return new.join(old, key, "full").withColumn("action", action).drop("was", "is")


def select_listed_files(
    files: DataFrame, listing: DataFrame, file_format: str
) -> DataFrame:
    """Select the files of one format that appear in ``listing``, with their ``archive_id``, ready for parsing."""
    lookup = Lookup.of(
        listing.filter(F.col("file_path").endswith(f".{file_format}")).select(
            "archive_id", "file_path"
        )
    )
    source_cols = ("uri", "length") if "uri" in files.columns else ("content",)
    filtered = prefilter_by_keys(
        files.select("file_path", *source_cols), lookup, ["file_path"]
    )
    return lookup.join_onto(ensure_parallelism(filtered), ["file_path"]).select(
        "archive_id", "file_path", *source_cols
    )


def select_latest_files(files: DataFrame, file_format: str) -> DataFrame:
    """Apply ``select_listed_files`` to the latest data file of each wave.

    The latest version is determined from paths alone, so that step shuffles no file content.
    """
    return select_listed_files(
        files, build_latest_listing(files, ["file_path"]), file_format
    )
