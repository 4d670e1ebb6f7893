"""Streaming ingestion of the archive's variable lists, responses and wave files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavepool.keys import VARIABLE_KEY, WAVE_KEY
from wavepool.operators.crosswalk import recode_covered
from wavepool.operators.joins import Lookup
from wavepool.operators.selection import get_distinct_waves
from wavepool.plans.crosswalks.reviewed import read_reviewed_crosswalk
from wavepool.sources import filesystem
from wavepool.sources.file_register import FileRegister
from wavepool.sources.increments import IncrementalBatchTable
from wavepool.sources.store import Store
from wavepool.sources.tables import read_stream, table_path
from wavepool.sources.variable_list import VariableList
from wavepool.sources.wave_files import read_wave_files
from wavepool.streaming.runner import run_available_now


def stream_dictionary_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the stream of variable lists, keeping only the latest release of each wave."""
    updates = read_stream(spark, input_dir, "dictionary_updates")
    return maintain_latest_releases(updates, Store(spark, output_dir))


def stream_recode_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recode new responses with the analyst-reviewed crosswalk, appending each exactly once."""
    responses = read_stream(spark, input_dir, "responses")
    crosswalk = read_reviewed_crosswalk(spark, input_dir)
    return append_recoded(responses, Store(spark, output_dir), crosswalk)


def stream_wave_file_arrivals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register and validate newly downloaded Stata files, flagging each wave's latest version.

    When the source is a plain folder, a file is revalidated whenever its size or modification time changes.
    """
    store = Store(spark, output_dir)
    if filesystem.exists(spark, table_path(input_dir, "wave_files")):
        return maintain_file_register(
            read_stream(spark, input_dir, "wave_files"), store
        )
    return sync_file_register(read_wave_files(spark, input_dir), store)


def sync_file_register(files: DataFrame, store: Store) -> DataFrame:
    """Sync ``file_register`` with a folder, detecting changes by path, size and modification time.

    Spark's file stream source reads each path only once, so it would miss a download that completes later.
    """
    register = FileRegister(store)
    register.follow(files)
    return register.rows()


def maintain_latest_releases(updates: DataFrame, store: Store) -> DataFrame:
    """Maintain ``newest_releases`` from a stream of dictionary updates. Each micro-batch writes only its changes."""
    name = "newest_releases"

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A micro-batch belongs to the stream's own session, so the merge target must use that session too.
        VariableList(Store(batch_df.sparkSession, store.root), name).merge(batch_df)

    run_available_now(updates.writeStream.foreachBatch(merge_batch), store, name)
    return (
        VariableList(store, name)
        .rows()
        .select(*VARIABLE_KEY, "release_no", "var_label", "var_pos")
    )


def append_recoded(
    responses: DataFrame, store: Store, crosswalk: DataFrame
) -> DataFrame:
    """Recode a stream of responses and append them to ``recoded_responses``.

    The first run saves a snapshot of the crosswalk and later runs reuse it, so the whole table is
    recoded consistently. To apply later crosswalk edits, reprocess into a new store.

    Each micro-batch is joined only to the mappings for its own waves, so data movement does not grow
    with the size of the crosswalk.
    """
    name = "recoded_responses"
    crosswalk_snapshot = store.write_once(f"{name}_crosswalk", crosswalk)
    if filesystem.exists(store.spark, f"{store.folder(name)}/_spark_metadata"):
        return _resume_file_sink(
            recode_covered(responses, Lookup.of(crosswalk_snapshot)), store, name
        )
    recode_columns = crosswalk_snapshot.select("target_var", "target_value", "status")
    recoded_table = IncrementalBatchTable(
        store, name, StructType([*responses.schema, *recode_columns.schema])
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not recoded_table.has(batch_id):
            full_crosswalk = Store(batch_df.sparkSession, store.root).read_or_empty(
                f"{name}_crosswalk", crosswalk_snapshot.schema
            )
            batch_crosswalk = Lookup.of(get_distinct_waves(batch_df)).join_onto(
                full_crosswalk, WAVE_KEY, "left_semi"
            )
            recoded_table.append(
                recode_covered(batch_df, Lookup.of(batch_crosswalk)), batch_id
            )

    run_available_now(responses.writeStream.foreachBatch(append_batch), store, name)
    return recoded_table.rows()


def _resume_file_sink(rows: DataFrame, store: Store, name: str) -> DataFrame:
    """Resume a table created by Spark's file sink, since only that sink knows which batches are committed."""
    run_available_now(
        rows.writeStream.format("parquet").option("path", store.folder(name)),
        store,
        name,
    )
    return store.spark.read.schema(rows.schema).parquet(store.folder(name))


def maintain_file_register(files: DataFrame, store: Store) -> DataFrame:
    """Maintain ``file_register`` from a stream of downloaded files. Each micro-batch writes only its changes."""

    def register_batch(batch_df: DataFrame, _batch_id: int) -> None:
        FileRegister(Store(batch_df.sparkSession, store.root)).add(batch_df)

    run_available_now(
        files.writeStream.foreachBatch(register_batch), store, FileRegister.NAME
    )
    return FileRegister(store).rows()
