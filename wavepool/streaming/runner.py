"""Run streaming queries with the available-now trigger, checkpointing so that later runs can resume."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wavepool.runtime import is_local
from wavepool.session import set_if_unset
from wavepool.sources.store import Store

# State grows with the number of interviews, so it is kept on disk in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(writer: DataStreamWriter, store: Store, name: str) -> None:
    """Process all pending input, then stop. Offsets and state are checkpointed next to the table."""
    writer = writer.option("checkpointLocation", store.folder(f"{name}_checkpoint"))
    with _temporary_defaults(store.spark, _state_store_settings(store.spark)):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_aggregate(aggregate_df: DataFrame, store: Store, name: str) -> DataFrame:
    """Write the complete streaming aggregate after every micro-batch and return the stored table."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        store.write(name, batch_df)

    run_available_now(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
        store,
        name,
    )
    return store.read_or_empty(name, aggregate_df.schema)


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    Each shuffle partition has its own state store, so Spark's default of 200 is excessive on one machine.
    """
    if not is_local(spark):
        return STATE_STORE_SETTINGS
    return STATE_STORE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session has not set, so that a query can copy them at startup."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
