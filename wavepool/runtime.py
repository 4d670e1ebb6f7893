"""Cluster runtime helpers: the shared scratch directory, checkpoints and concurrent actions."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from wavepool.errors import DataError
from wavepool.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to every executor.

    A local session falls back to a temporary directory. On a cluster the setting is required,
    because a node-local directory would be lost along with its node.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or not current_dir.startswith(
                filesystem.qualify_path(spark, configured_dir) + "/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="wavepool-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregates(
    df: DataFrame, *aggregates: Column, release_shuffles: bool = False
) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and compute global aggregates in the same pass.

    Spark retains upstream shuffle files until garbage collection happens to run.
    ``release_shuffles`` removes them immediately, since the checkpoint does not need them.
    """
    # An ``Observation`` object would also work, but in Spark 4.1 it makes the session
    # unserializable, which breaks Spark ML models that are fitted later.
    observed = df.observe("totals", *aggregates)
    checkpointed = checkpoint(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("totals")
    if release_shuffles:
        observed._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed, [metrics.get(i) for i in range(len(aggregates))]


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    Like a checkpoint, the result survives executor loss. It is also compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_parts(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType | str
) -> DataFrame:
    """Materialize DataFrames like ``stored`` and return their union, writing them sequentially to avoid one large plan."""
    paths = []
    for df in dfs:
        paths.append(new_scratch_path(spark))
        df.write.parquet(paths[-1])
    return spark.read.schema(schema).parquet(*paths)


def chunked(items: Sequence, size: int) -> list[Sequence]:
    """Split a sequence into consecutive chunks of at most ``size`` items."""
    return [items[start : start + size] for start in range(0, len(items), size)]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a rule list, raising ``DataError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise DataError(f"expected at most {max_rows} {description}")
    return rows


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function from this package, pickled by value."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)
