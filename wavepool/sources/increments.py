"""Append-only tables that are written incrementally, by wave or by micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wavepool.sources import filesystem
from wavepool.sources.store import Store

_BATCH_MARKER = "_BATCH"


class IncrementalWaveTable:
    """Append-only table where each run adds a directory with its ``rows`` and processed ``waves``.

    Both are committed atomically by the directory's commit marker. If a run fails before committing,
    its rows are never read and its waves remain pending. The schema is optional when reading a table
    that already has rows.
    """

    def __init__(self, store: Store, name: str, schema: str | None = None):
        self.store = store
        self.name = name
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        """Write and commit new waves. ``df`` must contain all of their rows."""
        self.finish(self.write_rows(df))

    def write_rows(self, df: DataFrame, waves_df: DataFrame | None = None) -> str:
        """Write an increment without committing it, and return the path to pass to ``finish``.

        Pass the processed waves as ``waves_df`` if some of them may have produced no rows.
        """
        increment_path = self.store.next_version(self.name)
        df.write.parquet(f"{increment_path}/rows")
        processed_df = (
            self._read("rows", "archive_id string", [increment_path])
            if waves_df is None
            else waves_df
        )
        processed_df.distinct().write.parquet(f"{increment_path}/waves")
        return increment_path

    def finish(self, increment_path: str) -> None:
        """Commit a written increment, marking its waves as processed."""
        self.store.commit(increment_path)

    def is_started(self) -> bool:
        """Return whether any increment has been committed."""
        return self.store.current(self.name) is not None

    def finished_waves(self) -> DataFrame:
        """Return the ``archive_id`` of every committed wave."""
        return self._read("waves", "archive_id string", self.store.history(self.name))

    def rows(self) -> DataFrame:
        """Return the rows of all committed waves."""
        return self._read("rows", self.schema, self.store.history(self.name))

    def _read(
        self, subdir: str, schema: str | None, increment_paths: list[str]
    ) -> DataFrame:
        paths = [f"{increment_path}/{subdir}" for increment_path in increment_paths]
        return self.store.spark.read.load(paths, "parquet", schema)


class IncrementalBatchTable:
    """Append-only table where each micro-batch adds a directory with its rows and batch ID.

    Both are committed atomically by the directory's commit marker, so a batch replayed after a restart
    is written only if it was not committed. The schema is optional once a batch has been committed.
    """

    def __init__(self, store: Store, name: str, schema: StructType | str | None = None):
        self.store = store
        self.name = name
        self.schema = schema

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed. Assumes batches arrive in order."""
        latest_path = self.store.current(self.name)
        return latest_path is not None and batch_id <= int(
            filesystem.read_marker(self.store.spark, f"{latest_path}/{_BATCH_MARKER}")
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit the next micro-batch."""
        increment_path = self.store.next_version(self.name)
        self.store.fill(increment_path, batch_df)
        filesystem.create_marker(
            self.store.spark, f"{increment_path}/{_BATCH_MARKER}", str(batch_id)
        )
        self.store.commit(increment_path)

    def rows(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.store.spark.read.load(
            self.store.history(self.name), "parquet", self.schema
        )
