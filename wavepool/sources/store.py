"""Versioned table storage in a job's output directory."""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavepool.keys import RESPONDENT_KEY
from wavepool.runtime import run_concurrently, new_scratch_path
from wavepool.sources import filesystem
from wavepool.sources.buckets import (
    is_bucketed,
    read_bucketed_table,
    write_bucketed_table,
)
from wavepool.sources.csv_tables import read_csv_table, write_csv_table

log = logging.getLogger(__name__)

# Value codes compress so well that a default-sized row group would hold too many rows for scans to skip it.
ROWS_PER_GROUP = 250_000

_VERSION_REGEX = re.compile(r"v[0-9]{8}")
_COMMIT_MARKER = "_COMPLETE"
_JOINT_COMMIT_MARKER = "_COMMITTED_BY"

# A DataFrame, or a callable that builds one, for cases where building it triggers Spark jobs.
LazyTable = DataFrame | Callable[[], DataFrame]


class Store:
    """Named tables stored in versioned directories: ``ROOT/NAME/v00000001``, ``v00000002``...

    Writes go to the next version directory and then add a commit marker; reads use the latest committed
    version. A job can therefore overwrite a table it is reading, and a failed write leaves the previous
    version current. Nothing is ever deleted. Only one job may write to a store at a time.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. If ``buckets`` is set, unpartitioned
    tables with the respondent key are bucketed by that key, so two such tables join without a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, buckets: int = 0):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self.buckets = buckets

    def folder(self, name: str) -> str:
        """Return the directory path for the given name."""
        return f"{self.root}/{name}"

    def next_version(self, name: str) -> str:
        """Return the path for a table's next version, which readers ignore until ``commit``."""
        version_number = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        return f"{self.folder(name)}/v{version_number:08d}"

    def commit(self, version: str) -> None:
        """Commit a fully written version, making it visible to readers."""
        filesystem.create_marker(self.spark, f"{version}/{_COMMIT_MARKER}")
        log.info("Stored %s", version)

    def commit_all(self, versions: Iterable[str]) -> None:
        """Commit versions of multiple tables atomically.

        Each version first references a shared commit record that does not exist yet; creating that record
        is the commit point. Per-version markers are written afterwards only to save readers the extra lookup.
        """
        versions = list(versions)
        commit_id = uuid.uuid4().hex
        for version in versions:
            filesystem.create_marker(
                self.spark, f"{version}/{_JOINT_COMMIT_MARKER}", commit_id
            )
        filesystem.create_marker(self.spark, self._record_path(commit_id))
        for version in versions:
            self.commit(version)

    def history(self, name: str) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return [path for path in self._folders(name) if self._is_complete(path)]

    def current(self, name: str) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(filter(self._is_complete, reversed(self._folders(name))), None)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a Parquet table."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"no complete table in {self.folder(name)}")
        if is_bucketed(self.spark, version):
            return read_bucketed_table(self.spark, version)
        return self.spark.read.parquet(version)

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the latest committed version with the given schema, or return an empty DataFrame if there is none."""
        version = self.current(name)
        return self.spark.read.schema(schema).parquet(*([version] if version else []))

    def write(
        self,
        name: str,
        table: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return the stored copy. Nothing is committed if ``check`` raises on that copy."""
        version = self.next_version(name)
        stored_df = self.fill(version, table, partition_by)
        if check:
            check(stored_df)
        self.commit(version)
        return stored_df

    def write_all(
        self,
        partition_by: Mapping[str, Sequence[str]] | None = None,
        /,
        **tables: LazyTable,
    ) -> dict[str, DataFrame]:
        """Write tables concurrently, commit them atomically, and return the stored copies.

        Pass a callable if building a table triggers Spark jobs, so that those also run concurrently.
        """
        versions = {name: self.next_version(name) for name in tables}

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.fill(
                versions[name],
                table() if callable(table) else table,
                (partition_by or {}).get(name, ()),
            )

        stored_dfs = run_concurrently(
            self.spark, *(partial(write_table, name) for name in tables)
        )
        self.commit_all(versions.values())
        return dict(zip(tables, stored_dfs))

    def write_once(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table only if it has no committed version, and return the stored copy."""
        if self.current(name) is None:
            return self.write(name, table)
        return self.read_or_empty(name, table.schema)

    def write_csv(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a table published as CSV, and return the data read back from it."""
        version = self.next_version(name)
        write_csv_table(table, version)
        self.commit(version)
        return read_csv_table(self.spark, version, table.schema)

    def fill(
        self, version: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to an uncommitted version directory, and return the stored copy."""
        if (
            self.buckets
            and not partition_by
            and set(RESPONDENT_KEY) <= set(table.columns)
        ):
            return write_bucketed_table(table, version, self.buckets)
        writer = table.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
        writer.parquet(version, partitionBy=list(partition_by) or None)
        return (
            self.spark.read.schema(table.schema).parquet(version).select(*table.columns)
        )

    def _versions(self, name: str) -> list[str]:
        return sorted(
            filter(
                _VERSION_REGEX.fullmatch,
                filesystem.list_visible_names(self.spark, self.folder(name)),
            )
        )

    def _folders(self, name: str) -> list[str]:
        return [f"{self.folder(name)}/{version}" for version in self._versions(name)]

    def _record_path(self, commit_id: str) -> str:
        return f"{self.root}/_commits/commit-{commit_id}"

    def _is_complete(self, version: str) -> bool:
        if filesystem.exists(self.spark, f"{version}/{_COMMIT_MARKER}"):
            return True
        commit_id = filesystem.read_marker(
            self.spark, f"{version}/{_JOINT_COMMIT_MARKER}"
        )
        return commit_id is not None and filesystem.exists(
            self.spark, self._record_path(commit_id)
        )
