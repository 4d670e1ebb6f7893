"""Stored tables that support upserting a wave without rewriting the others."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.waves import scan_waves, choose_partition_columns
from wavepool.runtime import run_concurrently
from wavepool.sources.store import Store

# Reads need one scan per segment, so a write that exceeds this limit triggers a compaction.
MAX_SEGMENTS = 32

_MANIFEST_ENTRY_COLUMNS = ("archive_id", "segment")


class _Snapshot(NamedTuple):
    version: str | None
    manifest: DataFrame
    # One row per ``segment`` with active waves, giving their total ``size`` and the ``superseded`` size.
    segments: list[Row]


class WaveTables:
    """A group of tables covering the same waves, with a manifest that maps each wave to its segment.

    Each write creates a *segment*: a numbered folder with the rows of the changed waves and a new
    manifest. The segment is committed atomically, so an interrupted write never leaves two tables with
    different versions of a wave. Superseded rows stay in storage and are filtered out on read.

    The manifest stores each wave's ``size``, in any unit, and the ``details`` columns the caller uses for
    change detection. The ``large`` tables are partitioned for pruning by wave, which requires sizes in bytes.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schemas: Mapping[str, str],
        details: str = "",
        large: Sequence[str] = (),
    ):
        self.store = store
        self.name = name
        self.schemas = schemas
        self.large = large
        self._entry_schema = ", ".join(
            filter(None, ["archive_id string, size bigint", details])
        )
        self._seen: _Snapshot | None = None

    def is_started(self) -> bool:
        """Return whether any version has been committed."""
        return self.store.current(self.name) is not None

    def waves(self) -> DataFrame:
        """Return the ``archive_id``, ``size`` and detail columns of each active wave."""
        return self._snapshot().manifest.filter("in_force").drop("segment", "in_force")

    def read(self, table: str, waves: Lookup | None = None) -> DataFrame:
        """Read a table's active rows from the current snapshot. If ``waves`` is given, scan only their segments."""
        _, manifest, segments = self._snapshot()
        if waves is None or not segments:
            return self._rows(table, segments)
        entries = waves.select(*WAVE_KEY).join_onto(
            manifest.filter("in_force"), WAVE_KEY, "left_semi"
        )
        segment_ids = entries.agg(F.collect_set("segment")).first()[0]
        return scan_waves(
            self._rows(table, [row for row in segments if row.segment in segment_ids]),
            waves,
        )

    def replace(
        self,
        waves: DataFrame,
        tables: Mapping[str, DataFrame],
        dropped: DataFrame | None = None,
    ) -> None:
        """Upsert waves from their manifest entries and table rows, and delete the ``dropped`` waves."""
        self._write(waves, tables, dropped)
        if len(self._snapshot().segments) > MAX_SEGMENTS:
            self.compact()

    def compact(self, n_kept: int | None = None) -> None:
        """Merge all segments into one, except the ``n_kept`` largest that are not mostly superseded.

        Table contents do not change, and an interrupted compaction leaves the existing segments intact.
        """
        _, manifest, segments = self._snapshot()
        mostly_active = sorted(
            (row for row in segments if row.superseded < row.size),
            key=lambda row: -row.size,
        )
        retained = mostly_active[: MAX_SEGMENTS // 2 if n_kept is None else n_kept]
        to_merge = [row for row in segments if row not in retained]
        if len(to_merge) > 1 or any(row.superseded for row in to_merge):
            entries = manifest.filter(
                F.col("in_force")
                & F.col("segment").isin([row.segment for row in to_merge])
            )
            self._write(
                entries.drop("segment", "in_force"),
                {name: self._rows(name, to_merge) for name in self.schemas},
            )

    def unused_folders(self) -> list[str]:
        """List the committed folders that the current snapshot no longer references, which may be expired."""
        version, _, segments = self._snapshot()
        referenced = {version, *(self._folder(row.segment) for row in segments)}
        return [
            folder
            for folder in self.store.history(self.name)
            if folder not in referenced
        ]

    def _folder(self, segment: str) -> str:
        return f"{self.store.folder(self.name)}/{segment}"

    def _snapshot(self) -> _Snapshot:
        version = self.store.current(self.name)
        if self._seen is None or self._seen.version != version:
            reader = self.store.spark.read.schema(
                f"{self._entry_schema}, segment string, in_force boolean"
            )
            manifest = reader.parquet(*([f"{version}/manifest"] if version else []))
            # Add 1 so that empty waves count too, since they may still have rows in some table.
            size = F.col("size") + 1
            is_active = F.col("in_force").cast("int")
            size_aggs = F.sum(size * is_active).alias("size"), F.sum(
                size * (1 - is_active)
            ).alias("superseded")
            segments = (
                manifest.groupBy("segment").agg(*size_aggs).filter("size > 0").collect()
                if version
                else []
            )
            self._seen = _Snapshot(version, manifest, sorted(segments))
        return self._seen

    def _rows(self, table: str, segments: Sequence[Row]) -> DataFrame:
        reader = self.store.spark.read.schema(self.schemas[table])
        empty_df = reader.parquet()

        def read_segment(segment: str) -> DataFrame:
            df = reader.parquet(f"{self._folder(segment)}/{table}")
            return df.select(*empty_df.columns, F.lit(segment).alias("segment"))

        parts = [read_segment(row.segment) for row in segments if not row.superseded]
        if to_filter := [
            read_segment(row.segment) for row in segments if row.superseded
        ]:
            superseded = Lookup.of(
                self._snapshot()
                .manifest.filter("NOT in_force")
                .select(*_MANIFEST_ENTRY_COLUMNS)
            )
            parts.append(
                superseded.join_onto(
                    reduce(DataFrame.union, to_filter),
                    _MANIFEST_ENTRY_COLUMNS,
                    "left_anti",
                )
            )
        return reduce(DataFrame.union, parts).drop("segment") if parts else empty_df

    def _write(
        self,
        waves: DataFrame,
        tables: Mapping[str, DataFrame],
        dropped: DataFrame | None = None,
    ) -> None:
        _, manifest, segments = self._snapshot()
        version = self.store.next_version(self.name)
        changed_keys = (
            waves.select(*WAVE_KEY)
            if dropped is None
            else waves.select(*WAVE_KEY).union(dropped.select(*WAVE_KEY))
        )
        changed_keys = Lookup.of(
            changed_keys.distinct().withColumn("leaves", F.lit(True))
        )
        old_entries = manifest.filter(
            F.col("segment").isin([row.segment for row in segments])
        )
        is_active = F.col("in_force") & F.col("leaves").isNull()
        old_entries = (
            changed_keys.join_onto(old_entries, WAVE_KEY, "left")
            .withColumn("in_force", is_active)
            .drop("leaves")
        )
        new_entries = waves.withColumns(
            {"segment": F.lit(version.rpartition("/")[2]), "in_force": F.lit(True)}
        )
        totals = F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        partition_cols = (
            choose_partition_columns(*waves.agg(*totals).first()) if self.large else ()
        )

        def write_table(name: str, df: DataFrame) -> None:
            self.store.fill(
                f"{version}/{name}", df, partition_cols if name in self.large else ()
            )

        outputs = {name: tables[name] for name in self.schemas} | {
            "manifest": old_entries.unionByName(new_entries)
        }
        run_concurrently(
            self.store.spark,
            *(partial(write_table, *output) for output in outputs.items()),
        )
        self.store.commit(version)
