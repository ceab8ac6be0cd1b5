"""Tables with append and upsert support, for use when no table format is on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, max_by, struct, trunc
from pyspark.sql.types import StructType

from demandcast.sources import versions
from demandcast.sources.files import conform_to_schema
from demandcast.sources.layout import series_bucket
from demandcast.sources.location import Location

_PART = "_part"


class _Segment(NamedTuple):
    """A Parquet folder in one partition. If ``overrides`` is set, its rows replace earlier rows with the same key."""

    folder: str
    size: int
    overrides: bool


_Segments = Mapping[str, list[_Segment]]


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table of Parquet segments tracked by a manifest. Each change writes only the changed rows.

    ``keys`` must not be null. The table is partitioned, and a change reads and rewrites only the affected partitions.
    ``by_month`` names a date column to partition by month; its value must never change for a given key. With
    ``buckets`` above 1, the table is partitioned by series bucket, or by both month and bucket. A partition is
    compacted once it has ``max_folders`` segments.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    by_month: str | None = None
    buckets: int = 1
    max_folders: int = 16

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "StoredTable | None":
        """Load the table at ``path`` from its committed metadata, or return None if it does not exist."""
        manifest = versions.get_latest_commit(Location(spark, path))
        if manifest is None:
            return None
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            spark,
            path,
            schema,
            manifest["keys"],
            manifest["by_month"],
            manifest.get("buckets", 1),
        )

    def exists(self) -> bool:
        """Return whether any rows have been committed."""
        return bool(self.version())

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return versions.count(self._root)

    def read(self, parts_of: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally pruned to the partitions that the rows of ``parts_of`` fall in.

        Later writes do not affect the returned DataFrame.
        """
        active = self._live()
        if active and (self.by_month or self.buckets > 1) and parts_of is not None:
            partitions = {
                partition
                for (partition,) in parts_of.select(self._part()).distinct().collect()
            }
            active = {
                partition: segments
                for partition, segments in active.items()
                if partition in partitions
            }
        return self._merged(active)

    def insert_missing(self, df: DataFrame, among: Column | None = None) -> DataFrame:
        """Append the rows with new keys and return them as read back from storage. Keys must be unique in ``df``.

        ``among`` is a predicate on the keys that every input row must satisfy. If given, it is used instead of
        partition pruning to look up existing keys.
        """
        version = self.version()
        existing_df = (
            self.read(parts_of=df) if among is None else self.read().filter(among)
        )
        return self._add(
            df.join(existing_df, list(self.keys), "left_anti"),
            overrides=False,
            based_on=version,
        )

    def upsert(self, df: DataFrame, based_on: int | None = None) -> DataFrame:
        """Upsert the rows by key and return them as read back from storage. Keys must be unique in ``df``.

        For rows derived from this table, pass the version that was read as ``based_on``. The commit fails if the
        table has changed since.
        """
        return self._add(
            df,
            overrides=True,
            based_on=self.version() if based_on is None else based_on,
        )

    def compact(self) -> None:
        """Compact each partition into one segment, so that a read is a plain scan of ``folders()``."""
        self._merge(
            self.version(),
            {
                partition: segments
                for partition, segments in self._live().items()
                if len(segments) > 1
            },
        )

    def folders(self) -> list[str]:
        """Return the paths of the active segments, oldest first."""
        return sorted(
            (self._root / segment.folder).path
            for segments in self._live().values()
            for segment in segments
        )

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _part(self) -> Column:
        period = (
            trunc(self.by_month, "month").cast("string")
            if self.by_month
            else lit("all")
        )
        return (
            concat_ws("_", period, series_bucket(self.buckets))
            if self.buckets > 1
            else period
        )

    def _live(self) -> dict[str, list[_Segment]]:
        manifest = versions.get_latest_commit(self._root) or {"months": {}}
        return {
            partition: [_Segment(*segment) for segment in segments]
            for partition, segments in manifest["months"].items()
        }

    def _add(self, df: DataFrame, overrides: bool, based_on: int) -> DataFrame:
        active, written = self._live(), self._write(df)
        for partition, segment in written.items():
            active[partition] = (
                [*active[partition], segment._replace(overrides=overrides)]
                if partition in active
                else [segment]
            )
        if written:
            self._commit(active, based_on)
        to_compact = {
            partition: _select_segments_to_compact(active[partition])
            for partition in written
            if len(active[partition]) >= self.max_folders
        }
        self._merge(based_on + 1, to_compact)
        return self._scan(list(written.values()))

    def _merge(self, based_on: int, to_compact: _Segments) -> None:
        """Compact the given segments into one per partition. They must be the latest segments of their partition."""
        if not to_compact:
            return
        active = self._live()
        for partition, segment in self._write(self._merged(to_compact)).items():
            older_segments = active[partition][: -len(to_compact[partition])]
            overrides = bool(older_segments) and any(
                source.overrides for source in to_compact[partition]
            )
            active[partition] = [*older_segments, segment._replace(overrides=overrides)]
        self._commit(active, based_on)

    def _write(self, df: DataFrame) -> dict[str, _Segment]:
        name = versions.new_folder_name(self._root)
        output_df = conform_to_schema(
            df, self.schema, f"the rows for {self.path}"
        ).withColumn(_PART, self._part())
        if self.buckets > 1:
            output_df = output_df.hint("rebalance", _PART).sortWithinPartitions(
                _PART, *self.keys
            )
        output_df.write.partitionBy(_PART).parquet((self._root / name).path)
        folders = [
            f"{name}/{child}"
            for child in (self._root / name).children()
            if child.startswith(_PART)
        ]
        return {
            folder.partition("=")[2]: _Segment(
                folder, (self._root / folder).size(), False
            )
            for folder in folders
        }

    def _commit(self, active: _Segments, based_on: int) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "keys": list(self.keys),
            "by_month": self.by_month,
        }
        versions.commit(
            self._root,
            {**metadata, "buckets": self.buckets, "months": active},
            after=based_on,
        )

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *[(self._root / segment.folder).path for segment in segments]
        )

    def _merged(self, segments_by_partition: _Segments) -> DataFrame:
        segments = [
            segment
            for partition_segments in segments_by_partition.values()
            for segment in partition_segments
        ]
        base_df = self._scan([segment for segment in segments if not segment.overrides])
        if not any(segment.overrides for segment in segments):
            return base_df
        updates_df = self._scan([segment for segment in segments if segment.overrides])
        # Folder numbers are zero-padded, so the latest write has the greatest file path.
        latest_df = updates_df.groupBy(*self.keys).agg(
            max_by(struct("*"), "_metadata.file_path").alias("_row")
        )
        return latest_df.select("_row.*").unionByName(
            base_df.join(updates_df, list(self.keys), "left_anti")
        )


def _select_segments_to_compact(segments: list[_Segment]) -> list[_Segment]:
    """Select the latest segments, skipping leading ones that are larger than all later segments combined.

    This avoids rewriting a large segment for small changes.
    """
    while len(segments) > 2 and segments[0].size > sum(
        segment.size for segment in segments[1:]
    ):
        segments = segments[1:]
    return segments
