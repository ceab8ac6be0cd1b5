"""File stream sources and query lifecycle management for streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandcast.sources.files import (
    source_read_options,
    infer_format,
    read_raw,
    require_columns,
)
from demandcast.sources.location import Location
from demandcast.sources.schemas import DATE
from demandcast.sources.stored_table import StoredTable
from demandcast.sources.workspace import is_local

# Returns the rows that a job has written so far.
Reader = Callable[[], DataFrame]

# Late rows must never be dropped, so state cannot expire and is kept on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Pace(NamedTuple):
    """Trigger settings for a streaming job.

    Without an ``interval``, the job processes all available data and stops. With one, such as "1 minute", it polls
    for new files at that interval until stopped. ``max_files`` limits the number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side step of its own. Without this one, all duplicates of a row that a
    faulty producer keeps resending would be shuffled to the same task, causing skew.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(list(keys))).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, however far apart the duplicates arrive. State holds one entry per distinct key."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


class StreamJob:
    """Manages the streaming queries that write to the tables in one output directory.

    Exiting the ``with`` block waits for the queries to terminate; if one fails, the others are stopped. Checkpoints
    are also stored in the output directory, so a restarted job resumes where it left off.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, trigger_config: Pace = AVAILABLE_NOW
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.pace = trigger_config
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            running = self.queries if exc_value is None else []
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def read(self, path: str, schema: StructType) -> DataFrame:
        """Read existing and newly arriving files at ``path`` as a stream with the given schema."""
        location = Location(self.spark, path)
        fmt = infer_format(path)
        if any(not name.startswith(("_", ".")) for name in location.children()):
            require_columns(read_raw(self.spark, path), schema.names, path)
        reader = (
            self.spark.readStream.format(fmt)
            .options(**source_read_options(self.spark, fmt))
            .schema(schema)
        )
        if self.pace.max_files:
            reader = reader.option("maxFilesPerTrigger", self.pace.max_files)
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        return reader.load(f"{path[:-1]}[{path[-1]}]" if location.is_file() else path)

    def table(
        self, name: str, schema: StructType, keys: Sequence[str], **partitioning
    ) -> StoredTable:
        """Return the stored table called ``name`` in the output directory.

        ``partitioning`` sets the layout of a new table, by default the month of the first date key, if any. An
        existing table keeps its original partitioning, since lookups would otherwise miss its rows.
        """
        path = f"{self.output_dir}/{name}"
        by_month = next((key for key in keys if schema[key].dataType == DATE), None)
        requested = StoredTable(
            self.spark, path, schema, keys, **{"by_month": by_month, **partitioning}
        )
        resolved = StoredTable.find(self.spark, path) or requested
        return replace(requested, by_month=resolved.by_month, buckets=resolved.buckets)

    def on_changes(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame], object]
    ) -> None:
        """Call ``handler`` with the new and updated rows of each micro-batch. The handler must be idempotent."""
        self._start(
            name,
            stream.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: handler(batch_df)
            ),
        )

    def upsert(self, name: str, stream: DataFrame, keys: Sequence[str]) -> Reader:
        """Upsert a streaming aggregate into a stored table, writing only the rows that change."""
        table = self.table(name, stream.schema, keys)
        self.on_changes(name, stream, table.upsert)
        return table.read

    def append(self, name: str, stream: DataFrame) -> Reader:
        """Append each row exactly once to a Parquet table."""
        path = f"{self.output_dir}/{name}"
        self._start(
            name,
            stream.writeStream.outputMode("append")
            .format("parquet")
            .option("path", path),
        )
        return lambda: self.spark.read.schema(stream.schema).parquet(path)

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.output_dir}/progress/{name}"
        ).trigger(**trigger)
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _default_settings(self.spark, settings):
            self.queries.append(writer.start())


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session, so that a query can copy them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
