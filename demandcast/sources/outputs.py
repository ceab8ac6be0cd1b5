"""Publish outputs that are fully overwritten on each run, as plain directories at fixed paths readable by any tool.

Each run writes to a staging directory and then swaps it in, so the target path never contains partial output and a
failed write leaves the previous output intact. Replaced outputs are archived in the sibling ``_replaced`` directory.
The swap takes two renames. A crash between them leaves the target missing until the next job that accesses the output
completes the swap.
"""

import datetime
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from demandcast.sources.files import (
    conform_to_schema,
    infer_format,
    create_local_dataframe,
    read_options,
    write_table,
)
from demandcast.sources.layout import (
    BUCKET,
    NO_FILTER,
    PARTITION_SCHEMA,
    Layout,
    PanelFilter,
)
from demandcast.sources.location import Location
from demandcast.sources.schemas import make_schema

# An output's sibling staging and archive directories, and the in-table journal of an unfinished update's renames.
STAGING = "_staging"
REPLACED = "_replaced"
JOURNAL = "_JOURNAL"
# Marker file inside an output that identifies the run that last wrote or updated it.
VERSION = "_VERSION"

_DESCRIPTION = "_DESCRIPTION"


@contextmanager
def replacing(spark: SparkSession, path: str, **facts) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` on success, with ``facts`` stored as its metadata.

    Raise ``FileExistsError`` if ``path`` contains anything other than a previously published output.
    """
    target = Location(spark, path)
    promote_pending_output(target)
    if any(target.children()) and not is_published(spark, path):
        raise FileExistsError(
            f"{path} holds something else than an earlier output; choose another location"
        )
    staging_dir = target.parent / STAGING / new_run_name(target)
    yield staging_dir.path
    (staging_dir / VERSION).create(staging_dir.name)
    (staging_dir / _DESCRIPTION).create(json.dumps(facts, ensure_ascii=False))
    staging_dir.move_to(_pending_location(target))
    promote_pending_output(target)


def new_run_name(target: Location) -> str:
    """Generate a unique name for a staging or archive directory of ``target``."""
    return f"{target.name}-{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a complete output exists at ``path``."""
    target = Location(spark, path)
    if not target.exists():
        promote_pending_output(target)
    return (target / _DESCRIPTION).exists()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read an output's metadata. Raise ``FileNotFoundError`` if no complete output exists."""
    if not is_published(spark, path):
        raise FileNotFoundError(f"nothing has been completely written to {path}")
    return json.loads((Location(spark, path) / _DESCRIPTION).read_text())


def version(root: Location) -> str | None:
    """Return the name of the run that last wrote or updated the output, or ``None`` if it is not recorded."""
    return (root / VERSION).read_text() if (root / VERSION).exists() else None


def publish_table(
    rows: DataFrame,
    path: str,
    schema: StructType | None = None,
    fmt: str | None = None,
    max_rows_per_file: int | None = None,
    layout: Layout | None = None,
    **facts,
) -> DataFrame:
    """Create or replace the table at ``path`` with ``rows``, enforcing ``schema`` if given, and read it back."""
    bucket_fields = [field for field in rows.schema if layout and field.name == BUCKET]
    data_schema = schema or make_schema(
        [field for field in rows.schema if field not in bucket_fields]
    )
    typed_df = conform_to_schema(
        rows, make_schema(data_schema, bucket_fields), f"the rows for {path}"
    )
    fmt = fmt or infer_format(path)
    metadata = {
        "schema": typed_df.schema[: len(data_schema)].jsonValue(),
        "format": fmt,
        "buckets": layout and layout.buckets,
    }
    with replacing(rows.sparkSession, path, **metadata, **facts) as staging_path:
        write_table(typed_df, staging_path, fmt, max_rows_per_file, layout)
    return read_published(rows.sparkSession, path)


def read_published(
    spark: SparkSession, path: str, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Read a published table with its stored schema, optionally applying a panel filter."""
    return PublishedTable.at(spark, path).read(selection)


@dataclass(frozen=True)
class PublishedTable:
    """A published table's location, storage metadata and ``version`` at lookup time."""

    root: Location
    schema: StructType
    format: str
    layout: Layout | None
    version: str | None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "PublishedTable":
        """Open the table at ``path``. Raise ``OSError`` if an update is unfinished, as data may be stale or missing."""
        root = Location(spark, path)
        # Read the version first so that it is never newer than the metadata or data read afterwards.
        table_version = version(root) if is_published(spark, path) else None
        metadata = read_metadata(spark, path)
        if (root / JOURNAL).exists():
            raise OSError(
                f"a change to {path} has not finished; if its job has stopped, run that job again"
            )
        buckets = metadata.get("buckets")
        return cls(
            root,
            StructType.fromJson(metadata["schema"]),
            metadata["format"],
            buckets and Layout(buckets),
            table_version,
        )

    def read(self, selection: PanelFilter = NO_FILTER) -> DataFrame:
        """Read the rows matching ``selection`` with a plain file scan, pruning partitions where possible."""
        if not self.layout:
            return selection.of(self._reader(self.schema).load(self.root.path))
        df = self._reader(make_schema(self.schema, PARTITION_SCHEMA)).load(
            self.root.path
        )
        return selection.of(df, self.layout).drop(*PARTITION_SCHEMA.names)

    def files(self) -> list[str]:
        """List data file paths relative to the table root. Planning any scan requires the same file listing."""
        depth = len(PARTITION_SCHEMA) + 1 if self.layout else 1
        return sorted(
            "/".join(file.split("/")[-depth:]) for file in self.read().inputFiles()
        )

    def read_parts(self, relative_paths: list[str]) -> DataFrame:
        """Read the given files or directories, with paths relative to the table root."""
        if not relative_paths:
            return create_local_dataframe(self.root.spark, [], self.schema)
        return self._reader(self.schema).load(
            [(self.root / relative_path).path for relative_path in relative_paths]
        )

    def _reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.root.spark.read.format(self.format)
            .options(**read_options(self.format))
            .schema(schema)
        )


def _pending_location(target: Location) -> Location:
    """Return the location for a complete output pending promotion. Moving an output there commits the run."""
    return target.parent / STAGING / f"{target.name}.ready"


def promote_pending_output(target: Location) -> None:
    """Move any pending committed output to ``target``. Updates made to the output it replaces would be lost."""
    pending_dir = _pending_location(target)
    if not pending_dir.exists():
        return
    if target.exists():
        target.move_to(target.parent / REPLACED / new_run_name(target))
    try:
        pending_dir.move_to(target)
    except OSError:
        # A concurrent job that found the target missing may have already promoted the output.
        if pending_dir.exists():
            raise
    target.spark.catalog.refreshByPath(target.path)
