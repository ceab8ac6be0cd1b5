"""Write, read and incrementally refresh the feature table.

The table is stored as plain files that any tool can read, along with its ``FeatureSpec``, so readers only need a path.
"""

import datetime
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub

from demandcast.operators import revisions
from demandcast.operators.encoding import build_vocabulary
from demandcast.operators.features import (
    STANDARD_FEATURES,
    FeatureSpec,
    get_recompute_start_dates,
    recompute_affected_features,
    build_sorted_features,
)
from demandcast.operators.panel import CUTOFF, SERIES_DAY_KEYS
from demandcast.sources import outputs
from demandcast.sources.copy_on_write import finish_interrupted_change, upsert_published
from demandcast.sources.layout import NO_FILTER, Layout, PanelFilter, SeriesStartDates
from demandcast.sources.location import Location
from demandcast.sources.schemas import INT, SALES_REVISIONS, make_schema
from demandcast.sources.stored_table import StoredTable
from demandcast.sources.workspace import materialize

# Lookback days per required row. Series with a row at least every other day are refreshed without scanning older months.
_DAYS_PER_ROW = 2

# Series names may contain newlines, so the CSV files are not splittable. This caps each file at about 90 MB.
CSV_FILE_ROWS = 250_000


def with_departments(
    series_params: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> FeatureSpec:
    """Return a copy of the spec with a one-hot indicator for each department in ``series_params``."""
    return replace(
        spec, departments=tuple(build_vocabulary(series_params, "department"))
    )


def write_features(
    panel: DataFrame,
    series_params: DataFrame,
    path: str,
    fmt: str = "parquet",
    spec: FeatureSpec = STANDARD_FEATURES,
    layout: Layout | None = None,
    has_resends: bool = False,
) -> DataFrame:
    """Build features from the panel, overwrite the feature table and return the stored result.

    Rows are sorted by series and date across all files, or within each partition if ``layout`` is given. Extra panel
    columns are stored after the features. Set ``has_resends`` to deduplicate redelivered rows.
    """
    spec = with_departments(series_params, spec)
    sorted_features = build_sorted_features(
        panel, series_params, spec, layout, has_resends
    )
    features, schema = _to_storage_format(sorted_features, spec, fmt), spec.table_schema
    if fmt == "csv":
        schema = make_schema(
            schema[:-1], **dict.fromkeys(_flat_indicator_names(spec), INT)
        )
    schema = make_schema(
        schema, [field for field in panel.schema if field.name not in schema.names]
    )
    metadata = {"spec": spec.to_dict(), "build": uuid.uuid4().hex}
    rows_per_file = CSV_FILE_ROWS if fmt == "csv" else None
    return outputs.publish_table(
        features, path, schema, fmt, rows_per_file, layout, **metadata
    )


def has_features(spark: SparkSession, path: str) -> bool:
    """Return whether a feature table has been completely written to ``path``."""
    return outputs.is_published(spark, path)


def read_features(
    spark: SparkSession, path: str, selection: PanelFilter = NO_FILTER
) -> tuple[DataFrame, FeatureSpec]:
    """Read the feature table with an optional filter. Return the features, in the spec's schema, and the spec."""
    return _from_storage_format(
        outputs.read_published(spark, path, selection),
        outputs.read_metadata(spark, path),
    )


def read_feature_files(
    spark: SparkSession, path: str, files: list[str]
) -> tuple[DataFrame, FeatureSpec]:
    """Return the features in the given files, and their spec. File paths are relative to the table root."""
    return _from_storage_format(
        outputs.PublishedTable.at(spark, path).read_parts(files),
        outputs.read_metadata(spark, path),
    )


def read_split(
    spark: SparkSession, path: str, cutoff: datetime.date = CUTOFF
) -> tuple[DataFrame, DataFrame, FeatureSpec]:
    """Return the training features (before the cutoff), the test features (on or after it) and their spec.

    Each split scans only the months it covers.
    """
    (train, spec), (test, _) = (
        read_features(spark, path, PanelFilter(**{bound: cutoff}))
        for bound in ("before", "since")
    )
    return train, test, spec


def refresh_features(
    incoming_revisions: DataFrame, series_params: DataFrame, path: str
) -> DataFrame:
    """Incrementally apply sales revisions to a feature table and return the changed rows.

    Only revised series are recomputed, starting shortly before their earliest revised date and using the sales stored
    in the table. Only files or partitions with changed rows are rewritten. The active revision for each day is tracked
    in ``_revisions`` next to the table, so revisions may arrive out of order, across runs or more than once. Rebuilding
    the table resets that state. If two refreshes run concurrently, one fails and can be retried.
    """
    spark = incoming_revisions.sparkSession
    finish_interrupted_change(spark, path)
    base_version = outputs.PublishedTable.at(spark, path).version
    metadata = outputs.read_metadata(spark, path)
    latest_revisions = materialize(revisions.get_latest_revisions(incoming_revisions))
    revision_table = _upsert_active_revisions(
        latest_revisions,
        Location(spark, path).parent / "_revisions" / metadata["build"],
        metadata["buckets"],
    )

    # Use the whole batch, including revisions already recorded, so that a retry completes an interrupted run.
    start_dates = materialize(
        latest_revisions.groupBy("series").agg(F.min("ds").alias("since"))
    )
    active_revisions = SeriesStartDates(start_dates).of(
        revision_table.read(parts_of=latest_revisions)
    )
    spec = FeatureSpec.from_dict(metadata["spec"])
    history = _read_lookback_history(start_dates, series_params, path, spec)
    changes = materialize(
        recompute_affected_features(history, active_revisions, series_params, spec)
    )
    upsert_published(
        _to_storage_format(changes, spec, metadata["format"]), path, base_version
    )
    return changes


def _upsert_active_revisions(
    latest_revisions: DataFrame, location: Location, buckets: int | None
) -> StoredTable:
    """Upsert newer revisions into the active revisions table and return the table.

    An existing table keeps its bucket count even if the feature table is rebucketed.
    """
    spark, path = location.spark, location.path
    table = StoredTable.find(spark, path) or StoredTable(
        spark, path, SALES_REVISIONS, SERIES_DAY_KEYS, buckets=buckets or 1
    )
    base_version = table.version()
    table.upsert(
        revisions.filter_newer_revisions(
            latest_revisions, table.read(parts_of=latest_revisions)
        ),
        base_version,
    )
    return table


def _read_lookback_history(
    start_dates: DataFrame, series_params: DataFrame, path: str, spec: FeatureSpec
) -> DataFrame:
    """Read the history needed to recompute each series from its start date.

    The weeks before that date are scanned first to determine how far back to read.
    """
    spark = start_dates.sparkSession
    lookback_starts = start_dates.withColumn(
        "since", date_sub("since", _DAYS_PER_ROW * spec.depth)
    )
    recent_history, _ = read_features(
        spark, path, PanelFilter(series=SeriesStartDates(lookback_starts))
    )
    recompute_starts = materialize(
        get_recompute_start_dates(recent_history, start_dates, series_params, spec)
    )
    history, _ = read_features(
        spark, path, PanelFilter(series=SeriesStartDates(recompute_starts))
    )
    return history


def _from_storage_format(
    stored_df: DataFrame, metadata: dict
) -> tuple[DataFrame, FeatureSpec]:
    spec = FeatureSpec.from_dict(metadata["spec"])
    if metadata["format"] == "csv":
        stored_df = stored_df.withColumn(
            "cat", array(*_flat_indicator_names(spec)).cast("array<int>")
        )
    return stored_df.select(*spec.table_schema.names), spec


def _to_storage_format(features: DataFrame, spec: FeatureSpec, fmt: str) -> DataFrame:
    indicator_names = _flat_indicator_names(spec) if fmt == "csv" else []
    return features.withColumns(
        {name: col("cat")[index] for index, name in enumerate(indicator_names)}
    )


def _flat_indicator_names(spec: FeatureSpec) -> list[str]:
    """Return one indexed column name per element of ``cat``, since CSV does not support arrays."""
    return [f"cat_{index}" for index in range(len(spec.departments))]
