"""Calendar, history and department features. To avoid target leakage, none uses same-day or future sales."""

import datetime
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    expr,
    first,
    get,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from demandcast.functions import dates
from demandcast.functions.columns import ColumnOrName
from demandcast.operators import windows
from demandcast.operators.encoding import indicator_names, one_hot
from demandcast.operators.panel import (
    CUTOFF,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    drop_incomplete,
    deduplicate,
    series_window,
    split_label,
    union_panels,
    with_next_day,
)
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.sources.files import require_columns
from demandcast.sources.layout import BUCKET, ROWS_PER_TASK, Layout
from demandcast.sources.schemas import DOUBLE, INT, LONG, SALES, make_schema

CALENDAR_FEATURES = make_schema(
    dow=INT,
    month=INT,
    iso_week=INT,
    dom=INT,
    quarter=INT,
    is_weekend=INT,
    month_sin=DOUBLE,
    month_cos=DOUBLE,
    dow_sin=DOUBLE,
    dow_cos=DOUBLE,
    is_holiday=INT,
)


@dataclass(frozen=True)
class FeatureSpec:
    """Defines the features and their order. Stored with every feature table and model."""

    lags: tuple[int, ...] = windows.LAGS
    unit_windows: tuple[int, ...] = windows.WINDOWS
    diffs: tuple[int, ...] = windows.DIFFS
    revenue_windows: tuple[int, ...] = windows.REVENUE_WINDOWS
    holidays: tuple[dates.Holiday, ...] = dates.HOLIDAYS
    departments: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if (
            min(
                (*self.lags, *self.unit_windows, *self.diffs, *self.revenue_windows),
                default=1,
            )
            < 1
        ):
            raise ValueError(
                "a feature must look back at least one row, or it would leak the target"
            )
        if 1 in self.unit_windows:
            raise ValueError(
                "a window of units needs two rows to have a deviation; use a lag instead"
            )

    @property
    def depth(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max(
            (
                *self.lags,
                *self.unit_windows,
                *self.revenue_windows,
                *(k + 1 for k in self.diffs),
                1,
            )
        )

    @property
    def rolling(self) -> list[windows.RollingSpec]:
        """The specs for all rolling statistics of units and revenue."""
        return windows.unit_windows(self.unit_windows) + windows.revenue_windows(
            self.revenue_windows
        )

    @property
    def history_schema(self) -> StructType:
        """The schema of the features derived from preceding rows."""
        rolling_specs = windows.unit_windows(self.unit_windows)
        return make_schema(
            **{f"lag_{k}d": LONG for k in self.lags},
            **{
                rolling.name: LONG if rolling.stat in ("max", "min") else DOUBLE
                for rolling in rolling_specs
            },
            **{f"diff_{k}d": LONG for k in self.diffs},
            trend_idx=LONG,
            **{
                rolling.name: DOUBLE
                for rolling in windows.revenue_windows(self.revenue_windows)
            },
        )

    @property
    def table_schema(self) -> StructType:
        """The feature table schema: sales columns, features and the department indicators ``cat``."""
        return make_schema(
            SALES, CALENDAR_FEATURES, self.history_schema, cat=ArrayType(INT)
        )

    @property
    def columns(self) -> list[str]:
        """The feature column names, excluding ``cat``."""
        return CALENDAR_FEATURES.names + self.history_schema.names

    @property
    def input_names(self) -> list[str]:
        """The name of each element in the array returned by ``select_features``."""
        return self.columns + indicator_names(self.departments)

    @property
    def longest_means(self) -> list[windows.RollingSpec]:
        """The longest-window rolling means of units and revenue. If these are non-null, all rolling statistics are."""
        longest_units = sorted(self.unit_windows)[-1:]
        longest_revenue = sorted(self.revenue_windows)[-1:]
        return windows.unit_windows(longest_units, ["mean"]) + windows.revenue_windows(
            longest_revenue
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureSpec":
        fields = {name: tuple(values) for name, values in data.items()}
        return cls(
            **{
                **fields,
                "holidays": tuple(dates.Holiday(*entry) for entry in data["holidays"]),
            }
        )


STANDARD_FEATURES = FeatureSpec()


def calendar_features(
    ds: ColumnOrName = "ds", spec: FeatureSpec = STANDARD_FEATURES
) -> dict[str, Column]:
    """Return the ``CALENDAR_FEATURES`` expressions for a date, keyed by column name."""
    parts = dates.calendar_parts(ds)
    month_sin, month_cos = dates.cyclic_encoding(parts["month"], 12)
    dow_sin, dow_cos = dates.cyclic_encoding(parts["dow"], 7)
    return {
        **parts,
        "is_weekend": dates.weekend_flag(ds),
        "month_sin": month_sin,
        "month_cos": month_cos,
        "dow_sin": dow_sin,
        "dow_cos": dow_cos,
        "is_holiday": dates.holiday_flag(ds, spec.holidays),
    }


def history_features(
    panel: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the columns of ``spec.history_schema`` to a panel."""
    return (
        panel.transform(windows.rolling_features, spec.rolling, keys)
        .transform(windows.lag_features, spec.lags, keys)
        .transform(windows.lagged_diffs, spec.diffs, keys)
        .transform(windows.trend_index, keys)
        .select(*panel.columns, *spec.history_schema.names)
    )


def with_department(df: DataFrame, series_params: DataFrame) -> DataFrame:
    """Add each series' ``department``, or null if the series is missing from ``series_params``."""
    return df.join(series_params.select("series", "department"), "series", "left")


def build_features(
    panel: DataFrame, spec: FeatureSpec, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add all features to a panel, replacing ``department`` with its one-hot encoding ``cat``.

    The ``department`` column is required only if the spec lists departments.
    """
    passthrough_cols = [name for name in panel.columns if name != "department"]
    department = col("department") if spec.departments else lit(None)
    return (
        history_features(panel, spec, keys)
        .withColumns(
            {
                **calendar_features("ds", spec),
                "cat": one_hot(department, spec.departments),
            }
        )
        .select(*passthrough_cols, *spec.columns, "cat")
    )


def build_sorted_features(
    panel: DataFrame,
    series_params: DataFrame,
    spec: FeatureSpec,
    layout: Layout | None = None,
    has_duplicates: bool = False,
) -> DataFrame:
    """Build all features in a single shuffle, either globally sorted by series and date or bucketed by ``layout``.

    Range partitioning or bucketing by series satisfies the windows' required distribution, just as hash partitioning
    does. To avoid a join, departments are unioned in before the shuffle as null-dated rows that sort first.

    If ``has_duplicates`` is set, deduplication reuses the same shuffle. It runs beforehand in a separate shuffle only
    if a series, including its duplicates, exceeds ``ROWS_PER_TASK`` rows.
    """
    series_counts = panel.groupBy(*SERIES_KEYS).count()
    n_rows, max_series_rows = (
        size or 0 for size in series_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if has_duplicates and max_series_rows > ROWS_PER_TASK:
        return build_sorted_features(deduplicate(panel), series_params, spec, layout)
    validated_df = panel.withColumn(
        "ds", coalesce("ds", raise_error("a sales row has no date"))
    )
    combined_df = union_panels(
        validated_df, series_params.select("series", "department")
    )
    keys = (BUCKET, *SERIES_KEYS) if layout else SERIES_KEYS
    partitioned_df = (
        layout.deal(combined_df, n_rows)
        if layout
        else _range_partition_by_series(combined_df, n_rows)
    )
    if has_duplicates:
        partitioned_df = deduplicate(partitioned_df, (*keys, "ds"))
    department = first("department").over(
        series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    sales = partitioned_df.withColumn("department", department).filter(
        col("ds").isNotNull()
    )
    return build_features(sales, spec, keys).sortWithinPartitions(*keys, "ds")


def _range_partition_by_series(df: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition by series, sizing the partitions of large inputs by row count.

    Sales rows are narrow, so sizing by bytes would put too many rows in each partition and cause straggler tasks.
    """
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if n_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartitionByRange(*SERIES_KEYS)
    return df.repartitionByRange(n_partitions, *SERIES_KEYS)


def features_from_trailing_values(spec: FeatureSpec) -> dict[str, Column]:
    """Build next-day history features, except ``trend_idx``, from arrays of trailing ``units`` and ``revenue``."""
    latest_units = element_at("units", -1)
    return {
        **{f"lag_{k}d": element_at("units", -k) for k in spec.lags},
        **{
            f"diff_{k}d": latest_units - element_at("units", -1 - k) for k in spec.diffs
        },
        **{
            rolling.name: windows.rolling_stat_from_array(rolling)
            for rolling in spec.rolling
        },
    }


def get_recompute_start_dates(
    recent_features: DataFrame,
    first_restated_dates: DataFrame,
    series_params: DataFrame,
    spec: FeatureSpec,
) -> DataFrame:
    """Return the date (``since``) from which stored features must be read to recompute each restated series.

    ``recent_features`` holds each series' stored rows from some date before its entry in ``first_restated_dates``.
    These provide enough lookback if they start at the series' first row or include ``spec.depth`` rows before the
    first restated date. Otherwise, or if the series has changed department, ``since`` is null and the full history
    is required.
    """
    history_summary = recent_features.groupBy("series").agg(
        F.slice(sort_array(collect_list("ds")), 1, spec.depth).alias("_earliest"),
        F.min("trend_idx").alias("_skipped"),
        first("cat").alias("_cat"),
    )
    joined_df = with_department(first_restated_dates, series_params).join(
        history_summary, "series", "left"
    )
    has_lookback = (col("_skipped") == 0) | (
        get("_earliest", spec.depth - 1) < col("since")
    )
    is_same_department = col("_cat") == one_hot("department", spec.departments)
    return joined_df.select(
        "series",
        when(has_lookback & is_same_department, get("_earliest", 0)).alias("since"),
    )


def recompute_affected_features(
    stored_df: DataFrame,
    restated_df: DataFrame,
    series_params: DataFrame,
    spec: FeatureSpec,
) -> DataFrame:
    """Recompute the feature rows affected by upserting ``restated_df`` into ``stored_df``.

    An updated row affects the next ``spec.depth`` rows, and an inserted row shifts all later ones. Affected rows are
    identified from the sales columns, so only two stored features are read: ``cat``, to detect department changes, and
    ``trend_idx``, so that ``stored_df`` only needs the history from ``get_recompute_start_dates`` onwards.
    """
    values = struct("units", "avg_price", "revenue")
    joined_df = stored_df.select(
        *SERIES_DAY_KEYS,
        values.alias("_old"),
        struct("cat", "trend_idx").alias("_stored"),
    ).join(
        restated_df.select(*SERIES_DAY_KEYS, values.alias("_new")),
        list(SERIES_DAY_KEYS),
        "full",
    )
    sales = joined_df.withColumn("_now", coalesce("_new", "_old")).select(
        "ds",
        "series",
        "_now.*",
        "_stored",
        col("_old").isNull().alias("_added"),
        (col("_now") != col("_old")).alias("_changed"),
    )
    cumulative_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    last_change_idx = F.max(when(col("_changed"), col("trend_idx"))).over(
        cumulative_window
    )
    is_affected = (
        bool_or("_added").over(cumulative_window)
        | (col("trend_idx") - last_change_idx <= spec.depth)
        | (col("cat") != col("_stored.cat"))
    )
    trend_offset = coalesce(first("_stored.trend_idx").over(cumulative_window), lit(0))
    recomputed_df = build_features(
        with_department(repartition_by_keys(sales), series_params), spec
    )
    flagged_df = recomputed_df.withColumns(
        {"_affected": is_affected, "trend_idx": col("trend_idx") + trend_offset}
    )
    return flagged_df.filter("_affected").select(*spec.table_schema.names)


def next_day_features(
    panel: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute history features for the day after each series' last row. Other columns are copied from that row."""
    return (
        history_features(with_next_day(panel, keys=keys), spec, keys)
        .filter("is_next")
        .drop("is_next")
    )


def filter_complete_rows(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep rows with no nulls: those past the warm-up period and unaffected by missing sales.

    Spark re-evaluates expressions used in a filter, so null checks implied by other columns are skipped.
    """
    implied_non_null = {
        rolling.name for rolling in spec.rolling if rolling not in spec.longest_means
    }
    implied_non_null.update(CALENDAR_FEATURES.names, ["cat"])
    return drop_incomplete(
        features, [name for name in features.columns if name not in implied_non_null]
    )


def filter_complete_days(
    panel: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Keep the panel rows whose features would be complete, without computing the full feature set."""
    partial_features = (
        panel.transform(windows.rolling_features, spec.longest_means, keys)
        .transform(windows.lag_features, spec.lags, keys)
        .transform(windows.lagged_diffs, spec.diffs, keys)
    )
    return drop_incomplete(partial_features).select(*panel.columns)


def select_features(features: DataFrame, spec: FeatureSpec) -> Column:
    """Assemble each row's model inputs into an array of doubles, ordered as in ``spec.input_names``.

    Inputs are selected by name, so the date and same-day units, price and revenue cannot leak into the model.
    """
    require_columns(
        features,
        spec.columns + (["cat"] if spec.departments else []),
        "the model's input",
    )
    numeric_features = expr(f"CAST(array({', '.join(spec.columns)}) AS array<double>)")
    if not spec.departments:
        return numeric_features
    error_message = f"cat must have one entry for each of the model's {len(spec.departments)} departments"
    indicators = when(F.size("cat") == len(spec.departments), col("cat")).otherwise(
        raise_error(error_message)
    )
    return concat(numeric_features, indicators.cast("array<double>"))


def training_matrix(
    features: DataFrame, spec: FeatureSpec, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return ``split``, ``target`` and ``inputs`` for each complete row, with input ``names`` as column metadata."""
    return filter_complete_rows(features, spec).select(
        "series",
        "ds",
        split_label(cutoff).alias("split"),
        col("units").alias("target"),
        select_features(features, spec).alias(
            "inputs", metadata={"names": spec.input_names}
        ),
    )


def split_summary(df: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Return the date range, row count and series count of the training and test splits."""
    return df.groupBy(split_label(cutoff).alias("split")).agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        count("*").alias("n_rows"),
        count_distinct("series").alias("n_series"),
    )
