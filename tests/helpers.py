"""Helpers for building small test tables and comparing results."""

import datetime
import inspect
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from demandcast.sources import schemas, versions
from demandcast.sources.files import create_local_dataframe
from demandcast.sources.location import Location

START = datetime.date(2022, 1, 1)

# Disable automatic broadcast joins and partition coalescing so that queries are planned as for large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Rows = DataFrame | pa.Table


def day(offset: int, start: datetime.date = START) -> datetime.date:
    return start + datetime.timedelta(days=offset)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    return create_local_dataframe(
        spark,
        list(rows),
        DataType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def make_sales_rows(
    units: Mapping[str, Sequence[int | None]], start: datetime.date = START
) -> list[tuple]:
    """Build sales rows for consecutive days at a unit price of 2.50."""
    return [
        (
            day(offset, start),
            series,
            units_sold,
            2.5,
            None if units_sold is None else units_sold * Decimal("2.50"),
        )
        for series, history in units.items()
        for offset, units_sold in enumerate(history)
    ]


def make_sales_df(
    spark: SparkSession, units: Mapping[str, Sequence[int | None]], start=START
) -> DataFrame:
    return make_df(spark, schemas.SALES, make_sales_rows(units, start))


def write_parquet(path: Path, schema: StructType, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def collect_tuples(rows: Rows) -> list[tuple]:
    return list(zip(*[values.to_pylist() for values in _to_arrow(rows).columns]))


def collect_column(df: DataFrame, name: str, order: str = "ds") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: Rows, expected: Rows | list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = _to_arrow(actual)
    if isinstance(expected, list):
        assert all(
            len(row) == actual.num_columns for row in expected
        ), actual.column_names
        expected = pa.Table.from_pylist(
            [dict(zip(actual.column_names, row)) for row in expected], actual.schema
        )
    actual, expected = _sorted(actual), _sorted(_to_arrow(expected))
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatches = _differing_rows(
            actual[name].combine_chunks(), expected[name].combine_chunks(), tolerance
        )
        assert not len(mismatches), (
            name,
            collect_tuples(actual.take(mismatches[:1])),
            collect_tuples(expected.take(mismatches[:1])),
        )


def get_reference_sql(plan: Callable) -> str | None:
    """Return the plan's reference SQL from its module, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)


def count_commits(spark: SparkSession, path: Path) -> int:
    """Return the number of commits to the stored table at ``path``."""
    return versions.count(Location(spark, str(path)))


@contextmanager
def failing_renames(monkeypatch: pytest.MonkeyPatch, first: int) -> Iterator[None]:
    """Fail every rename from zero-based call index ``first`` onward, and assert that the block raises that error."""
    call_counter = count()
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> None:
        if next(call_counter) >= first:
            raise OSError("storage is away")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        patch.setattr(Location, "move_to", failing_move_to)
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(rows: Rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sorted(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _differing_rows(a: pa.Array, b: pa.Array, tolerance: float) -> np.ndarray:
    if a.equals(b):
        return np.array([], dtype=int)
    if pa.types.is_list(a.type) and a.value_lengths().equals(b.value_lengths()):
        return a.value_parent_indices().to_numpy()[
            _differing_rows(a.flatten(), b.flatten(), tolerance)
        ]
    if pa.types.is_floating(a.type):
        is_close = np.isclose(
            np.asarray(a), np.asarray(b), rtol=tolerance, atol=tolerance, equal_nan=True
        )
        return np.flatnonzero(
            ~is_close | (np.asarray(a.is_null()) != np.asarray(b.is_null()))
        )
    return np.flatnonzero([x != y for x, y in zip(a.to_pylist(), b.to_pylist())])
