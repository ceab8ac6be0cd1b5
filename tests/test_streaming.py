"""Check that streaming results match batch results despite out-of-order input, restarts and replayed micro-batches."""

import datetime
import time
import zlib
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error
from demandcast.operators.features import filter_complete_rows
from demandcast.operators.panel import CUTOFF, money_as_double, temporal_split
from demandcast.operators.revisions import REVISED_SALES_SCHEMA
from demandcast.sources import schemas
from demandcast.sources.files import SchemaError
from demandcast.streaming import forecasts
from demandcast.streaming.runtime import Pace, StreamJob, deduplicate_within_batches
from tests.helpers import (
    assert_same_rows,
    count_commits,
    day,
    run_sql,
    get_reference_sql,
    write_parquet,
)

NUM_CHUNKS = 3


def write_input_chunk(
    data_dir: Path, table: str, chunk_index: int, rows: list[tuple]
) -> None:
    write_parquet(
        data_dir / f"{table}.parquet" / f"{chunk_index}.parquet",
        schemas.INPUT_TABLES[table],
        rows,
    )


def delete_last_commits(output_dir: Path) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commit_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally(spark, plan, tables, tmp_path):
    """Run the plan after each input chunk, simulating one crash along the way.

    Check the final result against the reference SQL and return it.
    """
    for chunk_index in range(NUM_CHUNKS):
        for table, rows in tables.items():
            write_input_chunk(
                tmp_path / "data", table, chunk_index, rows[chunk_index::NUM_CHUNKS]
            )
        result_df = plan(spark, str(tmp_path / "data"), str(tmp_path / "out"))
        if chunk_index == 1:
            delete_last_commits(tmp_path / "out")
    assert_same_rows(result_df, run_sql(get_reference_sql(plan), tmp_path / "data"))
    return result_df


def test_running_job_picks_up_new_files(spark, tmp_path):
    source_dir = tmp_path / "forecasts.parquet"
    source_dir.mkdir()
    with StreamJob(
        spark, str(tmp_path / "out"), Pace("200 milliseconds", max_files=1)
    ) as job:
        read_output = forecasts.monitor_weekly_errors(
            job, job.read(str(source_dir), schemas.FORECASTS)
        )
        write_parquet(
            tmp_path / "staged", schemas.FORECASTS, [(day(1, CUTOFF), "a", 10, 0, 11)]
        )
        (tmp_path / "staged").rename(source_dir / "0.parquet")
        deadline = time.monotonic() + 120
        while read_output().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        job.stop()
    assert_same_rows(read_output(), [("a", CUTOFF, 1, 10, 11, 10.0, "over")])


def test_one_failing_query_stops_the_job(spark, awkward_dir, tmp_path):
    with pytest.raises(StreamingQueryException), StreamJob(
        spark, str(tmp_path), Pace("1 second")
    ) as job:
        stream_df = job.read(f"{awkward_dir}/forecasts.parquet", schemas.FORECASTS)
        job.append("healthy", stream_df)
        job.append("broken", stream_df.filter(raise_error("lost").isNull()))
    assert not spark.streams.active
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_source_with_missing_column_raises_schema_error(spark, awkward_dir, tmp_path):
    with pytest.raises(SchemaError, match="units"):
        StreamJob(spark, str(tmp_path)).read(
            f"{awkward_dir}/forecasts.parquet", schemas.SALES
        )


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates_df = spark.range(50_000, numPartitions=2).select(
        (col("id") % 3).alias("key")
    )
    remaining_keys = [
        row.key for row in deduplicate_within_batches(duplicates_df, ["key"]).collect()
    ]
    assert set(remaining_keys) == {0, 1, 2} and len(remaining_keys) < 30
