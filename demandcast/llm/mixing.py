"""Mix sources to target weights using hash-based sampling.

Each document gets a deterministic hash. A source contributes a number of full passes over its documents, plus the
documents whose hash is below a threshold. The threshold is found from histograms of size per hash bucket: the bucket
that reaches the target is subdivided until it contains a single document. Documents are never sorted, and each source
reduces to at most a few thousand aggregates regardless of its size.

Thresholds increase with the budget, so mixes for different budgets are nested: a small trial run uses a subset of the
full run's data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from demandcast.llm.frames import broadcast_if_small, restore_columns, stash_columns
from demandcast.operators.ordering import number_rows
from demandcast.sources.workspace import materialize

_HASH_BITS, _BUCKET_BITS = 60, 12
_PLAN_ROW_BYTES = 256


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` for each ``source`` and ``budget``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (null is treated as 0). It is scanned several times, so materialize
    it first. ``weights`` has ``source`` and ``weight``. Sources without a positive weight get no allocation, and null
    is a valid source. Each budget is a multiple of the total corpus size and is allocated by weight. Targets are capped
    at ``max_passes`` times the source size, and the excess is redistributed. The sampled size differs from the target
    by at most half of one document.
    """
    combined = docs.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    totals = combined.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size"),
        greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
    )
    totals = materialize(
        totals.withColumn("most", col("source_size") * float(max_passes))
    )
    budgets = sorted(set(map(float, budgets)))
    scales = map_from_arrays(
        lit(budgets),
        lit([_solve_size_per_weight(totals, budget) for budget in budgets]),
    )
    targets = totals.select("*", explode(scales).alias("budget", "level")).select(
        "source",
        "budget",
        "source_size",
        least("most", col("level") * col("weight")).alias("target"),
    )
    targets = targets.withColumn(
        "passes", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )

    remaining_size = (col("target") - col("passes") * col("source_size")).alias(
        "wanted"
    )
    searches = targets.select(_source_key(), "budget", remaining_size).filter(
        col("wanted") > 0
    )
    hashes = docs.filter(col("size") > 0).select(
        _source_key(), _sampling_hash(lit(seed)).alias("draw"), "size"
    )
    plan = targets.select("*", _source_key()).join(
        _find_thresholds(hashes, searches), ["key", "budget"], "left"
    )
    return materialize(
        plan.fillna(0, "threshold").select(
            *targets.columns, "threshold", lit(seed).alias("seed")
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each document's source, and its number of ``copies`` in the mix.

    Sampling depends only on ``doc_id`` and ``source``, so reruns are deterministic. Rows with the same ID, including
    null, are sampled together. Sources missing from the plan get zero copies. All rows and all other columns are
    preserved. Existing columns with the same names as the outputs are overwritten.
    """
    budget_plan = (
        plan.filter(col("budget") == budget).select(_source_key(), "*").drop("source")
    )
    budget_plan = broadcast_if_small(budget_plan, budget_plan.count() * _PLAN_ROW_BYTES)
    joined = (
        stash_columns(docs, "doc_id", "source")
        .select("*", _source_key())
        .join(budget_plan, "key", "left")
    )
    copies = col("passes") + (_sampling_hash(col("seed")) < col("threshold")).cast(
        "int"
    )
    joined = joined.withColumn("copies", coalesce(copies, lit(0)).cast("int"))
    return restore_columns(joined, docs, "source_size", "target", "copies")


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = sequence(lit(0), col("copies") - 1)
    return mixed_docs.filter(col("copies") > 0).withColumn(
        "copy", explode(copy_indices)
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit(list(map(float, pattern)))[
        ((col("place") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key, since null struct fields compare as equal."""
    return struct("source").alias("key")


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("long")), 64 - _HASH_BITS
    )


def _solve_size_per_weight(totals: DataFrame, budget: float) -> float:
    """Solve for the size per unit of weight at which the targets, each capped at ``most``, exhaust the budget."""
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (col("most") > scale * col("weight"))
        is_capped = (col("weight") > 0) & ~is_uncapped
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        uncapped_weight = F.sum(when(is_uncapped, col("weight")))
        n_uncapped, weight, size = totals.agg(
            count_if(is_uncapped), uncapped_weight, remaining_budget
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return scale
        scale = max(scale, size / weight)
        prev_n_uncapped = n_uncapped


def _find_thresholds(hashes: DataFrame, searches: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` per ``key`` and ``budget`` that brings the sampled size closest to ``wanted``."""
    estimated_bytes = searches.count() * _PLAN_ROW_BYTES
    searches = searches.withColumn("bucket", lit(0).cast("long"))
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        boundaries = broadcast_if_small(
            searches.select("key", "bucket", "budget", "wanted"), estimated_bytes
        )
        candidates = hashes.withColumn("bucket", shiftright("draw", shift)).join(
            boundaries, ["key", "bucket"]
        )
        searches = materialize(_boundary_buckets(candidates, shift - _BUCKET_BITS))
        if not searches.filter(col("lowest") < col("highest")).count():
            break
    include_boundary = 2 * col("wanted") >= col("size")
    return searches.select(
        "key",
        "budget",
        (col("lowest") + include_boundary.cast("long")).alias("threshold"),
    )


def _boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Return the sub-bucket containing each threshold, with ``wanted`` set to the size still needed from it."""
    histogram = candidates.groupBy(
        "key", "budget", "wanted", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    ) - col("size")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_size)
    return remaining.filter((col("wanted") > 0) & (col("wanted") <= col("size")))
