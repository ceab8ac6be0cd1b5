"""Line-level deduplication: lines that appear on many distinct sites are removed as boilerplate.

Distinct sites are counted because raw occurrence counts would also flag a poem's refrain or site-specific wording.
A HyperLogLog sketch per line keeps the aggregation state small and mergeable regardless of line frequency.
Lines whose estimate is too close to the threshold to be reliable are recounted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from demandcast.llm import text
from demandcast.llm.frames import (
    with_columns_evaluated_once,
    materialize_lookup_table,
    restore_columns,
    stash_columns,
)
from demandcast.sources.workspace import materialize

MIN_SITES = 8

# Estimates within this many sketch standard errors of the threshold are recounted exactly.
_SKETCH_TRUST_THRESHOLD = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are compared after trimming whitespace. Blank lines are always kept, and retained lines keep their order and
    exact content. Null text stays null and has zero lines. All null sites count as one site, and duplicate rows do not
    increase the site count. ``doc_id`` may be null or non-unique.

    By default, every copy of a page mirrored on that many sites loses all its lines. With ``spare_mirrors``, a document
    that would have no words left is unchanged, so that downstream document deduplication can keep one copy.

    All rows and other columns are preserved; existing ``n_lines`` and ``n_removed`` columns are replaced.
    Detection shuffles only hashes. Texts are shuffled at most once, to join with the line positions to remove.
    """
    hashed = materialize(hash_lines(docs, site_col))
    occurrences = hashed.select(
        "key", "site", posexplode("lines").alias("place", "line")
    ).dropna(subset="line")
    boilerplate_lines = count_sites_per_line(occurrences, min_sites).filter(
        col("n_sites") >= min_sites
    )
    matches = occurrences.join(
        materialize_lookup_table(boilerplate_lines.select("line"), row_bytes=32),
        "line",
        "left_semi",
    )
    removals = matches.groupBy("key").agg(collect_set("place").alias("removed"))

    joined_df = (
        stash_columns(docs, "doc_id", "text")
        .withColumn("key", _row_key())
        .join(removals, "key", "left")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    joined_df = with_columns_evaluated_once(
        joined_df, lines=text.lines(col("text")), cleaned=cleaned_text
    )
    is_edited = (
        text.has_word(col("cleaned")) if spare_mirrors else col("cleaned").isNotNull()
    )
    output_columns = {
        "text": when(is_edited, col("cleaned")).otherwise(col("text")),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "n_removed": when(is_edited, array_size("removed")).otherwise(0).cast("long"),
    }
    return restore_columns(joined_df.withColumns(output_columns), docs, *output_columns)


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return each document's join ``key``, hashed ``site`` and hashed ``lines``. Blank lines map to null."""

    def hash_line(line: Column) -> Column:
        return when(text.has_word(line), xxhash64(btrim(line, lit(text.WHITE_SPACE))))

    return docs.select(
        _row_key().alias("key"),
        xxhash64(site_col).alias("site"),
        transform(text.lines(col("text")), hash_line).alias("lines"),
    )


def count_sites_per_line(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Count distinct ``site`` values for each ``line`` that may reach ``min_sites``.

    Returns ``line``, ``n_sites`` and ``is_exact``. Estimates near the threshold are recounted exactly, which is cheap
    because those lines have only about ``min_sites`` sites.
    """
    margin = math.ceil(
        min_sites * _SKETCH_TRUST_THRESHOLD * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    estimates = materialize(
        occurrences.groupBy("line")
        .agg(estimate)
        .filter(col("n_sites") >= min_sites - margin)
    )

    is_borderline = col("n_sites") <= min_sites + margin
    borderline_lines = materialize_lookup_table(
        estimates.filter(is_borderline).select("line"), row_bytes=32
    )
    grouped_by_line = occurrences.join(borderline_lines, "line", "left_semi").groupBy(
        "line"
    )
    exact_counts = grouped_by_line.agg(
        count_distinct("site").alias("n_sites"), lit(True).alias("is_exact")
    )
    return exact_counts.unionByName(
        estimates.filter(~is_borderline).withColumn("is_exact", lit(False))
    )


def _row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash.

    The hash distinguishes rows that share an id, and the id avoids skew from duplicate texts. Struct fields are compared
    null-safely in joins.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))
