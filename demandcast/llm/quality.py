"""Quality filtering with heuristic rules, followed by robust outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    to_json,
    when,
)

from demandcast.llm.frames import with_columns_evaluated_once, materialize_lookup_table
from demandcast.llm.mcd import ESTIMATE_BYTES, Mcd
from demandcast.llm.text_statistics import text_statistics
from demandcast.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Feature expressions, transformed to be roughly normal, mapped to their typical standard deviation in ordinary prose.
# These priors matter only when the corpus is too small to estimate its own variance. Length is deliberately excluded:
# a long document is an outlier, but not a low-quality one.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_marks / word_chars)": 0.02,
    "sqrt(n_capitals / word_chars)": 0.02,
    "ln(n_distinct_words) / ln(n_words)": 0.02,
    "ln(n_words / n_lines)": 0.5,
}

# Ridge regularisation that keeps covariance matrices invertible, as a fraction of the standard deviations above.
RIDGE = 0.01

# Prior weight of the parent group, in documents, when shrinking a group's centre and its covariance. Covariance needs
# far more data to estimate.
PRIOR_DOCUMENTS = (3, 50)

# For normally distributed features, 1 point in 10,000 exceeds distance 5. The shortest texts have about twice the spread.
MAX_DISTANCE = 10.0


def assess_quality(
    docs: DataFrame, max_distance: float = MAX_DISTANCE, support_fraction: float = 0.75
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, ``text_statistics`` and the quality columns below.

    - ``base_failed``: the text has fewer than 50 words (including null or empty text), or over half are repeated.
    - ``distance``: Mahalanobis distance from the MCD estimate fitted on documents of the same language and source that
      pass those rules; null if the row failed them. The estimate is shrunk towards the language-level estimate, which
      is shrunk towards the corpus-level one. Shrinkage decreases as a group grows, so one threshold fits all sizes.
    - ``kept``: the row passed the rules and is within ``max_distance``.

    Other columns are dropped. A null language or source is a regular grouping value. Duplicate rows get identical
    results, and each contributes to the estimate. An empty corpus returns no rows. Text is scanned once, in full, and
    never shuffled.
    """
    stats = text_statistics(docs.select("doc_id", "lang", "source", "text")).drop(
        "text"
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    stats = materialize(
        stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )
    features = stats.withColumn(
        "x", when(~col("base_failed"), array(*map(expr, FEATURES)))
    )

    mcd = Mcd([RIDGE * stddev for stddev in FEATURES.values()], support_fraction)
    estimates = materialize_lookup_table(
        _fit_group_estimates(features.filter(~col("base_failed")), mcd), ESTIMATE_BYTES
    )
    with_estimates = features.withColumn("group", _group("lang", "source")).join(
        estimates, "group", "left"
    )
    scored = mcd.with_squared_distance(with_estimates).withColumn(
        "distance", sqrt("squared_distance")
    )
    passes_filter = ~col("base_failed") & (col("distance") <= max_distance)
    return scored.select(*stats.columns, "distance", passes_filter.alias("kept"))


def _fit_group_estimates(valid_docs: DataFrame, mcd: Mcd) -> DataFrame:
    """Fit shrinkage estimates of ``centre`` and ``factor`` for each (language, source) ``group``."""
    group_keys = {
        "own": _group("lang", "source"),
        "language": _group("lang"),
        "corpus": _group(),
    }
    points = arrays_zip(array(*group_keys.values()), array("x", "pooled", "pooled"))
    fits = mcd.fit(
        materialize(
            _with_pooled_features(valid_docs, mcd)
            .select(inline(points))
            .toDF("group", "x")
        )
    )
    fits = fits.select("group", struct("n", "centre", "scatter").alias("fit"))

    groups = valid_docs.select("lang", "source").distinct()
    for level in ("own", "language"):
        groups = groups.withColumn("group", group_keys[level]).join(
            fits.withColumnRenamed("fit", level), "group"
        )
    prior_cov = [
        [0.0] * axis + [stddev**2] for axis, stddev in enumerate(FEATURES.values())
    ]
    estimates = with_columns_evaluated_once(
        groups.withColumn(
            "corpus",
            fits.filter(col("group") == group_keys["corpus"]).select("fit").scalar(),
        ),
        widest=mcd.shrunk(
            col("corpus"),
            col("corpus").withField("scatter", lit(prior_cov)),
            *PRIOR_DOCUMENTS
        ),
        wider=mcd.shrunk(col("language"), col("widest"), *PRIOR_DOCUMENTS),
        estimate=mcd.shrunk(col("own"), col("wider"), *PRIOR_DOCUMENTS),
    )
    return mcd.factored(
        estimates.select(group_keys["own"].alias("group"), "estimate.*")
    ).select("group", "centre", "factor")


def _with_pooled_features(docs: DataFrame, mcd: Mcd) -> DataFrame:
    """Add ``pooled``: the feature vector minus the weighted offset of its source median from its language median.

    Parent groups should estimate within-source variance, not between-source variance.
    """
    source_key = _group("lang", "source")
    language_key = _group("lang")
    medians = mcd.medians(
        docs.select(explode(array(source_key, language_key)).alias("group"), "x")
    )
    medians = materialize_lookup_table(
        medians.select("group", struct("n", "centre").alias("median")), ESTIMATE_BYTES
    )
    for name, group_key in (("narrow", source_key), ("wide", language_key)):
        docs = docs.withColumn("group", group_key).join(
            medians.withColumnRenamed("median", name), "group"
        )
    weight = col("narrow.n") / (col("narrow.n") + PRIOR_DOCUMENTS[0])
    offsets = [
        col("narrow.centre")[axis] - col("wide.centre")[axis]
        for axis in range(len(FEATURES))
    ]
    return docs.withColumn(
        "pooled",
        array(
            *[col("x")[axis] - weight * offset for axis, offset in enumerate(offsets)]
        ),
    )


def _group(*columns: str) -> Column:
    """Build a null-safe grouping key by encoding the columns as a JSON array, where null differs from any string."""
    return to_json(array(*columns).cast("array<string>"))
