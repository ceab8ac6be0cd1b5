"""Test text statistics against a pure Python reference, and robust estimators on data with injected outliers."""

import math
import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from demandcast.llm import plans
from demandcast.llm.mcd import Mcd, chi_squared_cdf, chi_squared_quantile
from demandcast.llm.quality import (
    FEATURES,
    MAX_DISTANCE,
    PRIOR_DOCUMENTS,
    RIDGE,
    assess_quality,
)
from demandcast.llm.text_statistics import text_statistics
from tests.helpers import assert_same_rows, make_df, physical_plan
from tests.llm.corpus import (
    assert_input_preserved,
    collect_by_doc_id,
    make_corpus_df,
    make_document,
    generate_text,
    create_dirty_corpus,
)

POINTS_SCHEMA = "group string, x array<double>"


def expected_quality_stats(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_text_statistics_match_python_reference(spark, corpus_dir, texts):
    results = plans.quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_rows(
        results.drop_columns(["kept", "distance"]),
        [(n, *expected_quality_stats(text)) for n, text in texts.items()],
    )
    assert not any(row["kept"] and row["base_failed"] for row in results.to_pylist())


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([5, 0, -3], covariance, 4000)
    # The outliers are within each coordinate's marginal range but violate the correlation structure.
    outliers = rng.normal([7, -2, -3], 0.8, (1000, 3))
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [("g", x) for x in np.vstack([inliers, outliers]).tolist()]
        + [("tiny", [0.0] * 3)],
    )
    mcd = Mcd([0.01] * 3)
    estimates = mcd.factored(mcd.fit(points)).where("group = 'g'")
    (fit,) = estimates.collect()
    factor = np.array([row + [0] * (3 - len(row)) for row in fit.factor])
    fitted_covariance = factor @ factor.T
    assert fit.centre == pytest.approx([5, 0, -3], abs=0.1)
    assert fitted_covariance / fitted_covariance[0, 0] == pytest.approx(
        covariance, abs=0.3
    )

    scored_rows = mcd.with_squared_distance(points.join(estimates, "group")).collect()
    offsets = np.array([row.x for row in scored_rows]) - fit.centre
    expected = (offsets @ np.linalg.inv(fitted_covariance) * offsets).sum(axis=1)
    assert [row.squared_distance for row in scored_rows] == pytest.approx(expected)


def test_mcd_matches_exhaustive_subset_search(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(12, 4, (3, 2))])
    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    fit = (
        Mcd([0.001] * 2)
        .fit(make_df(spark, POINTS_SCHEMA, [("g", x) for x in points.tolist()]))
        .first()
    )
    assert fit.centre == pytest.approx(np.mean(best_subset, axis=0))


def test_outliers_are_detected_per_group(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", "| ")

    rows = [
        make_document(n, generate_text(n, 60 + 9 * n), source="essays")
        for n in range(60)
    ]
    rows += [
        make_document(100 + n, generate_table_text(n), source=None) for n in range(55)
    ]
    rows += [
        make_document(200 + n, generate_text(0, 100), None, "mirror") for n in range(55)
    ]
    outliers = {
        300: generate_table_text(99),
        301: generate_text(98, 100).upper(),
        302: re.sub(r"(\w+) (\w+)", r"\1\2", generate_text(97, 400)),
    }
    rows += [
        make_document(doc_id, text, source="essays")
        for doc_id, text in outliers.items()
    ]
    rows += [
        make_document(400, generate_text(0, 100), None, "rare"),
        make_document(401, generate_text(0, 100), "xx", "rare"),
    ]
    results = collect_by_doc_id(assess_quality(make_corpus_df(spark, rows)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(outliers)
    assert not any(row.base_failed for row in results.values())


def sentences(
    seed: int, sentence_length: int, capitals_every: int | None = None
) -> str:
    """Generate sentences of ``sentence_length`` words; ``capitals_every`` overrides the capitalisation interval."""
    rng = random.Random(seed)
    words = generate_text(
        seed, rng.randint(300, 400), line_words=rng.randint(15, 40)
    ).split(" ")
    words = [
        word.capitalize() if n % (capitals_every or sentence_length) == 0 else word
        for n, word in enumerate(words)
    ]
    return " ".join(
        word + "." * (n % sentence_length == 0) for n, word in enumerate(words, 1)
    )


def test_correlation_outlier_is_rejected_regardless_of_group_size(spark):
    sizes = {"a": 48, "b": 49, "c": 50, "d": 400}
    rows = [
        make_document(n, sentences(n, 5 + n % 20), source=name)
        for name, size in sizes.items()
        for n in range(size)
    ]
    # Combine the punctuation rate of short sentences with the capitalisation rate of long ones.
    rows += [
        make_document(-1, sentences(0, 6, capitals_every=23), source=name)
        for name in sizes
    ]
    results = assess_quality(make_corpus_df(spark, rows)).collect()
    inliers = np.array([features(row[1]) for row in rows[: -len(sizes)]])
    outlier = features(rows[-1][1])
    assert ((inliers.min(axis=0) < outlier) & (outlier < inliers.max(axis=0))).all()
    assert all(row.kept == (row.doc_id >= 0) for row in results)
    distances = [
        row.distance for row in results if row.doc_id < 0 and row.source != "d"
    ]
    assert max(distances) < 1.1 * min(distances)


def features(text: str) -> list[float]:
    words = text.split()
    n_chars = sum(map(len, words))
    counts = [
        sum(map(predicate, text))
        for predicate in (string.punctuation.__contains__, str.isupper)
    ]
    lexical_diversity = math.log(len(set(words)), len(words))
    words_per_line = len(words) / sum(bool(line.strip()) for line in text.split("\n"))
    return [
        math.log(n_chars / len(words)),
        *(math.sqrt(count / n_chars) for count in counts),
        lexical_diversity,
        math.log(words_per_line),
    ]


def test_assess_quality_matches_numpy_c_steps(spark, data_root):
    ridge = np.diag(np.square(list(FEATURES.values()))) * RIDGE**2

    def mahalanobis(points, centre, scatter):
        return np.sqrt(
            (
                (points - centre) @ np.linalg.inv(scatter + ridge) * (points - centre)
            ).sum(axis=1)
        )

    def run_c_steps(points, *estimate):
        for _ in range(30):
            support = points[
                np.argsort(mahalanobis(points, *estimate))[
                    : math.ceil(0.75 * len(points))
                ]
            ]
            estimate = support.mean(axis=0), np.cov(support.T, bias=True)
        return estimate

    def median(rows):
        return np.median(np.stack(rows.x), axis=0)

    def fit_with_shrinkage(vectors, prior=None):
        points = np.stack(vectors)
        initial_estimates = [
            (points.mean(axis=0), np.cov(points.T, bias=True)),
            (np.median(points, axis=0), 0),
        ]
        candidates = [run_c_steps(points, *estimate) for estimate in initial_estimates]
        centre, scatter = min(
            candidates, key=lambda candidate: np.linalg.det(candidate[1] + ridge)
        )
        group_estimate = centre, scatter * 0.75 / chi_squared_cdf(
            chi_squared_quantile(0.75, 5), 7
        )
        prior = prior or (centre, ridge / RIDGE**2)
        n = max(len(vectors) - len(FEATURES), 0)
        return [
            (n * a + k * b) / (n + k)
            for a, b, k in zip(group_estimate, prior, PRIOR_DOCUMENTS)
        ]

    docs = plans.read_documents(spark, str(data_root / "sf0.01"))
    results = (
        assess_quality(docs)
        .where("NOT base_failed")
        .join(docs.select("doc_id", "text"), "doc_id")
        .toPandas()
    )
    results["x"] = results.text.map(features)
    results["pooled"] = pd.Series(
        {
            index: x
            - (median(group) - median(language_group))
            * len(group)
            / (len(group) + PRIOR_DOCUMENTS[0])
            for _, language_group in results.groupby("lang")
            for _, group in language_group.groupby("source")
            for index, x in group.x.items()
        }
    )
    global_estimate = fit_with_shrinkage(results.pooled)
    for _, language_group in results.groupby("lang"):
        language_estimate = fit_with_shrinkage(language_group.pooled, global_estimate)
        for _, group in language_group.groupby("source"):
            results.loc[group.index, "expected"] = mahalanobis(
                np.stack(group.x), *fit_with_shrinkage(group.x, language_estimate)
            )
    # Distances match only approximately: the boundary distance bin is weighted fractionally, while sorting selects whole points.
    assert np.median(np.abs(results.distance / results.expected - 1)) < 0.05
    unambiguous = results[np.abs(results.expected - MAX_DISTANCE) > 1]
    assert list(unambiguous.kept) == list(unambiguous.expected <= MAX_DISTANCE) and len(
        unambiguous
    ) > 0.98 * len(results)
    assert 0.9 < results.kept.mean() < 1


def test_chi_squared_quantiles_match_reference_values():
    actual = [chi_squared_quantile(0.975, dof) for dof in (1, 2, 5, 10)]
    assert actual == pytest.approx([5.024, 7.378, 12.833, 20.483], abs=1e-3)


def test_handles_dirty_and_empty_corpora(spark):
    added_columns = (
        "n_words n_distinct_words word_chars n_marks n_symbols n_capitals".split()
    )
    added_columns += ["n_lines", "n_dup_lines", "n_repeat_words"]
    assert_input_preserved(
        text_statistics(create_dirty_corpus(spark)),
        create_dirty_corpus(spark),
        *added_columns
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        physical_plan(text_statistics(create_dirty_corpus(spark))),
    )

    results = assess_quality(create_dirty_corpus(spark)).collect()
    assert len(results) == create_dirty_corpus(spark).count()
    assert all(
        (row.distance is None) == row.base_failed != row.kept
        for row in results
        if row.n_words < 1000
    )
    assert assess_quality(make_corpus_df(spark, [])).isEmpty()
