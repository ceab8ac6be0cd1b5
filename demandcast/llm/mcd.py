"""Per-group minimum covariance determinant (MCD) estimation, implemented with column expressions only.

The MCD is the mean and covariance of the fixed-size subset of a group with the smallest covariance determinant, so it
is robust to arbitrary outliers among the other points. It is fitted with concentration steps (Rousseeuw and Van
Driessen, 1999): compute each point's distance under the current estimate, then refit on the nearest points. Two
deterministic initializations run in parallel, and the result with the smaller determinant is kept. A variance floor
keeps the covariance invertible when most points are identical (Boudt et al., 2020).

A step never sorts or collects a group's points. Tasks aggregate moments into narrow distance buckets (the ``ring``
column), and the nearest buckets are summed. Every point is used, and a skewed group's cost is linear in its row count.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    rint,
    sqrt,
    struct,
    zip_with,
)

from demandcast.llm.frames import broadcast_if_small
from demandcast.operators.panel import union_panels
from demandcast.sources.workspace import materialize

ESTIMATE_BYTES = 1024

_RINGS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Mcd:
    """MCD estimator for points with a ``group`` column and a feature array ``x``.

    ``floors`` holds one standard deviation per dimension, which is added in quadrature to the observed one. A group
    converges when its log determinant decreases by at most ``tolerance``. The floors bound the log determinant from
    below, which guarantees convergence.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.02

    def fit(self, points: DataFrame) -> DataFrame:
        """Compute and materialize each group's size ``n``, ``centre`` and covariance ``scatter`` (lower triangle).

        The points are scanned once per iteration. Each group's estimate is independent of the other groups.
        """
        is_improving = col("log_det_before") - col("log_det") > self.tolerance
        active = materialize(self._starts(points))
        converged = []
        n_active = active.count()
        while n_active or not converged:
            joined = points.join(
                broadcast_if_small(active, n_active * ESTIMATE_BYTES), "group"
            )
            updated = materialize(self._concentrate(joined))
            converged.append(updated.filter(~is_improving))
            active = updated.filter(is_improving)
            n_active = active.count()

        best = min_by(
            struct("n", "centre", "scatter"), struct(F.round("log_det", 9), "start")
        )
        best_estimates = (
            union_panels(*converged)
            .groupBy("group")
            .agg(best.alias("best"))
            .select("group", "best.*")
        )
        corrected_scatter = self._triangle(
            f"{self._consistency()}D * scatter[{{i}}][{{j}}]"
        )
        return materialize(best_estimates.withColumn("scatter", corrected_scatter))

    def shrunk(
        self,
        estimate: Column,
        prior: Column,
        centre_pseudocount: float,
        scatter_pseudocount: float,
    ) -> Column:
        """Return a struct of ``centre`` and ``scatter``, shrunk towards ``prior`` using the given pseudocounts.

        A covariance fits very few points perfectly, even outliers, so the estimate is weighted by the number of
        points in excess of the number of dimensions.
        """
        n = greatest(estimate.n - len(self.floors), lit(0))

        def blend(n_prior: float) -> Callable[[Column, Column], Column]:
            return lambda left, right: zip_with(
                left, right, lambda a, b: (n * a + n_prior * b) / (n + n_prior)
            )

        return struct(
            blend(centre_pseudocount)(estimate.centre, prior.centre).alias("centre"),
            zip_with(estimate.scatter, prior.scatter, blend(scatter_pseudocount)).alias(
                "scatter"
            ),
        )

    def with_squared_distance(self, points: DataFrame) -> DataFrame:
        """Add ``squared_distance`` (Mahalanobis) to points joined with an estimate's ``centre`` and ``factor``."""
        for i in self._axes:
            solved_terms = "".join(f" - factor[{i}][{j}] * z{j}" for j in range(i))
            points = points.withColumn(
                f"z{i}",
                expr(f"(x[{i}] - centre[{i}]{solved_terms}) / factor[{i}][{i}]"),
            )
        sum_of_squares = expr(" + ".join(f"z{i} * z{i}" for i in self._axes))
        return points.withColumn("squared_distance", sum_of_squares).drop(
            *[f"z{i}" for i in self._axes]
        )

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    def _vector(self, template: str) -> Column:
        """Build an array by expanding a SQL template for each dimension ``{i}``."""
        return array(*[expr(template.format(i=i)) for i in self._axes])

    def _triangle(self, template: str) -> Column:
        """Build a lower-triangular matrix by expanding a SQL template for each row ``{i}`` and column ``{j}``."""
        return array(
            *[
                array(*[expr(template.format(i=i, j=j)) for j in range(i + 1)])
                for i in self._axes
            ]
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates: the sample mean and covariance, and the medians with floor-only variances."""
        moments = points.groupBy("group").agg(
            count("*").alias("n"),
            self._vector("avg(x[{i}])").alias("centre"),
            self._triangle("avg(x[{i}] * x[{j}]) - avg(x[{i}]) * avg(x[{j}])").alias(
                "scatter"
            ),
        )
        median_init = self.medians(points).withColumn("scatter", self._triangle("0D"))
        initial_estimates = moments.withColumn("start", lit(0)).unionByName(
            median_init.withColumn("start", lit(1))
        )
        # Initial estimates are not fitted on a support subset, so their determinants cannot indicate convergence.
        return self.factored(initial_estimates).withColumn("log_det", lit(math.inf))

    def medians(self, points: DataFrame) -> DataFrame:
        """Return each group's size ``n`` and a ``centre`` of approximate per-dimension medians.

        Uses histograms with a bin width of four times the floor, so the result is independent of row order.
        """
        bin_width = lit([4 * floor for floor in self.floors])[col("axis")]
        values = points.select("group", posexplode("x").alias("axis", "value"))
        counts = values.groupBy(
            "group", "axis", (rint(col("value") / bin_width) * bin_width).alias("value")
        ).count()
        window = Window.partitionBy("group", "axis")
        total = F.sum("count")
        ranked = counts.withColumns(
            {"n": total.over(window), "rank": total.over(window.orderBy("value"))}
        )
        upper_half = ranked.filter(2 * col("rank") >= col("n")).groupBy("group", "n")
        return upper_half.agg(
            self._vector("min(value) FILTER (WHERE axis = {i})").alias("centre")
        )

    def _concentrate(self, points: DataFrame) -> DataFrame:
        distance_bucket = F.floor(
            log2(1 + col("squared_distance")) * _RINGS_PER_DOUBLING
        ).alias("ring")
        buckets = (
            self.with_squared_distance(points)
            .groupBy("group", "start", distance_bucket)
            .agg(
                count("*").alias("size"),
                F.max("n").alias("n"),
                F.max("log_det").alias("log_det"),
                self._vector("sum(x[{i}])").alias("sums"),
                self._triangle("sum(x[{i}] * x[{j}])").alias("products"),
            )
        )
        support_size = ceil(col("n") * self.support)
        n_closer = F.sum("size").over(
            Window.partitionBy("group", "start").orderBy("ring")
        ) - col("size")
        # Give the boundary bucket a fractional weight so that tied points are treated equally.
        fraction = least((support_size - n_closer) / col("size"), lit(1.0))
        support_buckets = buckets.withColumn("weight", fraction / support_size).filter(
            col("weight") > 0
        )
        moments = support_buckets.groupBy("group", "start").agg(
            F.max("n").alias("n"),
            F.max("log_det").alias("log_det_before"),
            self._vector("sum(weight * sums[{i}])").alias("centre"),
            self._triangle("sum(weight * products[{i}][{j}])").alias("products"),
        )
        scatter = self._triangle("products[{i}][{j}] - centre[{i}] * centre[{j}]")
        return self.factored(moments.withColumn("scatter", scatter).drop("products"))

    def factored(self, estimates: DataFrame) -> DataFrame:
        """Add the lower Cholesky ``factor`` (row-major) and ``log_det`` of ``scatter``, regularized by the floors."""
        columns = estimates.columns
        for j in self._axes:
            residuals = {
                i: expr(
                    f"scatter[{i}][{j}]"
                    + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
                )
                for i in self._axes[j:]
            }
            estimates = estimates.withColumn(
                f"l{j}_{j}", sqrt(residuals.pop(j) + self.floors[j] ** 2)
            )
            estimates = estimates.withColumns(
                {
                    f"l{i}_{j}": value / col(f"l{j}_{j}")
                    for i, value in residuals.items()
                }
            )
        log_det = expr(" + ".join(f"2 * ln(l{i}_{i})" for i in self._axes))
        return estimates.select(
            *columns,
            self._triangle("l{i}_{j}").alias("factor"),
            log_det.alias("log_det"),
        )

    def _consistency(self) -> float:
        """Return the consistency factor that scales the subset covariance to the full covariance for Gaussian data."""
        dimensions = len(self.floors)
        return self.support / chi_squared_cdf(
            chi_squared_quantile(self.support, dimensions), dimensions + 2
        )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using its recurrence in steps of two degrees of freedom."""
    half = value / 2
    if dof < 2:
        return math.erf(math.sqrt(half)) if dof else 1.0
    return chi_squared_cdf(value, dof - 2) - half ** (dof / 2 - 1) * math.exp(
        -half
    ) / math.gamma(dof / 2)


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
