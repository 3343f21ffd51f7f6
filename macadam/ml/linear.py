"""Ordinary least squares in a single aggregation.

Counts, means and covariances are sufficient statistics for both the fit and its error on any set
of rows. One pass therefore covers training and evaluation. It also detects whether the solution
is unique, which MLlib's ``LinearRegression`` does not report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

# Features are considered collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a set of rows. Arrays list the features first, then the label."""

    n: int
    means: np.ndarray
    covariance: np.ndarray
    has_constant_feature: bool


def compute_moments_by(
    df: DataFrame, condition: Column, features: Sequence[str], label: str
) -> dict[bool, Moments]:
    """Compute moments for the rows matching ``condition`` and the rest, omitting empty groups."""
    columns = [*features, label]
    covariances = (
        array(*(covar_pop(*sorted((a, b))) for b in columns)) for a in columns
    )
    stats_df = df.groupBy(condition.eqNullSafe(True)).agg(
        count("*"),
        array(*map(avg, columns)),
        array(*covariances),
        array(*(F.min(name) == F.max(name) for name in features)),
    )
    return {
        is_match: Moments(n, np.array(means), np.array(covariance), any(constant_flags))
        for is_match, n, means, covariance, constant_flags in stats_df.collect()
    }


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, moments: Moments | None, features: Sequence[str]
    ) -> LinearModel | None:
        """Fit least squares with an intercept, or return None if there is no unique solution."""
        if moments is None or moments.has_constant_feature:
            return None
        stddevs = np.sqrt(np.diag(moments.covariance)[:-1])
        correlation = moments.covariance[:-1, :-1] / np.outer(stddevs, stddevs)
        if (
            not np.isfinite(correlation).all()
            or np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE
        ):
            return None
        slopes = (
            np.linalg.solve(correlation, moments.covariance[:-1, -1] / stddevs)
            / stddevs
        )
        intercept = moments.means[-1] - slopes @ moments.means[:-1]
        return cls(float(intercept), dict(zip(features, slopes.tolist())))

    def prediction(self) -> Column:
        terms = (col(name) * slope for name, slope in self.coefficients.items())
        return sum(terms, lit(self.intercept))

    def rmse(self, moments: Moments) -> float:
        """Return the root mean squared error over the rows summarized by ``moments``."""
        residual_weights = np.array([*self.coefficients.values(), -1.0])
        bias = residual_weights @ moments.means + self.intercept
        variance = max(residual_weights @ moments.covariance @ residual_weights, 0.0)
        return float(np.sqrt(variance + bias**2))
