"""Logistic regression on integer-encoded categorical features."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exp,
    get,
    lit,
    when,
)

from macadam.functions.numbers import total
from macadam.operators.aggregates import count_by
from macadam.sources.scratch import checkpoint

CategoryCodes = Mapping[str, range]
"""Known category codes per feature. All other values, including null, share a fallback category."""


@dataclass(frozen=True)
class LogisticModel:
    """Models log-odds as an intercept plus the coefficient of the row's category per feature."""

    codes: CategoryCodes
    intercept: float
    effects: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, codes: CategoryCodes, label: str, l2_penalty: float = 2.0
    ) -> LogisticModel:
        """Fit to the boolean ``label``. ``l2_penalty`` shrinks the coefficients of rare categories.

        One pass counts the rows per combination of categories. MLlib then trains on these weighted
        combinations, whose number is bounded by ``codes``, with the same result as on all rows.
        """
        categories = [
            _category_index(name, known_codes).alias(name)
            for name, known_codes in codes.items()
        ]
        counts_df = checkpoint(count_by(df, [*categories, label], "_n"))
        n, n_positive = counts_df.agg(
            total("_n"), total(when(col(label), col("_n")))
        ).first()
        if n_positive in (0, n):
            return cls(codes, math.log((n_positive + 0.5) / (n - n_positive + 0.5)), {})

        cardinalities = {
            name: len(known_codes) + 1 for name, known_codes in codes.items()
        }
        one_hot = (
            col(name) == i for name, size in cardinalities.items() for i in range(size)
        )
        training_df = counts_df.select(
            array_to_vector(array(*one_hot).cast("array<double>")).alias("features"),
            col(label).cast("double").alias("label"),
            "_n",
        )
        model = LogisticRegression(
            weightCol="_n", regParam=l2_penalty / n, standardization=False, tol=1e-4
        ).fit(training_df)
        coefficients = iter(model.coefficients.toArray().tolist())
        effects = {
            name: list(islice(coefficients, size))
            for name, size in cardinalities.items()
        }
        return cls(codes, model.intercept, effects)

    def probability(self) -> Column:
        terms = (
            get(lit(effects), _category_index(name, self.codes[name]))
            for name, effects in self.effects.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def _category_index(name: str, codes: range) -> Column:
    """Return the 1-based index of the column's value in ``codes``, or 0 for any other value."""
    return coalesce(array_position(lit(list(codes)), col(name)), lit(0)).cast("int")
