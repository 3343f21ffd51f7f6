"""A latent-factor model for rating prediction and top-N recommendation of unseen items.

A rating is predicted as the global mean plus an item bias, a user bias and the dot product of
their factors. Alternating least squares (ALS) learns biases and factors jointly.

Each step builds every id's normal equations with a regular aggregation and solves them once.
Unlike with MLlib's ALS, the ratings of a hot id are never collected in a single task, 64-bit ids
are supported, and the model does not depend on partitioning.

All tables in this module use the columns ``user``, ``item`` and ``rating``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    expr,
    lit,
    xxhash64,
    zip_with,
)

from macadam.ml.top_items import recommend_top_items
from macadam.operators.joins import lookup_join, size_in_bytes, skew_join
from macadam.sources.scratch import checkpoint


@dataclass(frozen=True)
class RatingModel:
    """User and item embeddings. The dot product of their ``vector`` columns predicts a rating."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 8,
        iterations: int = 6,
        regularization: float = 0.1,
        damping: float = 2.0,
    ) -> RatingModel:
        """Fit the model to ``ratings``, which must have one row per user and item.

        The table is read several times, so it should be materialized. ``damping`` is the
        pseudo-count of average ratings used to shrink each bias towards zero.
        """
        n_ratings, global_mean = ratings.agg(count("*"), avg("rating")).first()
        if n_ratings == 0:
            empty_vector = array().cast("array<double>").alias("vector")
            return cls(
                ratings.select("user", empty_vector),
                ratings.select("item", empty_vector),
            )

        centered_rating = col("rating") - global_mean
        bias = F.sum(centered_rating) / (count("*") + damping)
        init_factors = (xxhash64("item", lit(i)) / 2.0**65 for i in range(rank))
        items = ratings.groupBy("item").agg(
            bias.alias("bias"), array(*init_factors).alias("factors")
        )
        factor_dfs = {"item": checkpoint(items)}
        sizes = {}
        for target, fixed in [("user", "item"), ("item", "user")] * iterations:
            if fixed not in sizes:
                sizes[fixed] = size_in_bytes(factor_dfs[fixed])
            joined_df = lookup_join(
                ratings, factor_dfs[fixed], [fixed], "inner", size=sizes[fixed]
            )
            joined_df = joined_df.withColumn("residual", centered_rating - col("bias"))
            factor_dfs[target] = checkpoint(
                _solve_least_squares(joined_df, target, rank, regularization, damping)
            )

        def build_vector(*bias_terms: Column) -> Column:
            return concat("factors", array(*bias_terms)).alias("vector")

        return cls(
            factor_dfs["user"].select(
                "user", build_vector(col("bias") + global_mean, lit(1.0))
            ),
            factor_dfs["item"].select("item", build_vector(lit(1.0), col("bias"))),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``score`` to each pair, dropping pairs with an unknown user or item."""
        pairs = skew_join(pairs, self.users.toDF("user", "_user_vector"), ["user"])
        pairs = lookup_join(
            pairs, self.items.toDF("item", "_item_vector"), ["item"], "inner"
        )
        products = zip_with("_user_vector", "_item_vector", lambda a, b: a * b)
        score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        return pairs.withColumn("score", score).drop("_user_vector", "_item_vector")

    def recommend(self, candidates: DataFrame, seen: DataFrame, n: int) -> DataFrame:
        """Return each user's top ``n`` candidates not in ``seen``; see ``recommend_top_items``."""
        items = checkpoint(self.items.join(candidates, "item", "left_semi"))
        return recommend_top_items(self.users, items, seen, n)


def _solve_least_squares(
    ratings: DataFrame, key: str, rank: int, regularization: float, damping: float
) -> DataFrame:
    """Solve for each id's ``bias`` and ``factors``, given ``ratings`` with the fixed factors."""
    features = [*(f"factors[{n}]" for n in range(rank)), "1"]
    upper_idx = np.triu_indices(rank + 1)
    terms = [f"{feature} * residual" for feature in features]
    terms += [f"{features[i]} * {features[j]}" for i, j in zip(*upper_idx)]
    totals = expr(f"array({', '.join(f'sum({term})' for term in terms)})")

    @arrow_udf("bias double, factors array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        stats = sums.flatten().to_numpy().reshape(len(sums), len(terms))
        rhs = stats[:, : rank + 1]
        products = stats[:, rank + 1 :]
        n_ratings = stats[:, -1:]
        gram = np.empty((len(stats), rank + 1, rank + 1))
        gram[:, upper_idx[0], upper_idx[1]] = gram[:, upper_idx[1], upper_idx[0]] = (
            products
        )
        gram[:, range(rank), range(rank)] += regularization * n_ratings
        gram[:, rank, rank] += damping
        solutions = np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]
        offsets = np.arange(len(stats) + 1, dtype=np.int32) * rank
        factors = pa.ListArray.from_arrays(offsets, solutions[:, :rank].ravel())
        return pa.StructArray.from_arrays(
            [pa.array(solutions[:, rank]), factors], ["bias", "factors"]
        )

    equations = ratings.groupBy(key).agg(totals.alias("totals"))
    return equations.select(key, solve("totals").alias("solved")).select(
        key, "solved.*"
    )
