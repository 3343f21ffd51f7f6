"""Score toxicity using the likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from macadam.llm.frames import get_unused_column_name
from macadam.llm.kneser_ney import (
    BROADCAST_WEIGHTS,
    LikelihoodRatio,
    fit_likelihood_ratio,
)
from macadam.llm.steps import stored
from macadam.operators.joins import lookup_join

_RATIO_DECIMALS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Likelihood-ratio classifier over two language models, with logistic calibration."""

    ratio: LikelihoodRatio | None = None
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the toxicity probability of each document's full ``text``.

        A null text or one without words is scored on the end-of-text token alone. A model not
        trained on both classes always returns 0.5. Identical texts get identical scores, and
        empty input produces empty output.
        """
        if self.ratio is None:
            return docs.withColumn(output_col, lit(0.5))
        score = 1 / (1 + exp(-self.slope * col(output_col) - self.intercept))
        return self.ratio.add_to(docs, output_col).withColumn(output_col, score)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``."""
        score_col = get_unused_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, broadcast_weights: int = BROADCAST_WEIGHTS
) -> ToxicityModel:
    """Train a toxicity model on all ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. The
    weights table grows with the corpus, so at most ``broadcast_weights`` rows are broadcast and
    the rest are joined; this does not affect scores. Other labels and null ids are ignored,
    conflicting labels resolve to toxic, and duplicate rows in ``docs`` are each counted.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    doc_labels = stored(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    examples = lookup_join(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"], "inner"
    )
    ratio = fit_likelihood_ratio(examples, broadcast_weights)
    if ratio is None:
        return ToxicityModel()

    # Log-likelihood ratios fall roughly within [-100, 100], which bounds the number of bins.
    rounded_ratio = F.round("ratio", _RATIO_DECIMALS).alias("ratio")
    bins = ratio.add_to(examples, "ratio").groupBy(rounded_ratio, "toxic").count()
    bins = bins.toArrow().sort_by([("ratio", "ascending"), ("toxic", "ascending")])
    return ToxicityModel(
        ratio, *_calibrate(*(column.to_numpy() for column in bins.columns))
    )


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Platt scaling; soft targets keep them finite on separable data."""
    n_toxic = counts @ labels
    n_non_toxic = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    features = np.stack([ratios, np.ones(len(ratios))])

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, coefs @ features) - targets * (coefs @ features)
        )

    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -coefs @ features))
        hessian = features * (
            counts * probs * (1 - probs)
        ) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (counts * (probs - targets)))
        while log_loss(coefs - step) > log_loss(coefs):
            step /= 2
        coefs -= step
    return float(coefs[0]), float(coefs[1])
