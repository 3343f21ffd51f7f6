"""Linear regression of tip on distance and fare, trained on trips before a cutoff date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from macadam.ml.linear import LinearModel, compute_moments_by
from macadam.spec import parse_schema

FEATURES = ("trip_distance", "fare_amount")
LABEL = "tip_amount"

_EVALUATION = parse_schema(
    "n_train bigint, n_test bigint, intercept double, coef_distance double, coef_fare double, "
    "rmse_train double, rmse_test double"
)


def _is_before(cutoff: date) -> Column:
    return col("pickup_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def evaluate(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before ``cutoff`` and test on trips from then on, in a single pass.

    Returns one row with the coefficients and the row count and RMSE of each split. If the fit
    has no unique solution, only the counts are populated.
    """
    moments = compute_moments_by(trips, _is_before(cutoff), FEATURES, LABEL)
    train = moments.get(True)
    test = moments.get(False)
    metrics = {"n_train": train.n if train else 0, "n_test": test.n if test else 0}
    if model := LinearModel.fit(train, FEATURES):
        metrics |= {
            "intercept": model.intercept,
            "coef_distance": model.coefficients["trip_distance"],
            "coef_fare": model.coefficients["fare_amount"],
            "rmse_train": model.rmse(train),
            "rmse_test": model.rmse(test) if test else None,
        }
    columns = (
        lit(metrics.get(f.name)).cast(f.dataType).alias(f.name) for f in _EVALUATION
    )
    return trips.sparkSession.range(1, numPartitions=1).select(*columns)


def predict_holdout(trips: DataFrame, cutoff: date) -> DataFrame:
    """Return trips on or after ``cutoff`` with a ``predicted_tip`` column.

    The prediction is null if the fit has no unique solution.
    """
    train_moments = compute_moments_by(
        trips.filter(_is_before(cutoff)), lit(True), FEATURES, LABEL
    )
    model = LinearModel.fit(train_moments.get(True), FEATURES)
    prediction = model.prediction() if model else lit(None).cast("double")
    return trips.filter(~_is_before(cutoff)).withColumn("predicted_tip", prediction)
