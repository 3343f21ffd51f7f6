"""Logistic regression model of fatality risk for people involved in an accident."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, lit, log2

from macadam.accidents.tables import age_band, is_killed
from macadam.ml.logistic import LogisticModel
from macadam.operators.joins import HotKeys, skew_join
from macadam.sources.scratch import materialize

# Valid codes for each categorical feature, as defined by the accident report forms.
FEATURE_CODES = {
    "age_band": range(0, 110, 10),
    "catu": range(1, 4),
    "sexe": range(1, 3),
    "secu1": range(0, 10),
    "agg": range(1, 3),
    "lum": range(1, 6),
    "atm": range(1, 10),
}


def build_risk_examples(
    caract: DataFrame, usagers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the features and ``killed`` label for each person in the silver table.

    People whose accident has no year (``an``) are excluded. If an accident has conflicting rows,
    the maximum of each column is used.
    """
    condition_aggs = (F.max(name).alias(name) for name in ("an", "agg", "lum", "atm"))
    accidents = caract.groupBy("num_acc").agg(*condition_aggs).filter(isnotnull("an"))
    people = usagers.select(
        "num_acc",
        "id_usager",
        is_killed().alias("killed"),
        "an_nais",
        "catu",
        "sexe",
        "secu1",
    )
    examples = skew_join(people, accidents, ["num_acc"], hot=hot_keys)
    return examples.withColumn("age_band", age_band()).drop("an_nais")


def train_and_score(examples: DataFrame, split_year: int) -> DataFrame:
    """Train on examples before ``split_year`` and predict ``p_killed`` from that year onward."""
    examples = materialize(examples, "risk-examples")
    model = LogisticModel.fit(
        examples.filter(col("an") < split_year), FEATURE_CODES, "killed"
    )
    return examples.filter(col("an") >= split_year).select(
        "num_acc", "id_usager", "killed", model.probability().alias("p_killed")
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare expected and observed fatalities per ``p_killed`` bin, ``[p_from, 2 * p_from)``.

    The model is well calibrated if the two agree in every bin.
    """
    bin_start = F.pow(lit(2.0), floor(log2("p_killed"))).alias("p_from")
    return predictions.groupBy(bin_start).agg(
        count("*").alias("n_people"),
        F.sum("p_killed").alias("expected_killed"),
        count_if("killed").alias("n_killed"),
    )
