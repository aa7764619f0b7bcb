"""Predict shaking intensity (MMI) from magnitude and depth, for the many events with no measured value."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from tremorlake.sources.scratch import materialize

# Intensity rises with magnitude and falls with the logarithm of the distance to the hypocentre.
_INPUTS = {
    "strength": "round(greatest(-3, least(magnitude, 10)), 1)",
    "remoteness": "round(ln(hypot(least(abs(depth), 1000), 10)), 2)",
}
_FEATURES = "array(strength, remoteness, strength * remoteness, strength * strength, remoteness * remoteness)"


def train(events: DataFrame, model_path: str) -> None:
    """Fit a least-squares model to the events that have a magnitude and an intensity, and save it.

    Events with identical inputs are aggregated into one weighted row. A single low-weight row acts as
    a prior, which keeps the fit defined on empty input.
    """
    labelled = _with_inputs(events.dropna(subset=["magnitude", "mmi"]))
    means = labelled.groupBy(*_INPUTS).agg(
        avg("mmi").alias("label"), count("*").alias("weight")
    )
    prior = events.sparkSession.range(1, numPartitions=1).selectExpr(
        "4D", "3D", "3D", "0.001D"
    )
    regression = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
    regression.fit(materialize(_with_features(means.union(prior)))).save(model_path)


def predict(events: DataFrame, model_path: str) -> DataFrame:
    """Return the events that have a magnitude, with ``predicted_mmi`` clamped to the range 1 to 10."""
    inputs = _with_features(_with_inputs(events.where("magnitude IS NOT NULL")))
    scored = LinearRegressionModel.load(model_path).transform(inputs)
    return scored.selectExpr(
        *events.columns, "greatest(1D, least(prediction, 10D)) AS predicted_mmi"
    )


def _with_inputs(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _INPUTS.items())
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    return inputs.withColumn("features", array_to_vector(expr(_FEATURES)))
