"""Classify quarry blasts and explosions versus earthquakes. Blasts are shallow, small and occur in working hours."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tremorlake.sources.scratch import materialize

# Model inputs, discretised into a fixed number of bins. Depth is on a logarithmic scale.
_INPUTS = {
    "depth_step": "round(asinh(greatest(-5, least(depth, 100))), 1)",
    "magnitude_step": "if(magnitude IS NULL, NULL, round(greatest(-1, least(magnitude, 5)), 1))",
    "solar_hour": "floor(pmod(unix_seconds(event_time) / 3600 + longitude / 15, 24))",
}
_FEATURES = (
    "depth_step",
    "depth_step * depth_step",
    "coalesce(magnitude_step - 2, 0)",
    "coalesce(pow(magnitude_step - 2, 2), 0)",
    "double(magnitude_step IS NULL)",
    *(
        f"{trig_fn}(radians({15 * harmonic} * solar_hour))"
        for trig_fn in ("sin", "cos")
        for harmonic in (1, 2)
    ),
)


def label_blasts(events: DataFrame) -> DataFrame:
    """Filter to earthquakes, quarry blasts and explosions, and add the ``is_blast`` label."""
    filtered = events.where(
        col("event_type").isin("earthquake", "quarry blast", "explosion")
    )
    return filtered.withColumn("is_blast", col("event_type") != "earthquake")


def train(labelled: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it.

    Events with identical inputs are aggregated into one weighted row, so the events are scanned once and
    the optimiser iterates over a table of bounded size. A pseudocount of 0.5 per class acts as a prior,
    which keeps the fit defined when a class is missing.
    """
    counts = (
        _with_inputs(labelled)
        .groupBy(*_INPUTS, expr("double(is_blast) AS label"))
        .count()
    )
    prior = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
        "2D", "2D", "12L", "double(id)", "0.5D"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    regression.fit(materialize(_with_features(counts.union(prior)))).save(model_path)


def predict(events: DataFrame, model_path: str) -> DataFrame:
    """Add ``blast_probability`` from a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(_with_inputs(events))
    )
    return scored.select(
        *events.columns,
        vector_to_array(col("probability"))[1].alias("blast_probability"),
    )


def _with_inputs(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _INPUTS.items())
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    return inputs.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(_FEATURES)})"))
    )
