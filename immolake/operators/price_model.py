"""A price model for listings, trained on the flat machine-learning table.

One ``pyspark.ml`` pipeline prepares the columns, hashes them to features and fits the logarithm
of the price by a linear model with Huber's loss, which misread prices hardly move. Null values
and places that training never saw just add nothing to an estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

_PREPARE = """
SELECT *, ln(1 + cast(area_m2 as double)) AS _log_area, cast(area_m2 is null as int) AS _no_area,
       least(bedrooms, 10) AS _bedrooms, least(bathrooms, 10) AS _bathrooms,
       concat(city, '/', district) AS _place
FROM __THIS__
"""
_FEATURES = ["_log_area", "_no_area", "_bedrooms", "_bathrooms", "city", "_place"]
#: The exponent is bounded, so that no estimate is infinite.
_ESTIMATE = "SELECT *, exp(greatest(-20, least(prediction, 50))) AS estimated_price FROM __THIS__"


def train(listings: DataFrame, buckets: int = 1 << 12) -> PipelineModel:
    """Fit the model to listings with a price; ``buckets`` bounds the number of features."""
    priced = listings.where("price_mad > 0").selectExpr("*", "ln(cast(price_mad as double)) AS _log_price")
    if priced.isEmpty():
        raise ValueError("no listing with a price to learn from")
    return Pipeline(stages=[
        SQLTransformer(statement=_PREPARE),
        FeatureHasher(inputCols=_FEATURES, outputCol="_features", numFeatures=buckets, categoricalCols=["_no_area"]),
        LinearRegression(featuresCol="_features", labelCol="_log_price", loss="huber", regParam=1e-4, maxIter=50),
        SQLTransformer(statement=_ESTIMATE),
    ]).fit(priced)


def estimate(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add ``estimated_price``, which no listing's own price has a part in."""
    own = listings.drop("price_per_m2")
    return model.transform(own).select(*own.columns, "estimated_price")
