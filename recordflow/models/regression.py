"""Regression on categorical text features with Spark ML.

Each feature is a text field used as a category: it is hashed into a vector of
fixed size, so the model does not grow with the number of distinct values, and
fed to a linear model with Huber loss, which follows the bulk of
the data and is not dragged by the extreme labels (salaries written in yuan
instead of thousands, century-crossing dates) that dominate a squared loss.
Categories unseen in training mostly fall on unused slots and add nothing.

Rows are held out by a rule on their byte offset, so the split is
reproducible and needs no random seed; the report compares the model's mean
absolute error on held-out rows with predicting the training median.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the vector that all categories are hashed into.
SLOTS = 1 << 14


def held_out(offset: str = "byte_offset", modulus: int = 5) -> Column:
    """True for rows kept out of training: byte offset divisible by ``modulus``."""
    return F.pmod(F.col(offset), F.lit(modulus)) == 0


def _category(c: str) -> Column:
    # a prefix keeps the empty text a category of its own
    return F.concat(F.lit("v:"), F.coalesce(F.col(c), F.lit(""))).alias(f"_{c}")


def encoded(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` plus one prefixed category column per feature."""
    return rows.select("*", *[_category(c) for c in features])


def fit_regressor(train: DataFrame, features: list[str], label: str,
                  reg_param: float = 0.01) -> PipelineModel:
    """Fit hashing -> Huber linear regression on ``features`` to ``label``."""
    cats = [f"_{c}" for c in features]
    stages = [
        FeatureHasher(inputCols=cats, outputCol="_features", numFeatures=SLOTS),
        LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="predicted",
                         loss="huber", regParam=reg_param),
    ]
    data = encoded(train, features).withColumn("_label", F.col(label).cast("double"))
    # the fit makes several passes (the optimiser's iterations): compute rows once
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=stages).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with a ``predicted`` column."""
    scored = model.transform(encoded(rows, features))
    return scored.select(*rows.columns, "predicted")


def holdout_report(predictions: DataFrame, train: DataFrame, label: str) -> DataFrame:
    """``held_out_rows, model_mae, baseline_mae``: model error next to the training median's."""
    median = train.select(F.median(F.col(label).cast("double"))).scalar()
    err = F.abs(F.col(label) - F.col("predicted"))
    base = F.abs(F.col(label) - median)
    return predictions.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(err).alias("model_mae"),
        F.avg(base).alias("baseline_mae"),
    )


def train_and_predict(rows: DataFrame, features: list[str], label: str,
                      model_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Train on rows not held out, predict the held-out rows, optionally save the model.

    Returns (held-out predictions, report).
    """
    train = rows.where(~held_out())
    test = rows.where(held_out())
    model = fit_regressor(train, features, label)
    if model_path:
        model.write().overwrite().save(model_path)
    predictions = predict(model, test, features)
    return predictions, holdout_report(predictions, train, label)
