"""A freight cost model: predict a shipment's cost from mode, route, carrier and product weight.

Spark ML fits a regularised linear model on the log of the cost over one-hot
encoded mode, ports and carrier plus the weight, trained on a seeded random
split of priced shipments and scored on the held-out part against the
baseline of always predicting the training mean.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["shipment_mode", "origin_port", "destination_port", "carrier_id"]
NUMERIC = ["weight_kg", "log_weight"]


def _features(base: DataFrame) -> DataFrame:
    return base.filter(F.col("freight_cost_usd") > 0).select(
        *[
            F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("(missing)")).otherwise(F.col(c)).alias(c)
            for c in CATEGORICAL
        ],
        F.coalesce(F.col("weight_kg"), F.lit(0.0)).alias("weight_kg"),
        F.log1p(F.coalesce(F.col("weight_kg"), F.lit(0.0))).alias("log_weight"),
        F.col("freight_cost_usd").alias("label_cost"),
        F.log1p("freight_cost_usd").alias("label"),
    )


def fit_cost_model(base: DataFrame, seed: int = 42, train_share: float = 0.8):
    """Fit the model on a seeded split; returns (model, train rows, held-out rows)."""
    rows = _features(base)
    train, test = rows.randomSplit([train_share, 1 - train_share], seed=seed)
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=50),
    ]
    model = MLPipeline(stages=stages).fit(train)
    return model, train, test


def freight_cost_model(base: DataFrame, seed: int = 42) -> DataFrame:
    """Held-out accuracy of the cost model: one row of error figures against the mean baseline.

    Errors are measured on the log of the cost (the scale the model fits, where
    a few huge costs do not dominate) and, as absolute error, in dollars. The
    baseline always predicts the training mean of the log cost.
    """
    model, train, test = fit_cost_model(base, seed)
    mean_label = train.agg(F.avg("label")).first()[0] or 0.0
    scored = model.transform(test)
    err = F.col("prediction") - F.col("label")
    base_err = F.lit(mean_label) - F.col("label")
    dollars = F.abs(F.expm1("prediction") - F.col("label_cost"))
    base_dollars = F.abs(F.lit(float(np.expm1(mean_label))) - F.col("label_cost"))
    return scored.agg(
        F.lit(train.count()).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse_log"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse_log"),
        (1 - F.sum(err * err) / F.sum(base_err * base_err)).alias("r2_log"),
        F.avg(dollars).alias("mae"),
        F.avg(base_dollars).alias("baseline_mae"),
    )
