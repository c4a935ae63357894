"""The dynamic-pricing model the pricing feature table exists for.

A gradient-boosted tree regressor (Spark MLlib) predicts a card's market price
from its rarity and its sales behaviour (units sold, orders, return rate).
Cards are split into training and held-out sets by a hash of ``card_id``, so
the split is reproducible and independent of storage order.  The report
compares the model with a baseline that predicts the mean training price of
the card's rarity, on both sets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5
FEATURES = ["units", "orders", "return_rate"]


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, held-out): one card in ``HOLDOUT_BUCKETS`` is held out."""
    bucket = F.pmod(F.xxhash64("card_id"), F.lit(HOLDOUT_BUCKETS))
    data = (features.where(F.col("market_price").isNotNull())
            .select("card_id", F.coalesce("rarity", F.lit("unknown")).alias("rarity"),
                    F.col("units").cast("double"), F.col("orders").cast("double"),
                    F.coalesce("return_rate", F.lit(0.0)).alias("return_rate"),
                    F.col("market_price").cast("double").alias("label"),
                    (bucket == 0).alias("__held_out")))
    return data.where(~F.col("__held_out")), data.where(F.col("__held_out"))


def train(train_df: DataFrame, max_iter: int = 20, seed: int = 7):
    stages = [
        StringIndexer(inputCol="rarity", outputCol="rarity_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="rarity_ix", outputCol="rarity_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["rarity_vec"] + FEATURES, outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter, seed=seed),
    ]
    return Pipeline(stages=stages).fit(train_df)


def rarity_baseline(train_df: DataFrame, df: DataFrame) -> DataFrame:
    means = train_df.groupBy("rarity").agg(F.avg("label").alias("__m"))
    overall = train_df.agg(F.avg("label")).collect()[0][0]
    return (df.join(means, "rarity", "left")
            .withColumn("prediction", F.coalesce(F.col("__m"), F.lit(overall))))


def evaluate(pred: DataFrame) -> dict[str, float]:
    out = {}
    for metric in ("rmse", "mae", "r2"):
        out[metric] = RegressionEvaluator(labelCol="label", predictionCol="prediction",
                                          metricName=metric).evaluate(pred)
    return out


def train_and_report(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on the training cards, save the model when ``model_path`` is
    given, and report rows, RMSE, MAE and R² of the model and the baseline on
    both sets."""
    spark = features.sparkSession
    train_df, held_out = split(features)
    model = train(train_df)
    if model_path:
        model.write().overwrite().save(model_path)
    rows = []
    for name, df in (("train", train_df), ("held_out", held_out)):
        n = df.count()
        for kind, pred in (("gbt", model.transform(df)), ("rarity_mean", rarity_baseline(train_df, df))):
            m = evaluate(pred) if n else {"rmse": None, "mae": None, "r2": None}
            rows.append((kind, name, n, m["rmse"], m["mae"], m["r2"]))
    return spark.createDataFrame(
        rows, "model string, split string, rows bigint, rmse double, mae double, r2 double")
