"""A learned stand-in for the agent's judgment: predict its logged verdicts from evidence.

Each answered conversation becomes a request (its stock, its customer, the
answer's date); the same evidence and signals as the rule are computed for
it, and a multinomial logistic regression (Spark ML) learns the agent's Buy,
Hold or Sell.  Conversations are split deterministically by a hash of their
id, so held-out accuracy is reproducible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["trend", "valuation", "rating_score", "fit", "risk", "score"]
VALUE_FEATURES = ["pct_change", "change_52w_pct", "trailing_pe", "rating", "n_bars"]


def feature_frame(rec: DataFrame) -> DataFrame:
    """Numeric features with explicit missing-value indicators."""
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    for c in VALUE_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    cols.append(F.col("stale").cast("double").alias("stale"))
    return rec.select("request_id", *cols)


def split_of(key_col: str, holdout_pct: int = 20) -> F.Column:
    return F.when(F.pmod(F.xxhash64(key_col), F.lit(100)) < holdout_pct, F.lit("test")).otherwise(F.lit("train"))


def fit_and_predict(features: DataFrame, labels: DataFrame, holdout_pct: int = 20, seed: int = 11) -> DataFrame:
    """Train on the train split, predict every labelled row; returns split, label and prediction."""
    data = features.join(labels, "request_id").withColumn("split", split_of("request_id", holdout_pct))
    feature_cols = [c for c in features.columns if c != "request_id"]
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            maxIter=50, regParam=0.01)
    train = data.where(F.col("split") == "train")
    model = Pipeline(stages=[indexer, assembler, lr]).fit(train)
    labels_order = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels_order)
    scored = to_label.transform(model.transform(data))
    return scored.select("request_id", "split", "label", "predicted")
