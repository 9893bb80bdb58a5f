"""Predicting a review's star rating from its headline and body with Spark ML.

Current reviews with a rating of 1 to 5 are the labelled rows.  Words come from the same tokenizer
as the word counts (empty words dropped), are hashed into a fixed-size feature space (no vocabulary
is collected), weighted by inverse document frequency and fed to a multinomial logistic
regression.  Reviews are split into training and held-out sets by a hash of their id, so the split
is the same on every run and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import split_words
from tidepool.plans.reviews import current
from tidepool.session import work_dir

NUM_FEATURES = 1 << 16
HELD_OUT_PERCENT = 20


def labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id``, ``words`` (headline and body) and ``label`` (rating - 1) of rated current reviews."""
    cur = current(spark, tables_dir, "review_headline", "review_body", "star_rating").where(F.col("star_rating").between(1, 5))
    text = F.concat_ws(" ", F.coalesce("review_headline", F.lit("")), F.coalesce("review_body", F.lit("")))
    words = F.filter(split_words(text), lambda w: w != "")
    held_out = F.pmod(F.xxhash64("review_id"), F.lit(100)) < HELD_OUT_PERCENT
    return cur.select("review_id", words.alias("words"), (F.col("star_rating") - 1).cast("double").alias("label"), held_out.alias("held_out"))


def rating_pipeline(max_iter: int = 30, reg: float = 0.3) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter, regParam=reg),
    ])


def train_rating_model(labelled: DataFrame) -> PipelineModel:
    return rating_pipeline().fit(labelled.where(~F.col("held_out")))


def rating_from_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated current review with its true and predicted rating and whether it was held out of
    training: ``review_id, star_rating, predicted_rating, held_out``.

    The labelled reviews are written once, since word weights, training and prediction each read them.
    """
    path = work_dir(spark, "labelled-reviews")
    labelled_reviews(spark, tables_dir).write.parquet(path)
    data = spark.read.parquet(path)
    model = train_rating_model(data)
    scored = model.transform(data)
    return scored.select(
        "review_id",
        (F.col("label") + 1).cast("int").alias("star_rating"),
        (F.col("prediction") + 1).cast("int").alias("predicted_rating"),
        "held_out",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Per true rating: held-out reviews and how many were predicted right (one row per rating)."""
    hit = (F.col("star_rating") == F.col("predicted_rating")).cast("int")
    return predictions.where(F.col("held_out")).groupBy("star_rating").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("n_right"))
