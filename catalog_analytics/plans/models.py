"""Models over the latest rows, trained with Spark ML.

Rows are split into training and held-out parts by a hash of the app name, so
the split is the same on any cluster.  Each query trains on the training part
and returns every row with its prediction and a ``held_out`` flag; the flagged
rows are the ones a team evaluates the model on before applying it.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Bucketizer, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import unit_hash
from catalog_analytics.plans.listings import clean_listings, keep_latest
from catalog_analytics.plans.reports import AS_OF
from catalog_analytics.session import ensure_checkpoint_dir
from catalog_analytics.sources.tables import read_listings, read_table

HOLDOUT = 0.2
SEED = 7

#: Ranges of a number that the forest tells apart.
BINS = 32

#: Rows that stand for a group of alike rows in training, however large it is.
SHARES = 2

#: Far more rounds than k-means needs to settle; beyond them something is wrong with the data.
SETTLING_ROUNDS = 2_000


def held_out(app: str = "app") -> F.Column:
    """True for the rows kept out of training: a fixed share by hash of the name."""
    return unit_hash(app, SEED) < F.lit(HOLDOUT)


def _features(latest: DataFrame) -> DataFrame:
    return latest.select(
        "app",
        "category",
        "android_version",
        "installs",
        F.col("rating").cast("double").alias("rating"),
        F.log1p(F.coalesce(F.col("installs"), F.lit(0)).cast("double")).alias("log_installs"),
        F.log1p(F.coalesce(F.col("reviews"), F.lit(0)).cast("double")).alias("log_reviews"),
        F.col("price").cast("double").alias("price"),
        F.datediff(F.lit(AS_OF), F.col("last_updated")).cast("double").alias("age_days"),
    )


def _encoded(column: str) -> list:
    return [
        StringIndexer(inputCol=column, outputCol=f"{column}_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol=f"{column}_ix", outputCol=f"{column}_vec", handleInvalid="keep"),
    ]


def rating_predictions(latest: DataFrame) -> DataFrame:
    """Regularised linear regression predicting the rating from category,
    installs, reviews, price and Android version, for every app rated 1 to 5.

    Where the features say little about the rating, the penalty shrinks the
    model toward the training mean, and it does about as well as that mean.
    """
    rows = _features(latest).where(F.col("rating").between(1.0, 5.0)).fillna(
        {"category": "", "android_version": ""}
    )
    stages = _encoded("category") + _encoded("android_version") + [
        VectorAssembler(
            inputCols=["category_vec", "android_version_vec", "log_installs", "log_reviews", "price"],
            outputCol="features",
        ),
    ]
    regression = LinearRegression(featuresCol="features", labelCol="rating", elasticNetParam=0.5)
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.001, 0.01, 0.1, 1.0]).build()
    # The regularisation is chosen on a validation share of the training rows.
    tuned = TrainValidationSplit(
        estimator=regression,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="rating", metricName="rmse"),
        trainRatio=0.8,
        seed=SEED,
    )
    model = Pipeline(stages=stages + [tuned]).fit(rows.where(~held_out()))
    return model.transform(rows).select("app", "rating", "prediction", held_out().alias("held_out"))


def _alike_counted(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each group of rows alike in ``columns`` as at most ``SHARES`` rows, whose ``weight`` sums to the group's size.

    A forest draws its rows anew for every tree.  With more than one share, few
    trees miss a large group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # A part for each core, as these rows are small but much work.  They are written once in a
    # fixed order, as training reads them many times and draws them by position.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    counted = rows.groupBy(*columns).count().repartition(cores, *columns).sortWithinPartitions(*columns).checkpoint()
    shares = F.least(F.col("count"), F.lit(SHARES))
    return counted.select(
        *columns, (F.col("count") / shares).alias("weight"), F.explode(F.sequence(F.lit(1), shares)).alias("share")
    ).drop("share")


def install_bucket_predictions(latest: DataFrame) -> DataFrame:
    """Random forest predicting the install bucket from rating, reviews,
    category, price and update date, for every app with a known bucket.

    Labels are indexed on the training rows only; every row gets a prediction,
    including one whose bucket never occurs in training.

    A forest tells apart at most ``BINS`` ranges of a number.  Reviews and
    update age are cut into that many first, so that many training rows are
    alike, and the forest learns from those rows counted.
    """
    rows = (
        _features(latest)
        .where(F.col("installs").isNotNull())
        .withColumn("bucket", F.col("installs").cast("string"))
        .fillna({"category": "", "rating": 0.0, "age_days": 0.0})
    )
    training = rows.where(~held_out())
    spread = ["log_reviews", "age_days"]
    ranks = [i / BINS for i in range(1, BINS)]
    # Rounded, there are few values to count, however many rows there are.
    cuts = training.agg(*[F.percentile(F.round(c, 2), ranks).alias(c) for c in spread]).first()
    ranges = Bucketizer(
        inputCols=spread,
        outputCols=[f"{c}_range" for c in spread],
        splitsArray=[[-math.inf, *sorted(set(cuts[c])), math.inf] for c in spread],
    )

    def in_ranges(some: DataFrame) -> DataFrame:
        # Cast to plain numbers, as a forest takes the bucketizer's columns for categories without order.
        return ranges.transform(some).withColumns({c: F.col(c).cast("int") for c in ranges.getOutputCols()})

    known = ["rating", "category", "price", *ranges.getOutputCols()]
    counted = _alike_counted(in_ranges(training), ["bucket", *known])
    labels = StringIndexer(inputCol="bucket", outputCol="label").fit(counted)
    stages = _encoded("category") + [
        VectorAssembler(
            inputCols=["rating", "log_reviews_range", "category_vec", "price", "age_days_range"], outputCol="features"
        ),
        RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol="weight",
            numTrees=40, maxDepth=10, maxBins=BINS, seed=SEED,
        ),
    ]
    model = Pipeline(stages=stages).fit(labels.transform(counted))
    predicted = model.transform(in_ranges(rows))
    to_bucket = F.element_at(
        F.array(*[F.lit(b) for b in labels.labels]), F.col("prediction").cast("int") + 1
    )
    return predicted.select(
        "app", "installs", to_bucket.cast("bigint").alias("predicted_installs"), held_out().alias("held_out")
    )


def segments(latest: DataFrame, k: int = 6) -> DataFrame:
    """K-means segments of apps by rating, log installs, log reviews and update age.

    Every app gets a segment: a missing value, or a rating outside 1 to 5,
    counts as the mean of the others.  Features are standardised first so no
    unit dominates; k-means repeats assignment until no centre moves more than
    its tolerance, and raises if ``SETTLING_ROUNDS`` are not enough.
    """
    features = ["rating", "log_installs", "log_reviews", "age_days"]
    rows = _features(latest).withColumns({
        "rating": F.when(F.col("rating").between(1.0, 5.0), F.col("rating")),
        "log_installs": F.when(F.col("installs").isNotNull(), F.col("log_installs")),
    })
    filled = [f"{c}_filled" for c in features]
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=SETTLING_ROUNDS, tol=1e-4)
    stages = [
        Imputer(inputCols=features, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        kmeans,
    ]
    model = Pipeline(stages=stages).fit(rows)
    if model.stages[-1].summary.numIter >= SETTLING_ROUNDS:
        raise RuntimeError(f"segment centres still move after {SETTLING_ROUNDS} rounds")
    return model.transform(rows).select("app", F.col("segment").cast("int").alias("segment"), *features)


def _prepared(raw: DataFrame) -> DataFrame:
    """The latest rows, written once, as training reads them many times."""
    ensure_checkpoint_dir(raw.sparkSession)
    return keep_latest(clean_listings(raw)).checkpoint()


def rating_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rating_predictions(_prepared(read_listings(spark, sf_dir)))


def partner_rating_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted ratings for the partner store's apps, whose ratings depend on the features."""
    return rating_predictions(_prepared(read_table(spark, sf_dir, "partner_listings")))


def install_bucket_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return install_bucket_predictions(_prepared(read_listings(spark, sf_dir)))


def app_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return segments(_prepared(read_listings(spark, sf_dir)))
