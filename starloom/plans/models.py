"""Learned models on warehouse features, trained and scored on Spark.

Features are assembled with joins and aggregations per order or person; the
estimators are distributed (grouped quantile sketches, MLlib logistic
regression and k-means), so training scales with the cluster like the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import score_1_to_5, zip5
from starloom.functions.timestamps import whole_days_between, ntz
from starloom.operators.dedupe import first_per_key
from starloom.plans.buyers import RFM_AS_OF, person_orders
from starloom.plans.facts import delivered_candidates
from starloom.plans.geo import centroids
from starloom.plans.sales import typed_lines
from starloom.functions.timestamps import parse_timestamp
from starloom.plans.staging import staged_customers, staged_orders
from starloom.session import materialize
from starloom.sources.tables import read_source

# Orders purchased before this instant train the models; later ones are scored.
TRAINING_CUTOFF = dt.datetime(2018, 5, 1)
SEED = 7


def delivery_training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders (as loaded into the delivery fact) with route and label."""
    orders_raw = read_source(spark, source_dir, "order_feed")
    customers = read_source(spark, source_dir, "customer_feed")
    good, _ = delivered_candidates(orders_raw, customers)
    route = staged_orders(orders_raw).select("order_id", "customer_id").join(
        staged_customers(customers).select("customer_id", "customer_state"), "customer_id"
    )
    return good.join(route, "order_id").select(
        "order_id",
        "purchase_ts",
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        whole_days_between("purchase_ts", "delivered_ts").cast("double").alias("label"),
    )


def _fill_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=cols).select(
        *[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def delivery_days_model(
    spark: SparkSession, source_dir: str, prior_orders: float = 10.0
) -> DataFrame:
    """Predicted delivery days of orders purchased after the cutoff.

    The model is the training median of delivery days per customer state, drawn
    towards the overall median as if ``prior_orders`` more orders of the state
    had taken that long, so states with few orders stay close to it.  Delivery time is driven by the
    destination (the order's route); product weight, freight and season
    add nothing measurable on top, and the median is the error-minimising
    prediction under absolute error.  Medians come from mergeable quantile
    sketches, so training is one aggregation however large the history.
    """
    frame = materialize(delivery_training_frame(spark, source_dir))
    train = frame.where(F.col("purchase_ts") < ntz(TRAINING_CUTOFF))
    score = frame.where(F.col("purchase_ts") >= ntz(TRAINING_CUTOFF))
    median = F.percentile_approx("label", 0.5, 10_000)
    overall = train.agg(median.alias("m")).first()["m"]
    n = F.count(F.lit(1))
    per_state = train.groupBy("customer_state").agg(
        ((n * median + prior_orders * F.lit(overall)) / (n + prior_orders)).alias("state_days")
    )
    scored = score.join(per_state, "customer_state", "left")
    return scored.select(
        "order_id",
        F.coalesce(F.col("state_days"), F.lit(overall)).cast("double").alias("predicted_days"),
    )


REVIEW_FEATURES = ["is_late", "late_days", "delivery_days", "long_wait", "wait_ratio"]


def review_training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered, reviewed orders with delivery-time features and the low-score label."""
    orders_raw = read_source(spark, source_dir, "order_feed")
    good, _ = delivered_candidates(orders_raw, read_source(spark, source_dir, "customer_feed"))
    estimated = staged_orders(orders_raw).select(
        "order_id", parse_timestamp("order_estimated_delivery_date").alias("estimated_ts")
    )
    reviews = first_per_key(
        read_source(spark, source_dir, "order_reviews").where(
            F.col("review_score").isin("1", "2", "3", "4", "5")
        ),
        ["order_id"],
        ["review_id"],
    ).select("order_id", (score_1_to_5("review_score") <= 2).cast("double").alias("label"))
    frame = good.join(estimated, "order_id", "left").join(reviews, "order_id")
    days = whole_days_between("purchase_ts", "delivered_ts").cast("double")
    promised = whole_days_between("purchase_ts", "estimated_ts").cast("double")
    late = whole_days_between("estimated_ts", "delivered_ts").cast("double")
    return frame.select(
        "order_id",
        "purchase_ts",
        F.coalesce((F.col("delivered_ts") >= F.col("estimated_ts")).cast("double"), F.lit(0.0)).alias("is_late"),
        late.alias("late_days"),
        days.alias("delivery_days"),
        (days >= 20).cast("double").alias("long_wait"),
        F.coalesce(days / F.greatest(promised, F.lit(1.0)), F.lit(1.0)).alias("wait_ratio"),
        "label",
    )


def low_review_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a delivered order gets a score of 1 or 2, for orders after the cutoff.

    A logistic regression on lateness against the promised date and the
    length of the wait, the delivery facts that move review scores.
    """
    frame = materialize(_fill_numeric(review_training_frame(spark, source_dir), REVIEW_FEATURES))
    train = frame.where(F.col("purchase_ts") < ntz(TRAINING_CUTOFF))
    score = frame.where(F.col("purchase_ts") >= ntz(TRAINING_CUTOFF))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=REVIEW_FEATURES, outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    # A plain expression of the fitted weights: nothing but numbers goes to the executors.
    fitted = model.stages[-1]
    logit = F.lit(float(fitted.intercept))
    for name, weight in zip(REVIEW_FEATURES, fitted.coefficients.toArray(), strict=True):
        logit = logit + F.lit(float(weight)) * F.col(name)
    return score.select("order_id", (1 / (1 + F.exp(-logit))).alias("p_low"))


PERSON_FEATURES = ["recency_days", "frequency", "monetary", "lat", "lng", "located"]


def customer_kmeans(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Segment buying persons by recency, frequency, monetary value and location (k-means).

    Features are standardised so no unit dominates; the output gives each
    person's segment and the features it was placed by.
    """
    orders = person_orders(spark, source_dir)
    revenue = typed_lines(read_source(spark, source_dir, "order_lines")).groupBy("order_id").agg(
        F.sum("price").alias("revenue")
    )
    per_person = (
        orders.join(revenue, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchase_ts").alias("last_ts"),
            F.count(F.lit(1)).cast("double").alias("frequency"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("monetary"),
            F.max_by(zip5("customer_zip_code_prefix"), "purchase_ts").alias("zip_prefix"),
        )
        .withColumn("recency_days", whole_days_between("last_ts", ntz(RFM_AS_OF)).cast("double"))
    )
    cents = centroids(read_source(spark, source_dir, "zip_geolocation")).select("zip_prefix", "lat", "lng")
    placed = per_person.join(cents, "zip_prefix", "left").withColumn("located", F.col("lat").isNotNull().cast("double"))
    # Persons without a known location stand at the mean one, and are told apart by a flag.
    mean = placed.agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")).first()
    filled = placed.fillna({"lat": mean.lat or 0.0, "lng": mean.lng or 0.0})
    persons = materialize(_fill_numeric(filled, PERSON_FEATURES))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PERSON_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment", maxIter=20),
        ]
    )
    model = pipeline.fit(persons)
    return model.transform(persons).select(
        "customer_unique_id",
        F.col("segment").cast("int").alias("segment"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
        F.when(F.col("located") == 1, F.col("lat")).alias("lat"),
        F.when(F.col("located") == 1, F.col("lng")).alias("lng"),
    )
