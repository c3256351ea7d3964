"""MLlib models trained on features aggregated from orders."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import prepare_lookup
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.tables import Source, read_table

# Regularization roughly halves the coefficient of a category observed in this many shifts.
SHRINKAGE_SHIFTS = 10

KMEANS_STARTS = 4
TARGET_UNEXPLAINED_VARIANCE_RATIO = 0.25
CONSTANT_FEATURE_TOLERANCE = 1e-12


@job
def shift_sales_forecast(
    spark: SparkSession, source: Source, *, holdout_days: int = 90
) -> DataFrame:
    """Train on earlier shifts and return actual and predicted sales for the holdout period.

    A shift is identified by truck, date and start time. Holdout shifts are predicted without using
    their orders, as future shifts would be, so the result also serves as a backtest.
    """
    shifts_df = (
        read_table(spark, source, "order_header")
        .dropna(subset=["truck_id", "order_ts", "shift_start_time", "order_total"])
        .groupBy(
            "truck_id", F.col("order_ts").cast("date").alias("date"), "shift_start_time"
        )
        .agg(F.sum("order_total").alias("actual_sales"))
    )
    shifts_df = materialize(shifts_df, "shifts")
    latest_date = shifts_df.agg(F.max("date")).first()[0]
    is_holdout = F.col("date") > F.date_sub(
        timestamp_literal(latest_date).cast("date"), holdout_days
    )
    trucks_df = read_table(spark, source, "truck")
    return predict_shift_sales(
        shifts_df.filter(~is_holdout), shifts_df.filter(is_holdout), trucks_df
    )


def predict_shift_sales(
    train_df: DataFrame, scoring_df: DataFrame, trucks_df: DataFrame
) -> DataFrame:
    """Add ``predicted_sales`` to shifts given only their truck, date and start time.

    Weekday, start time, city, menu type and truck have multiplicative effects on sales, so the
    model is a ridge regression on log sales. This targets the median, which minimizes absolute
    error. Predictions for an unseen truck fall back on its city and menu type.
    """
    shift_count = train_df.count()
    if not shift_count:
        return scoring_df.withColumn("predicted_sales", F.lit(0.0))
    truck_lookup_df = trucks_df.groupBy("truck_id").agg(
        F.min("truck_id").alias("known_truck"),
        F.min("primary_city").alias("city"),
        F.min("menu_type_id").alias("menu_type"),
    )
    # Only trucks in the lookup table become categories, which bounds the model size.
    features = {
        "weekday": F.dayofweek("date"),
        "start": F.col("shift_start_time"),
        "city": F.col("city"),
        "menu_type": F.col("menu_type"),
        "known_truck": F.col("known_truck"),
    }

    def add_features(shifts_df: DataFrame) -> DataFrame:
        category_cols = {
            name: F.concat_ws("=", F.lit(name), value)
            for name, value in features.items()
        }
        return shifts_df.join(
            prepare_lookup(truck_lookup_df, "truck_id"), "truck_id", "left"
        ).withColumns(category_cols)

    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in features] for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=list(features), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LinearRegression(
            regParam=SHRINKAGE_SHIFTS / shift_count, standardization=False
        ),
    ]
    label = F.log1p(F.greatest(F.col("actual_sales").cast("double"), F.lit(0.0)))
    model = Pipeline(stages=stages).fit(
        add_features(train_df).withColumn("label", label)
    )
    predicted_sales = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_sales"
    )
    return model.transform(add_features(scoring_df)).select(
        *scoring_df.columns, predicted_sales
    )


@job
def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster loyalty customers with orders by order count, total sales and distinct locations.

    Campaigns can then target frequent, high-spending and occasional customers separately. Segment
    numbers are unordered labels. Duplicate customer rows do not inflate a customer's orders.
    """
    customer_ids_df = (
        read_table(spark, source, "customer_loyalty").select("customer_id").distinct()
    )
    features_df = (
        read_table(spark, source, "order_header")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.zeroifnull(F.sum("order_total")).alias("total_sales"),
            F.count_distinct("location_id").alias("location_count"),
        )
        .join(customer_ids_df, "customer_id")
    )
    return assign_segments(
        materialize(features_df, "habits"), features_df.columns[1:], segments
    )


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], segments: int
) -> DataFrame:
    """Add a k-means ``segment`` after log-transforming and standardizing heavy-tailed features.

    K-means can converge to a poor local optimum, so it is restarted with a new seed while the
    unexplained variance exceeds the target, for at most ``KMEANS_STARTS`` runs.
    """
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in feature_cols
    ]
    row_count, means, stddevs = df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(log_features, means, stddevs)
        if row_count and stddev > CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return df.withColumn("segment", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    models = []
    for seed in range(KMEANS_STARTS):
        k_means = KMeans(
            k=segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
        )
        models.append(k_means.fit(features_df))
        if models[
            -1
        ].summary.trainingCost <= TARGET_UNEXPLAINED_VARIANCE_RATIO * row_count * len(
            scaled_features
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segment = F.col("segment").alias("segment", metadata={})
    return best_model.transform(features_df).select(*df.columns, segment)
