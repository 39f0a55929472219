"""Customer segmentation by purchasing behaviour: type classification and clustering."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    get,
    lit,
    log,
    log1p,
    pmod,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.missing import clip_to_non_negative
from tallyard.functions.money import to_currency_units, sum_or_zero
from tallyard.models.evaluation import ModelRun, accuracy
from tallyard.models.training import L2_REG_PARAM, feature_vector
from tallyard.operators.lines import with_amounts
from tallyard.plans.reuse import checkpointed

# Customers are hashed into this many buckets, and whole buckets are held out.
_SPLIT_BUCKETS = 1000
_DEEP_DISCOUNT_PCT = 10
# Try the default two initialisation steps, then more if extreme outliers leave too few centroids.
_KMEANS_INIT_STEPS = (2, 20)
# Spark requires an iteration limit. With this value, only the convergence tolerance ends a fit.
_UNBOUNDED_MAX_ITER = 2**31 - 1


def customer_type_model(
    clean: DataFrame, customers: DataFrame, holdout_fraction: float = 0.2, seed: int = 0
) -> ModelRun:
    """Predict each known buyer's type from its orders, to impute missing types in the master.

    A reproducible random fraction of the labelled customers is held out. The multinomial regression
    is trained on the rest and evaluated on the holdout set against that set's majority class.
    """
    bucket = pmod(xxhash64(lit(seed), "customer_id"), lit(_SPLIT_BUCKETS))
    buyers = checkpointed(
        _build_purchase_features(clean)
        .join(customers, "customer_id")
        .withColumn("lot", bucket)
    )
    is_labelled = F.col("customer_type").isNotNull()
    holdout_buckets = _count_holdout_buckets(
        buyers.filter(is_labelled), holdout_fraction
    )
    buyers = buyers.withColumn(
        "held_out", is_labelled & (F.col("lot") < holdout_buckets)
    )

    predictions = _with_predicted_type(
        buyers.filter(is_labelled & ~F.col("held_out")), buyers
    ).select("customer_id", "customer_type", "held_out", "predicted_type")
    return ModelRun(
        predictions,
        accuracy(predictions.filter("held_out"), "customer_type", "predicted_type"),
    )


def customer_clusters(
    clean: DataFrame, customers: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster known buyers with k-means on purchase frequency, order size and revenue.

    The three features are log-transformed and standardised so that none dominates. Clusters are
    numbered from 1 in descending order of centroid revenue.
    """
    buyers = checkpointed(
        with_amounts(clean)
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            to_currency_units(sum_or_zero("revenue_cents")).alias("revenue"),
        )
        .join(customers.select("customer_id"), "customer_id")
        # Initial centroids are sampled by row position, so sort for reproducibility.
        .sortWithinPartitions("customer_id")
    )
    if buyers.isEmpty():
        return buyers.withColumn("cluster_id", lit(1))
    features = [
        log1p(clip_to_non_negative(F.col("revenue"))),
        log("line_count"),
        log(F.col("units") / F.col("line_count")),
    ]
    points = buyers.select("*", feature_vector(_standardise(buyers, features)))

    # The block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=_UNBOUNDED_MAX_ITER, tol=5e-3, solver="row"
    )
    for init_steps in _KMEANS_INIT_STEPS:
        model = k_means.setInitSteps(init_steps).fit(points)
        centroids = model.clusterCenters()
        if len(centroids) == num_clusters:
            break
    by_revenue = sorted(range(len(centroids)), key=lambda i: -centroids[i][0])
    cluster_ids = lit([by_revenue.index(i) + 1 for i in range(len(centroids))])
    cluster_id = get(cluster_ids, F.col("prediction")).alias("cluster_id")
    return model.transform(points).select(*buyers.columns, cluster_id)


def _build_purchase_features(clean: DataFrame) -> DataFrame:
    discount = when(F.col("discount_pct").between(0, 100), F.col("discount_pct"))
    log_quantity = log("quantity")
    features = [
        log(count("*")),
        avg(log_quantity),
        stddev_pop(log_quantity),
        avg(log("unit_price")),
        avg(discount),
        avg((discount == 0).cast("int")),
        avg((discount >= _DEEP_DISCOUNT_PCT).cast("int")),
    ]
    return clean.groupBy("customer_id").agg(feature_vector(features))


def _count_holdout_buckets(labelled: DataFrame, fraction: float) -> int:
    """Count the leading buckets that together contain at most ``fraction`` of the customers."""
    sizes = dict(labelled.groupBy("lot").count().collect())
    max_rows = fraction * sum(sizes.values())
    return sum(
        total <= max_rows
        for total in accumulate(
            sizes.get(bucket, 0) for bucket in range(_SPLIT_BUCKETS)
        )
    )


def _with_predicted_type(train_df: DataFrame, buyers: DataFrame) -> DataFrame:
    indexer = StringIndexer(
        inputCol="customer_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    labels = indexer.labels
    if len(labels) < 2:
        return buyers.withColumn(
            "predicted_type", lit(next(iter(labels), None)).cast("string")
        )
    regression = LogisticRegression(
        family="multinomial", regParam=L2_REG_PARAM, tol=1e-4
    )
    model = regression.setMaxIter(_UNBOUNDED_MAX_ITER).fit(indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=labels
    )
    return label_decoder.transform(model.transform(buyers))


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]
