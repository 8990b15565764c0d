"""Cluster products into market segments by price, rating and popularity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    has_product_name,
    has_valid_price,
    has_valid_rating,
)
from shelfmart.schemas import NAME_COLUMN, PRICE_COLUMN
from shelfmart.workspace import materialize

# A standard deviation this small is floating-point error between otherwise equal means.
_MIN_STDDEV = 1e-9


def _refine_segments(
    products: DataFrame, scaled_features: list[Column], min_share: float
) -> DataFrame:
    """Reassign products to their nearest centroid until at least ``min_share`` need no change.

    A product moves only to a strictly closer centroid, so each iteration lowers the total distance.
    """
    while True:
        centroids = (
            products.groupBy("segment").agg(*map(F.avg, scaled_features)).collect()
        )
        candidates = [
            F.struct(
                sum(
                    (value - mean) ** 2
                    for value, mean in zip(scaled_features, centroid)
                ).alias("distance"),
                (F.col("segment") != segment).alias("moves"),
                F.lit(segment).alias("segment"),
            )
            for segment, *centroid in centroids
        ]
        nearest = F.array_min(F.array(*candidates))
        if (
            1 - products.agg(F.avg(nearest["moves"].cast("int"))).first()[0]
            >= min_share
        ):
            return products
        products = materialize(products.withColumn("segment", nearest["segment"]))


def segment_products(
    fact: DataFrame, segments: int = 8, seed: int = 0, min_settled: float = 0.95
) -> DataFrame:
    """Return each product's profile and k-means ``segment``, weighting the three features equally.

    At least a ``min_settled`` fraction of products is assigned to the nearest segment centroid.
    """
    measures = {
        "log_price": F.log(PRICE_COLUMN),
        "avg_rating": F.col("rating"),
        "log_reviews": F.log1p("number_of_reviews"),
    }
    profiles = materialize(
        fact.where(
            has_product_name()
            & has_valid_price()
            & has_valid_rating()
            & F.col("number_of_reviews").isNotNull()
        )
        .groupBy(NAME_COLUMN)
        .agg(*(F.avg(measure).alias(name) for name, measure in measures.items()))
    )
    stddevs = profiles.agg(
        *(F.zeroifnull(F.stddev_pop(name)) for name in measures)
    ).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in zip(measures, stddevs)
        if stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=segments, seed=seed, tol=0.01, maxIter=100, predictionCol="segment"
    )
    return _refine_segments(
        k_means.fit(features_df).transform(features_df).drop("features"),
        scaled_features,
        min_settled,
    )
