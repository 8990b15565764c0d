"""Predict a product's monthly discount probability from its earlier months."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_month, has_product_name, is_sponsored
from shelfmart.functions.times import month_number
from shelfmart.schemas import NAME_COLUMN
from shelfmart.workspace import materialize, materialize_with_stats


def _build_features() -> Column:
    """Build the feature array per product and month. Historical features default to zero."""
    product_window = Window.partitionBy(NAME_COLUMN).orderBy("month")
    prior_months = product_window.rowsBetween(Window.unboundedPreceding, -1)
    recency = 1 / (F.col("month") - F.lag("month").over(product_window))

    def center(col_name: str) -> Column:
        return 2 * F.col(col_name) - 1

    def smoothed_mean(col_name: str) -> Column:
        return F.sum(center(col_name)).over(prior_months) / (
            F.count("*").over(prior_months) + 2
        )

    features = [
        smoothed_mean("discounted"),
        smoothed_mean("discounted_share"),
        F.lag(center("discounted")).over(product_window) * recency,
        1 - 1 / F.avg("listings").over(prior_months),
        is_sponsored().cast("double"),
    ]
    return F.array(*map(F.zeroifnull, features))


def _fit_discount_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    weighted_df, stats = materialize_with_stats(
        train_df.groupBy("features", "discounted").count()
    )
    if not stats.rows:
        return F.lit(0.5)
    regression = LogisticRegression(
        labelCol="discounted",
        weightCol="count",
        family="binomial",
        regParam=0.01,
        tol=1e-4,
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    terms = (
        float(weight) * F.col("features")[i]
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_discount(fact: DataFrame) -> DataFrame:
    """Return the actual discount flag and predicted probability per product in the latest month.

    The product name is the only input to the prediction that comes from the target month.
    """
    listings = fact.where(has_product_name() & has_month()).withColumn(
        "month", month_number()
    )
    monthly_df = materialize(
        listings.groupBy(NAME_COLUMN, "month")
        .agg(
            F.max("discount_flag").alias("discounted"),
            F.avg("discount_flag").alias("discounted_share"),
            F.count("*").alias("listings"),
        )
        .select(NAME_COLUMN, "month", "discounted", _build_features().alias("features"))
    )
    (target_month,) = listings.agg(F.max("month")).first()
    probability = _fit_discount_probability(
        monthly_df.where(F.col("month") < F.lit(target_month))
    )
    return monthly_df.where(F.col("month") == F.lit(target_month)).select(
        NAME_COLUMN, "discounted", F.round(probability, 6).alias("discount_chance")
    )
