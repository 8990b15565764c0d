"""Estimate a product's typical price with ridge regression on bag-of-words features."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_product_name, has_valid_price
from shelfmart.functions.text import words
from shelfmart.models.holdout import is_held_out
from shelfmart.models.ridge import predict_unlabelled
from shelfmart.operators.order_statistics import median_by
from shelfmart.schemas import NAME_COLUMN, PRICE_COLUMN
from shelfmart.workspace import materialize

# Regularisation strength, as a pseudo-count of products shrinking each term's weight towards zero.
_PRIOR_PRODUCTS = 1.0

# Features allocated per distinct term to keep hash collisions rare.
_FEATURES_PER_TERM = 8

# MLlib collects one value per feature to the driver in each of its 100 iterations: up to 1 MB each.
_MAX_FETCHED_FEATURES = 1 << 17


def _extract_terms(listings: DataFrame) -> DataFrame:
    """Explode name, category and description into terms, deduplicating before tokenising."""
    text = F.concat_ws(" ", NAME_COLUMN, "about_product")
    terms = F.array_append(words(text), F.concat_ws(":", F.lit("category"), "category"))
    return materialize(
        listings.select(NAME_COLUMN, "category", "about_product")
        .distinct()
        .select(NAME_COLUMN, terms.alias("terms"))
    ).select(NAME_COLUMN, F.explode("terms").alias("term"))


def estimate_price(listings: DataFrame, max_features: int = 1 << 22) -> DataFrame:
    """Return the ``estimated_price`` and actual median price of each unpriced or held-out product.

    All terms are used, however rare. They are hashed to sparse features, so no vocabulary is
    stored; collisions increase once ``max_features`` is reached. Estimates are clipped to the range
    of training prices. A model too large to collect in every iteration is fitted with its weights
    in a DataFrame.
    """
    named_listings = listings.where(has_product_name())
    terms = _extract_terms(named_listings)
    (num_terms,) = terms.agg(F.approx_count_distinct("term")).first()
    num_features = min(1 << (_FEATURES_PER_TERM * num_terms).bit_length(), max_features)
    # Hash into a fixed range first to bound the size of the term set, even for a hot product.
    term_hash = F.pmod(F.hash("term"), F.lit(_FEATURES_PER_TERM * num_features))
    prices = median_by(
        named_listings.where(has_valid_price()), [NAME_COLUMN], PRICE_COLUMN
    )
    products = materialize(
        terms.groupBy(NAME_COLUMN)
        .agg(F.collect_set(term_hash).alias("terms"))
        .join(
            prices.select(NAME_COLUMN, F.col("median").alias("actual_price")),
            NAME_COLUMN,
            "left",
        )
        .withColumn("label", F.when(~is_held_out(), F.log("actual_price")))
        .withColumn("id", F.monotonically_increasing_id())
    )

    label_stats = products.agg(
        F.count("label"), F.min("label"), F.max("label"), F.stddev("label")
    )
    num_examples, min_label, max_label, label_stddev = label_stats.first()
    if min_label == max_label:
        predictions = products.withColumn("prediction", F.lit(min_label).cast("double"))
    elif num_features > _MAX_FETCHED_FEATURES:
        # Match the model below by reproducing HashingTF's features and MLlib's penalty scaling.
        feature_indices = F.transform(
            "terms", lambda term: F.pmod(F.hash(term), F.lit(num_features))
        )
        features_df = products.withColumn("features", F.array_distinct(feature_indices))
        predictions = predict_unlabelled(
            features_df, penalty=_PRIOR_PRODUCTS / label_stddev
        )
    else:
        hashing_tf = HashingTF(numFeatures=num_features, binary=True, inputCol="terms")
        vectors_df = hashing_tf.setOutputCol("features").transform(products)
        ridge = LinearRegression(
            solver="l-bfgs",
            regParam=_PRIOR_PRODUCTS / num_examples,
            standardization=False,
        )
        predictions = ridge.fit(vectors_df.dropna(subset="label")).transform(vectors_df)
    estimate = F.exp(
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    )
    return predictions.where(F.isnull("label")).select(
        NAME_COLUMN, "actual_price", estimate.alias("estimated_price")
    )
