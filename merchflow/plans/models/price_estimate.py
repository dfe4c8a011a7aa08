"""Estimate prices from listing text using ridge regression of log price on bag-of-words features."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.text import words
from merchflow.operators.scoring import materialise_with_spread
from merchflow.plans.catalogue.products import read_products
from merchflow.storage.scratch import materialise

# Number of hashed features, which keeps the model size fixed regardless of vocabulary size.
WORD_SLOTS = 1 << 18

# Regularisation strength as a pseudo-count: this many extra products per word in which it has no effect on price.
PRIOR_PRODUCTS = 3.0


def estimate_prices(products: DataFrame) -> DataFrame:
    """Replace `text` with an `estimated_price` from a model fitted on the `is_training` rows.

    Estimates are clipped to the training price range, and are null if there are no training prices.
    """
    log_price = F.when(F.col("is_training"), F.ln("price"))
    examples = products.withColumns(
        {"words": words("text"), "log_price": log_price}
    ).drop("text")
    examples, label_stats = materialise_with_spread(examples, "log_price")
    if label_stats.std:
        encoder = HashingTF(
            numFeatures=WORD_SLOTS, binary=True, inputCol="words", outputCol="features"
        )
        encoded = materialise(encoder.transform(examples).drop("words"))
        # Spark scales the penalty by the row count and divides it by the label's standard deviation.
        penalty = PRIOR_PRODUCTS * label_stats.std / label_stats.count
        ridge = LinearRegression(
            labelCol="log_price",
            solver="l-bfgs",
            regParam=penalty,
            standardization=False,
            tol=1e-5,
            aggregationDepth=3,
        )
        examples = ridge.fit(encoded.where("is_training")).transform(encoded)
        log_estimate = F.least(
            F.greatest("prediction", F.lit(label_stats.low)), F.lit(label_stats.high)
        )
    else:
        log_estimate = F.lit(label_stats.mean).cast("double")
    return examples.select(
        *products.drop("text").columns, F.exp(log_estimate).alias("estimated_price")
    )


def estimate_price_from_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each merged product's price from its title and tasting note, to impute missing prices and detect typos.

    Products whose ID is divisible by five are held out from training for evaluation.
    """
    is_training = ((F.col("price") > 0) & (F.col("product_id") % 5 != 0)).eqNullSafe(
        True
    )
    text = F.concat_ws(" ", "post_title", "post_excerpt")
    products = read_products(spark, source_dir)
    return estimate_prices(
        products.select(
            "product_id", "price", is_training.alias("is_training"), text.alias("text")
        )
    )
