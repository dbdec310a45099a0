"""Imputation of missing customer countries."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    first,
    isnotnull,
    nullif,
    struct,
    trim,
    upper,
    when,
)

from salesmill.functions.missing import UNKNOWN
from salesmill.sources.scratch import materialize

# Customers who signed up on or after this day of the month are held out for model evaluation.
FIRST_TEST_DAY = 25

FEATURES = ("main_currency", "second_currency", "marketing_source")
FEATURE_SLOTS = 4096


def _currency_features(cleaned: DataFrame) -> DataFrame:
    """Return each buyer's most frequent currency and, if they used several, the least frequent."""
    counts = cleaned.groupBy(
        "customer_id", upper(trim("currency")).alias("currency")
    ).count()
    by_count = when(isnotnull("currency"), struct("count", "currency"))
    most = F.max(by_count)["currency"]
    least = F.min(by_count)["currency"]
    return counts.groupBy("customer_id").agg(
        most.alias("main_currency"), nullif(least, most).alias("second_currency")
    )


def _filter_single_row_customers(customers: DataFrame) -> DataFrame:
    """Return the customers with exactly one row. Counting with an aggregation avoids skew from heavily duplicated ids."""
    aggregated = (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_rows"),
            first(struct("country", "signup_ts", "marketing_source")).alias("customer"),
        )
    )
    return aggregated.filter("n_rows = 1").select("customer_id", "customer.*")


def impute_country(cleaned: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a ``predicted_country`` for every buyer with exactly one customer row.

    Uses naive Bayes on currencies and marketing source. ``split`` is ``unknown`` for the customers to impute, ``test``
    for the holdout set and ``train`` for the training set. Predictions are null if the training set is empty.
    """
    split = (
        when(col("country") == UNKNOWN, "unknown")
        .when(dayofmonth("signup_ts") >= FIRST_TEST_DAY, "test")
        .otherwise("train")
    )
    buyers = _filter_single_row_customers(customers).join(
        _currency_features(cleaned), "customer_id"
    )
    buyers = materialize(
        buyers.select("customer_id", "country", split.alias("split"), *FEATURES)
    )
    training = buyers.filter("split = 'train'")
    if training.isEmpty():
        return buyers.selectExpr(
            "customer_id", "country", "split", "string(NULL) AS predicted_country"
        )

    label_indexer = StringIndexer(inputCol="country", outputCol="label").fit(training)
    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURES),
                outputCol="features",
                numFeatures=FEATURE_SLOTS,
            ),
            NaiveBayes(smoothing=0.001),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_country",
                labels=label_indexer.labels,
            ),
        ]
    ).fit(label_indexer.transform(training))
    return model.transform(buyers).select(
        "customer_id", "country", "split", "predicted_country"
    )
