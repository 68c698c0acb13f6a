"""Shared classifier for the machine learning jobs: logistic regression on hashed features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit

from tablecensus.sources.storage import scratch_folder

TRAIN, TEST = "train", "test"

# Feature hashing keeps the model size fixed regardless of how many distinct names the fleet has.
FEATURE_COUNT = 2048
CONFIDENCE_DIGITS = 6


def feature_token(name: str, value: Column | str) -> Column:
    """Build a ``name=value`` token for feature hashing."""
    return concat_ws("=", lit(name), value)


def with_probabilities(
    examples: DataFrame, training: DataFrame, penalty: float, max_iter: int = 25
) -> DataFrame:
    """Train on the ``traits`` array and ``label`` (0, 1, ...), then add ``probabilities`` indexed by label."""
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=FEATURE_COUNT
    )
    # Disable standardization so that rare features don't outweigh frequent ones.
    estimator = LogisticRegression(
        regParam=penalty, maxIter=max_iter, standardization=False
    )
    # A newly fitted model serializes its training summary, and with it the session, into every scoring task.
    # Saving and reloading it keeps only the coefficients.
    model_path = scratch_folder(examples.sparkSession)
    estimator.fit(hashing_tf.transform(training)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hashing_tf.transform(examples)
    )
    return scored.select(
        *examples.columns, vector_to_array("probability").alias("probabilities")
    )
