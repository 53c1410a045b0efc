"""Linear models fitted with MLlib and returned as column expressions, so scoring stays in whole-stage codegen."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, zeroifnull

from closebook.distributed.checkpoints import checkpoint_with_metrics
from closebook.functions.columns import alias_columns

# Floating-point sums across partitions vary slightly between runs; rounding keeps coefficients reproducible.
COEFFICIENT_DECIMALS = 6

log = logging.getLogger(__name__)


def fit_ridge_regression(
    training: DataFrame, features: Sequence[str], label: str, fallback: Column
) -> Column:
    """Return the ridge prediction of ``label`` with an L2 penalty of 1 / row count, or ``fallback`` for empty input."""
    examples, row_count, _ = _prepare_training_data(training, features, label)
    if not row_count:
        log.warning("No rows to learn %s from; using the fallback", label)
        return fallback
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=1 / row_count).fit(examples),
        features,
    )


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    The L2 penalty is 1 / row count, so it regularizes small samples and vanishes for large ones.
    If either class is missing from the training data, return the Laplace-smoothed positive rate.
    """
    examples, row_count, positive_count = _prepare_training_data(
        training, features, label
    )
    if positive_count in (0, row_count):
        log.warning(
            "The %d rows to learn %s from lack one outcome; using the smoothed share",
            row_count,
            label,
        )
        return lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(regParam=1 / row_count, tol=1e-4).fit(examples)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _prepare_training_data(
    training: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, int, float]:
    """Return the training data in MLlib format, its row count and the sum of its labels."""
    examples, metrics = checkpoint_with_metrics(
        training.select(
            *alias_columns(label=col(label).cast("double"), inputs=array(*features))
        ),
        row_count=count("*"),
        label_sum=zeroifnull(F.sum("label")),
    )
    return (
        examples.withColumn("features", array_to_vector(col("inputs"))),
        metrics["row_count"],
        metrics["label_sum"],
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    weights = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    intercept = lit(round(model.intercept, COEFFICIENT_DECIMALS))
    return sum(
        (weight * col(feature) for weight, feature in zip(weights, features)), intercept
    )
