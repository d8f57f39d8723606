"""Linear models fitted with Spark ML and applied as native column expressions, and their evaluation metrics."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    zeroifnull,
)

from floodrate.operators.joins import broadcast_if_small
from floodrate.operators.ranking import magnitude_bucket, with_ranks
from floodrate.plans.models.features import encode_features
from floodrate.workspace import reliable_checkpoint

# Light L2 regularization keeps the solution unique when a feature is constant or rare.
RIDGE_PENALTY = 1e-3

# Parameters are rounded to this many decimals so that predictions do not depend on task completion order.
DECIMALS = 6

# A group's effect is its mean residual, shrunk as if it had this many extra rows with zero residual. Residuals are
# clipped to the limit so that data entry errors do not distort predictions for the rest of the group.
PRIOR_ROWS = 5
RESIDUAL_LIMIT = 1.0

# Bounds predictions to [1e-15, 1e15] regardless of the feature values.
_LOG_LIMIT = math.log(1e15)


def predict_amount(
    df: DataFrame,
    is_training: Column,
    amount_col: str,
    predictors: Sequence[str],
    group_col: str = "censusTract",
) -> DataFrame:
    """Add a positive ``prediction`` of ``amount_col``, fitted on the training rows with a positive amount.

    Regresses the log amount on ``predictors``, then estimates a residual effect for each value of ``group_col``.
    """
    training = df.filter(is_training & (col(amount_col) > 0))
    label = log(amount_col)
    # Fitting the mean label of each predictor combination, weighted by its count, is equivalent to fitting the rows.
    grouped = reliable_checkpoint(
        training.groupBy(*predictors).agg(
            avg(label).alias("label"), count("*").alias("count")
        )
    )
    score = (
        lit(0.0)
        if grouped.isEmpty()
        else _fit_score_expression(
            LinearRegression(solver="normal"), grouped, predictors
        )
    )

    # Sum residuals as scaled integers so that the result does not depend on row order.
    residual = rint(_clamp(label - score, RESIDUAL_LIMIT) * 10**DECIMALS).cast("long")
    effect = F.sum(residual) / 10**DECIMALS / (count("*") + PRIOR_ROWS)
    effects = broadcast_if_small(
        training.groupBy(group_col).agg(effect.alias("_effect"))
    )
    prediction = exp(_clamp(score + zeroifnull("_effect"), _LOG_LIMIT))
    return df.join(effects, group_col, "left").select(
        *df.columns, prediction.alias("prediction")
    )


def predict_probability(
    df: DataFrame, is_training: Column, label_col: str, predictors: Sequence[str]
) -> DataFrame:
    """Add ``prediction``, the probability that ``label_col`` is true, by logistic regression on the training rows."""
    label = col(label_col).cast("int").alias("label")
    grouped = reliable_checkpoint(
        df.filter(is_training).groupBy(*predictors, label).count()
    )
    row_count, positive_count = grouped.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(sum(count * label))"
    ).first()
    if 0 < positive_count < row_count:
        probability = 1 / (
            1 + exp(-_fit_score_expression(LogisticRegression(), grouped, predictors))
        )
    else:
        probability = lit((positive_count + 1) / (row_count + 2))
    return df.withColumn("prediction", probability)


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the row count (``rows``) and the area under the ROC curve (``auc``). Ties count as half."""
    counts = df.groupBy(lit(label_col).alias("outcome"), score_col).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    ranked = with_ranks(
        reliable_checkpoint(counts),
        ["outcome"],
        [score_col],
        col("misses"),
        magnitude_bucket(col(score_col)),
    )
    return ranked.selectExpr(
        "zeroifnull(sum(hits + misses)) AS rows",
        "try_divide(sum(hits * (rank + misses / 2)), double(sum(hits)) * sum(misses)) AS auc",
    )


def _fit_score_expression(
    estimator: LinearRegression | LogisticRegression,
    grouped: DataFrame,
    predictors: Sequence[str],
) -> Column:
    """Fit ``label`` with ``count`` as the sample weight, and return the linear score as a column expression."""
    features = encode_features(predictors)
    examples = grouped.select(
        "label", "count", array_to_vector(array(*features)).alias("features")
    )
    model = estimator.setRegParam(RIDGE_PENALTY).setWeightCol("count").fit(examples)
    weights = model.coefficients.toArray().round(DECIMALS).tolist()
    terms = (feature * weight for feature, weight in zip(features, weights))
    return sum(terms, lit(round(model.intercept, DECIMALS)))


def _clamp(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))
