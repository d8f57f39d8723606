"""Predict costs, lapses and missing rates, and evaluate the predictions on held-out data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
    year,
    zeroifnull,
)

from floodrate.functions.dates import POLICY_YEAR_DAYS, days_since_anchor
from floodrate.functions.geography import is_tract_code
from floodrate.functions.rates import safe_mean, uses_new_method
from floodrate.operators.joins import lookup_join
from floodrate.operators.ranking import exact_percentiles
from floodrate.plans.cohorts import has_text, all_not_null, is_single_family
from floodrate.plans.models.features import (
    building_predictors,
    rounded_log,
    rating_predictors,
)
from floodrate.plans.models.fitting import predict_amount, predict_probability
from floodrate.workspace import reliable_checkpoint

HOLDOUT_START = date(2025, 4, 1)
HOLDOUT_END = date(2026, 4, 1)
RATE_TEST_YEAR = 2022

# Policyholders are more likely to lapse when the cost exceeds the previous term's by more than this factor.
SHARP_INCREASE_FACTOR = 1.15

_HOME_KEY = ["originalNBDate", "censusTract"]


def predict_costs(
    policies: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return ``predicted_cost`` for new-method single-family terms effective on or after ``holdout_start``.

    The model is trained on earlier terms.
    """
    effective_date = col("policyEffectiveDate")
    years = days_since_anchor(effective_date) / POLICY_YEAR_DAYS
    predictors = {
        **rating_predictors(),
        **building_predictors(),
        "building_cover": rounded_log("totalBuildingInsuranceCoverage"),
        "contents_cover": rounded_log("totalContentsInsuranceCoverage"),
        "main_home": col("primaryResidenceIndicator"),
        "sold_recently": days_since_anchor(col("originalNBDate")) > 0,
        "time": rounded_log(1 + greatest(years, lit(0.0))),
    }
    examples = _filter_new_method_terms(policies).withColumns(predictors)
    predicted = predict_amount(
        examples, effective_date < holdout_start, "policyCost", list(predictors)
    )
    held_out = predicted.filter(effective_date >= holdout_start)
    return held_out.select(
        "id", "policyCost", col("prediction").alias("predicted_cost")
    )


def cost_errors(
    policies: DataFrame, predictions: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return one row with the holdout RMSE of log cost for the model and for a training-mean baseline."""
    training = _filter_new_method_terms(policies).filter(
        col("policyEffectiveDate") < holdout_start
    )
    actual = log("policyCost")
    training_mean = lit(training.agg(avg(actual)).first()[0])
    return predictions.agg(
        count("*").alias("rows"),
        sqrt(avg((log("predicted_cost") - actual) ** 2)).alias("model_error"),
        sqrt(avg((training_mean - actual) ** 2)).alias("baseline_error"),
    )


def _filter_new_method_terms(policies: DataFrame) -> DataFrame:
    is_eligible = (
        uses_new_method()
        & is_single_family()
        & all_not_null("policyEffectiveDate")
        & (col("policyCost") > 0)
    )
    return policies.filter(is_eligible)


def predict_lapses(
    policies: DataFrame,
    holdout_start: date = HOLDOUT_START,
    holdout_end: date = HOLDOUT_END,
) -> DataFrame:
    """Return ``lapsed`` and ``lapse_probability`` for each single-family term that ends in the holdout period.

    A term lapses unless another record with the same tract and inception date starts on its end date. Training uses
    only terms that began and ended before the holdout period. Features come from the term and its predecessors.
    """
    start = col("policyEffectiveDate")
    end = col("policyTerminationDate")
    linkable = policies.filter(
        has_text("censusTract") & all_not_null("originalNBDate", "policyEffectiveDate")
    )
    terms = _with_adjacent_terms(
        linkable.filter(is_single_family() & (end < holdout_end)), linkable
    )

    # A term that ends on its first day would otherwise count as its own successor.
    lapsed = zeroifnull("successors") <= (start == end).cast("int")
    predictors = _lapse_predictors()
    examples = reliable_checkpoint(
        terms.withColumns(predictors).select(
            "id", start, end, lapsed.alias("lapsed"), *predictors
        )
    )
    predicted = predict_probability(
        examples, greatest(start, end) < holdout_start, "lapsed", list(predictors)
    )
    return predicted.filter(end >= holdout_start).select(
        "id", "lapsed", col("prediction").alias("lapse_probability")
    )


def _with_adjacent_terms(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``successors`` and ``predecessors`` counts from ``candidates``, and the mean prior cost ``cost_before``."""
    start_col = "policyEffectiveDate"
    end_col = "policyTerminationDate"
    cost = col("policyCost")
    successors = candidates.groupBy(*_HOME_KEY, col(start_col).alias(end_col)).agg(
        count("*").alias("successors")
    )
    predecessors = (
        candidates.filter((col(start_col) < col(end_col)) & (cost > 0))
        .groupBy(*_HOME_KEY, col(end_col).alias(start_col))
        .agg(
            count("*").alias("predecessors"),
            safe_mean(F.sum(cost), count("*")).alias("cost_before"),
        )
    )
    return lookup_join(
        lookup_join(terms, successors, [*_HOME_KEY, end_col], "left"),
        predecessors,
        [*_HOME_KEY, start_col],
        "left",
    )


def _lapse_predictors() -> dict[str, Column]:
    start = col("policyEffectiveDate")
    cost = col("policyCost")
    tenure_years = year(start) - year("originalNBDate")
    return {
        **rating_predictors(),
        "main_home": col("primaryResidenceIndicator"),
        "cost_level": rounded_log(cost),
        "sharp_rise": cost > col("cost_before") * SHARP_INCREASE_FACTOR,
        "before_inception": tenure_years < 0,
        "first_year": tenure_years == 0,
        "second_year": tenure_years == 1,
        "shared_key": least(zeroifnull("predecessors"), lit(5)),
        "whole_year": add_months(start, 12) == col("policyTerminationDate"),
        "on_anniversary": dayofmonth(start) == dayofmonth("originalNBDate"),
        "sound_tract": is_tract_code(col("censusTract")),
    }


def impute_building_rates(
    cohort: DataFrame, test_year: int = RATE_TEST_YEAR
) -> DataFrame:
    """Return the rating cohort's building rates, imputing missing ones from zone, elevation, age and tract.

    ``role`` is 'missing' for a null rate, else 'test' in ``test_year`` and otherwise 'train'. The model is fitted on
    the 'train' rows only.
    """
    observed = col("basicBuildingRate").cast("double")
    role = (
        when(observed.isNull(), "missing")
        .when(col("Year") == test_year, "test")
        .otherwise("train")
    )
    predictors = rating_predictors() | building_predictors()
    examples = cohort.withColumns(
        {"role": role, "observed_rate": observed} | predictors
    )
    return predict_amount(
        examples, col("role") == "train", "observed_rate", list(predictors)
    ).select(
        "id",
        "role",
        "observed_rate",
        col("prediction").alias("predicted_rate"),
        coalesce("observed_rate", "prediction").alias("filled_rate"),
    )


def imputation_errors(imputed: DataFrame) -> DataFrame:
    """Return the median absolute error on the test rows for the model and for a training-median baseline."""
    training = imputed.filter(col("role") == "train")
    median_row = exact_percentiles(
        training, ["role"], "observed_rate", {"median": 0.5}, few_values=True
    ).first()
    predictions = {
        "model": col("predicted_rate"),
        "baseline": lit(median_row and median_row["median"]),
    }
    errors = imputed.filter(col("role") == "test").select(
        *(
            F.abs(prediction - col("observed_rate")).alias(name)
            for name, prediction in predictions.items()
        )
    )
    by_method = errors.unpivot([], list(predictions), "method", "error")
    return exact_percentiles(
        by_method, ["method"], "error", {"median_error": 0.5}
    ).withColumnRenamed("total", "rows")
