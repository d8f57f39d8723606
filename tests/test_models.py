"""Tests for the models: holdout accuracy, data leakage, reproducibility, and edge-case input."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from floodrate.functions.rates import RATE_MEANS
from floodrate.plans.cohorts import rating_cohort
from floodrate.plans.models import jobs, predictions, queries
from floodrate.plans.models.effects import fit_rate_effects
from floodrate.plans.models.segments import cluster_tract_rates
from floodrate.plans.rates.sql import RATING_COHORT, TRACT_MEANS
from floodrate.plans.rates.summary import TRACT_ZONE_KEYS, compute_tract_means
from floodrate.sources.tables import read_table, table_path
from tests.compare import assert_rows, run_sql


def run(spark, job, data_dir, output_dir, report_name):
    result_df = job(spark, table_path(data_dir, "policies"), str(output_dir))
    return result_df.toPandas(), pd.read_parquet(output_dir / report_name)


def replaced(policies_df, column, value, condition):
    return policies_df.withColumn(
        column, when(condition, value).otherwise(col(column))
    ).repartition(3)


def test_cost_model_beats_baseline_without_target_leakage(spark, sample_dir, tmp_path):
    holdout, report = run(spark, jobs.model_costs, sample_dir, tmp_path, "cost_errors")
    costs_sql = """SELECT id, ln(policyCost) AS level, policyEffectiveDate < DATE '2025-04-01' AS early FROM policies
        WHERE rateMethod = 'RatingEngine' AND occupancyType IN (1, 11) AND policyCost > 0 AND early IS NOT NULL"""
    (_, test), (_, train) = run_sql(costs_sql, sample_dir).df().groupby("early")
    baseline_rmse = math.sqrt(((test.level - train.level.mean()) ** 2).mean())
    rmse = math.sqrt((np.log(holdout.predicted_cost / holdout.policyCost) ** 2).mean())
    assert sorted(holdout.id) == sorted(test.id) and rmse < 0.6 * baseline_rmse
    assert_rows(report.itertuples(index=False), [(len(test), rmse, baseline_rmse)])

    is_holdout = (col("policyEffectiveDate") >= predictions.HOLDOUT_START) & (
        col("policyCost") > 0
    )
    masked_df = replaced(
        read_table(spark, sample_dir, "policies"), "policyCost", 1, is_holdout
    )
    predicted_df = predictions.predict_costs(masked_df)
    assert_rows(
        predicted_df.drop("policyCost"),
        holdout.drop(columns="policyCost").itertuples(index=False),
    )


def test_policies_without_renewal_are_labelled_lapsed(spark, data_dir):
    labels_sql = """
        SELECT id, NOT EXISTS (
            FROM policies n WHERE n.id <> p.id AND n.censusTract = p.censusTract
                AND n.originalNBDate = p.originalNBDate AND n.policyEffectiveDate = p.policyTerminationDate)
        FROM policies p
        WHERE occupancyType IN (1, 11) AND censusTract <> '' AND originalNBDate IS NOT NULL
            AND policyEffectiveDate IS NOT NULL AND policyTerminationDate BETWEEN '2025-04-01' AND '2026-03-31'"""
    predicted_df = queries.renewal_lapse_model(spark, data_dir).where(
        "lapse_probability between 0 and 1"
    )
    assert_rows(
        predicted_df.drop("lapse_probability"), run_sql(labels_sql, data_dir).fetchall()
    )


def test_lapse_model_meets_auc_threshold_without_target_leakage(
    spark, sample_dir, tmp_path
):
    holdout, report = run(spark, jobs.model_lapses, sample_dir, tmp_path, "lapse_auc")
    probabilities = holdout.lapse_probability.to_numpy()
    lapsed = holdout.lapsed.to_numpy()
    auc = float(
        (np.sign(probabilities[lapsed, None] - probabilities[~lapsed]).mean() + 1) / 2
    )
    assert auc > 0.65 and probabilities.mean() == pytest.approx(lapsed.mean(), abs=0.03)
    assert_rows(report.itertuples(index=False), [(len(holdout), auc)])

    start_date = col("policyEffectiveDate")
    end_date = col("policyTerminationDate")
    is_renewal = (start_date >= predictions.HOLDOUT_START) & (
        end_date >= predictions.HOLDOUT_END
    )
    predicted_df = predictions.predict_lapses(
        read_table(spark, sample_dir, "policies").where(~is_renewal.eqNullSafe(True))
    )
    assert_rows(
        predicted_df.drop("lapsed"),
        holdout.drop(columns="lapsed").itertuples(index=False),
    )


def test_imputation_beats_baseline_without_target_leakage(spark, sample_dir, tmp_path):
    rates, report = run(
        spark, jobs.impute_rates, sample_dir, tmp_path, "imputation_errors"
    )
    roles_sql = f"""SELECT id, if(basicBuildingRate IS NULL, 'missing', if(Year = 2022, 'test', 'train'))
        FROM ({RATING_COHORT})"""
    assert_rows(
        rates[["id", "role"]].itertuples(index=False),
        run_sql(roles_sql, sample_dir).fetchall(),
    )
    assert rates.filled_rate.equals(rates.observed_rate.fillna(rates.predicted_rate))
    test = rates[rates.role == "test"]
    train_median = rates[rates.role == "train"].observed_rate.median()
    error, baseline = (
        float((pred - test.observed_rate).abs().median())
        for pred in (test.predicted_rate, train_median)
    )
    assert error < 0.5 * baseline
    assert_rows(
        report.itertuples(index=False),
        [("model", len(test), error), ("baseline", len(test), baseline)],
    )

    in_test_year = col("policyEffectiveDate") >= date(2022, 1, 1)
    masked_df = replaced(
        read_table(spark, sample_dir, "policies"), "basicBuildingRate", 99, in_test_year
    )
    predicted_df = predictions.impute_building_rates(rating_cohort(masked_df)).select(
        "id", "predicted_rate"
    )
    assert_rows(predicted_df, rates[predicted_df.columns].itertuples(index=False))


def test_predictions_are_finite_and_positive_for_edge_case_features(spark, awkward_dir):
    costs = queries.policy_cost_model(spark, awkward_dir).toPandas().predicted_cost
    rates = queries.impute_missing_rates(spark, awkward_dir).toPandas().predicted_rate
    assert all(
        len(values) and np.isfinite(values).all() and (values > 0).all()
        for values in (costs, rates)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.policy_cost_model,
        queries.renewal_lapse_model,
        queries.impute_missing_rates,
        queries.tract_rate_clusters,
        queries.tract_and_zone_rate_effects,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def reference_fitted_effects(data_dir):
    rates_sql = f"SELECT censusTract, FloodZoneType, ln(basicBuildingRate) AS level FROM ({RATING_COHORT})"
    rates = run_sql(f"{rates_sql} WHERE basicBuildingRate > 0", data_dir).df()
    design_matrix = pd.get_dummies(rates[TRACT_ZONE_KEYS]).to_numpy(float)
    rates["fit"] = design_matrix @ np.linalg.lstsq(design_matrix, rates.level)[0]
    groups = rates.groupby(TRACT_ZONE_KEYS)
    return [
        (*key, len(group), math.exp(group.level.mean()), math.exp(group.fit.mean()))
        for key, group in groups
    ]


def test_effects_match_dense_least_squares_fit(spark, data_dir):
    assert_rows(
        queries.tract_and_zone_rate_effects(spark, data_dir),
        reference_fitted_effects(data_dir),
    )


def test_iterative_solver_matches_dense_fit_for_many_zones(spark, awkward_dir):
    cohort_df = rating_cohort(read_table(spark, awkward_dir, "policies"))
    assert_rows(
        fit_rate_effects(cohort_df, max_direct_zones=2),
        reference_fitted_effects(awkward_dir),
    )


def test_clusters_are_converged_ordered_and_reproducible(spark, sample_dir, tmp_path):
    assignments, report = run(
        spark, jobs.segment_tracts, sample_dir, tmp_path, "segment_centres"
    )
    means = run_sql(TRACT_MEANS, sample_dir).df().dropna()
    points = np.log1p(assignments.merge(means)[list(RATE_MEANS.values())].to_numpy())
    centroids = np.array(
        [points[assignments.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert len(points) == len(means) and list(centroids[:, 0]) == sorted(
        centroids[:, 0]
    )
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), assignments.cluster]
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.99
    assert (assignments.distance**2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert np.stack(report.centre) == pytest.approx(centroids)
    assert list(report["size"]) == list(np.bincount(assignments.cluster))
    shuffled_df = compute_tract_means(
        rating_cohort(read_table(spark, sample_dir, "policies"))
    ).repartition(7)
    assert_rows(
        cluster_tract_rates(shuffled_df)[0], assignments.itertuples(index=False)
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_points_form_separate_clusters(spark, distinct):
    rate_expr = "greatest(id - 50, 0) * greatest(id - 50, 0) * 1d"
    columns = [f"{rate_expr} AS {name}" for name in RATE_MEANS.values()]
    means_df = spark.range(50 + distinct).selectExpr(
        "string(id) AS censusTract", "'A' AS FloodZoneType", *columns
    )
    expected = [(str(n), "A", max(n - 50, 0), 0.0) for n in range(50 + distinct)]
    assert_rows(cluster_tract_rates(means_df)[0], expected)
