"""Test the ML models for accuracy on the holdout year and for look-ahead leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from closebook.models.clustering import cluster_profiles
from closebook.models.factors import compute_return_factors
from closebook.models.linear import fit_logistic_regression, fit_ridge_regression
from closebook.models.split_jumps import classify_jumps
from closebook.models.volatility import forecast_volatility
from closebook.models.weekly_drops import predict_weekly_drops
from closebook.operators.profiles import ReturnProfiles, return_profiles
from closebook.plans import models, shared_sql
from closebook.plans.returns import DAILY_RETURNS_SQL, WEEKLY_RETURNS_SQL
from closebook.sources.tables import read_table, read_tables
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql, to_tuples


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def perturb_closes_from(prices, start_date):
    close_expr = f"IF(trade_date >= DATE '{start_date}', close_price * (1 + dayofmonth(trade_date) / 20), close_price)"
    return prices.selectExpr("* EXCEPT (close_price)", f"{close_expr} AS close_price")


@pytest.fixture(scope="module")
def profiles(spark, sample_dir):
    return return_profiles(
        *read_tables(spark, sample_dir, "daily_prices", "trading_days")
    )


@pytest.fixture(scope="module")
def matrix(profiles):
    return np.array([row.profile for row in sorted(profiles.rows.collect())])


def distances_to_centroids(matrix, labels):
    centroids = np.array(
        [matrix[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    return np.linalg.norm(matrix[:, None] - centroids, axis=2)


def test_clustering_converges_and_reduces_inertia(profiles, matrix):
    clusters = cluster_profiles(profiles).toPandas().sort_values("requested_symbol")
    labels = clusters.cluster_no.to_numpy()
    distances = distances_to_centroids(matrix, labels)
    assert set(labels) == set(range(8))
    assert np.allclose(clusters.distance, distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    initial_labels = np.unique(
        (matrix @ matrix[:8].T).argmax(axis=1), return_inverse=True
    )[1]
    assert (clusters.distance**2).sum() < (
        distances_to_centroids(matrix, initial_labels)[
            np.arange(len(initial_labels)), initial_labels
        ]
        ** 2
    ).sum()


def test_clusters_do_not_depend_on_partitioning(profiles):
    repartitioned = ReturnProfiles(
        profiles.rows.repartition(7), profiles.count, profiles.days
    )
    assert_same_rows(
        cluster_profiles(repartitioned).collect(), cluster_profiles(profiles).collect()
    )


def test_factors_are_the_leading_singular_vectors(profiles, matrix):
    factors = compute_return_factors(profiles).toPandas()
    weights = factors.pivot(
        index="factor_no", columns="trade_date", values="weight"
    ).to_numpy()
    variance_ratios = factors.groupby("factor_no").variance_share.first().to_numpy()
    assert np.allclose(weights @ weights.T, np.eye(5))
    assert np.allclose(
        variance_ratios, np.linalg.svd(matrix, compute_uv=False)[:5] ** 2 / len(matrix)
    )
    assert np.allclose(variance_ratios, ((matrix @ weights.T) ** 2).mean(axis=0))


def test_volatility_forecast_beats_previous_month_baseline(spark, large_dir):
    predictions = models.forecast_volatility(spark, large_dir).toArrow().to_pandas()

    def rmse(forecast):
        return np.sqrt(((forecast - predictions.actual_volatility) ** 2).mean())

    assert (predictions.predicted_volatility >= 0).all()
    assert rmse(predictions.predicted_volatility) <= 0.97 * rmse(
        predictions.previous_volatility
    )


def test_drop_forecast_meets_auc_threshold_and_beats_base_rate(spark, large_dir):
    predictions = models.predict_weekly_drop(spark, large_dir).toArrow().to_pandas()
    base_rate_sql = f"SELECT avg((weekly_return <= -0.05)::INT) FROM ({WEEKLY_RETURNS_SQL}) WHERE year(week_end) < 2025"
    ((base_rate,),) = to_tuples(run_sql(base_rate_sql, large_dir))
    assert area_under_roc(predictions.dropped, predictions.drop_probability) >= 0.65
    assert ((predictions.drop_probability - predictions.dropped) ** 2).mean() < (
        (base_rate - predictions.dropped) ** 2
    ).mean()


def test_classifier_distinguishes_splits_from_other_jumps(spark, large_dir):
    predictions = models.classify_split_jumps(spark, large_dir).toPandas()
    assert predictions.split_probability.between(0, 1).all()
    assert area_under_roc(predictions.has_notice, predictions.split_probability) >= 0.8


def test_models_score_exactly_the_expected_rows(spark, awkward_dir):
    volatility_sql = f"""
        WITH months AS (
            SELECT requested_symbol, date_trunc('month', trade_date)::DATE AS month_start,
                   stddev_samp(least(greatest(daily_return, -0.1), 0.1)) AS volatility
            FROM ({DAILY_RETURNS_SQL}) GROUP BY ALL HAVING count(*) >= 10)
        SELECT requested_symbol, this.month_start, earlier.volatility AS previous_volatility,
               this.volatility AS actual_volatility
        FROM months AS this JOIN months AS earlier USING (requested_symbol)
        WHERE year(this.month_start) = 2025 AND this.month_start = earlier.month_start + INTERVAL 1 MONTH"""
    drops_sql = f"""SELECT requested_symbol, week_start, weekly_return <= -0.05 AS dropped
                FROM ({WEEKLY_RETURNS_SQL}) WHERE year(week_start) = 2025"""
    jumps_sql = f"""
        WITH {shared_sql.BARS}, {shared_sql.LAGGED_BARS}, {shared_sql.SPLITS}
        SELECT requested_symbol, trade_date, close_price / previous_close AS price_ratio,
               EXISTS (FROM splits WHERE splits.requested_symbol = moves.requested_symbol
                       AND split_date > previous_date AND split_date <= trade_date) AS has_notice
        FROM moves WHERE year(trade_date) >= 2025 AND (price_ratio <= 0.75 OR price_ratio >= 1.5)"""
    for query, statement in [
        (models.forecast_volatility, volatility_sql),
        (models.predict_weekly_drop, drops_sql),
        (models.classify_split_jumps, jumps_sql),
    ]:
        predictions = query(spark, awkward_dir)
        assert_matches_sql(
            predictions.drop(predictions.columns[-1]), statement, awkward_dir
        )


@pytest.mark.parametrize(
    "model, start",
    [(forecast_volatility, "month_start"), (predict_weekly_drops, "week_start")],
)
def test_future_closes_do_not_leak_into_forecasts(spark, sample_dir, model, start):
    def collect_forecasts(prices):
        predictions = model(prices).where(f"{start} <= DATE '2025-09-01'")
        return sorted(
            predictions.select(
                "requested_symbol", start, predictions.columns[-1]
            ).collect()
        )

    prices = read_table(spark, sample_dir, "daily_prices")
    assert collect_forecasts(
        perturb_closes_from(prices, "2025-09-01")
    ) == collect_forecasts(prices)


def test_future_notices_do_not_leak_into_split_probabilities(spark, sample_dir):
    prices, notices = read_tables(spark, sample_dir, "daily_prices", "stock_splits")
    with_all_notices, with_past_notices = (
        sorted(classify_jumps(prices, known_notices).drop("has_notice").collect())
        for known_notices in (notices, notices.where("year(split_date) < 2025"))
    )
    assert with_all_notices == with_past_notices


def test_models_return_predictions_without_training_history(spark, awkward_dir):
    prices, notices = read_tables(spark, awkward_dir, "daily_prices", "stock_splits")
    recent = prices.where("year(trade_date) >= 2025")
    for df in (
        forecast_volatility(recent),
        predict_weekly_drops(recent),
        classify_jumps(recent, notices),
    ):
        predictions = df.toPandas().iloc[:, -1]
        assert len(predictions) > 0 and predictions.between(0, 1).all()


def test_regressions_fit_fewer_rows_than_features_and_log_fallback(frame, caplog):
    df = frame("a double, b double, c double, y int", [(0, 5, 1, 0), (1, 2, 1, 1)])
    features = ["a", "b", "c"]
    for prediction_col in (
        fit_ridge_regression(df, features, "y", lit(-1)),
        fit_logistic_regression(df, features, "y"),
    ):
        predictions = dict(df.select("y", prediction_col).collect())
        assert 0 < predictions[0] < 0.5 < predictions[1] < 1
    assert (
        df.select(
            fit_ridge_regression(df.where("y = 1"), features, "y", lit(-1))
        ).first()[0]
        == 1
    )
    assert not caplog.text
    assert (
        df.select(fit_logistic_regression(df.where("y = 1"), features, "y")).first()[0]
        == 2 / 3
    )
    assert "lack one outcome" in caplog.text
