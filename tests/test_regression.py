"""Validate the delay models against NumPy reference results computed on the full dataset."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from flightlake.models import regression, risk, robust
from flightlake.errors import ConvergenceError
from flightlake.models import robust
from flightlake.models.distributions import t_critical_value
from flightlake.models.regression import FEATURES, TERMS
from flightlake.operators.enrich import enrich_flights
from flightlake.plans.studies import publish_delay_study
from flightlake.queries import delay_models as queries
from flightlake.sources.datasets import read_flights, read_star_schema
from tests.samples import bag, make_flight, make_df


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def drop_incomplete_rows(df) -> pd.DataFrame:
    return df.toPandas().dropna(subset=["arrival_delay", "departure_delay", "distance"])


def build_design_matrix(pdf: pd.DataFrame):
    features = pdf[list(FEATURES)].fillna(0).to_numpy(float)
    return np.c_[np.ones(len(pdf)), features], pdf.arrival_delay.to_numpy(float)


def fit_least_squares(x, y):
    return np.linalg.lstsq(x, y)[0]


def fitted_and_actual(spark, folder):
    x, y = build_design_matrix(drop_incomplete_rows(read_flights(spark, folder)))
    return x @ fit_least_squares(x, y), y


def is_training(pdf: pd.DataFrame):
    return pdf.year.astype(int) * 100 + pdf.month <= 201509


@pytest.mark.parametrize(
    ("degrees", "value"),
    [
        (1, 12.7062047),
        (2, 4.3026527),
        (5, 2.5705818),
        (30, 2.0422725),
        (1000, 1.9623391),
        (10_000, 1.9602012),
    ],
)
def test_t_critical_values_match_reference_table(degrees, value):
    assert t_critical_value(0.95, degrees) == pytest.approx(value, abs=1e-7)


def test_coefficients_and_intervals(spark, folder):
    x, y = build_design_matrix(
        drop_incomplete_rows(enrich_flights(*read_star_schema(spark, folder)))
    )
    beta, n = fit_least_squares(x, y), len(y)
    sse = np.square(y - x @ beta).sum()
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse / (n - 8))
    margin = t_critical_value(0.95, n - 8) * std_errors
    fit_metrics = np.tile([n, 1 - sse / n / y.var(), np.sqrt(sse / n)], (8, 1))

    actual = (
        queries.delay_regression(spark, folder)
        .toPandas()
        .set_index("term")
        .loc[list(TERMS)]
    )

    np.testing.assert_allclose(
        actual,
        np.c_[beta, std_errors, beta - margin, beta + margin, fit_metrics],
        rtol=1e-8,
    )


def test_delay_study_publishes_diagnostics_for_all_complete_rows(spark, lake, odd_dir):
    gold = enrich_flights(*read_star_schema(spark, odd_dir))
    (n,) = bag(publish_delay_study(lake, gold), "n")
    assert n == len(drop_incomplete_rows(gold))
    counts = dict(lake.row_counts("results").collect())
    assert (
        counts["delay_coefficients"],
        counts["delay_predictions"],
        counts["delay_residual_qq"],
    ) == (8, n, 999)
    assert lake.sql("SELECT sum(n) FROM delay_residual_bins", "results").first()[0] == n


def test_predictions(spark, folder):
    fitted, y = fitted_and_actual(spark, folder)
    scored = queries.delay_predictions(spark, folder).toPandas()
    np.testing.assert_allclose(
        scored[["y", "y_hat", "residual"]], np.c_[y, fitted, y - fitted], atol=1e-7
    )


def test_residual_bins(spark, folder):
    fitted, y = fitted_and_actual(spark, folder)
    bin_starts = np.floor(fitted / 15) * 15
    rows = queries.delay_residual_bins(spark, folder).collect()
    assert sorted(row.bin_start for row in rows) == sorted(set(bin_starts))
    for row in rows:
        in_bin = bin_starts == row.bin_start
        residuals = (y - fitted)[in_bin]
        stats = np.sqrt(np.square(residuals).mean()), residuals.min(), residuals.max()
        assert row[1:] == pytest.approx(
            (in_bin.sum(), fitted[in_bin].mean(), y[in_bin].mean(), *stats), abs=1e-7
        )


def test_residual_quantiles(spark, folder):
    fitted, y = fitted_and_actual(spark, folder)
    residuals = y - fitted
    rows = sorted(queries.delay_residual_qq(spark, folder).collect())
    assert [row.permille for row in rows] == list(range(1, 1000))
    assert (np.diff([row.observed for row in rows]) >= 0).all()
    for permille, theoretical, observed in rows:
        assert NormalDist().cdf(theoretical) == pytest.approx(permille / 1000)
        assert np.mean(residuals <= observed + 1e-7) >= permille / 1000 - 0.0005
        assert np.mean(residuals < observed - 1e-7) <= permille / 1000 + 0.0005


def test_holdout_is_scored_with_training_coefficients(spark, folder):
    pdf = drop_incomplete_rows(read_flights(spark, folder))
    splits = {"train": pdf[is_training(pdf)], "test": pdf[~is_training(pdf)]}
    beta = fit_least_squares(*build_design_matrix(splits["train"]))
    actual = queries.delay_regression_holdout(spark, folder).collect()
    assert len(actual) == 2
    for row in actual:
        x, y = build_design_matrix(splits[row.split])
        residuals = y - x @ beta
        mse = np.square(residuals).mean()
        assert row[1:] == pytest.approx(
            (len(y), 1 - mse / y.var(), np.sqrt(mse), np.abs(residuals).mean())
        )


def test_fits_separate_model_per_airport(spark, folder):
    actual = (
        queries.delay_regression_by_airport(spark, folder)
        .toPandas()
        .set_index(["origin_airport", "term"])
    )
    airport_groups = [
        group
        for group in drop_incomplete_rows(read_flights(spark, folder)).groupby(
            "origin_airport"
        )
        if len(group[1]) >= 30
    ]
    assert len(actual) == 8 * len(airport_groups)
    for airport, pdf in airport_groups:
        x, y = build_design_matrix(pdf)
        term_mask = np.r_[True, np.ptp(x[:, 1:], axis=0) > 0]
        beta = fit_least_squares(x[:, term_mask], y)
        estimates = np.full(8, np.nan)
        if np.linalg.matrix_rank(x[:, term_mask]) == term_mask.sum():
            estimates[term_mask] = beta
        mse = np.square(y - x[:, term_mask] @ beta).mean()
        fit_metrics = np.tile([len(y), 1 - mse / y.var(), np.sqrt(mse)], (8, 1))
        np.testing.assert_allclose(
            actual.loc[airport].loc[list(TERMS)],
            np.c_[estimates, fit_metrics],
            rtol=1e-7,
            atol=1e-8,
        )


def make_collinear_flights(spark):
    """Build flights where weather delay is a tenth of departure delay and three delay causes never occur."""
    rng = np.random.default_rng(2)
    rows = [
        make_flight(
            departure_delay=10 * a,
            weather_delay=a,
            airline_delay=b,
            distance=2000 + c,
            arrival_delay=a * b + c,
        )
        for a, b, c in rng.integers(0, 40, (60, 3)).tolist()
    ]
    return make_df(spark, rows)


def test_collinear_features_yield_predictions_but_no_coefficients(spark):
    flights = make_collinear_flights(spark)
    x, y = build_design_matrix(drop_incomplete_rows(flights))
    fit = regression.fit_delay_model(flights)

    fitted = regression.predict_delays(flights, fit).toPandas().y_hat
    np.testing.assert_allclose(fitted, x @ fit_least_squares(x, y), atol=1e-6)
    assert regression.build_coefficient_table(spark, fit).isEmpty()
    assert regression.holdout_metrics(flights).isEmpty()
    assert bag(regression.fit_per_group(flights), "estimate", "n") == {(None, 60): 8}


def test_identical_rows_yield_intercept_only_model(spark):
    flights = make_df(
        spark,
        [make_flight(arrival_delay=0.1, departure_delay=0.3, distance=777.7)] * 30,
    )
    stats_by_term = {
        row.term: row[2:] for row in regression.fit_per_group(flights).collect()
    }
    assert stats_by_term.pop("intercept") == (pytest.approx(0.1), 30, None, 0)
    assert set(stats_by_term.values()) == {(None, 30, None, 0)}
    assert bag(regression.feature_correlations(flights), "correlation") == {None: 28}


def assert_minimizes_huber_loss(flights, coefficients):
    x, y = build_design_matrix(drop_incomplete_rows(flights))

    def huber_loss(beta):
        abs_residuals = np.abs(y - x @ beta)
        return np.where(
            abs_residuals <= 15, abs_residuals**2 / 2, 15 * (abs_residuals - 7.5)
        ).mean()

    beta = fit_least_squares(x, y)
    for _ in range(300):
        sqrt_weights = np.sqrt(15 / np.maximum(np.abs(y - x @ beta), 15))
        beta = fit_least_squares(x * sqrt_weights[:, None], y * sqrt_weights)

    actual = coefficients.toPandas().set_index("term").loc[list(TERMS)]
    assert set(actual.n) == {len(y)}
    np.testing.assert_allclose(
        actual.mean_loss, huber_loss(actual.estimate.to_numpy()), rtol=1e-9
    )
    assert actual.mean_loss.iloc[0] <= huber_loss(beta) * (1 + 1e-8)


def test_robust_fit_minimizes_huber_loss(spark, folder):
    assert_minimizes_huber_loss(
        read_flights(spark, folder), queries.delay_regression_robust(spark, folder)
    )


def test_robust_fit_handles_collinearity_and_majority_outliers(spark):
    assert_minimizes_huber_loss(
        make_collinear_flights(spark),
        robust.robust_coefficients(make_collinear_flights(spark)),
    )


def test_risk_model_outperforms_base_rate_on_holdout(spark, data_dir):
    pdf = read_flights(spark, data_dir).toPandas()
    base_rate = (pdf[is_training(pdf)].arrival_delay.dropna() > 15).mean()
    scored = queries.late_arrival_risk(spark, data_dir).toPandas()
    labelled = scored.dropna(subset="is_late")

    def log_loss(p):
        return -np.log(np.where(labelled.is_late.astype(bool), p, 1 - p)).mean()

    assert len(scored) == (~is_training(pdf)).sum()
    assert scored.p_late.between(0, 1, inclusive="neither").all()
    assert log_loss(labelled.p_late) <= 0.97 * log_loss(base_rate)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, odd_dir):
    flights = read_flights(spark, odd_dir)
    late_holdout_delay = expr(
        "if(int(year) * 100 + month > 201509, float(99), arrival_delay)"
    )
    modified_flights = flights.withColumn("arrival_delay", late_holdout_delay)
    scores = [
        risk.late_arrival_risk(df).toPandas().p_late
        for df in (flights, modified_flights)
    ]
    np.testing.assert_allclose(*map(np.sort, scores))


@pytest.mark.parametrize("history", [[], [make_flight()]])
def test_risk_is_scored_with_insufficient_training_data(spark, history):
    (row,) = risk.late_arrival_risk(
        make_df(spark, [*history, make_flight(year=2016, airline="new")])
    ).collect()
    assert 0 < row.p_late < 1


def test_robust_fit_raises_when_not_converged(spark, odd_dir):
    with pytest.raises(ConvergenceError):
        robust.robust_coefficients(read_flights(spark, odd_dir), max_scans=1)
