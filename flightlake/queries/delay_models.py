"""Queries for the delay regression, its diagnostics and variants, and the late-arrival risk model."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from flightlake import tables
from flightlake.models import regression, risk, robust
from flightlake.plans.gold import publish_gold
from flightlake.plans.studies import publish_delay_study
from flightlake.queries.shared_sql import CLEAN_CTE
from flightlake.schemas import FLIGHT_KEY
from flightlake.sources.datasets import read_flights, read_star_schema
from flightlake.sources.lake import Lake


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, run the delay study on all its rows, and return the coefficients with confidence intervals."""
    lake = Lake.scratch(spark)
    publish_gold(lake, *read_star_schema(spark, data_dir))
    return publish_delay_study(lake, lake.read(tables.ENRICHED_FLIGHTS))


def delay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual delay, predicted delay and residual, in minutes, for every flight that can be scored."""
    flights = read_flights(spark, data_dir)
    return regression.predict_delays(
        flights,
        regression.fit_delay_model(flights),
        [*FLIGHT_KEY, "destination_airport"],
    )


def delay_residual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual delays and residuals in 15-minute bins of predicted delay."""
    return regression.bin_residuals(delay_predictions(spark, data_dir))


def delay_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual quantiles and the corresponding normal quantiles for a Q-Q plot."""
    return regression.compute_residual_quantiles(delay_predictions(spark, data_dir))


def delay_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations among arrival delay and the regression features."""
    return regression.feature_correlations(read_flights(spark, data_dir))


DELAY_FEATURE_CORRELATIONS_SQL = f"WITH {CLEAN_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
           nullif(corr(coalesce({a}, 0), coalesce({b}, 0)), 'NaN') AS correlation
    FROM clean WHERE arrival_delay + departure_delay + distance IS NOT NULL"""
    for a, b in combinations(sorted(regression.VARIABLES), 2)
)


def delay_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regression on flights through September 2015, and return the training and holdout metrics."""
    return regression.holdout_metrics(read_flights(spark, data_dir))


def delay_regression_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression for each origin airport with enough flights."""
    return regression.fit_per_group(read_flights(spark, data_dir))


def delay_regression_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression with Huber loss and return its coefficients."""
    return robust.robust_coefficients(read_flights(spark, data_dir))


def late_arrival_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of arriving over 15 minutes late for each flight after September 2015."""
    return risk.late_arrival_risk(read_flights(spark, data_dir))
