"""Linear regression of arrival delay on departure delay, distance and the five delay causes.

The causes are components of the target, so the model is explanatory and cannot predict future delays.
Functions accept bronze or gold rows and fit on the full input.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from flightlake.functions.dates import year_month
from flightlake.functions.missing import is_not_missing
from flightlake.models.distributions import t_critical_value
from flightlake.models.least_squares import LinearFit, Moments, linear_prediction, solve
from flightlake.schemas import BIGINT, DELAY_CAUSES, DOUBLE, STRING, struct
from flightlake.sources.literals import create_local_df

TARGET = "arrival_delay"
FEATURES = ("departure_delay", "distance", *DELAY_CAUSES)
VARIABLES = (*FEATURES, TARGET)
TERMS = ("intercept", *FEATURES)

LAST_TRAINING_MONTH = 201509

_FIT_METRIC_FIELDS = {"n": BIGINT, "r2": DOUBLE, "rmse": DOUBLE}
_COEFFICIENTS_SCHEMA = struct(
    term=STRING,
    estimate=DOUBLE,
    std_error=DOUBLE,
    lo=DOUBLE,
    hi=DOUBLE,
    **_FIT_METRIC_FIELDS,
)
_CORRELATIONS_SCHEMA = struct(
    variable_a=STRING, variable_b=STRING, n=BIGINT, correlation=DOUBLE
)


def prepare_observations(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows missing either delay or the distance, cast the variables to double and fill missing causes with 0."""
    valid_df = flights.where(
        is_not_missing(TARGET)
        & is_not_missing("departure_delay")
        & is_not_missing("distance")
    )
    return valid_df.selectExpr(
        *keep,
        *(f"nanvl(coalesce(double({name}), 0D), 0D) AS {name}" for name in VARIABLES),
    )


def _compute_moments(flights: DataFrame) -> Moments | None:
    stats = prepare_observations(flights).agg(*Moments.aggregates(VARIABLES)).first()
    return Moments.of(stats) if stats["n"] else None


def fit_delay_model(flights: DataFrame) -> LinearFit | None:
    """Fit ordinary least squares in a single scan. Return None if there are no valid rows."""
    moments = _compute_moments(flights)
    return None if moments is None else solve(moments)


def build_coefficient_table(
    spark: SparkSession, fit: LinearFit | None, level: float = 0.95
) -> DataFrame:
    """Return each term's estimate and confidence interval with the fit metrics, or no rows if they are undefined."""
    rows = []
    if fit is not None and fit.is_unique and fit.degrees_of_freedom > 0:
        t_critical = t_critical_value(level, fit.degrees_of_freedom)
        rows = [
            (
                term,
                estimate,
                std_err,
                estimate - t_critical * std_err,
                estimate + t_critical * std_err,
                fit.n,
                fit.r2,
                fit.rmse,
            )
            for term, estimate, std_err in zip(
                TERMS, fit.coefficients, fit.standard_errors
            )
        ]
    return create_local_df(spark, rows, _COEFFICIENTS_SCHEMA)


def predict_delays(
    flights: DataFrame, fit: LinearFit | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return actual delay ``y``, fitted ``y_hat`` and ``residual`` for each valid row, or no rows if ``fit`` is None."""
    prediction = (
        lit(None).cast("double")
        if fit is None
        else linear_prediction(fit.coefficients, FEATURES)
    )
    scored_df = prepare_observations(flights, keep).select(
        *keep, col(TARGET).alias("y"), prediction.alias("y_hat")
    )
    return scored_df.withColumn("residual", expr("y - y_hat")).where(
        lit(fit is not None)
    )


def bin_residuals(scored_df: DataFrame, bin_width: int = 15) -> DataFrame:
    """Aggregate `predict_delays` output into bins of fitted delay minutes, as input to both scatter charts."""
    return scored_df.groupBy(
        expr(f"floor(y_hat / {bin_width:d}) * {bin_width:d} AS bin_start")
    ).agg(
        expr("count(*) AS n"),
        expr("avg(y_hat) AS avg_predicted"),
        expr("avg(y) AS avg_actual"),
        expr("sqrt(avg(residual * residual)) AS rms_residual"),
        expr("min(residual) AS min_residual"),
        expr("max(residual) AS max_residual"),
    )


def compute_residual_quantiles(
    scored_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Build a Q-Q table from `predict_delays` output, with residual and normal quantiles at every permille."""
    probabilities = [permille / 1000 for permille in range(1, 1000)]

    def to_double_array_sql(values: Sequence[float]) -> str:
        return f"cast(split('{' '.join(map(repr, values))}', ' ') AS array<double>)"

    normal_quantiles = to_double_array_sql(
        [NormalDist().inv_cdf(p) for p in probabilities]
    )
    return (
        scored_df.selectExpr(
            f"percentile_approx(residual, {to_double_array_sql(probabilities)}, {accuracy:d}) AS quantiles"
        )
        .selectExpr("posexplode(quantiles) AS (place, observed)")
        .selectExpr(
            "place + 1 AS permille",
            f"{normal_quantiles}[place] AS theoretical",
            "observed",
        )
    )


def feature_correlations(flights: DataFrame) -> DataFrame:
    """Return the Pearson correlation for each pair of variables, or null where either is constant."""
    moments = _compute_moments(flights)
    rows = [
        (
            (
                a,
                b,
                moments.n,
                moments.correlation(VARIABLES.index(a), VARIABLES.index(b)),
            )
            if moments
            else (a, b, 0, None)
        )
        for a, b in combinations(sorted(VARIABLES), 2)
    ]
    return create_local_df(flights.sparkSession, rows, _CORRELATIONS_SCHEMA)


def holdout_metrics(
    flights: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Fit through ``last_training_month`` (YYYYMM) and return train and test metrics, or no rows without a unique fit."""
    is_training = year_month() <= last_training_month
    fit = fit_delay_model(flights.where(is_training))
    split_df = flights.withColumn("split", when(is_training, "train").otherwise("test"))
    return (
        predict_delays(
            split_df, fit if fit is not None and fit.is_unique else None, keep=["split"]
        )
        .groupBy("split")
        .agg(
            expr("count(*) AS n"),
            expr(
                "if(min(y) < max(y), 1 - try_divide(avg(residual * residual), var_pop(y)), NULL) AS r2"
            ),
            expr("sqrt(avg(residual * residual)) AS rmse"),
            expr("avg(abs(residual)) AS mae"),
        )
    )


def fit_per_group(
    flights: DataFrame, key: str = "origin_airport", min_rows: int = 30
) -> DataFrame:
    """Fit one model for each value of ``key`` with at least ``min_rows`` valid rows.

    Only per-group aggregates are shuffled, so large groups do not cause skew. A feature that is constant
    within a group gets a null estimate. All estimates are null if the remaining features are collinear.
    """
    stats_df = (
        prepare_observations(flights, [key])
        .groupBy(key)
        .agg(*Moments.aggregates(VARIABLES))
    )
    schema = struct(
        **{key: flights.schema[key].dataType},
        term=STRING,
        estimate=DOUBLE,
        **_FIT_METRIC_FIELDS,
    )

    def solve_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = (
                (group[key], solve(Moments.of(group)))
                for group in batch.to_dict("records")
            )
            rows = [
                (
                    key_value,
                    term,
                    estimate if used and fit.independent else None,
                    fit.n,
                    fit.r2,
                    fit.rmse,
                )
                for key_value, fit in fits
                for term, estimate, used in zip(TERMS, fit.coefficients, fit.used)
            ]
            yield pd.DataFrame(rows, columns=schema.names)

    return stats_df.where(col("n") >= min_rows).mapInPandas(solve_groups, schema)
