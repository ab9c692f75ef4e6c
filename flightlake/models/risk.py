"""Predict the probability of a late arrival using only timetable features.

Hour, airline, month and origin are target-encoded as the log-odds of a late arrival relative to the
overall log-odds. A logistic regression is then fitted on these four effects. Both steps use counts
per feature combination, so their input size is bounded by feature cardinality, not flight volume.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flightlake.functions.dates import year_month
from flightlake.functions.measures import ON_TIME_THRESHOLD_MINUTES
from flightlake.functions.missing import known
from flightlake.models.least_squares import linear_prediction
from flightlake.models.regression import LAST_TRAINING_MONTH
from flightlake.operators.sizing import broadcast_if_small
from flightlake.schemas import FLIGHT_KEY
from flightlake.scratch import checkpoint

TIMETABLE_FEATURES = ("departure_hour", "airline", "month", "origin_airport")
_EFFECT_COLUMNS = [f"{feature}_effect" for feature in TIMETABLE_FEATURES]

# Pseudo-count added to each category at the overall late rate, shrinking rare categories' effects towards zero.
PRIOR_FLIGHTS = 100

# Clip log-odds to this magnitude to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 14


def late_arrival_risk(
    flights: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Train through ``last_training_month`` (YYYYMM) and score each later flight with the probability ``p_late``."""
    features_df = flights.withColumns(
        {
            "departure_hour": expr("scheduled_departure DIV 100"),
            "is_late": known("arrival_delay") > ON_TIME_THRESHOLD_MINUTES,
        }
    )
    is_training = year_month() <= last_training_month
    counts_df = checkpoint(
        features_df.filter(is_training & col("is_late").isNotNull())
        .groupBy(*TIMETABLE_FEATURES, col("is_late").cast("double").alias("label"))
        .count()
    )
    n_total, n_late = counts_df.selectExpr(
        "nvl(sum(count), 0)", "nvl(sum(count * label), 0)"
    ).first()
    late_rate = (n_late + 1) / (n_total + 2)
    effects_df = broadcast_if_small(_estimate_effects(counts_df, late_rate))

    coefficients = [_log_odds(late_rate), *[0.0] * len(_EFFECT_COLUMNS)]
    if 0 < n_late < n_total:
        train_df = VectorAssembler(
            inputCols=_EFFECT_COLUMNS, outputCol="features"
        ).transform(_add_effects(counts_df, effects_df))
        model = LogisticRegression(
            weightCol="count", regParam=PRIOR_FLIGHTS / n_total, tol=1e-4
        ).fit(train_df)
        coefficients = [model.intercept, *model.coefficients]

    return (
        _add_effects(features_df.filter(~is_training), effects_df)
        .withColumn("log_odds", linear_prediction(coefficients, _EFFECT_COLUMNS))
        .withColumn(
            "p_late",
            expr(
                f"1 / (1 + exp(-least(greatest(log_odds, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"
            ),
        )
        .select(*FLIGHT_KEY, "destination_airport", "is_late", "p_late")
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _estimate_effects(counts_df: DataFrame, late_rate: float) -> DataFrame:
    """Return the smoothed log-odds of a late arrival per ``feature`` and ``value``, minus the overall log-odds."""
    stack_args = ", ".join(
        f"'{feature}', string({feature})" for feature in TIMETABLE_FEATURES
    )
    late_sql = f"sum(count * label) + {PRIOR_FLIGHTS * late_rate!r}D"
    on_time_sql = f"sum(count * (1 - label)) + {PRIOR_FLIGHTS * (1 - late_rate)!r}D"
    return (
        counts_df.selectExpr(
            "label",
            "count",
            f"stack({len(TIMETABLE_FEATURES)}, {stack_args}) AS (feature, value)",
        )
        .groupBy("feature", "value")
        .agg(
            (expr(f"ln(({late_sql}) / ({on_time_sql}))") - _log_odds(late_rate)).alias(
                "effect"
            )
        )
    )


def _add_effects(df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Join an effect column for each feature, defaulting to 0 for categories not seen in training."""
    for feature, effect_col in zip(TIMETABLE_FEATURES, _EFFECT_COLUMNS):
        lookup_df = effects_df.filter(col("feature") == feature).selectExpr(
            "value", f"effect AS {effect_col}"
        )
        df = df.withColumn("value", col(feature).cast("string")).join(
            lookup_df, "value", "left"
        )
    return df.fillna(0.0, _EFFECT_COLUMNS)
