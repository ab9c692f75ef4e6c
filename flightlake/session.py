"""SparkSession setup for the CLI and job-scoped config overrides. The library works with any session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark reads this setting only at startup. Without it, checkpoints are never cleaned up.
_CLEAN_CHECKPOINTS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
_TIME_ZONE_SETTING = "spark.sql.session.timeZone"

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_count_lock = threading.Lock()


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with ``settings``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_CLEAN_CHECKPOINTS, **(settings or {})})
        .getOrCreate()
    )
    # Timestamps are timezone-naive, so default to UTC, which has no daylight saving gaps.
    if not spark.sparkContext.getConf().contains(_TIME_ZONE_SETTING):
        spark.conf.set(_TIME_ZONE_SETTING, "UTC")
    return spark


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_settings(spark: SparkSession, settings: Mapping[str, str | int]):
    """Like `overriding`, but apply only the settings that are not already set."""
    return overriding(
        spark,
        {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        },
    )


@contextmanager
def sharing_default(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Like `with_default_settings`, but reference-counted across threads: the last block to exit unsets the value."""
    key = spark, name
    with _ref_count_lock:
        if applied := key in _setting_ref_counts or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        if applied:
            with _ref_count_lock:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(name)
