"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# These take effect only when the session starts.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Cluster and ``spark-submit`` settings take precedence over these. Survey codes compress to a few
# bytes per row, so the sizes are smaller than Spark's defaults.
TUNING_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override all other configuration."""
    builder = SparkSession.builder.appName("wavepool").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, TUNING_DEFAULTS)
    return spark


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that do not affect jobs in the original session."""
    cloned = spark.newSession()
    default_conf = cloned.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if default_conf.get(key) != value:
            # A builder can leave application-level settings in the session config, where they have no effect.
            with suppress(AnalysisException):
                cloned.conf.set(key, value)
    return cloned
