"""SparkSession factories for the CLI and local development."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "stockscope",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_cluster_session() -> SparkSession:
    """Get or create a session using the master and resources set by ``spark-submit``."""
    return SparkSession.builder.config(map=DEFAULT_SPARK_CONF).getOrCreate()


def get_local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local session tuned for inputs of a few megabytes to a few gigabytes."""
    cores = cores or os.cpu_count() or 1
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # The feeds compress to a few bytes per row, so even small files are worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**DEFAULT_SPARK_CONF, **local_conf, **(settings or {})}
    ).getOrCreate()
