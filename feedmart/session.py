"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily changes are small but span many partitions, which a single coalesced task would sort and write serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Tables have one directory per week. Listing a few hundred on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # One load generates several hundred classes, which the next file's load can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# HotSpot never JIT-compiles a method whose bytecode exceeds this size, however often it runs.
JIT_METHOD_LIMIT_BYTES = 8_000
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("feedmart").config(
        map=RECOMMENDED_CONFIG | dict(config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap generated method size at the JIT limit, unless the session already configures a limit.

    Whole-stage codegen fuses a stage's operators into one method, which is too large to JIT-compile for the feed's
    43 columns. With the cap, such stages fall back to individually compiled operators, while narrower stages stay
    fused. The setting is not restored because results are evaluated lazily.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, JIT_METHOD_LIMIT_BYTES)
