"""SparkSession factories for the CLI and local development. The library accepts any session."""

import sys

from pyspark.sql import SparkSession

# These settings do not affect results. A run consists of many short jobs, so reuse generated
# code across them and skip capturing Python call sites.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_cluster_session() -> SparkSession:
    """Get or create a session on the cluster configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName("passagework")
        .config(map=DEFAULT_SPARK_CONF)
        .getOrCreate()
    )


def get_local_session(cores: int, memory: str = "8g", **overrides: str) -> SparkSession:
    """Get or create a local session with shuffle and file listing parallelism set to ``cores``."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for every local file it writes.
        local_conf["spark.driver.defaultJavaOptions"] = (
            "-Djdk.lang.Process.launchMechanism=vfork"
        )
    builder = SparkSession.builder.appName("passagework")
    return builder.config(map=DEFAULT_SPARK_CONF | local_conf | overrides).getOrCreate()
