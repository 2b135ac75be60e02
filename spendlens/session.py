"""SparkSession helpers and recommended settings. The settings affect performance only, not results."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile longer methods, and interpreting them is several times slower than Spark's fallback.
    # The generated code for scoring a wide record easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own jars, and a shared class loader lets sessions reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single audit compiles more distinct stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "spendlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of `spark` overridden by `settings`, leaving `spark` unchanged."""
    session = spark.newSession()
    # A builder can set core configs, such as the checkpoint directory, on a running session. Allow copying those too.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind an uncached batch or streaming DataFrame to an isolated session, so downstream queries use `settings`."""
    spark = df.sparkSession
    view = f"spendlens_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return create_isolated_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
