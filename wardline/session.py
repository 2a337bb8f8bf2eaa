"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from runtime sizes (a broadcast only when
# the side is measured small), coalesces small shuffle partitions and splits
# skewed ones; the session zone is UTC and all stored times are zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
HUGE_METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
HUGE_METHOD_DEFAULT = "65535"
# The JVM compiles no method of more bytes, so generated code beyond that is only interpreted.
COMPILED_METHOD_BYTES = "8000"


def compile_wide_stages(spark: SparkSession) -> None:
    """Let Spark run a stage as many small methods where a single one would be too long for the JVM to compile.

    Cleaning all columns of an extract makes such stages. A limit that the
    caller has set stays; results don't depend on it.
    """
    if spark.conf.get(HUGE_METHOD_CONF, HUGE_METHOD_DEFAULT) == HUGE_METHOD_DEFAULT:
        spark.conf.set(HUGE_METHOD_CONF, COMPILED_METHOD_BYTES)


def build_session(app_name: str = "wardline", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
