"""A Spark session tuned for the library's jobs. The jobs produce the same results in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Numeric overflow in an amount must fail the job instead of producing null.
    "spark.sql.ansi.enabled": "true",
    # A run has hundreds of short stages. These settings let Spark compile generated code once and cache it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "daybook", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Entries in ``conf`` override the library defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
