"""SparkSession setup tuned for these jobs. The settings affect performance, not results."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    # Iterative and streaming jobs run the same stages repeatedly. These settings let them reuse
    # compiled classes from the codegen cache across iterations and micro-batches.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``settings``.

    ``DEFAULTS`` apply only to keys that are not set by ``settings`` or ``spark-submit``.
    """
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    sc = SparkContext.getOrCreate(SparkConf().setAll(list((settings or {}).items())))
    conf = sc.getConf()
    missing_defaults = {
        key: value for key, value in DEFAULTS.items() if not conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()
