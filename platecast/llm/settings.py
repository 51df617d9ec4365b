"""Spark configuration that reduces the disk and memory usage of the corpus operators without affecting results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from platecast.session import build_session

CORPUS_SPARK_CONF = {
    # Shuffle files are no longer needed once an intermediate result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since each is copied several times on its way to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

# Number of active corpus_defaults contexts that rely on each default applied to a session.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = threading.Lock()


def get_corpus_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`CORPUS_SPARK_CONF`, so operators never change its config at runtime."""
    return build_session(master, {**CORPUS_SPARK_CONF, **(settings or {})})


@contextmanager
def corpus_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`CORPUS_SPARK_CONF` defaults for unset keys until the last active context on the session exits.

    Explicitly configured values are never overridden. Contexts may overlap, including across threads.
    """
    with _lock:
        applied_keys = [
            key
            for key in CORPUS_SPARK_CONF
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, CORPUS_SPARK_CONF[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
