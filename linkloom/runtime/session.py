"""Spark session setup for the CLI and tests, and temporary config overrides for individual job steps."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs the same steps for many tables. To avoid recompilation, the generated code must stay
    # in the codegen cache, and the sessions that Spark clones for streams must share one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_CASE_SENSITIVE = "spark.sql.caseSensitive"

# For each (session, config key): the original value, followed by the active overrides, oldest first.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one configured by spark-submit."""
    builder = SparkSession.builder.appName("linkloom").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for queries that run or start within the block.

    If blocks overlap across threads, the latest active override applies and the last to exit restores the original.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _overrides_lock:
        values = _overrides.get((spark, name)) or {None: spark.conf.get(name, None)}
        spark.conf.set(name, value)
        values[token] = value
        _overrides[spark, name] = values
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            *older_values, latest_value = values.values()
            if not older_values:
                del _overrides[spark, name]
            if latest_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)


def case_sensitive_names(spark: SparkSession) -> AbstractContextManager[None]:
    """Make column names case-sensitive within the block, to match JSON key semantics."""
    return session_settings(spark, {_CASE_SENSITIVE: "true"})


def get_name_normalizer(spark: SparkSession) -> Callable[[str], str]:
    """Return a function that lowercases column names for comparison, unless the session is case-sensitive."""
    return str if spark.conf.get(_CASE_SENSITIVE).lower() == "true" else str.lower
