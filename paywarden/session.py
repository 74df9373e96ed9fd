"""SparkSession configuration and helpers for running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings affect performance and shared storage usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lending_lock = Lock()
_borrowers = Counter()
_own_settings = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("paywarden").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session on the same cluster and catalog with `settings` applied, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in this context finishes. Intended for actions that write their result.

    Otherwise the files remain until the driver runs garbage collection, and accumulate during long jobs. The config
    override is reference-counted per session, and the original value is restored when the last context exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lending_lock:
        if not _borrowers[session_id]:
            _own_settings[session_id] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _borrowers[session_id] += 1
    try:
        yield
    finally:
        with _lending_lock:
            _borrowers[session_id] -= 1
            if not _borrowers[session_id]:
                del _borrowers[session_id]
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, _own_settings.pop(session_id))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling the caller cancels them. All actions
    finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
