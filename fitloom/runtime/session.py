"""Helpers for configuring Spark sessions, distributing this package to executors and running concurrent jobs."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from fitloom.runtime.storage import new_scratch_path, write_bytes

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
CONCURRENT_JOBS = 6

_PACKAGE_FOLDER = Path(__file__).resolve().parents[1]
_settings_lock = threading.RLock()
_ship_package_lock = threading.Lock()
_shipped_context_ids: set[int] = set()
_concurrent_job_count = ContextVar("side_by_side", default=1)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fitloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def get_parallelism_per_job(spark: SparkSession) -> int:
    """Return the caller's share of the cluster's parallelism, allowing for other ``map_concurrently`` jobs."""
    return max(2, math.ceil(get_parallelism(spark) / _concurrent_job_count.get()))


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block. Only one thread can hold overrides at a time."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus SQL overrides that do not affect other jobs."""
    isolated_session = spark.newSession()
    inherited_settings = isolated_session.conf.getAll
    for name, value in (spark.conf.getAll | settings).items():
        if inherited_settings.get(name) != value:
            isolated_session.conf.set(name, value)
    return isolated_session


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once per Spark context, unless it already runs from a zip file."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.startTime in _shipped_context_ids or not _PACKAGE_FOLDER.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_FOLDER.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_FOLDER.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'package')}/fitloom.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_context_ids.add(sc.startTime)


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently."""
    items = list(items)
    job_count = _concurrent_job_count.get() * min(len(items), CONCURRENT_JOBS)

    def run(item):
        _concurrent_job_count.set(job_count)
        return func(item)

    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(run), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
