"""SparkSession configuration and job submission helpers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from riskloom import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# HotSpot does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that for the feature
# projection. With this limit, Spark generates smaller methods instead, which run several times faster.
_CODEGEN_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

# Loopback TCP adds about 40 ms to each Python task, and boosting runs a thousand of them sequentially. Temp paths
# in cluster containers can exceed the Unix socket path length limit, so this is only a default in local mode.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

_SHIPPING_LOCK = threading.Lock()
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. ``master`` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("riskloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(*_CODEGEN_METHOD_LIMIT)
        .config(map=_LOCAL_SETTINGS if master and master.startswith("local") else {})
        .config(map=settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Apply the codegen method size limit from ``build_session`` to an externally created session."""
    spark.conf.set(*_CODEGEN_METHOD_LIMIT)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc.applicationId in _shipped_to:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive has already been distributed via --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in sorted(
                    set(package_dir.rglob("*.py")) - set(package_dir.rglob("*_sql.py"))
                ):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = storage.new_temp_path(spark, package_dir.name) + ".zip"
            sc.addPyFile(storage.write_bytes(spark, path, buffer.getvalue()))
        _shipped_to.add(sc.applicationId)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that one job's stragglers overlap with the next job."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
