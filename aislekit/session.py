"""SparkSession setup and cluster utilities shared by all jobs."""

from __future__ import annotations

import io
import os
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from aislekit.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Over TCP, short Python tasks often wait 40 ms for a delayed ACK. Clusters must configure their own
# socket directory, because Unix domain socket paths have a length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.python.unix.domain.socket.dir": "/tmp",
}

_session_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs also accept externally created sessions."""
    defaults = SESSION_SETTINGS | (LOCAL_SETTINGS if _is_local(master or "") else {})
    builder = SparkSession.builder.appName("aislekit").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which all executors can access.

    Falls back to a temporary folder in local mode only.
    """
    with _session_setup_lock:
        sc = spark.sparkContext
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not _is_local(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            folder = Path(tempfile.mkdtemp(prefix="aislekit-")).as_uri()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path in the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/aislekit/{prefix}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply :func:`tuning_settings` under a lock so other threads cannot unset the settings. Keep the block short."""
    with _session_setup_lock, tuning_settings(spark, settings):
        yield


@contextmanager
def tuning_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, skipping any already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that do not have it installed."""
    package_dir = Path(__file__).parent
    with _session_setup_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{resolve_output_folder(spark, None, 'package')}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _contexts_with_package.add(spark.sparkContext)
