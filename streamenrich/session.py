"""Session helpers: where a job may write its scratch data, and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_shipped: set[str] = set()
_ship_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh temporary folder, which is then recorded in the session so that later calls agree.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="streamenrich-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per Spark context.

    Python steps (``mapInPandas`` and friends) pickle functions by module name, so each worker must
    be able to import ``streamenrich`` wherever the driver was started.
    """
    sc = spark.sparkContext
    ident = sc.applicationId
    with _ship_lock:
        if ident in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="streamenrich-py-"), "streamenrich.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(package_dir):
                if "__pycache__" in folder:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _shipped.add(ident)
