"""Session helpers: shared work folders, shipping this package to Python workers.

Jobs that need somewhere to write (streaming checkpoints, staged topic logs,
backup tables built on the fly) take a folder under the cluster's shared
``spark.checkpoint.dir``.  The setting is read from the session; callers that
run without it (unit tests) set it themselves before calling.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path for one run of a job (not created here)."""
    return f"{checkpoint_root(spark)}/txnflow/{label}-{uuid.uuid4().hex[:12]}"


def ensure_on_workers(spark: SparkSession) -> None:
    """Make ``txnflow`` importable in Python workers (once per Spark context).

    Functions handed to ``mapInArrow`` and state processors are pickled by
    reference to this package, so workers must be able to import it.  The
    package is zipped in memory, written to the shared work folder and added
    with ``addPyFile``, which accepts any path the cluster can read.
    """
    from txnflow.functions import fs

    sc = spark.sparkContext
    if getattr(sc, "_txnflow_shipped", False):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(_PACKAGE_DIR)))
    archive = f"{work_dir(spark, 'pyfiles')}/txnflow.zip"
    fs.write_bytes(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    sc._txnflow_shipped = True
