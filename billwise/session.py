"""Session helpers: make the package importable on executors."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application.

    Jobs that run Python on executors (``mapInPandas``, ``applyInPandas``,
    pandas UDFs) pickle references to package functions; workers can only
    resolve them when the package is on their path. The package is zipped in
    memory, written into the session's shared checkpoint folder and added
    with ``addPyFile``, so every executor fetches the same archive.
    """
    from billwise.sinks.tables import checkpoint_root

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    dest = f"{checkpoint_root(spark)}/billwise-pyfiles/{uuid.uuid4().hex}/billwise.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(dest)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(dest)
    _SHIPPED.add(app)
