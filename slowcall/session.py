"""Session helpers: time zone, working folders and shipping the package to workers."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """All event times of the record model are UTC; day and hour buckets follow that."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only where the setting is missing (a local session, as in tests) is a
    private folder created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^-]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    with _lock:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        local = tempfile.mkdtemp(prefix="slowcall-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/slowcall/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``slowcall`` importable by Python workers, once per SparkContext.

    Functions handed to ``mapInArrow`` refer to this package by name, so the
    workers must be able to import it even when they start in another folder.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="slowcall-pkg-")
        zpath = os.path.join(out_dir, "slowcall.zip")
        with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(base, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(zpath)
        _shipped.add(app)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any store the cluster uses."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Goes through the Hadoop file system of the path, so it works on any store
    the cluster uses.  Never call it on a path that came from a caller.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
