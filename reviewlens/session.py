"""Session settings and the shared work folder jobs write to.

Jobs write their tables, reports, checkpoints and stream state under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage, so on a cluster it is never invented here; only a local-mode
session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time, and the session time zone pins epoch maths.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove reliable-checkpoint files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "reviewlens", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a new temporary folder (as in
    tests); any other session must be configured with one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="reviewlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a job, grouped by job and input set.

    Each call gets its own folder, so a run never picks up outputs of an
    earlier one. To resume a stopped run, pass that run's folder to the job
    as its output folder again.
    """
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16] if inputs else "default"
    return f"{shared_dir(spark)}/reviewlens/{job}/{tag}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def _package_zip() -> tuple[str, bytes]:
    """The package's Python files as a zip archive, named by a hash of their contents."""
    root = os.path.dirname(os.path.abspath(__file__))
    files = []
    for folder, _, names in os.walk(root):
        for name in sorted(names):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                files.append((os.path.relpath(path, os.path.dirname(root)), path))
    buffer = io.BytesIO()
    digest = hashlib.sha1()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for arcname, path in sorted(files):
            with open(path, "rb") as f:
                data = f.read()
            digest.update(arcname.encode() + b"\x00" + data)
            archive.writestr(arcname, data)
    return digest.hexdigest()[:16], buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Python UDFs refer to their functions by module, so executors must import
    the package. The package is zipped into the shared folder and added with
    ``addPyFile``, which every worker puts on its path.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    tag, data = _package_zip()
    target = f"{shared_dir(spark)}/reviewlens/code/reviewlens-{tag}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
