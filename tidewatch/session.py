"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time so that wall-clock rendering
#: and day boundaries are stable, AQE for runtime re-planning (partition
#: coalescing, skew-join splitting, broadcast conversion of small sides).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tidewatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied.

    Without ``master`` and ``shuffle_partitions``, those of spark-submit hold.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (RECOMMENDED_CONF | (extra or {})).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stored tables write below this folder, which on
    a cluster must be shared storage reachable from every executor.  The setting
    is read from the session (and handed to the SparkContext so that
    ``DataFrame.checkpoint`` uses it); without one, a cluster job fails and a
    local-mode job gets a fresh local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = spark.sparkContext.getCheckpointDir()
    if configured and not root:
        spark.sparkContext.setCheckpointDir(configured)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # In local mode the driver's disk is the only storage, so a fresh
        # folder there is as shared as it gets.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Resolve the checkpoint root so ``DataFrame.checkpoint`` can be used."""
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidewatch/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per application).

    Functions that run on executors (the Avro decoder, stateful stream
    handlers) are pickled by reference, so workers must be able to import
    ``tidewatch``.  On a cluster where the package is installed this is a
    no-op in effect; otherwise the package is zipped on the driver and shipped
    with ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tidewatch-pkg-")
    archive = os.path.join(out_dir, "tidewatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
