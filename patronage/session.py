"""Session helpers: making the package importable by Python workers, checkpoint folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application.

    Operators that run NumPy inside tasks (model fits, the lifetime
    simulation, pair counting) pickle functions of this package, so the
    Python workers must be able to import it.  The archive is built on the
    driver and distributed by Spark itself.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        build_dir = tempfile.mkdtemp(prefix="patronage-pyfiles-")
        archive = shutil.make_archive(
            os.path.join(build_dir, "patronage"),
            "zip",
            root_dir=os.path.dirname(package_dir),
            base_dir=os.path.basename(package_dir),
        )
        sc.addPyFile(archive)
        _shipped.add(key)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it.  It must be set by
    the cluster (or by the caller in tests); no local default is invented.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and state")
    return path


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder name for one run's output in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def stable(df):
    """Cut the lineage of a table that an iterative job reads many times.

    With a checkpoint folder (``spark.checkpoint.dir``, shared on a cluster)
    the table is checkpointed there, so an executor lost during the
    iterations costs a re-read of the checkpoint, not a recomputation of
    the whole input.  Without one (a bare local session) it is persisted.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


# configuration tables (playbooks, candidate lists, split tables) are
# broadcast only up to this many rows; beyond it the planner decides
CONFIG_BROADCAST_ROWS = 100_000


def bounded_broadcast(df, max_rows: int = CONFIG_BROADCAST_ROWS, required: bool = False):
    """Broadcast a small table only after checking its size.

    Returns ``broadcast(df)`` when it has at most ``max_rows`` rows, else
    ``df`` unhinted (Spark picks the join), or raises when ``required``
    (a join that is only sensible against a short table).
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    if required:
        raise ValueError(f"table of more than {max_rows} rows where a short configuration table is expected")
    return df
