"""Where jobs keep durable intermediate data.

Stream checkpoints, state tables, saved models and lineage cuts live under the
shared folder the cluster names in ``spark.checkpoint.dir``.  A job never falls
back to a machine-local temporary folder: on a cluster that folder would not
survive the loss of an executor or be visible to the others.

When the setting is unset and Spark runs in local mode (one machine, so a local
folder is shared by every task), a fresh folder per application is used.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


class WorkspaceNotConfigured(RuntimeError):
    """``spark.checkpoint.dir`` is not set for the session."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tabreg-")
        root = _LOCAL_ROOTS[app]
    if not root:
        raise WorkspaceNotConfigured(
            "spark.checkpoint.dir must name a shared folder for durable job data")
    return root.rstrip("/")


# One token per Python process: batch outputs of this run go under it, so an
# overwrite only ever replaces what this run wrote.
_RUN_TOKEN = uuid.uuid4().hex[:12]


def job_folder(spark: SparkSession, job: str, *inputs: str, stable: bool = False) -> str:
    """The folder of one job over given inputs.

    Batch jobs get a folder of their own per run (the Spark application and
    this process), so writing with overwrite never touches an earlier run's
    output.  ``stable`` jobs (stream checkpoints and their state tables) map
    the same job over the same inputs to the same folder in every run, so a
    restart resumes where the last run stopped.
    """
    key = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    base = f"{shared_root(spark)}/tabreg/{job}/{key}"
    if stable:
        return base
    return f"{base}/run-{spark.sparkContext.applicationId}-{_RUN_TOKEN}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints (used by long MLlib fits) at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd")


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
