"""Where jobs keep their tables: a folder under the session's checkpoint dir."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a folder every executor can
    reach).  A local session without it gets a fresh temporary folder, which
    is also registered as its checkpoint dir.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="phasewise-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, never shared with another run."""
    return f"{work_root(spark)}/phasewise/{job}-{uuid.uuid4().hex[:12]}"
