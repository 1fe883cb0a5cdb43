"""Where jobs keep their tables, checkpoints and stream state.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor or a restarted job finds its
files on any machine.  Only a local session with no such setting gets a
private temporary folder, and it is then registered as the checkpoint dir.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's tables and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` in the shared checkpoint folder, so that later steps start from there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over given inputs; the same inputs give the same folder.

    Stream checkpoints and merge logs live here, so a rerun after a stop
    resumes where the previous run ended.
    """
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{shared_dir(spark)}/strata/jobs/{job}/{tag}"


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the layered tables written by the jobs."""
    return f"{shared_dir(spark)}/strata/warehouse"
