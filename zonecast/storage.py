"""Where jobs keep their written tables, and how they tell a finished write.

All job outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the same
files.  Only a local session without that setting gets a fresh temporary
folder of its own.  A Parquet write is complete when Spark's commit protocol
has left its ``_SUCCESS`` marker; readers check for it, so they never use a
half-written dataset.
"""

from __future__ import annotations

import hashlib
import tempfile
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "zonecast"

# Version of the on-disk layout of job outputs; part of every job folder's
# key, so outputs written in an older layout are never mistaken for current.
LAYOUT_VERSION = 6


def shared_dir(spark: SparkSession) -> str:
    """Root folder for job outputs, read from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    also set as the checkpoint folder.  Any other session must set it, since a
    machine-local folder is not visible to the whole cluster.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder that every "
                "executor and the driver can reach"
            )
        base = tempfile.mkdtemp(prefix="zonecast-")
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, *key: object) -> str:
    """Folder for one job's outputs, distinct per input location and parameters."""
    parts = (LAYOUT_VERSION, *key)
    digest = hashlib.sha1("\x1f".join(str(k) for k in parts).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{_SUBDIR}/{job}/{digest}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet dataset at ``path`` was fully committed."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path``, replacing what an earlier run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a job overwrites a table it has just read, and wherever a
    result must survive the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage as ``checkpoint`` does, and gives later joins a table whose size is known.
    """
    path = f"{shared_dir(df.sparkSession)}/{_SUBDIR}/steps/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
