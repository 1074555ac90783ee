"""Where jobs keep their stored tables, checkpoints and saved models.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Only a session that runs
inside one process (master ``local`` or ``local[n]``) may leave it unset; it then gets
a temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="panelcast-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make reliable ``checkpoint()`` and tree-model checkpoints use the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or clean each other's files."""
    return f"{shared_dir(spark)}/panelcast/{job}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """The same rows read from a table of this run, so that several readers don't compute them again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
