"""Session settings and the shared folder where jobs write their tables.

Jobs write tables under the folder the cluster names in `spark.checkpoint.dir`, the
one place every executor can reach. Only a local session with no such setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job on this data wants: adaptive execution re-plans joins, coalesces
# small shuffle partitions and splits skewed ones (one requestor or machine can name a
# large share of all rows); ANSI mode makes bad casts fail loudly instead of silently.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "loghours",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster pass the cluster's master."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads `spark.checkpoint.dir` from the session. When it is unset and the session is
    local, a new folder is made for this session, and its checkpoints go there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        _ensure_checkpoint(spark, conf)
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_made(current) else current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="loghours-")
    _ensure_checkpoint(spark, local)
    return local


def _is_spark_made(path: str) -> bool:
    # setCheckpointDir adds a random sub-folder per application.
    tail = os.path.basename(path.rstrip("/"))
    return len(tail) == 36 and tail.count("-") == 4


def _ensure_checkpoint(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one written table of one run."""
    return os.path.join(shared_dir(spark), "tables", name, uuid.uuid4().hex)
