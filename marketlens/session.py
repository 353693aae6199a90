"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Of stored tables. Ids and keys are hex digits, which this codec packs into little more than half their size.
COMPRESSION = "zstd"

# Settings every job relies on: zone-free timestamps compare in UTC, adaptive
# execution re-plans joins, coalesces small shuffles and splits skewed
# partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    Stored tables, stream checkpoints and lineage cuts go here, so that every
    executor, and a restarted job, sees the same files. The folder comes from
    ``spark.checkpoint.dir`` (or a checkpoint folder set on the context). On a
    cluster it must be set; in local mode, where every task runs on this
    machine, a fresh temporary folder is set as the checkpoint folder when
    none is configured.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and not sc.master.startswith(("local-cluster", "spark:", "yarn", "k8s:")):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    return "/".join([base.rstrip("/"), *parts])


def checkpointed(table: DataFrame) -> DataFrame:
    """Compute ``table`` once and read it from the shared checkpoint folder from then on."""
    shared_dir(table.sparkSession)
    return table.checkpoint()


def landed(table: DataFrame) -> DataFrame:
    """Compute ``table`` once and read it from compressed files in the shared folder from then on.

    Unlike a checkpoint, later steps read only the columns that they need.
    """
    path = shared_dir(table.sparkSession, "landed", uuid4().hex)
    table.write.option("compression", COMPRESSION).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
