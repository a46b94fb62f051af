"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library wants; anything the cluster already set wins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "salescope.output.dir"


def build_session(master: str | None = None, app_name: str = "salescope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for the tables jobs write.

    `salescope.output.dir` when set, else a `salescope` folder in the session's
    warehouse directory, which a cluster points at shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "salescope")
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the output root, for one run's state."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def stored(df, name: str):
    """`df` written as Parquet to a new folder under the output root, and read back.

    Cuts the plan as `checkpoint` does, in a tenth of the space, and later reads take only the columns they need.
    """
    path = fresh_path(df.sparkSession, "stored", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder.

    Uses the folder the cluster names in `spark.checkpoint.dir`; only when that
    is unset does it fall back to a folder beside the job outputs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def checkpoint(df):
    """Materialise `df` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
