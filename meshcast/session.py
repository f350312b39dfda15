"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC so that timestamps print
# the same everywhere, AQE so that joins against small dimensions become
# broadcasts at run time and skewed partitions are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state on local disk, not in executor memory; checkpoints hold its copies.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Local mode runs executors inside the driver JVM.
    "spark.driver.memory": "16g",
    # Let Spark delete the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "meshcast",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def similar_session(spark: SparkSession, settings: dict) -> SparkSession:
    """A second session with the settings of ``spark``, but for ``settings``."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if other.conf.isModifiable(key):
            other.conf.set(key, value)
    for key, value in settings.items():
        other.conf.set(key, value)
    return other


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the setting is missing: jobs that cut lineage or keep
    intermediate tables need a folder every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's tables."""
    return os.path.join(checkpoint_dir(spark), "meshcast", f"{label}-{uuid.uuid4().hex}")


def stored(df, label: str):
    """``df`` written once under the checkpoint folder and read back.

    Unlike a checkpoint, the planner then knows the table's real size and can
    choose between a broadcast and a sort-merge join by it.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeze(df):
    """Materialise ``df`` to the checkpoint folder and cut its lineage.

    Used where a result must stay identical when it is read again, such as
    ids numbered by position, and before a table is overwritten from itself.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
