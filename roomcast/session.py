"""Session helpers: a configured SparkSession and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffle partitions and
# splits skewed join partitions at run time; the session time zone is pinned
# so that timestamp-to-string conversions do not depend on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "roomcast", driver_memory: str = "16g",
                  extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the recommended settings applied.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    the tasks; it only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none, ``fallback`` is set as the checkpoint folder
    (tests pass a fresh temporary folder); without either a ValueError is
    raised, because a machine-local default would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if fallback is None:
            raise ValueError("spark.checkpoint.dir is not set; pass a shared folder")
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/roomcast-{purpose}-{uuid.uuid4().hex[:12]}"


def drop_at_exit(spark: SparkSession, path: str) -> None:
    """Let a scratch folder that this run has made disappear with the session's JVM."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, survives lost executors, keeps column pruning, and
    gives Spark the table's true size, by which it decides on broadcasts. The
    table lasts as long as the session.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    drop_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
