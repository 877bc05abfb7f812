"""Spark session settings and the shared working folder.

The settings favour adaptive execution: AQE measures every shuffle stage at
run time, coalesces small partitions, splits skewed join partitions and turns
a sort-merge join into a broadcast only when the measured side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoints of working tables (model training) are removed by Spark once
    # nothing references them, so they do not pile up in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "weekcast",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``checkpoint_dir`` is the folder, shared by all executors, for intermediate
    tables.  It is used where neither the cluster's ``spark.checkpoint.dir``
    nor an earlier call names one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would not be
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    else:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir or pass build_session a checkpoint_dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/weekcast/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` is ``value`` for what is run inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where several branches of a plan read the same expensive rows: they
    then scan one stored, column-prunable table instead of recomputing it,
    and the lineage is cut, so a lost executor does not replay the upstream
    shuffles.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def materialize_grouped(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Like ``materialize``, with all rows of one ``key`` in one of ``parts`` buckets.

    Groups, windows and joins by ``key`` then read their bucket and don't move
    the rows. ``df`` should be partitioned by ``key`` into as many parts, so that
    every bucket is one file. The files outlive the table's entry in the catalog.
    """
    spark = df.sparkSession
    table = f"weekcast_{uuid.uuid4().hex}"
    writer = df.write.option("compression", "zstd").option("path", work_dir(spark, name))
    writer.bucketBy(parts, key).saveAsTable(table, format="parquet")
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored
