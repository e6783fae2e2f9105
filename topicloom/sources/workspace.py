"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing lives only on an executor, so losing one never loses a finished step.
"""

import posixpath
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from topicloom.session import session_settings


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and posixpath.dirname(current_dir).endswith(
                posixpath.normpath(urlsplit(configured_dir).path)
            )
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning so a join on the last shuffle key does not reshuffle ``df``.

    Checkpointing an adaptive plan loses its output partitioning, so AQE is disabled for this step. Intended for
    joins with one row per key, which do not need AQE's skew handling.
    """
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for large data: write ``df`` as Parquet and clean up its shuffle files."""
    spark = df.sparkSession
    path = new_temp_path(spark, "rows")
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
